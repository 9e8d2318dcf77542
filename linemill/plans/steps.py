"""Queries that apply a single source, function or operator to a whole table.

They expose the intermediate results that the jobs are built from.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions import casts, text, times
from linemill.jobs.champions import REPORT_TEMPLATE, count_country_pairs
from linemill.jobs.counts import FIRST_LETTER_RULES
from linemill.layouts import football, forum
from linemill.operators import aggregates, bloom, joins, ordering, records, routing
from linemill.sources import catalog
from linemill.sources.archive import (
    read_line_table,
    read_table,
    restore_table,
    table_path,
)
from linemill.sources.sinks import write_kv_text
from linemill.sources.text import read_delimited, read_lines, read_xml_rows
from linemill.storage.scratch import scratch_path, scratch_scope


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the keyword files, including blank lines."""
    return read_lines(spark, restore_table(spark, data_dir, "token_lines"))


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player files into 17 string columns, mapping fields by position."""
    input_path = restore_table(spark, data_dir, "player_lines")
    return read_delimited(spark, input_path, football.PLAYER_FIELDS)


def scan_xml_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account dump as attribute maps, and select three attributes from each line."""
    attributes = F.col("attributes")
    return read_xml_rows(spark, restore_table(spark, data_dir, "user_lines")).select(
        attributes["Id"].alias("user_id"),
        attributes["DisplayName"].alias("display_name"),
        attributes["AboutMe"].alias("about_me"),
        F.size(attributes).alias("n_attributes"),
    )


def sink_kv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's row count per club as tab-separated text, and read back the raw lines."""
    output_path = scratch_path(spark, "clubs")
    write_kv_text(
        ordering.sort_by_key(count_by_key(spark, data_dir), "club"), output_path
    )
    return read_lines(spark, output_path)


def table_managed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player files into a managed table whose schema has only the first three fields."""
    table_name = f"{catalog.create_scratch_database(spark)}.squads"
    catalog.create_delimited_table(spark, table_name, football.PLAYER_FIELDS[:3])
    with scratch_scope(spark):
        catalog.load_table(
            spark, table_name, restore_table(spark, data_dir, "player_lines")
        )
    return catalog.scan_table(spark, table_name)


def table_external_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player files into an external table, and read it by name."""
    table_name = f"{catalog.create_scratch_database(spark)}.players"
    location = scratch_path(spark, "external")
    catalog.create_delimited_table(spark, table_name, football.PLAYER_FIELDS, location)
    with scratch_scope(spark):
        catalog.load_table(
            spark, table_name, restore_table(spark, data_dir, "player_lines")
        )
    return catalog.scan_table(spark, table_name)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the player archive as an external table, and scan it by name."""
    table_name = f"{catalog.create_scratch_database(spark)}.player_archive"
    spark.catalog.createTable(
        table_name, table_path(data_dir, "player_archive"), source="parquet"
    )
    return catalog.scan_table(spark, table_name)


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the name and nationality fields from every player line."""
    lines = read_line_table(spark, data_dir, "player_lines")
    positions = {"player_name": 0, "nationality": 11}
    return records.project_fields(lines, positions).select("line_id", *positions)


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the archive rows whose nationality is capitalised."""
    archive_df = read_table(spark, data_dir, "player_archive").select(
        "row_id", "nationality"
    )
    return records.filter_regex(archive_df, "nationality", text.CAPITALISED_PATTERN)


def filter_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the dump lines that have user and date attributes, excluding XML prologs."""
    lines = records.with_attribute_map(
        read_line_table(spark, data_dir, "comment_lines")
    )
    required = forum.RECORD_ATTRIBUTES
    forbidden = forum.PROLOG_ATTRIBUTES
    valid_df = records.filter_attributes(lines, required.values(), forbidden.values())
    attribute_cols = (
        F.col("attributes")[name].alias(column) for column, name in required.items()
    )
    return valid_df.select("line_id", *attribute_cols)


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the keyword lines into one row per raw token."""
    lines = read_line_table(spark, data_dir, "token_lines")
    return records.explode_tokens(lines.select("line_id", "line"))


def join_broadcast_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per reputable user with a semi join, omitting users with no comments."""
    reputable_df = forum.parse_reputable_accounts(
        read_line_table(spark, data_dir, "user_lines")
    )
    return joins.semi_join_count(
        _read_comments(spark, data_dir), reputable_df, "user_id"
    )


def join_shuffle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's maximum reputation and comment count, including zero counts."""
    comments_df = _read_comments(spark, data_dir)
    accounts_df = _read_accounts(spark, data_dir, "reputation")
    return joins.outer_join_count(
        comments_df, accounts_df, "user_id", value="reputation"
    )


def join_bloom_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per reputable user with a Bloom filter join, including zero counts."""
    reputable_df = forum.parse_reputable_accounts(
        read_line_table(spark, data_dir, "user_lines")
    )
    return joins.bloom_join_count(
        _read_comments(spark, data_dir), reputable_df, "user_id"
    )


def join_inner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per user in the inner join of account lines and comments."""
    return joins.inner_join_count(
        _read_comments(spark, data_dir), _read_accounts(spark, data_dir), "user_id"
    )


def join_hinted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs of a champion line and a player line, broadcasting the players' counts."""
    champions_df = football.parse_champion_fields(
        read_line_table(spark, data_dir, "champion_lines")
    )
    players_df = football.parse_player_fields(
        read_line_table(spark, data_dir, "player_lines")
    )
    return count_country_pairs(champions_df, players_df, small_side="facts")


def bloom_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Bloom filter of all account ids, and return its 64-bit words."""
    return bloom.unpack_blocks(
        bloom.train_bloom(_read_accounts(spark, data_dir), "user_id").blocks
    )


def bloom_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a Bloom filter of all account ids, and return its words and shape."""
    path = scratch_path(spark, "filter")
    bloom.save_bloom(
        bloom.train_bloom(_read_accounts(spark, data_dir), "user_id"), path
    )
    loaded_filter = bloom.load_bloom(spark, path)
    return bloom.unpack_blocks(loaded_filter.blocks).select(
        "*", *loaded_filter.shape.columns()
    )


def bloom_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the comments whose user id passes a Bloom filter of all account ids."""
    account_filter = bloom.train_bloom(_read_accounts(spark, data_dir), "user_id")
    comments_df = _read_comments(spark, data_dir).select("line_id", "user_id")
    return bloom.probe_bloom(comments_df, "user_id", account_filter)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the keyword lines."""
    return aggregates.word_count(read_line_table(spark, data_dir, "token_lines"))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows per club."""
    return aggregates.count_by_key(
        read_table(spark, data_dir, "player_archive"), "club"
    )


def min_max_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commenter's min/max timestamps and record count."""
    return aggregates.min_max_count(
        _read_comments(spark, data_dir), "user_id", "created_at"
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign account lines a global row number by id, in byte order (10 sorts before 2)."""
    accounts_df = _read_accounts(spark, data_dir).select("user_id", "line_id")
    return ordering.add_global_row_number(accounts_df, "user_id", "line_id")


def partition_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the archive's counts per nationality to three partitions, and add the partition id."""
    counts_df = aggregates.count_by_key(
        read_table(spark, data_dir, "player_archive"), "nationality"
    )
    routed_df = routing.partition_by_rules(
        counts_df, "nationality", routing.RoutingRules(FIRST_LETTER_RULES, 3)
    )
    return routed_df.withColumn("partition_no", F.spark_partition_id())


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five archive rows by page views."""
    archive_df = football.cast_player_fields(
        read_table(spark, data_dir, "player_archive"), "page_views"
    )
    top_df = ordering.limit_rows(
        archive_df, 5, order_by=[F.desc("page_views"), "row_id"]
    )
    return top_df.select("row_id", "player_name", "page_views")


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union comment and account user ids, keeping duplicates and tagging each row's origin."""
    inputs = {
        "comments": _read_comments(spark, data_dir),
        "users": _read_accounts(spark, data_dir),
    }
    return records.union_inputs(inputs).select("origin", "line_id", "user_id")


def normalize_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw token alongside the normalised form used for counting."""
    return explode_tokens(spark, data_dir).withColumn(
        "word", text.normalize_token(F.col("token"))
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the archive's ages, page views and points to int, with null for invalid values."""
    col_names = ("age", "page_views", "fpl_points")
    int_cols = (casts.cast_int(F.col(name)).alias(name) for name in col_names)
    return read_table(spark, data_dir, "player_archive").select("row_id", *int_cols)


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump line's raw date string alongside its parsed timestamp."""
    parsed_df = forum.parse_comment_fields(
        read_line_table(spark, data_dir, "comment_lines")
    )
    return parsed_df.select("line_id", "creation_date", "created_at")


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's earliest sign-up time using the dumps' timestamp pattern."""
    joined_at = times.format_timestamp(F.min("joined_at")).alias("joined_at")
    return (
        _read_accounts(spark, data_dir, "joined_at").groupBy("user_id").agg(joined_at)
    )


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each champion's wins as a report sentence, alongside its player count."""
    champions_df = football.parse_champion_records(
        read_line_table(spark, data_dir, "champion_lines")
    )
    players_df = football.parse_player_countries(
        read_line_table(spark, data_dir, "player_lines")
    )
    sentence = text.format_report(REPORT_TEMPLATE, "country", "wins").alias("sentence")
    return joins.outer_join_count(
        players_df, champions_df, "country", value="wins"
    ).select(sentence, "n")


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return forum.parse_comment_records(
        read_line_table(spark, data_dir, "comment_lines")
    )


def _read_accounts(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return forum.parse_account_records(
        read_line_table(spark, data_dir, "user_lines"), *extra
    )

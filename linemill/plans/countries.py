"""Queries that join player records with champion countries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.casts import cast_int
from linemill.functions.text import is_capitalised, normalize_token
from linemill.jobs.champions import (
    count_with_filter,
    lookup_champions,
    read_champion_report,
    read_country_counts,
    report_champions,
)
from linemill.jobs.counts import count_nationalities, read_nationality_counts
from linemill.jobs.upserts import refresh_champion_report
from linemill.layouts.football import (
    parse_champion_fields,
    parse_champion_records,
    parse_champions,
    parse_player_countries,
    parse_player_fields,
    parse_players,
)
from linemill.operators.aggregates import count_by_key
from linemill.operators.bloom import save_bloom, train_bloom
from linemill.operators.joins import attach_counts
from linemill.operators.lookup import lookup_join, measure, store
from linemill.operators.near_match import join_within_one_edit
from linemill.operators.ordering import top_per_group
from linemill.operators.records import union_inputs
from linemill.plans.cutoffs import MID_YEAR
from linemill.sources.archive import (
    read_line_table,
    restore_files,
    restore_table,
    split_deliveries,
)
from linemill.sources.text import read_lines
from linemill.storage.scratch import scratch_path, scratch_scope


def nationality_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write player counts per nationality to two files split by first letter and read them back."""
    output_path = scratch_path(spark, "nationalities")
    with scratch_scope(spark):
        player_files = restore_table(spark, data_dir, "player_lines")
        count_nationalities(spark, player_files, output_path, strict=False)
    return read_nationality_counts(spark, output_path)


def champion_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write player counts for the lookup file's countries as sorted text and read them back.

    Any line with a second field adds its country to the lookup. Countries without players are
    omitted.
    """
    output_path = scratch_path(spark, "lookup")
    with scratch_scope(spark):
        lookup_champions(spark, *_files(spark, data_dir), output_path, strict=False)
    return read_country_counts(spark, output_path)


def champion_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of each champion's wins and player count and read it back.

    Duplicate champions keep their maximum wins. Champions without players get a count of 0.
    """
    output_path = scratch_path(spark, "report")
    with scratch_scope(spark):
        report_champions(spark, *_files(spark, data_dir), output_path, strict=False)
    return read_champion_report(spark, output_path)


def bloom_pruned_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per champion, pruning with a saved Bloom filter, and read the output back.

    The filter is only an optimization: counts are exact, and 0 for champions without players.
    """
    filter_path = scratch_path(spark, "filter")
    output_path = scratch_path(spark, "counts")
    with scratch_scope(spark):
        champion_files, player_files = _files(spark, data_dir)
        champion_records = parse_champion_records(read_lines(spark, champion_files))
        save_bloom(train_bloom(champion_records, "country"), filter_path)
        count_with_filter(
            spark, filter_path, champion_files, player_files, output_path, strict=False
        )
    return read_country_counts(spark, output_path)


def champion_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the champion report at mid-year, refresh it with later files, and show the changes.

    A country's ``outcome`` is ``added``, ``changed`` or ``same``.
    """
    champion_lines, player_lines = _lines(spark, data_dir)
    initial_champions, _ = split_deliveries(champion_lines, MID_YEAR)
    initial_players, new_players = split_deliveries(player_lines, MID_YEAR)
    report_path = scratch_path(spark, "report")
    refresh_champion_report(initial_champions, initial_players, report_path)
    return refresh_champion_report(champion_lines, new_players, report_path)


def player_wins_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player from a champion country to that country's win count."""
    champion_lines, player_lines = _lines(spark, data_dir)
    players = parse_players(player_lines, "player_name", "club").select(
        "line_id", "player_name", "club", F.col("nationality").alias("country")
    )
    joined = lookup_join(players, measure(parse_champions(champion_lines)), "country")
    return joined.select(*players.columns, "wins")


def tagged_input_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union champion and player lines into a common schema, tagging each row with its source."""
    champion_lines, player_lines = _lines(spark, data_dir)
    wins = cast_int(F.col("wins")).alias("wins")
    country = F.col("nationality").alias("country")
    return union_inputs(
        {
            "champions": parse_champion_fields(champion_lines).select(
                "line_id", "country", wins
            ),
            "players": parse_player_fields(player_lines).select("line_id", country),
        }
    )


def join_variant_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-country counts of the lookup, report and warehouse joins.

    The lookup join requires a second field and at least one player, the report join requires
    integer wins, and both count only capitalized countries. The warehouse join does no validation
    and counts every matching pair of lines. Null means that the join has no row for the country.
    """
    champion_lines, player_lines = _lines(spark, data_dir)
    champion_stats = (
        parse_champion_fields(champion_lines)
        .filter(F.col("country") != "")
        .groupBy("country")
        .agg(
            F.count("*").alias("champion_rows"),
            (F.count("wins") > 0).alias("has_wins"),
            (F.count(cast_int(F.col("wins"))) > 0).alias("has_int_wins"),
        )
    )
    player_counts = count_by_key(
        parse_player_fields(player_lines), F.col("nationality").alias("country")
    )
    valid_count = F.when(is_capitalised(F.col("country")), F.col("n")).otherwise(0)
    variants = attach_counts(champion_stats, player_counts, "country").select(
        "country",
        "champion_rows",
        F.col("n").alias("player_rows"),
        F.when(F.col("has_wins") & (valid_count > 0), valid_count).alias("lookup_n"),
        F.when(F.col("has_int_wins"), valid_count).alias("report_n"),
        F.when(F.col("n") > 0, F.col("champion_rows") * F.col("n")).alias(
            "warehouse_n"
        ),
    )
    return variants.selectExpr(
        "*", "lookup_n <=> report_n AND report_n <=> warehouse_n AS agree"
    )


def non_champion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players that the champion report leaves out, and their share of all players."""
    champion_lines, player_lines = _lines(spark, data_dir)
    player_counts = store(
        count_by_key(parse_player_countries(player_lines), "country"),
        players=F.sum("n"),
    )
    return player_counts.rows.join(
        parse_champions(champion_lines), "country", "left_anti"
    ).select(
        F.col("country").alias("nationality"),
        "n",
        (F.col("n") / player_counts.totals["players"]).alias("player_share"),
    )


def nationality_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nationalities that differ from a champion country only by case, padding or one edit.

    Exact joins silently drop these players. Each spelling is paired with its closest country.
    """
    champion_lines, player_lines = _lines(spark, data_dir)
    countries = parse_champion_fields(champion_lines).select("country").distinct()
    spelling_counts = count_by_key(
        parse_player_fields(player_lines), F.col("nationality").alias("spelling")
    )
    unmatched = spelling_counts.join(
        countries, F.col("spelling") == F.col("country"), "left_anti"
    )

    def with_normalized_key(
        df: DataFrame, source_col: Column, key_name: str
    ) -> DataFrame:
        return df.withColumn(key_name, normalize_token(source_col)).filter(
            F.col(key_name) != ""
        )

    fuzzy_matches = join_within_one_edit(
        with_normalized_key(unmatched, F.col("spelling"), "written"),
        "written",
        with_normalized_key(countries, F.col("country"), "meant"),
        "meant",
    )
    best_matches = top_per_group(
        fuzzy_matches, "spelling", ["distance", "country"], k=1
    )
    return best_matches.select("spelling", "country", "distance", "n")


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_line_table(spark, data_dir, "champion_lines"),
        read_line_table(spark, data_dir, "player_lines"),
    )


def _files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    champion_lines, player_lines = _lines(spark, data_dir)
    return restore_files(champion_lines), restore_files(player_lines)

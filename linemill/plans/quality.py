"""Data quality queries that validate and profile input files before jobs consume them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.casts import cast_bigint, cast_int
from linemill.functions.text import is_capitalised
from linemill.functions.times import cast_timestamp
from linemill.layouts.football import (
    PLAYER_CASTS,
    PLAYER_FIELDS,
    parse_champion_fields,
    parse_player_fields,
    parse_players,
)
from linemill.layouts.forum import (
    parse_comment_fields,
    parse_comment_records,
    rejection_reason,
)
from linemill.operators.aggregates import count_by_key
from linemill.operators.records import explode_attributes, union_inputs
from linemill.operators.sketches import heavy_hitters
from linemill.sources.archive import read_line_table

_DIGEST_LENGTH = 64

_SOURCE_TABLES = {
    "champions": "champion_lines",
    "comments": "comment_lines",
    "players": "player_lines",
    "tokens": "token_lines",
    "users": "user_lines",
}


def delimited_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the player and champion files for lines that fail a strict job or are silently dropped.

    A line is malformed if it has too few fields or ``wins`` is not an int. It is dropped if its
    nationality is not capitalised, as in a header row.
    """
    nationality = F.col("nationality")
    players_df = parse_player_fields(
        read_line_table(spark, data_dir, "player_lines")
    ).withColumns(
        {"malformed": nationality.isNull(), "dropped": ~is_capitalised(nationality)}
    )
    champions_df = parse_champion_fields(
        read_line_table(spark, data_dir, "champion_lines")
    ).withColumn("malformed", cast_int(F.col("wins")).isNull())
    return (
        union_inputs({"players": players_df, "champions": champions_df})
        .groupBy("origin", "file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("malformed").alias("n_malformed"),
            F.count_if("dropped").alias("n_dropped"),
            F.min(F.when(F.col("malformed"), F.col("line_id"))).alias(
                "first_malformed"
            ),
        )
        .withColumn("strict_ok", F.col("n_malformed") == 0)
    )


def dump_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each comment dump file by validation outcome.

    ``outcome`` is the first match among ``no_attributes``, ``prolog``, ``no_date``,
    ``no_user``, ``bad_time`` and ``ok``.
    """
    return (
        parse_comment_fields(read_line_table(spark, data_dir, "comment_lines"))
        .groupBy(
            "file_name", F.coalesce(rejection_reason(), F.lit("ok")).alias("outcome")
        )
        .agg(F.count("*").alias("n"), F.min("line_id").alias("first_line_id"))
    )


def player_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each player field: null, empty and failed-cast counts, plus min and max.

    Ingestion silently converts invalid numeric values to null. ``n_unfit`` counts the non-empty
    values that fail to cast to the field's type. Text fields have no min or max.
    """
    players_df = parse_players(
        read_line_table(spark, data_dir, "player_lines"), *PLAYER_FIELDS
    )
    unpivoted_df = players_df.unpivot([], list(PLAYER_FIELDS), "field", "text")
    raw_value = F.col("text")
    numeric_value = F.col("figure")
    is_numeric = F.col("field").isin(list(PLAYER_CASTS))
    cast_exprs = (
        F.when(F.col("field") == name, cast(raw_value).cast("double"))
        for name, cast in PLAYER_CASTS.items()
    )
    return (
        unpivoted_df.withColumn("figure", F.coalesce(*cast_exprs))
        .groupBy("field")
        .agg(
            F.count_if(raw_value.isNull()).alias("n_absent"),
            F.count_if(raw_value == "").alias("n_empty"),
            F.count_if(is_numeric & (raw_value != "") & numeric_value.isNull()).alias(
                "n_unfit"
            ),
            F.min(numeric_value).alias("lowest"),
            F.max(numeric_value).alias("highest"),
        )
    )


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines in each delivery, which the counting jobs do not deduplicate.

    Each line is classified as new, a duplicate of a new line in the same delivery, or seen in an
    earlier delivery. Lines are compared by SHA-256 digest to avoid shuffling the full text.
    """
    tables = {
        origin: read_line_table(spark, data_dir, name)
        for origin, name in _SOURCE_TABLES.items()
    }
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    delivered_on = F.col("delivered_on")
    n = F.col("n")
    is_new = F.col("is_new")
    return (
        count_by_key(union_inputs(tables), "origin", digest, delivered_on)
        .withColumn(
            "is_new",
            delivered_on
            == F.min(delivered_on).over(Window.partitionBy("digest", "origin")),
        )
        .groupBy("origin", delivered_on)
        .agg(
            F.sum(n).alias("n_lines"),
            F.count_if(is_new).alias("n_new"),
            F.sum(F.when(is_new, n - 1).otherwise(0)).alias("n_repeated"),
            F.sum(F.when(is_new, 0).otherwise(n)).alias("n_seen_before"),
        )
    )


def xml_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the comment dump into one row per line and attribute, without requiring a schema."""
    lines = read_line_table(spark, data_dir, "comment_lines")
    return explode_attributes(lines.select("line_id", "line"))


def xml_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML attributes in the dumps for completeness, cardinality and compatible types.

    Long values are compared by SHA-256 digest to avoid shuffling the full text.
    """
    lines = union_inputs(
        {
            "comments": read_line_table(spark, data_dir, "comment_lines"),
            "users": read_line_table(spark, data_dir, "user_lines"),
        }
    )
    value = F.col("attr_value")
    is_short = F.octet_length(value) < _DIGEST_LENGTH
    value_counts_df = count_by_key(
        explode_attributes(lines),
        "origin",
        "attr_name",
        F.when(is_short, value).otherwise(F.sha2(value, 256)).alias("identity"),
        F.length(value).alias("length"),
        cast_bigint(value).isNotNull().alias("is_bigint"),
        cast_timestamp(value).isNotNull().alias("is_time"),
    )
    checks = {
        "empty": F.col("length") == 0,
        "bigint": F.col("is_bigint"),
        "time": F.col("is_time"),
    }
    return value_counts_df.groupBy("origin", "attr_name").agg(
        F.sum("n").alias("n_lines"),
        *(
            F.sum(F.col("n") * check.cast("int")).alias(f"n_{name}")
            for name, check in checks.items()
        ),
        F.count("*").alias("n_distinct"),
        F.max("length").alias("longest"),
    )


def hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, post and nationality keys that reach 1% of their rows and could skew a join.

    There are no false negatives, but keys slightly below the threshold may also be returned.
    ``total`` is exact.
    """
    comments_df = parse_comment_records(
        read_line_table(spark, data_dir, "comment_lines"), "post_id"
    )
    forum_df = comments_df.select(
        F.col("user_id").alias("user"), F.col("post_id").alias("post")
    )
    football_df = parse_players(
        read_line_table(spark, data_dir, "player_lines")
    ).select("nationality")
    forum_keys_df, football_keys_df = (
        df.unpivot([], df.columns, "key_kind", "key_value")
        for df in (forum_df, football_df)
    )
    return heavy_hitters(
        forum_keys_df.union(football_keys_df), "key_kind", "key_value", share=0.01
    )

"""Streaming aggregations that upsert one row per key.

Each ``keep_`` function returns a writer that the caller can start with any trigger or pass to
``run_available_now``. The matching ``read_`` function reads the output from the same ``folder``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.functions.times import utc_date, utc_hour
from linemill.layouts.football import parse_champions, parse_player_countries
from linemill.layouts.forum import parse_comment_records
from linemill.operators.aggregates import count_by_key, merge_spans, init_span
from linemill.operators.joins import attach_counts
from linemill.operators.records import explode_words
from linemill.storage.keyed import KeyedTable
from linemill.storage.versioned import VersionedTable
from linemill.streaming.batches import (
    append_batch,
    cached,
    for_each_batch,
    upsert_batch,
)

MAX_DELAY_DAYS = 45


def keep_token_counts(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain a running count of each token."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        words_df = explode_words(batch_df).select("word", F.lit(1).alias("n"))
        upsert_batch(words_df, f"{folder}/counts", batch_id, _merge_token_counts)

    return for_each_batch(lines, folder, process_batch)


def read_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current token counts as ``word, n``."""
    return KeyedTable(spark, f"{folder}/counts", _merge_token_counts).read()


def keep_user_activity(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain each commenter's first and last timestamps and record count."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_df = parse_comment_records(batch_df).select(
            "user_id", *init_span("created_at")
        )
        upsert_batch(activity_df, f"{folder}/users", batch_id, _merge_user_activity)

    return for_each_batch(lines, folder, process_batch)


def read_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current user activity as ``user_id, first_seen, last_seen, n``."""
    return KeyedTable(spark, f"{folder}/users", _merge_user_activity).read()


def keep_champion_report(
    player_lines: DataFrame, champion_lines: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain a running player count for each country in a static list of champions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        player_counts = count_by_key(parse_player_countries(batch_df), "country")
        report_df = attach_counts(
            parse_champions(champion_lines), player_counts, "country"
        )
        upsert_batch(report_df, f"{folder}/report", batch_id, _merge_champion_counts)

    return for_each_batch(player_lines, folder, process_batch)


def read_champion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current ``country, wins, n``."""
    return KeyedTable(spark, f"{folder}/report", _merge_champion_counts).read()


def keep_hourly_activity(
    lines: DataFrame, folder: str, max_delay_days: int = MAX_DELAY_DAYS
) -> DataStreamWriter:
    """Count comments by creation hour, quarantining late, future-dated and undated records.

    Lateness is measured against each line's own ``delivered_on``. A watermark would measure it
    against previously read data, making the result depend on batch boundaries.
    """
    delay_days = F.datediff("delivered_on", utc_date(F.col("created_at")))
    quarantine_reason = (
        F.when(delay_days.isNull(), "bad_time")
        .when(delay_days < 0, "dated_after_delivery")
        .when(delay_days > max_delay_days, "too_late")
    )
    is_valid = F.col("reason").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = (
            parse_comment_records(batch_df, "score")
            .withColumn("reason", quarantine_reason)
            .withColumn("line", F.when(~is_valid, F.col("line")))
        )
        with cached(records_df):
            valid_df = records_df.filter(is_valid).select(
                utc_hour(F.col("created_at")).alias("hour_start"),
                F.lit(1).alias("n"),
                F.zeroifnull("score").alias("score_sum"),
            )
            quarantined_df = records_df.filter(~is_valid).select(
                *batch_df.columns, "reason"
            )
            upsert_batch(valid_df, f"{folder}/hours", batch_id, _merge_hourly_activity)
            append_batch(quarantined_df, f"{folder}/set_aside", batch_id)

    return for_each_batch(lines, folder, process_batch)


def read_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current hourly activity as ``hour_start, n, score_sum``."""
    return KeyedTable(spark, f"{folder}/hours", _merge_hourly_activity).read()


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by the hourly aggregation, each with its ``reason``."""
    return VersionedTable(spark, f"{folder}/set_aside").read()


def _merge_token_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _merge_user_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(*merge_spans())


def _merge_champion_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country").agg(
        F.max("wins").alias("wins"), F.sum("n").alias("n")
    )


def _merge_hourly_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start").agg(
        F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")
    )

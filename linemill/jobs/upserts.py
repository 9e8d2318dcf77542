"""Incremental upserts that maintain one current row per key without reprocessing past deliveries.

Each job takes rows from a line table and has a matching ``read_`` function for its target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.deliveries import upsert_deliveries
from linemill.layouts.football import (
    parse_champions,
    parse_player_countries,
    parse_players,
    cast_player_fields,
)
from linemill.layouts.forum import parse_comment_records
from linemill.operators.aggregates import merge_spans, latest_record, init_span
from linemill.operators.joins import attach_counts
from linemill.storage.keyed import KeyedTable
from linemill.storage.versioned import VersionedTable

_COMMENT_VALUE_COLUMNS = ("user_id", "score", "body")
_PLAYER_KEY = ("player_name", "nationality")
_PLAYER_VALUE_COLUMNS = ("club", "market_value")


def merge_user_activity(lines: DataFrame, table: str) -> None:
    """Upsert each commenter's first and last timestamps, record count and latest delivery date."""
    upsert_deliveries(lines, table, _parse_activity_rows, _merge_activity)


def read_user_activity(spark: SparkSession, table: str) -> DataFrame:
    """Read the current ``user_id, first_seen, last_seen, n, last_delivery``."""
    return KeyedTable(spark, table, _merge_activity).read()


def _parse_activity_rows(lines: DataFrame) -> DataFrame:
    last_delivery = F.col("delivered_on").alias("last_delivery")
    return parse_comment_records(lines).select(
        "user_id", *init_span("created_at"), last_delivery
    )


def _merge_activity(rows: DataFrame) -> DataFrame:
    last_delivery = F.max("last_delivery").alias("last_delivery")
    return rows.groupBy("user_id").agg(*merge_spans(), last_delivery)


def upsert_comments(lines: DataFrame, table: str) -> None:
    """Upsert the latest version of each comment and track the number of copies delivered."""
    upsert_deliveries(lines, table, _parse_comment_rows, _merge_comments)


def read_current_comments(spark: SparkSession, table: str) -> DataFrame:
    """Read the current ``comment_id, line_id, delivered_on, user_id, score, body, copies``."""
    comments = KeyedTable(spark, table, _merge_comments).read()
    return comments.select(
        "comment_id", "line_id", "delivered_on", *_COMMENT_VALUE_COLUMNS, "copies"
    )


def _parse_comment_rows(lines: DataFrame) -> DataFrame:
    return (
        parse_comment_records(lines, "comment_id", "score", "body")
        .filter(F.col("comment_id") != "")
        .select("comment_id", "delivered_on", "line_id", *_COMMENT_VALUE_COLUMNS)
        .withColumn("copies", F.lit(1))
    )


def _merge_comments(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("comment_id")
        .agg(
            latest_record(*_COMMENT_VALUE_COLUMNS).alias("newest"),
            F.sum("copies").alias("copies"),
        )
        .select("comment_id", "newest.*", "copies")
    )


def upsert_roster(lines: DataFrame, table: str) -> None:
    """Upsert one row per player from recurring squad lists, keyed by name and nationality."""
    upsert_deliveries(lines, table, _parse_roster_rows, _merge_roster)


def read_roster(spark: SparkSession, table: str) -> DataFrame:
    """Read each player's current club, market value, ``first_delivery`` and ``last_delivery``."""
    roster = KeyedTable(spark, table, _merge_roster).read()
    last_delivery = F.col("delivered_on").alias("last_delivery")
    return roster.select(
        *_PLAYER_KEY, *_PLAYER_VALUE_COLUMNS, "first_delivery", last_delivery
    )


def _parse_roster_rows(lines: DataFrame) -> DataFrame:
    return (
        cast_player_fields(
            parse_players(lines, "player_name", *_PLAYER_VALUE_COLUMNS), "market_value"
        )
        .filter(F.col("player_name") != "")
        .select(*_PLAYER_KEY, "delivered_on", "line_id", *_PLAYER_VALUE_COLUMNS)
        .withColumn("first_delivery", F.col("delivered_on"))
    )


def _merge_roster(rows: DataFrame) -> DataFrame:
    first_delivery = F.min("first_delivery").alias("first_delivery")
    return (
        rows.groupBy(*_PLAYER_KEY)
        .agg(latest_record(*_PLAYER_VALUE_COLUMNS).alias("newest"), first_delivery)
        .select(*_PLAYER_KEY, "newest.*", "first_delivery")
    )


def refresh_champion_report(
    champion_lines: DataFrame, player_lines: DataFrame, folder: str
) -> DataFrame:
    """Bring a stored champion report up to date, and return how it differs from the one before.

    ``champion_lines`` is the whole list so far. Counts are kept for every nationality, so a new
    champion gets its earlier players without their lines being read again.
    """
    spark = champion_lines.sparkSession
    counts_path = f"{folder}/player_counts"
    upsert_deliveries(
        player_lines, counts_path, _parse_country_rows, _merge_country_counts
    )
    country_counts = KeyedTable(spark, counts_path, _merge_country_counts).read()
    current = attach_counts(parse_champions(champion_lines), country_counts, "country")

    report_table = VersionedTable(spark, f"{folder}/report")
    previous = report_table.read() if report_table.exists else current.limit(0)
    report_table.replace(current)
    return _diff_reports(previous, report_table.read())


def read_refreshed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the last complete ``country, wins, n``."""
    return VersionedTable(spark, f"{folder}/report").read()


def _parse_country_rows(lines: DataFrame) -> DataFrame:
    return parse_player_countries(lines).withColumn("n", F.lit(1))


def _merge_country_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country").agg(F.sum("n").alias("n"))


def _diff_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    is_unchanged = (F.col("wins") == F.col("old_wins")) & (F.col("n") == F.col("old_n"))
    change_type = (
        F.when(F.col("old_n").isNull(), "added")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    joined = current.join(
        previous.toDF("country", "old_wins", "old_n"), "country", "left"
    )
    return joined.select(
        "country", "old_wins", "old_n", "wins", "n", change_type.alias("outcome")
    )

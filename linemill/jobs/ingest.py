"""Jobs that ingest line tables into typed tables and quarantine invalid lines.

Valid and quarantined rows are two partitions of the same versioned table. Each line is therefore
parsed once and written to exactly one of them, even if a load is interrupted and retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.casts import cast_bigint
from linemill.functions.text import is_capitalised
from linemill.functions.times import utc_month
from linemill.jobs.deliveries import append_deliveries
from linemill.layouts.football import (
    PLAYER_FIELDS,
    parse_player_fields,
    cast_player_fields,
)
from linemill.layouts.forum import parse_comment_fields, rejection_reason
from linemill.storage.versioned import VersionedTable

_COMMENT_COLUMNS = ("comment_id", "post_id", "score", "user_id", "created_at", "body")
_QUARANTINE_COLUMNS = ("file_name", "reason", "line")


def ingest_comments(lines: DataFrame, table: str) -> None:
    """Load new comment deliveries into a typed table, partitioned by UTC month."""
    append_deliveries(lines, table, _parse_comment_rows, partition_by=("area", "month"))


def ingest_players(lines: DataFrame, table: str) -> None:
    """Load new squad list deliveries into a typed table. Invalid numeric values become null."""
    append_deliveries(lines, table, _parse_player_rows, partition_by=("area",))


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Read the valid, typed rows of an ingested table."""
    rows = VersionedTable(spark, table).read()
    return rows.filter(F.col("area") == "stored").drop("area", *_QUARANTINE_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Read the quarantined lines of an ingested table as ``line_id, file_name, reason, line``."""
    rows = VersionedTable(spark, table).read()
    return rows.filter(F.col("area") == "quarantine").select(
        "line_id", *_QUARANTINE_COLUMNS
    )


def _parse_comment_rows(lines: DataFrame) -> DataFrame:
    parsed = parse_comment_fields(
        lines, "comment_id", "post_id", "score", "body"
    ).withColumns(
        {
            "comment_id": cast_bigint(F.col("comment_id")),
            "post_id": cast_bigint(F.col("post_id")),
            "month": utc_month(F.col("created_at")),
        }
    )
    reason = F.coalesce(
        rejection_reason(), F.when(F.col("comment_id").isNull(), "bad_id")
    )
    rows = _route_valid_and_quarantined(parsed, reason, (*_COMMENT_COLUMNS, "month"))
    return rows.hint("rebalance", "area", "month")


def _parse_player_rows(lines: DataFrame) -> DataFrame:
    parsed = cast_player_fields(
        parse_player_fields(lines, *PLAYER_FIELDS), *PLAYER_FIELDS
    )
    nationality = F.col("nationality")
    reason = F.when(nationality.isNull(), "too_few_fields").when(
        ~is_capitalised(nationality), "nationality_not_capitalised"
    )
    return _route_valid_and_quarantined(parsed, reason, PLAYER_FIELDS)


def _route_valid_and_quarantined(
    parsed: DataFrame, reason: Column, columns: Sequence[str]
) -> DataFrame:
    """Keep ``columns`` for rows with a null ``reason``, and quarantine the rest as raw lines."""
    is_valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        "line_id",
        *(F.when(is_valid, F.col(name)).alias(name) for name in columns),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in _QUARANTINE_COLUMNS),
        F.when(is_valid, "stored").otherwise("quarantine").alias("area"),
    )

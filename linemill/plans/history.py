"""Queries that track changes between deliveries, which current-state tables do not retain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.text import NULL_MARKER
from linemill.functions.times import calendar_months_between, utc_month
from linemill.layouts.football import parse_players
from linemill.layouts.forum import (
    parse_account_records,
    parse_comment_records,
    parse_timestamped_comments,
)
from linemill.operators.aggregates import count_by_key, change_history
from linemill.sources.archive import read_line_table


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each account's reputation and location.

    ``valid_until`` is the delivery date of the next version, or null for the current version.
    """
    lines = read_line_table(spark, data_dir, "user_lines")
    tracked_cols = ("reputation", "location")
    valid_until = F.lead("delivered_on").over(
        Window.partitionBy("user_id").orderBy("delivered_on")
    )
    return change_history(
        parse_account_records(lines, *tracked_cols), ["user_id"], tracked_cols
    ).select(
        "user_id",
        F.col("delivered_on").alias("valid_from"),
        valid_until.alias("valid_until"),
        *tracked_cols,
    )


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose club changed since the last delivery that included them.

    Records whose club is empty or ``\\N`` are skipped, since the club is unknown.
    """
    players = parse_players(
        read_line_table(spark, data_dir, "player_lines"), "player_name", "club"
    )
    valid_players = players.filter(
        (F.col("player_name") != "") & ~F.col("club").isin("", NULL_MARKER)
    )
    transfers = change_history(
        valid_players, ["player_name", "nationality"], ["club"]
    ).dropna(subset=["previous"])
    return transfers.select(
        "player_name",
        "nationality",
        "delivered_on",
        F.col("previous.club").alias("from_club"),
        F.col("club").alias("to_club"),
    )


def comment_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments whose score or text changed in a later delivery.

    Comment bodies are compared by SHA-256 digest to avoid shuffling the full text.
    """
    lines = read_line_table(spark, data_dir, "comment_lines")
    comments = parse_comment_records(lines, "comment_id", "score", "body").filter(
        F.col("comment_id") != ""
    )
    hashed_comments = comments.withColumn("digest", F.unhex(F.sha2("body", 256)))
    edits = change_history(hashed_comments, ["comment_id"], ["score", "digest"]).dropna(
        subset=["previous"]
    )
    return edits.select(
        "comment_id",
        "delivered_on",
        F.col("previous.score").alias("old_score"),
        "score",
        (~F.col("digest").eqNullSafe(F.col("previous.digest"))).alias("text_changed"),
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's completeness after each delivery, to help choose a late-data cutoff.

    A comment is expected in the month after it was created, which counts as ``months_late`` 0.
    """
    comments = parse_timestamped_comments(
        read_line_table(spark, data_dir, "comment_lines")
    )
    month = F.col("month")
    month_window = Window.partitionBy("month")
    comments_with_month = comments.withColumn("month", utc_month(F.col("created_at")))
    cumulative_count = F.sum("n").over(month_window.orderBy("delivered_on"))
    return count_by_key(comments_with_month, month, "delivered_on").select(
        month,
        "delivered_on",
        (calendar_months_between(month, F.col("delivered_on")) - 1).alias(
            "months_late"
        ),
        "n",
        (cumulative_count / F.sum("n").over(month_window)).alias("share_so_far"),
    )

"""Queries on the timing and volume of forum comment activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.times import (
    MINUTE_MS,
    calendar_months_between,
    time_sort_key,
    utc_date,
    utc_month,
)
from linemill.jobs.counts import read_user_summary, summarise_users
from linemill.jobs.sketches import estimate_monthly_users, sketch_monthly_users
from linemill.layouts.forum import parse_comment_records, parse_timestamped_comments
from linemill.operators.aggregates import (
    count_by_key,
    merge_spans,
    min_max_count,
    sessionize,
    init_span,
)
from linemill.operators.sketches import quantiles
from linemill.sources.archive import read_line_table, restore_table
from linemill.storage.scratch import scratch_path, scratch_scope


def user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user summary job on the dump files and return its output.

    The output has each user's first and last timestamp and comment count. Records with an invalid
    date are counted but do not affect the timestamps, which are strings in the dump's format.
    """
    output_path = scratch_path(spark, "user-summary")
    with scratch_scope(spark):
        summarise_users(
            spark, restore_table(spark, data_dir, "comment_lines"), output_path
        )
    return read_user_summary(spark, output_path)


def post_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's first and last comment, comment count, participant count and total score.

    Records are pre-aggregated by post and user, which spreads a skewed post across tasks.
    """
    comments = parse_comment_records(
        _read_comment_lines(spark, data_dir), "post_id", "score"
    )
    sort_key = time_sort_key(F.col("created_at"), F.col("line_id")).alias("order")
    participants = (
        comments.filter(F.col("post_id") != "")
        .select("post_id", "user_id", "score", sort_key, *init_span("created_at"))
        .groupBy("post_id", "user_id")
        .agg(
            *merge_spans(),
            F.min("order").alias("first"),
            F.max("order").alias("last"),
            F.sum("score").alias("score"),
        )
    )
    return participants.groupBy("post_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.min_by("user_id", "first").alias("first_user"),
        F.max("last_seen").alias("last_seen"),
        F.max_by("user_id", "last").alias("last_user"),
        F.sum("n").alias("n"),
        F.count("*").alias("n_users"),
        F.zeroifnull(F.sum("score")).alias("score_sum"),
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments, active users, and users first or last seen on each UTC day."""
    comments = parse_timestamped_comments(_read_comment_lines(spark, data_dir))
    comments_with_date = comments.withColumn(
        "activity_date", utc_date(F.col("created_at"))
    )
    user_days = count_by_key(comments_with_date, "user_id", "activity_date")
    # There is at most one row per user and day, so window partitions stay small even for bots.
    day = F.col("activity_date")
    user_window = Window.partitionBy("user_id")
    return (
        user_days.withColumn("is_first", day == F.min(day).over(user_window))
        .withColumn("is_last", day == F.max(day).over(user_window))
        .groupBy(day)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_users"),
            F.count_if("is_first").alias("n_first"),
            F.count_if("is_last").alias("n_last"),
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first comment.

    ``retention`` is the fraction of the cohort active ``months_after`` months after its first.
    """
    comments = parse_timestamped_comments(_read_comment_lines(spark, data_dir))
    user_months = comments.select(
        "user_id", utc_month(F.col("created_at")).alias("month")
    )
    # Every user is active in their cohort's first month, so max(n_users) is the cohort size.
    return (
        user_months.distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort",
            calendar_months_between(F.col("cohort"), F.col("month")).alias(
                "months_after"
            ),
        )
        .agg(F.count("*").alias("n_users"))
        .withColumn("cohort_size", F.max("n_users").over(Window.partitionBy("cohort")))
        .withColumn("retention", F.col("n_users") / F.col("cohort_size"))
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's comments, starting a new session after a gap of over 30 minutes."""
    comments = parse_timestamped_comments(_read_comment_lines(spark, data_dir))
    return sessionize(comments, "user_id", "created_at", max_gap_ms=30 * MINUTE_MS)


def approx_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commenters per month and overall from persisted monthly sketches."""
    sketch_path = scratch_path(spark, "monthly-users")
    sketch_monthly_users(_read_comment_lines(spark, data_dir), sketch_path)
    return estimate_monthly_users(spark, sketch_path)


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-user comment count and activity duration.

    ``measure`` is ``records`` (comment count) or ``span_ms`` (time from first to last comment).
    """
    user_stats = min_max_count(
        parse_comment_records(_read_comment_lines(spark, data_dir)),
        "user_id",
        "created_at",
    )
    span_ms = F.unix_millis("last_seen") - F.unix_millis("first_seen")
    measures = user_stats.select(F.col("n").alias("records"), span_ms.alias("span_ms"))
    unpivoted = measures.unpivot([], measures.columns, "measure", "value")
    estimates = quantiles(unpivoted, "measure", "value", (25, 50, 75, 90, 99))
    return estimates.select("measure", "pct", F.col("n").alias("n_users"), "estimate")


def _read_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "comment_lines")

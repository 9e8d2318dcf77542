"""Queries that replay the deliveries through a streaming job and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linemill.sources.archive import read_line_table
from linemill.storage.scratch import scratch_path
from linemill.streaming import comments, summaries
from linemill.streaming.replay import replay


def stream_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update token counts as the keyword files arrive."""
    stream_dir = scratch_path(spark, "stream")
    lines = read_line_table(spark, data_dir, "token_lines")
    replay(
        [lines], partial(summaries.keep_token_counts, folder=stream_dir), as_text=True
    )
    return summaries.read_token_counts(spark, stream_dir)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's min/max timestamps and count as the dump files arrive."""
    stream_dir = scratch_path(spark, "stream")
    lines = read_line_table(spark, data_dir, "comment_lines")
    replay(
        [lines], partial(summaries.keep_user_activity, folder=stream_dir), as_text=True
    )
    return summaries.read_user_activity(spark, stream_dir)


def stream_champion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the player count per champion as the squad lists arrive."""
    stream_dir = scratch_path(spark, "stream")
    lines = read_line_table(spark, data_dir, "player_lines")
    champion_lines = read_line_table(spark, data_dir, "champion_lines")
    job = partial(
        summaries.keep_champion_report, champion_lines=champion_lines, folder=stream_dir
    )
    replay([lines], job, as_text=True)
    return summaries.read_champion_report(spark, stream_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per event-time hour, including only those delivered within 45 days."""
    return summaries.read_hourly_activity(
        spark, _replay_hourly_activity(spark, data_dir)
    )


def stream_late_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records quarantined by the hourly aggregation, with their rejection reasons."""
    return summaries.read_set_aside(spark, _replay_hourly_activity(spark, data_dir))


def stream_comment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the comment stream across all deliveries.

    Duplicates are matched on the exact line text, so an edited comment is stored as a new record.
    """
    stream_dir = scratch_path(spark, "stream")
    lines = read_line_table(spark, data_dir, "comment_lines")
    replay(
        [lines],
        partial(comments.keep_distinct_comments, folder=stream_dir),
        as_text=True,
    )
    return comments.read_distinct_comments(spark, stream_dir)


def stream_reputable_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the comment stream to reputable users, prefiltering with a Bloom filter."""
    stream_dir = scratch_path(spark, "stream")
    lines = read_line_table(spark, data_dir, "comment_lines")
    user_lines = read_line_table(spark, data_dir, "user_lines")
    replay(
        [lines],
        partial(
            comments.keep_reputable_comments, user_lines=user_lines, folder=stream_dir
        ),
    )
    return comments.read_reputable_comments(spark, stream_dir)


def stream_new_user_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the comment and account streams to find comments written in an account's first week.

    Either side of the join may arrive months before the other.
    """
    stream_dir = scratch_path(spark, "stream")
    input_dfs = [
        read_line_table(spark, data_dir, name)
        for name in ("comment_lines", "user_lines")
    ]
    replay(input_dfs, partial(comments.keep_first_week_comments, folder=stream_dir))
    return comments.read_first_week_comments(spark, stream_dir)


def _replay_hourly_activity(spark: SparkSession, data_dir: str) -> str:
    stream_dir = scratch_path(spark, "stream")
    lines = read_line_table(spark, data_dir, "comment_lines")
    replay([lines], partial(summaries.keep_hourly_activity, folder=stream_dir))
    return stream_dir

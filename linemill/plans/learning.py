"""Queries that train a model, persist it and use it for scoring."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from linemill.layouts.forum import parse_timestamped_comments
from linemill.models.market_value import estimate_market_values
from linemill.models.player_profiles import assign_profiles
from linemill.models.user_return import estimate_returns
from linemill.sources.archive import read_line_table, read_table
from linemill.storage.scratch import scratch_path

_QUARTER_START = datetime(2023, 10, 1, tzinfo=timezone.utc)
_QUARTER_END = datetime(2024, 1, 1, tzinfo=timezone.utc)


def market_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a market value model on age, popularity, points and club, and score every row.

    ``actual`` and ``predicted`` are on a log scale. Every fifth row is flagged ``is_test`` and
    held out from training.
    """
    archive_df = read_table(spark, data_dir, "player_archive")
    return estimate_market_values(archive_df, scratch_path(spark, "market-value"))


def player_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived players into five profiles by age, value, popularity and points."""
    archive_df = read_table(spark, data_dir, "player_archive")
    return assign_profiles(archive_df, scratch_path(spark, "profiles"))


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which users will comment in Q4 2023, using only earlier comments.

    ``returned`` is the ground truth label, used only to evaluate ``probability``.
    """
    comments_df = parse_timestamped_comments(
        read_line_table(spark, data_dir, "comment_lines")
    )
    return estimate_returns(
        comments_df, _QUARTER_START, _QUARTER_END, scratch_path(spark, "returns")
    )

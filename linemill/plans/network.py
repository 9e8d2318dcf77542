"""Graph queries over the commenter network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.times import DAY_MS, periods_since_epoch
from linemill.graphs.communities import find_communities
from linemill.graphs.components import connected_members
from linemill.graphs.pagerank import pagerank
from linemill.layouts.forum import parse_comment_records
from linemill.sources.archive import read_line_table
from linemill.storage.scratch import materialize

_HOUR_MS = DAY_MS // 24


def commenter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by shared posts.

    ``component`` is the minimum user id in the component. Small components are isolated groups.
    """
    components_df = connected_members(
        _read_thread_records(spark, data_dir), "user_id", "post_id"
    )
    return components_df.withColumnRenamed("n", "n_users")


def commenter_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly comment on the same posts.

    Returns one row per user. ``community`` is the minimum user id in the community, and
    ``n_users`` is its size.
    """
    communities_df = find_communities(
        _read_thread_records(spark, data_dir), "user_id", "post_id"
    )
    return communities_df.withColumnRenamed("n", "n_users")


def reply_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by running PageRank on the reply graph.

    Each comment is treated as a reply to the previous comment on its post. To limit skew, posts
    are bucketed by hour, which spreads a hot post over many tasks. Only the first and last comment
    of each bucket go through the per-post window that links consecutive buckets.
    """
    comments_df = _read_thread_records(spark, data_dir).dropna(subset=["created_at"])
    hour_window = Window.partitionBy("post_id", "hour").orderBy("created_at", "line_id")
    replies_df = materialize(
        comments_df.withColumn(
            "hour", periods_since_epoch(F.col("created_at"), _HOUR_MS)
        ).select(
            "post_id",
            "hour",
            F.col("user_id").alias("source"),
            F.lag("user_id").over(hour_window).alias("target"),
            F.lead("line_id").over(hour_window).isNull().alias("is_last"),
        )
    )
    prev_user = F.lag("source").over(
        Window.partitionBy("post_id").orderBy("hour", "is_last")
    )
    boundary_df = replies_df.filter("target IS NULL OR is_last")
    cross_hour_df = boundary_df.withColumn(
        "target", F.when(F.isnull("target"), prev_user)
    )
    edges_df = replies_df.union(cross_hour_df).filter("source <> target")
    nodes_df = replies_df.select(F.col("source").alias("node"))
    return pagerank(edges_df, nodes_df, iterations=20).toDF("user_id", "influence")


def _read_thread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    comments_df = parse_comment_records(
        read_line_table(spark, data_dir, "comment_lines"), "post_id"
    )
    return comments_df.filter((F.col("user_id") != "") & (F.col("post_id") != ""))

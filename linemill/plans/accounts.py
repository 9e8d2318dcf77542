"""Queries that join comments with accounts.

Both inputs are large and bots can skew the join key, so each side is aggregated to one row per
user, or per user and delivery, before the join.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.times import DAY_MS, periods_since_epoch
from linemill.layouts.football import parse_champions
from linemill.layouts.forum import (
    parse_account_records,
    parse_comment_records,
    get_latest_accounts,
    get_reputable_users,
)
from linemill.operators.aggregates import count_by_key, min_max_count, latest_record
from linemill.operators.bloom import save_bloom, aggregate_with_bloom, train_bloom
from linemill.operators.joins import attach_counts
from linemill.operators.lookup import lookup_join, store
from linemill.sources.archive import read_line_table
from linemill.storage.scratch import scratch_path


def user_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per account, including accounts with no comments.

    ``reputation`` comes from the account's latest record. Comments by unknown users are excluded.
    """
    accounts = get_latest_accounts(
        read_line_table(spark, data_dir, "user_lines"), "reputation"
    )
    return attach_counts(
        accounts,
        count_by_key(_read_comment_records(spark, data_dir), "user_id"),
        "user_id",
    )


def reputable_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact activity stats for reputable users, pre-filtering comments with a Bloom filter.

    A user is reputable if any of their account records has a reputation of 1000 or more.
    """
    users = store(get_reputable_users(read_line_table(spark, data_dir, "user_lines")))
    bloom = train_bloom(users.rows, "user_id", members=users.count)
    saved_bloom = save_bloom(bloom, scratch_path(spark, "filter"))
    aggregate_activity = partial(min_max_count, key="user_id", time="created_at")
    candidate_stats = aggregate_with_bloom(
        _read_comment_records(spark, data_dir),
        "user_id",
        saved_bloom,
        aggregate_activity,
    )
    return attach_counts(users.rows, candidate_stats, "user_id")


def comment_account_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to its author's reputation and location as of the comment date.

    Values come from the latest account record delivered on or before that date; ``listed_on`` is
    its delivery date. Each account's history is collected into one row, with at most one entry per
    delivery, so the join does not fan out.
    """
    attribute_cols = ("reputation", "location")
    account_records = parse_account_records(
        read_line_table(spark, data_dir, "user_lines"), *attribute_cols
    )
    snapshots = account_records.groupBy("user_id", "delivered_on").agg(
        latest_record(*attribute_cols).alias("entry")
    )
    history_desc = F.sort_array(F.collect_list("entry"), asc=False).alias("history")
    histories = store(snapshots.groupBy("user_id").agg(history_desc))
    comments = _read_comment_records(spark, data_dir).select(
        "line_id", "user_id", "created_at"
    )
    comment_day = periods_since_epoch(F.col("created_at"), DAY_MS)
    asof_entry = F.get(
        F.filter(
            "history", lambda entry: F.unix_date(entry["delivered_on"]) <= comment_day
        ),
        0,
    )
    return lookup_join(comments, histories, "user_id", "left").select(
        *comments.columns,
        asof_entry["delivered_on"].alias("listed_on"),
        asof_entry["reputation"].alias("reputation"),
        asof_entry["location"].alias("user_location"),
    )


def orphan_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commenters whose account is missing or was delivered after their comments.

    ``n_orphans`` counts the comments that had no matching account on their delivery date.
    """
    first_account_deliveries = (
        parse_account_records(read_line_table(spark, data_dir, "user_lines"))
        .groupBy("user_id")
        .agg(F.min("delivered_on").alias("known_since"))
    )
    has_account_at_delivery = F.col("known_since") <= F.col("delivered_on")
    return (
        count_by_key(_read_comment_records(spark, data_dir), "user_id", "delivered_on")
        .join(first_account_deliveries, "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.min("delivered_on").alias("first_delivery"),
            F.min("known_since").alias("known_since"),
            F.sum("n").alias("n"),
            F.sum(F.when(has_account_at_delivery, 0).otherwise(F.col("n"))).alias(
                "n_orphans"
            ),
        )
        .filter(F.col("n_orphans") > 0)
    )


def user_id_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched user IDs that match an account after trimming spaces and leading zeros.

    IDs are compared as raw strings, so these ``n`` records fail to match in every join.
    """
    account_records = parse_account_records(
        read_line_table(spark, data_dir, "user_lines")
    )
    account_ids = account_records.select("user_id").distinct()
    normalized_id = F.regexp_replace(F.trim("user_id"), r"\A0+(?=[0-9])", "")
    padded_id_comments = _read_comment_records(spark, data_dir).filter(
        F.col("user_id") != normalized_id
    )
    return (
        count_by_key(padded_id_comments, "user_id")
        .join(account_ids, "user_id", "left_anti")
        .withColumn("account_id", normalized_id)
        .join(account_ids.toDF("account_id"), "account_id", "left_semi")
        .select("user_id", "account_id", "n")
    )


def champion_country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts and their comments for each champion country.

    An account's location comes from its latest record.
    """
    accounts = get_latest_accounts(
        read_line_table(spark, data_dir, "user_lines"), "location"
    )
    country_counts = (
        attach_counts(
            accounts,
            count_by_key(_read_comment_records(spark, data_dir), "user_id"),
            "user_id",
        )
        .groupBy(F.col("location").alias("country"))
        .agg(F.count("*").alias("n_users"), F.sum("n").alias("n"))
    )
    champions = parse_champions(read_line_table(spark, data_dir, "champion_lines"))
    return attach_counts(champions, country_counts, "country").fillna({"n_users": 0})


def _read_comment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_comment_records(read_line_table(spark, data_dir, "comment_lines"))

"""Streaming jobs that filter incoming comments and append them to a table.

Each ``keep_`` function returns a writer that the caller can start with any trigger or pass to
``run_available_now``. The matching ``read_`` function reads the output from the same ``folder``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.functions.times import DAY_MS, periods_since_epoch
from linemill.layouts.forum import (
    parse_account_records,
    parse_comment_records,
    get_reputable_users,
    parse_timestamped_comments,
)
from linemill.operators.bloom import load_bloom, probe_bloom, save_bloom, train_bloom
from linemill.operators.lookup import (
    NO_HOT_KEYS,
    HotKeys,
    Measured,
    lookup_join,
    measure,
    store,
)
from linemill.operators.records import union_inputs
from linemill.storage.versioned import VersionedTable
from linemill.streaming.batches import (
    append_batch,
    for_each_batch,
    has_deterministic_order,
)

WEEK_MS = 7 * DAY_MS

# Partition value for records with a null timestamp. This week falls before the year 1.
_NULL_WEEK_SENTINEL = -1_000_000

_DIGEST_BYTES = 32


def keep_distinct_comments(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate records by exact text, no matter how often or how late they are redelivered.

    Lines are compared by SHA-256 digest, so stored text is never read. Duplicates share a creation
    week, so a batch is compared only with the stored digests in its own week partitions. The stored
    digests are not shuffled if the batch's digests can be broadcast.

    Duplicates are detected from the digests alone. The text is then re-read from the batch and
    written directly to its week partition without being staged in scratch storage.
    """
    path = f"{folder}/comments"
    week = F.coalesce(_week_number("created_at"), F.lit(_NULL_WEEK_SENTINEL))
    is_duplicate = F.col("count") > 1
    first_position = F.when(F.count("*") > 1, F.min("place"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hashed_df = batch_df.select(
            "line", F.unhex(F.sha2("line", 256)).alias("digest")
        )
        indexed_df = hashed_df.withColumn("place", F.monotonically_increasing_id())
        counts_df = (
            parse_comment_records(indexed_df)
            .groupBy("digest", week.alias("week"))
            .agg(F.count("*").alias("count"), first_position.alias("first"))
        )
        table = VersionedTable(batch_df.sparkSession, path)
        # With no existing table to compare against, only duplicated digests are needed.
        digests_df = counts_df if table.exists else counts_df.filter(is_duplicate)
        batch_digests = store(
            digests_df, weeks=F.collect_set("week"), copied=F.count_if(is_duplicate)
        )
        deduped_df = _deduplicate_batch(indexed_df, batch_digests)
        if table.exists:
            existing_digests = store(find_existing_digests(table, batch_digests))
            deduped_df = lookup_join(
                deduped_df, existing_digests, "digest", "left_anti", NO_HOT_KEYS
            )
        records_df = parse_comment_records(deduped_df, "comment_id").withColumn(
            "week", week
        )
        append_batch(records_df.hint("rebalance", "week"), path, batch_id, ["week"])

    return for_each_batch(lines, folder, process_batch)


def find_existing_digests(table: VersionedTable, batch_digests: Measured) -> DataFrame:
    """Return the batch digests already in the table, scanning only the batch's ``weeks``."""
    lookup_keys = Measured.bounded(
        batch_digests.rows.select("digest"), batch_digests.count, _DIGEST_BYTES
    )
    stored_df = (
        table.read()
        .filter(_week_filter(batch_digests.totals["weeks"]))
        .select("digest")
    )
    return lookup_join(stored_df, lookup_keys, "digest", "left_semi", NO_HOT_KEYS)


def read_distinct_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated comments as ``line, comment_id, user_id, created_at``."""
    comments_df = VersionedTable(spark, f"{folder}/comments").read()
    return comments_df.select("line", "comment_id", "user_id", "created_at")


def keep_reputable_comments(
    comment_lines: DataFrame, user_lines: DataFrame, folder: str
) -> DataStreamWriter:
    """Append incoming comments by reputable users, looked up in a static account dump.

    The first run saves those users and a Bloom filter of their IDs, and later runs reuse both. The
    filter drops most comments map-side; an exact join then removes its false positives.
    """
    spark = comment_lines.sparkSession
    user_table = VersionedTable(spark, f"{folder}/users")
    if not user_table.exists:
        user_table.replace(get_reputable_users(user_lines))
    users = measure(user_table.read())
    if not VersionedTable(spark, f"{folder}/filter").exists:
        save_bloom(
            train_bloom(users.rows, "user_id", members=users.count), f"{folder}/filter"
        )
    bloom = load_bloom(spark, f"{folder}/filter")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = parse_comment_records(batch_df).select(
            "line_id", "user_id", "created_at"
        )
        matched_df = lookup_join(
            probe_bloom(records_df, "user_id", bloom), users, "user_id"
        )
        append_batch(matched_df, f"{folder}/comments", batch_id)

    return for_each_batch(comment_lines, folder, process_batch)


def read_reputable_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Read reputable users' comments as ``line_id, user_id, reputation, created_at``."""
    comments_df = VersionedTable(spark, f"{folder}/comments").read()
    return comments_df.select("line_id", "user_id", "reputation", "created_at")


def keep_first_week_comments(
    comment_lines: DataFrame, user_lines: DataFrame, folder: str
) -> DataStreamWriter:
    """Join the comment and user streams and append comments written in an account's first week.

    Either side may arrive first, so the join columns of both are stored. Each match is emitted
    exactly once, by the batch containing whichever side arrives later. The join key is user and
    week, which lets a batch skip stored weeks that it does not contain.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch", F.lit(batch_id)).sortWithinPartitions(
            "origin", "week"
        )
        state_df = append_batch(
            tagged_df, f"{folder}/seen", batch_id, ["origin"]
        ).read()
        append_batch(
            _join_first_week_comments(state_df, batch_id), f"{folder}/matches", batch_id
        )

    inputs = {
        "comments": _comments_with_week(comment_lines),
        "users": _explode_sign_up_weeks(user_lines),
    }
    return for_each_batch(union_inputs(inputs), folder, process_batch)


def read_first_week_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first-week comments as ``line_id, joined_at, user_id, created_at``."""
    return VersionedTable(spark, f"{folder}/matches").read()


def _deduplicate_batch(indexed_df: DataFrame, batch_digests: Measured) -> DataFrame:
    """Deduplicate a batch by digest, keeping the duplicate whose ``place`` equals ``first``.

    Row positions are unreliable if the batch's order is nondeterministic, so in that case the
    duplicates are removed with ``distinct`` instead.
    """
    lines_df = indexed_df.drop("place")
    duplicate_count = batch_digests.totals["copied"]
    if not duplicate_count:
        return lines_df
    duplicate_digests_df = batch_digests.rows.filter("count > 1")
    first_positions = Measured.bounded(
        duplicate_digests_df.select("digest", "first"), duplicate_count, _DIGEST_BYTES
    )
    hot_keys = HotKeys(duplicate_digests_df.select("digest", "count"))
    if has_deterministic_order(indexed_df):
        joined_df = lookup_join(indexed_df, first_positions, "digest", "left", hot_keys)
        return joined_df.filter("first IS NULL OR first = place").select(
            *lines_df.columns
        )
    duplicates_df = lookup_join(
        lines_df, first_positions, "digest", "left_semi", hot_keys
    )
    return lookup_join(
        lines_df, first_positions, "digest", "left_anti", hot_keys
    ).unionByName(duplicates_df.distinct())


def _week_number(time: str) -> Column:
    return periods_since_epoch(F.col(time), WEEK_MS)


def _week_filter(weeks: Iterable[int]) -> Column:
    """Build a predicate that prunes a scan to ``weeks``. The calendar bounds the IN list's size."""
    return F.expr(f"week IN ({', '.join(map(str, weeks)) or 'NULL'})")


def _comments_with_week(lines: DataFrame) -> DataFrame:
    comments_df = parse_timestamped_comments(lines).select(
        "line_id", "user_id", "created_at"
    )
    return comments_df.withColumn("week", _week_number("created_at"))


def _explode_sign_up_weeks(lines: DataFrame) -> DataFrame:
    """Explode each sign-up into the two calendar weeks that its first seven days can overlap."""
    sign_ups_df = (
        parse_account_records(lines, "joined_at")
        .select("user_id", "joined_at")
        .dropna()
    )
    week = _week_number("joined_at")
    return sign_ups_df.withColumn("week", F.explode(F.array(week, week + 1)))


def _join_first_week_comments(state_df: DataFrame, batch_id: int) -> DataFrame:
    """Join first-week comments to sign-ups where at least one side is new in this batch."""
    in_batch = F.col("batch") == batch_id
    origin = F.col("origin")
    weeks = state_df.filter(in_batch).agg(F.collect_set("week")).first()[0]
    sign_ups = store(
        state_df.filter((origin == "users") & _week_filter(weeks))
        .groupBy("user_id", "week", "joined_at")
        .agg(F.bool_and(in_batch).alias("is_new")),
        new_weeks=F.collect_set(F.when(F.col("is_new"), F.col("week"))),
    )
    is_candidate = in_batch | _week_filter(sign_ups.totals["new_weeks"])
    comments_df = state_df.filter((origin == "comments") & is_candidate).drop(
        "joined_at"
    )
    account_age_ms = F.unix_millis("created_at") - F.unix_millis("joined_at")
    return (
        lookup_join(comments_df, sign_ups, ["user_id", "week"])
        .filter(
            (in_batch | F.col("is_new"))
            & (account_age_ms >= 0)
            & (account_age_ms < WEEK_MS)
        )
        .select("line_id", "joined_at", "user_id", "created_at")
    )

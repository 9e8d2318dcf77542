"""Queries that train, apply and audit Bloom filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import is_capitalised
from linemill.jobs.champions import train_filter
from linemill.jobs.indexes import find_candidate_files, find_comments, index_commenters
from linemill.jobs.screening import audit_filter, filter_comments
from linemill.jobs.upkeep import join_deliveries, read_run_log
from linemill.layouts.football import parse_champion_records, parse_player_fields
from linemill.layouts.forum import (
    parse_account_records,
    parse_comment_fields,
    parse_comment_records,
    parse_comments_for_users,
    parse_reputable_accounts,
)
from linemill.operators.aggregates import count_by_key
from linemill.operators.bloom import (
    BloomShape,
    count_set_bits,
    build_bloom,
    add_bloom_flag,
    find_rejected_keys,
    save_bloom,
    train_bloom,
)
from linemill.operators.bloom_series import extend_series
from linemill.operators.joins import audit_pruning
from linemill.operators.lookup import NO_HOT_KEYS, store
from linemill.operators.ordering import limit_rows
from linemill.plans.cutoffs import MID_YEAR
from linemill.sources.archive import read_line_table, restore_table
from linemill.sources.text import read_delimited
from linemill.storage.scratch import materialize, scratch_path

_INVERSE_FALSE_POSITIVE_RATES = (10, 100, 1000)


def bloom_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a Bloom filter on the champion keys, and return stats for the saved filter.

    ``entries`` counts lines and ``members`` counts distinct keys. The filter has ``m`` bits and
    ``k`` hash functions. A healthy filter has no false negatives (``keys_missed``) and about half
    of its bits set.
    """
    champion_files = restore_table(spark, data_dir, "champion_lines")
    keys = read_delimited(spark, champion_files, ["key"])
    member_count = max(1, keys.distinct().count())
    training_result = train_filter(
        spark, champion_files, member_count, 0.01, scratch_path(spark, "filter")
    )
    bloom = training_result.bloom
    return bloom.blocks.agg(
        F.lit(training_result.entries).cast("long").alias("entries"),
        F.lit(member_count).cast("long").alias("members"),
        *bloom.shape.columns(),
        F.lit(find_rejected_keys(keys, "key", bloom).count())
        .cast("long")
        .alias("keys_missed"),
        count_set_bits(),
    )


def bloom_probe_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe all comments against a saved Bloom filter of reputable users, without an exact join.

    ``passes`` is true for all reputable users, and for about 1% of other users (false positives).
    """
    users = store(_first_reputable_dates(spark, data_dir).select("user_id"))
    filter_path = scratch_path(spark, "filter")
    save_bloom(train_bloom(users.rows, "user_id", members=users.count), filter_path)
    lines = read_line_table(spark, data_dir, "comment_lines")
    return filter_comments(lines, filter_path, scratch_path(spark, "passed"))


def join_prune_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many players a Bloom filter of champions prunes, and its false positives.

    Rows and distinct nationalities are counted at three stages: before the filter, after the
    filter, and after matching to a champion.
    """
    champion_records = parse_champion_records(
        read_line_table(spark, data_dir, "champion_lines")
    )
    country = F.when(is_capitalised(F.col("nationality")), F.col("nationality")).alias(
        "country"
    )
    players = parse_player_fields(
        read_line_table(spark, data_dir, "player_lines")
    ).select(country)
    audit = audit_pruning(
        players, champion_records, "country", train_bloom(champion_records, "country")
    )
    return audit.withColumnRenamed("rows_read", "lines_read")


def stale_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which current reputable users and comments a stale mid-year Bloom filter would drop.

    ``is_old`` marks the users the filter was trained on. Rejecting a user drops ``n`` records.
    """
    is_old = (F.col("reputable_since") < MID_YEAR).alias("is_old")
    reputable_users = _first_reputable_dates(spark, data_dir).select("user_id", is_old)
    users = store(reputable_users, old=F.count_if("is_old"))
    stale_bloom = train_bloom(
        users.rows.filter("is_old"), "user_id", members=users.totals["old"]
    )
    filter_path = scratch_path(spark, "filter")
    save_bloom(stale_bloom, filter_path)
    lines = read_line_table(spark, data_dir, "comment_lines")
    return audit_filter(lines, users.rows, filter_path).users


def bloom_filter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of comment IDs per delivery and audit the cumulative merge after each.

    Every filter is sized for the IDs of all deliveries, because merging requires identical shapes.
    """
    fields = parse_comment_fields(
        read_line_table(spark, data_dir, "comment_lines"), "comment_id"
    )
    comment_ids = materialize(
        fields.filter(F.col("comment_id") != "").select("comment_id", "delivered_on")
    )
    first_seen = store(
        comment_ids.groupBy("comment_id").agg(
            F.min("delivered_on").alias("delivered_on")
        )
    )

    shape = BloomShape.sized_for(max(1, first_seen.count))
    series = extend_series(
        comment_ids, "comment_id", shape, scratch_path(spark, "filters")
    )
    save_bloom(series.merged(), scratch_path(spark, "merged-filter"))

    audit = series.audit(first_seen.rows, "comment_id")
    return audit.select(
        "delivered_on", "keys_so_far", *shape.columns(), "keys_missed", "bits_set"
    )


def bloom_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Bloom filter size with observed false positives at three target rates.

    The dumps are aggregated once to one row per user ID, and those rows probe all three filters.
    """
    lines = read_line_table(spark, data_dir, "comment_lines")
    is_member = F.col("reputable_since").isNotNull()
    comment_counts = count_by_key(parse_comment_records(lines), "user_id")
    users = store(
        comment_counts.join(_first_reputable_dates(spark, data_dir), "user_id", "full"),
        members=F.count_if(is_member),
    )
    member_count = max(1, users.totals["members"])
    probe_results, rate_metrics = users.rows, []
    for inverse_rate in _INVERSE_FALSE_POSITIVE_RATES:
        shape = BloomShape.sized_for(member_count, 1 / inverse_rate)
        bloom = build_bloom(users.rows.filter(is_member), "user_id", shape)
        probe_results = add_bloom_flag(
            probe_results, "user_id", bloom, f"passes_{inverse_rate}", NO_HOT_KEYS
        )
        passes = F.col(f"passes_{inverse_rate}")
        rate_metrics.append(
            F.struct(
                F.lit(inverse_rate).alias("one_in"),
                F.lit(member_count).cast("long").alias("members"),
                *shape.columns(),
                F.count_if(~is_member).alias("outsiders"),
                F.count_if(passes & ~is_member).alias("false_positives"),
                F.zeroifnull(F.sum(F.when(passes & ~is_member, F.col("n")))).alias(
                    "wasted_rows"
                ),
                F.count_if(is_member & ~passes).alias("keys_missed"),
            )
        )
    return probe_results.agg(F.array(*rate_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def bloom_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the dump files and report which ones a search for the top ten users must scan.

    ``n`` is the user's actual record count in the file, for comparison with ``must_read``.
    """
    index_path = scratch_path(spark, "index")
    lines = read_line_table(spark, data_dir, "comment_lines")
    index_commenters(lines, index_path)
    top_user_ids = _get_top_user_ids(spark, data_dir)
    actual_counts = count_by_key(
        parse_comments_for_users(lines, top_user_ids), "user_id", "file_name"
    )
    return (
        find_candidate_files(spark, index_path, top_user_ids)
        .join(actual_counts, ["user_id", "file_name"], "left")
        .select("user_id", "file_name", F.zeroifnull("n").alias("n"), "must_read")
    )


def indexed_comment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments by the top ten users, using the Bloom index to skip files."""
    index_path = scratch_path(spark, "index")
    lines = read_line_table(spark, data_dir, "comment_lines")
    index_commenters(lines, index_path)
    return find_comments(lines, index_path, _get_top_user_ids(spark, data_dir))


def bloom_join_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery's comments to accounts via an incremental Bloom filter and return the log.

    The filter's capacity, ``members``, is a power of two, and the filter is ``retrained`` when the
    account ID count exceeds it. Records and their users are counted before the filter, after the
    filter, and after the join.
    """
    job_dir = scratch_path(spark, "upkeep")
    line_tables = (
        read_line_table(spark, data_dir, name)
        for name in ("comment_lines", "user_lines")
    )
    join_deliveries(*line_tables, job_dir)
    return read_run_log(spark, job_dir)


def _first_reputable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    account_records = parse_reputable_accounts(
        read_line_table(spark, data_dir, "user_lines")
    )
    return account_records.groupBy("user_id").agg(
        F.min("delivered_on").alias("reputable_since")
    )


def _get_top_user_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the top ten user IDs by maximum reputation across all account records."""
    account_records = parse_account_records(
        read_line_table(spark, data_dir, "user_lines"), "reputation"
    )
    max_reputations = (
        account_records.groupBy("user_id")
        .agg(F.max("reputation").alias("reputation"))
        .dropna()
    )
    top_users = limit_rows(max_reputations, 10, [F.desc("reputation"), "user_id"])
    return [row.user_id for row in top_users.collect()]

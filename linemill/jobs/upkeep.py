"""Incremental join of comments to accounts, using a Bloom filter that is resized as accounts grow.

The job directory holds the known ``ids``, their Bloom ``filter``, each run's ``counts`` per matched
user, and the run ``log``. Every step is idempotent and the log entry is committed last, so an
interrupted run can be retried without data loss.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.layouts.forum import parse_account_records, parse_comment_records
from linemill.operators import bloom
from linemill.operators.aggregates import count_by_key
from linemill.operators.lookup import NO_HOT_KEYS, Measured, store
from linemill.sources.archive import is_delivered_on, list_delivery_dates
from linemill.storage.scratch import scratch_scope
from linemill.storage.versioned import CommitMetadata, VersionedTable

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = """
    delivered_on date, entries bigint, keys_known bigint, members bigint, retrained boolean,
    rows_offered bigint, rows_passed bigint, rows_matched bigint,
    keys_offered bigint, keys_passed bigint, keys_matched bigint
"""


def join_deliveries(
    comment_lines: DataFrame, user_lines: DataFrame, folder: str
) -> None:
    """Run the join once for each delivery newer than the last logged run, in date order."""
    spark = comment_lines.sparkSession
    run_log = VersionedTable(spark, f"{folder}/log")
    if not run_log.exists:
        run_log.append(
            spark.createDataFrame([], _RUN_LOG_SCHEMA), {"day": "", "members": 0}
        )
    for day in list_delivery_dates(comment_lines.unionByName(user_lines)):
        if day.isoformat() > run_log.notes["day"]:
            with scratch_scope(spark):
                in_delivery = is_delivered_on([day])
                metrics = _update_filter(
                    user_lines.filter(in_delivery),
                    folder,
                    day,
                    run_log.notes["members"],
                )
                metrics |= _join_delivery(
                    comment_lines.filter(in_delivery), folder, day
                )
            log_columns = {name: F.lit(value) for name, value in metrics.items()}
            log_columns["delivered_on"] = F.lit(day)
            log_entry = spark.range(1, numPartitions=1).withColumns(log_columns)
            metadata = {"day": day.isoformat(), "members": metrics["members"]}
            run_log.append(log_entry.to(run_log.read().schema), metadata)


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read each run's Bloom filter metrics and its counts of input, passed and matched rows and keys."""
    return VersionedTable(spark, f"{folder}/log").read()


def _update_filter(
    lines: DataFrame, folder: str, day: date, previous_capacity: int
) -> CommitMetadata:
    """Add a day's user ids to the Bloom filter, rebuilding it larger if it exceeds its capacity."""
    spark = lines.sparkSession
    filter_path = f"{folder}/filter"
    account_counts = _materialize_counts(
        count_by_key(parse_account_records(lines), "user_id")
    )
    ids_table = VersionedTable(spark, f"{folder}/ids")
    incoming_ids = account_counts.rows.select("user_id")
    if ids_table.notes.get("day") != day.isoformat():
        new_ids = store(
            incoming_ids.join(ids_table.read(), "user_id", "left_anti")
            if ids_table.exists
            else incoming_ids
        )
        total_keys = ids_table.notes.get("keys", 0) + new_ids.count
        ids_table.append(new_ids.rows, {"day": day.isoformat(), "keys": total_keys})
    key_count = ids_table.notes["keys"]
    capacity = 1 << max(0, key_count - 1).bit_length()
    shape = bloom.BloomShape.sized_for(capacity)
    needs_rebuild = capacity > previous_capacity
    if needs_rebuild:
        log.info(
            "%s: %d ids overfill a filter for %d; enlarging it",
            day,
            key_count,
            previous_capacity,
        )
        updated_filter = bloom.build_bloom(ids_table.read(), "user_id", shape)
    else:
        incremental_filter = bloom.build_bloom(incoming_ids, "user_id", shape)
        updated_filter = bloom.merge_blooms(
            [bloom.load_bloom(spark, filter_path), incremental_filter]
        )
    bloom.save_bloom(updated_filter, filter_path)
    entry_count = account_counts.totals["records"]
    return {
        "entries": entry_count,
        "keys_known": key_count,
        "members": capacity,
        "retrained": needs_rebuild,
    }


def _join_delivery(lines: DataFrame, folder: str, day: date) -> CommitMetadata:
    spark = lines.sparkSession
    bloom_filter = bloom.load_bloom(spark, f"{folder}/filter")
    ids_table = VersionedTable(spark, f"{folder}/ids")
    input_counts = _materialize_counts(
        count_by_key(parse_comment_records(lines), "user_id")
    )
    flagged = bloom.add_bloom_flag(
        input_counts.rows, "user_id", bloom_filter, hot=NO_HOT_KEYS
    )
    passed_counts = _materialize_counts(flagged.filter("passes").drop("passes"))
    matched_counts = _materialize_counts(
        passed_counts.rows.join(ids_table.read(), "user_id")
    )
    counts_table = VersionedTable(spark, f"{folder}/counts")
    if counts_table.notes.get("day") != day.isoformat():
        counts_table.append(
            matched_counts.rows.withColumn("delivered_on", F.lit(day)),
            {"day": day.isoformat()},
        )
    stages = {
        "offered": input_counts,
        "passed": passed_counts,
        "matched": matched_counts,
    }
    metrics = {
        f"rows_{name}": stage.totals["records"] for name, stage in stages.items()
    }
    return metrics | {f"keys_{name}": stage.count for name, stage in stages.items()}


def _materialize_counts(counts: DataFrame) -> Measured:
    return store(counts, records=F.coalesce(F.sum("n"), F.lit(0)))

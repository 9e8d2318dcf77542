"""Sorting, ranking and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.lookup import NO_HOT_KEYS, lookup_join, store
from linemill.storage.scratch import materialize

# Spark zero-pads part file numbers to five digits. Beyond that, file names sort out of order.
_MAX_ORDERED_FILES = 100_000


def sort_by_key(
    df: DataFrame, *keys: str, within_partitions: bool = False
) -> DataFrame:
    """Sort rows so that output files are globally ordered. Strings compare by UTF-8 bytes.

    A hot key is split across partitions only if a later sort key distinguishes its rows.
    With ``within_partitions``, each file is sorted independently and nothing is shuffled.
    """
    if within_partitions:
        return df.sortWithinPartitions(*keys)
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        return df.repartitionByRange(_MAX_ORDERED_FILES, *keys).sortWithinPartitions(
            *keys
        )
    return df.orderBy(*keys)


def limit_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or any ``n`` without a full scan if omitted."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based row number as ``place``.

    For ``k`` up to 1,000, Spark applies the limit in each task before the shuffle, so even a
    very large group sends only a few rows per task to the window.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def number_rows(
    df: DataFrame, chunk_cols: Sequence[str], output_col: str = "place"
) -> DataFrame:
    """Add 1-based row numbers without shuffling the rows, by chunk and then by existing order.

    ``chunk_cols`` identify and order the chunks, each a contiguous range of one partition's rows.
    Rows are first materialized with their position, so the numbering is deterministic on task
    retry. Only the per-chunk row counts pass through a single task.
    """
    materialized = materialize(
        df.withColumn("_position", F.monotonically_increasing_id())
    )
    rows_before = F.sum("_rows").over(Window.orderBy(*chunk_cols)) - F.col("_rows")
    offsets = (
        materialized.groupBy(*chunk_cols)
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_start"))
        .select(*chunk_cols, (rows_before + 1 - F.col("_start")).alias("_offset"))
    )
    row_number = F.col("_position") + F.col("_offset")
    joined = lookup_join(materialized, store(offsets), chunk_cols, hot=NO_HOT_KEYS)
    return joined.select(*df.columns, row_number.alias(output_col))


def add_global_row_number(df: DataFrame, *keys: str) -> DataFrame:
    """Add a global 1-based row number as ``place``, ordered by ``keys``."""
    sorted_df = sort_by_key(df, *keys).withColumn("_range", F.spark_partition_id())
    return number_rows(sorted_df, ["_range"]).drop("_range")


def running_total(
    df: DataFrame,
    value: Column,
    chunk_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group as ``total``.

    Rows are ordered by ``chunk_col``, then ``order_by``; group and chunk columns must not be null.
    Chunks are summed independently, so a group of any size is spread across tasks and only its
    chunk subtotals go to a single task. The input is read twice and must be deterministic.
    """
    keys = [*group_cols, chunk_col]
    offset = F.sum("_sum").over(
        Window.partitionBy(*group_cols).orderBy(chunk_col)
    ) - F.col("_sum")
    subtotals = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    offsets = subtotals.select(*keys, offset.alias("_before"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_before") + F.sum(value).over(window)
    return df.join(offsets, keys).withColumn("total", total).drop("_before")


def hash_chunk(df: DataFrame, hash_col: Column | str) -> Column:
    """Map a 64-bit hash to equal-width, order-preserving chunks, several per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright(hash_col, 64 - (4 * num_partitions).bit_length())

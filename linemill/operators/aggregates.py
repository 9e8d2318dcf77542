"""Per-key aggregations. Map-side partial aggregation keeps hot keys from skewing the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.times import periods_since_epoch
from linemill.operators.records import explode_words


def count_by_key(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows per key as the 64-bit column ``n``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def word_count(rows: DataFrame, column: str = "line", sep: str = ",") -> DataFrame:
    """Count each normalised token, including the empty token, as ``word, n``."""
    return count_by_key(explode_words(rows.select(column), column, sep), "word")


def min_max_count(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return ``first_seen``, ``last_seen`` and ``n`` per key. Null timestamps only affect ``n``."""
    return rows.select(key, *init_span(time)).groupBy(key).agg(*merge_spans())


def init_span(time: str) -> list[Column]:
    """Return the ``first_seen``, ``last_seen`` and ``n`` columns of a single-row time span."""
    return [
        F.col(time).alias("first_seen"),
        F.col(time).alias("last_seen"),
        F.lit(1).alias("n"),
    ]


def merge_spans() -> list[Column]:
    """Return aggregates that merge single-row or pre-aggregated spans into one covering span."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").alias("n"),
    ]


def latest_record(*columns: str) -> Column:
    """Aggregate to the latest record, as a struct of ``delivered_on``, ``line_id`` and ``columns``."""
    return F.max(F.struct("delivered_on", "line_id", *columns))


def change_history(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's ``columns`` for every ``delivered_on`` that inserted or changed them.

    ``previous`` is a struct of the prior values, or null. Each delivery is first deduplicated to the
    latest line per key, so the window processes one row per key and delivery, even for hot keys.
    """
    values = F.struct(*columns)
    delivery_window = Window.partitionBy(*keys).orderBy("delivered_on")
    return (
        rows.groupBy(*keys, "delivered_on")
        .agg(F.max_by(values, "line_id").alias("newest"))
        .select(*keys, "delivered_on", "newest.*")
        .withColumn("previous", F.lag(values).over(delivery_window))
        .filter(~F.col("previous").eqNullSafe(values))
    )


def sessionize(rows: DataFrame, key: str, time: str, max_gap_ms: int) -> DataFrame:
    """Group each key's events into sessions with ``first_seen``, ``last_seen`` and ``n``.

    A session ends at a gap longer than ``max_gap_ms``. No such gap fits in a time bucket of that
    length, so rows are pre-aggregated by bucket. The window then processes one row per key and
    bucket, even for hot keys such as bots. Timestamps are compared at millisecond precision and
    must not be null.
    """
    bucket = periods_since_epoch(F.col(time), max_gap_ms).alias("slot")
    bucket_spans = (
        rows.select(key, bucket, *init_span(time))
        .groupBy(key, "slot")
        .agg(*merge_spans())
    )
    window = Window.partitionBy(key).orderBy("slot")
    gap_ms = F.unix_millis("first_seen") - F.unix_millis(
        F.lag("last_seen").over(window)
    )
    return (
        bucket_spans.withColumn("gap", gap_ms)
        .withColumn("session", F.count_if(F.col("gap") > max_gap_ms).over(window))
        .groupBy(key, "session")
        .agg(*merge_spans())
        .drop("session")
    )

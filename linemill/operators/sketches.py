"""Approximate aggregations using sketches whose size is independent of key cardinality."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.lookup import Measured, lookup_join

# 2^14 registers give a standard error of 0.8% in 8 KiB.
_REGISTER_BITS = 14

# Maximum number of per-task frequent-item sketches merged by a single task.
_TASKS_PER_MERGE = 1000


def distinct_sketch(key: str) -> Column:
    """Aggregate a key to a HyperLogLog sketch, for ``hll_union_agg`` and ``hll_sketch_estimate``.

    The key is hashed first, because the sketch would ignore an empty string.
    """
    return F.hll_sketch_agg(
        F.when(F.col(key).isNotNull(), F.xxhash64(key)), _REGISTER_BITS
    )


def quantiles(
    df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's percentile ``estimate`` at each ``pct``, and its value count ``n``.

    Each estimate is an input value, with a rank error of at most 0.01% of ``n``.
    """
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percents], accuracy=10_000
    )
    summary = (
        df.dropna(subset=[value_col])
        .groupBy(group_col)
        .agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percents)))
    )
    return summary.select(group_col, "n", F.inline(F.arrays_zip("pct", "estimate")))


def heavy_hitters(df: DataFrame, group_col: str, key: str, share: float) -> DataFrame:
    """Find the keys that account for at least ``share`` of their group, in a single pass.

    Returns ``group_col, key, n_estimate, total``. There are no false negatives, no key below half
    of ``share`` is reported, and the count error is at most a quarter of ``share`` times the total.
    Tasks shuffle fixed-size sketches instead of keys, and the sketches are merged in two stages.
    """
    top_k = math.ceil(20 / share)
    partial_sketches = (
        df.dropna(subset=[key])
        .withColumn("merge_no", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy(group_col, "merge_no")
        .agg(
            F.count("*").alias("seen"),
            F.call_function(
                "approx_top_k", F.col(key), F.lit(top_k), F.lit(2 * top_k)
            ).alias("top"),
        )
    )
    # Keep each sketch's row count only on its first item to avoid double counting the total.
    sketch_row_count = F.when(F.zeroifnull("rank") == 0, F.col("seen"))
    return (
        partial_sketches.select(
            group_col, "seen", F.posexplode_outer("top").alias("rank", "entry")
        )
        .groupBy(group_col, F.col("entry.item").alias(key))
        .agg(
            F.sum("entry.count").alias("n_estimate"),
            F.sum(sketch_row_count).alias("seen"),
        )
        .withColumn("total", F.sum("seen").over(Window.partitionBy(group_col)))
        .filter(F.col("n_estimate") >= 0.75 * share * F.col("total"))
        .drop("seen")
    )


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as rows of ``cell, n``.

    It never underestimates a count. Sketches of equal width and depth are merged by summing cells.
    """

    width: int
    depth: int

    @classmethod
    def sized_for(cls, error: float, miss_rate: float) -> "CountMin":
        """Size a sketch so at most ``miss_rate`` of keys are off by over ``error * total``."""
        return cls(math.ceil(math.e / error), math.ceil(-math.log(miss_rate)))

    def build(
        self, counts: DataFrame, key: str, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate rows of ``key, n`` into one sketch per group."""
        return (
            self._cells(counts, key)
            .groupBy(*group_cols, "cell")
            .agg(F.sum("n").alias("n"))
        )

    def estimate(self, keys: DataFrame, key: str, sketches: DataFrame) -> DataFrame:
        """Merge all ``sketches`` and return the ``n_estimate`` for each distinct key."""
        merged = sketches.groupBy("cell").agg(F.sum("n").alias("n"))
        cells = Measured.bounded(merged, count=self.width * self.depth)
        joined = lookup_join(
            self._cells(keys.select(key).distinct(), key), cells, "cell", "left"
        )
        return joined.groupBy(key).agg(F.min(F.zeroifnull("n")).alias("n_estimate"))

    def _cells(self, df: DataFrame, key: str) -> DataFrame:
        cells = (
            row * self.width + F.pmod(F.xxhash64(F.lit(row), key), self.width)
            for row in range(self.depth)
        )
        return df.withColumn("cell", F.explode(F.array(*cells)))

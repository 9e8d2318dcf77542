"""Row-level joins that handle key skew in the fact table.

A dimension is broadcast only when its size is known to be within the broadcast limit. Larger
dimensions use a shuffle join, with hot keys salted to spread them across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from linemill.storage.scratch import materialize, materialize_bucketed

BROADCAST_LIMIT_SETTING = "spark.linemill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

HOT_KEY_SETTING = "spark.linemill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# Hot keys are detected by sampling. A key at the threshold is expected to have this many samples.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Caps the broadcast list of hot keys. Less skewed keys are joined unsalted, with the same result.
_MAX_HOT_KEYS = 100_000

# Per-row and per-value overhead in a broadcast hash table, excluding the content itself.
_ROW_BYTES = 32
_VALUE_BYTES = 8

_UNHASHABLE_TYPES = ("map<", "variant")


@dataclass(frozen=True)
class Measured:
    """A DataFrame whose row count and in-memory size are known rather than estimated."""

    rows: DataFrame
    count: int
    size: int
    totals: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def bounded(cls, rows: DataFrame, count: int, content_bytes: int = 0) -> "Measured":
        """Build from unchecked upper bounds on row count and on array and string bytes per row."""
        return cls(rows, count, count * (_fixed_bytes(rows) + content_bytes))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast limit."""
        conf = self.rows.sparkSession.conf
        return self.size <= int(
            conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )

    def select(self, *columns: Column | str) -> "Measured":
        """Drop or rename columns. The measured size remains a valid upper bound."""
        return Measured(self.rows.select(*columns), self.count, self.size)


def measure(rows: DataFrame) -> Measured:
    """Compute the row count and size of a DataFrame that is cheap to recompute."""
    count, size = rows.agg(*_size_metrics(rows)).first()
    return Measured(rows, count, size)


def store(rows: DataFrame, **totals: Column) -> Measured:
    """Materialize rows to scratch space, computing count, size and ``totals`` in the same pass."""
    observation = Observation()
    extra_metrics = (total.alias(name) for name, total in totals.items())
    materialized = materialize(
        rows.observe(observation, *_size_metrics(rows), *extra_metrics)
    )
    metrics = observation.get
    return Measured(materialized, metrics.pop("_count"), metrics.pop("_size"), metrics)


class HotKeys:
    """Skewed keys with too many fact rows for one task. Computed on first use and cached.

    ``counts`` has the key columns followed by each key's fact count, or a bound on it. Inaccurate
    counts can skew a join but never change its result. Without ``counts``, no key is hot.
    """

    def __init__(self, counts: DataFrame | None = None):
        self._counts = counts

    @classmethod
    def sampled(cls, facts: DataFrame, *keys: str) -> "HotKeys":
        """Estimate the counts from a sample, at the cost of a pass over the key columns."""
        fraction = min(
            1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(facts.sparkSession)
        )
        sample = facts.select(*keys).sample(fraction, seed=0)
        return cls(sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_facts")))

    def __bool__(self) -> bool:
        return self._slices is not None

    def salt(self, facts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Add a ``_salt`` column that spreads each hot key over its slices, and is 0 otherwise.

        The salt is derived from a row's position in its partition, so even duplicates are spread.
        Each partition is first sorted by content hash to keep salts deterministic on task retry.
        """
        content = F.struct("*")
        if any(
            type_name in facts.schema.simpleString() for type_name in _UNHASHABLE_TYPES
        ):
            content = content.cast("string")
        sorted_df = facts.withColumn("_salt", F.xxhash64(content)).sortWithinPartitions(
            "_salt"
        )
        hashed_df = sorted_df.withColumn(
            "_salt", F.xxhash64(F.monotonically_increasing_id())
        )
        sliced_df = self._with_slices(hashed_df, keys)
        return sliced_df.withColumn("_salt", F.pmod("_salt", "_slices")).drop("_slices")

    def copy_per_slice(
        self, dimension: DataFrame, keys: Sequence[Column | str]
    ) -> DataFrame:
        """Replicate each dimension row once per possible ``_salt`` value of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        return (
            self._with_slices(dimension, keys)
            .withColumn("_salt", salts)
            .drop("_slices")
        )

    def _with_slices(self, rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        hashed = rows.withColumn("_key_hash", F.xxhash64(*keys))
        joined = hashed.join(F.broadcast(self._slices), "_key_hash", "left").drop(
            "_key_hash"
        )
        return joined.withColumn("_slices", F.coalesce("_slices", F.lit(1)))

    @cached_property
    def _slices(self) -> DataFrame | None:
        if self._counts is None:
            return None
        *keys, count_col = self._counts.columns
        rows_per_slice = get_hot_key_threshold(self._counts.sparkSession)
        hot_keys = store(
            self._counts.filter(F.col(count_col) > rows_per_slice)
            .groupBy(F.xxhash64(*keys).alias("_key_hash"))
            .agg(F.ceil(F.max(count_col) / rows_per_slice).alias("_slices"))
            .orderBy(F.desc("_slices"))
            .limit(_MAX_HOT_KEYS)
        )
        return hot_keys.rows if hot_keys.count else None


NO_HOT_KEYS = HotKeys()


def lookup_join(
    facts: DataFrame,
    dimension: Measured,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts with a dimension of any size; ``how`` is inner, left, left_semi or left_anti.

    Pass the facts' ``hot`` keys if known; otherwise a shuffle join must sample to detect them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if dimension.fits_broadcast:
        return facts.join(F.broadcast(dimension.rows), keys, how)
    return salted_join(facts, dimension.rows, keys, how, hot)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key into slices that are spread across tasks.

    Dimension rows are replicated only for hot keys, once per slice. Facts are never materialized.
    """
    if hot is None:
        hot = HotKeys.sampled(facts, *keys)
    if not hot:
        return facts.join(dimension.hint("merge"), list(keys), how)
    cast_keys = [
        F.col(key).try_cast(facts.schema[key].dataType.simpleString()) for key in keys
    ]
    replicated = hot.copy_per_slice(dimension, cast_keys).hint("merge")
    return hot.salt(facts, keys).join(replicated, [*keys, "_salt"], how).drop("_salt")


class ReusableFacts:
    """A fact table that is joined repeatedly on the same keys, such as the edges of a graph.

    The facts are not reshuffled for each join. For dimensions too large to broadcast, they are
    materialized once, bucketed by their salted keys. Key types must match on both sides.

    Every broadcast passes through the driver, so all joins share one broadcast limit. If the number
    of ``joins`` is given, a dimension is broadcast only if that many copies fit within the limit.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], hot: HotKeys, joins: int = 1
    ):
        # Compute hot keys eagerly: a join may run in a scratch scope that ends before the next one.
        self._rows = rows
        self._keys = list(keys)
        self._hot = hot or NO_HOT_KEYS
        self._joins, self._broadcast_bytes = joins, 0

    def join(self, dimension: Measured) -> DataFrame:
        """Return the inner join with a dimension."""
        total_bytes = max(
            self._broadcast_bytes + dimension.size, self._joins * dimension.size
        )
        if replace(dimension, size=total_bytes).fits_broadcast:
            self._broadcast_bytes += dimension.size
            return self._rows.join(F.broadcast(dimension.rows), self._keys)
        if not self._hot:
            return self._bucketed.join(dimension.rows.hint("shuffle_hash"), self._keys)
        replicated = self._hot.copy_per_slice(dimension.rows, self._keys).hint(
            "shuffle_hash"
        )
        return self._bucketed.join(replicated, [*self._keys, "_salt"]).drop("_salt")

    @cached_property
    def _bucketed(self) -> DataFrame:
        if not self._hot:
            return materialize_bucketed(self._rows, *self._keys)
        return materialize_bucketed(
            self._hot.salt(self._rows, self._keys), *self._keys, "_salt"
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _fixed_bytes(rows: DataFrame) -> int:
    return _ROW_BYTES + _VALUE_BYTES * len(rows.columns)


def _size_metrics(rows: DataFrame) -> list[Column]:
    row_bytes = F.lit(_fixed_bytes(rows)).cast("long")
    for column in rows.schema:
        content_bytes = _variable_width_bytes(F.col(column.name), column.dataType)
        if content_bytes is not None:
            row_bytes += F.zeroifnull(content_bytes)
    return [
        F.count("*").alias("_count"),
        F.coalesce(F.sum(row_bytes), F.lit(0)).alias("_size"),
    ]


def _variable_width_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return the size in bytes of a variable-width value, or None for a fixed-width type."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(value) * _VALUE_BYTES
    if isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
        return F.octet_length(value.cast("string"))
    return None

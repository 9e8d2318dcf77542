"""A persistent table with one current row per key, maintained by incremental upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linemill.storage.versioned import CommitMetadata, VersionedTable

CombineFn = Callable[[DataFrame], DataFrame]

# Tables up to this size are fully rewritten on every upsert.
REWRITE_LIMIT_SETTING = "spark.linemill.rewriteLimitBytes"
DEFAULT_REWRITE_LIMIT = 1 << 30

# Larger tables are compacted when their deltas reach this fraction of the base size, or this count.
_MAX_DELTA_RATIO = 0.25
_MAX_DELTA_PARTS = 32


class KeyedTable:
    """A versioned table whose rows are merged per key.

    ``combine_fn`` is a ``groupBy`` aggregation that reduces rows with the table's schema to one
    row per key. It must be associative and commutative. Partial aggregation runs before the
    shuffle, so hot keys need no special handling.

    Large tables use merge-on-read: new rows are appended as deltas, and compacted into the base
    once they reach a threshold. Amortised upsert cost thus scales with the input, not the table.
    """

    def __init__(self, spark: SparkSession, path: str, combine_fn: CombineFn):
        self._table = VersionedTable(spark, path)
        self._combine = combine_fn
        self._rewrite_limit = int(
            spark.conf.get(REWRITE_LIMIT_SETTING, str(DEFAULT_REWRITE_LIMIT))
        )

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata of the latest upsert."""
        return self._table.notes

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self._table.read()
        return df if len(self._table.part_sizes) == 1 else self._combine(df)

    def upsert(self, updates_df: DataFrame, metadata: CommitMetadata) -> None:
        """Update existing keys and insert new ones, in a single commit with ``metadata``."""
        if not self._table.exists or self._rows_can_wait():
            self._table.append(self._combine(updates_df), metadata)
        else:
            self._table.replace(
                self._combine(self._table.read().unionByName(updates_df)), metadata
            )

    def _rows_can_wait(self) -> bool:
        base_size, *delta_sizes = self._table.part_sizes
        return (
            base_size > self._rewrite_limit
            and sum(delta_sizes) < _MAX_DELTA_RATIO * base_size
            and len(delta_sizes) < _MAX_DELTA_PARTS
        )

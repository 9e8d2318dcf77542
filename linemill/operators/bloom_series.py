"""Incremental Bloom filters: one per delivery, sharing a shape so they merge without a rebuild."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.times import format_sql_dates
from linemill.operators.bloom import (
    BloomFilter,
    BloomShape,
    count_set_bits,
    build_blocks,
    require_same_shape,
    has_key_bits,
    assign_key_blocks,
    union_blocks,
    unpack_blocks,
)
from linemill.operators.lookup import Measured, lookup_join, store
from linemill.storage.versioned import VersionedTable


@dataclass(frozen=True)
class BloomSeries:
    """A shared shape and the ``blocks`` of all deliveries, as ``delivered_on, block, words`` rows."""

    shape: BloomShape
    blocks: DataFrame

    def merged(self) -> BloomFilter:
        """Return the union of the filters of all deliveries."""
        return BloomFilter(self.shape, union_blocks(self.blocks))

    def audit(self, keys: DataFrame, key: str) -> DataFrame:
        """Check the cumulative filter as of each delivery against the keys it should contain.

        ``keys`` has one row per distinct key, with its earliest ``delivered_on``. Returns one row of
        ``delivered_on, keys_so_far, keys_missed, bits_set`` per delivery.
        """
        dates = self.blocks.agg(F.sort_array(F.collect_set("delivered_on"))).first()[0]
        delivery_dates = F.expr(f"array({format_sql_dates(dates)})").cast("array<date>")
        cumulative_blocks = store(self._running_merges(delivery_dates))
        # Merging only sets bits, so a key that passes on its first date passes on all later ones.
        recheck_dates = F.explode(
            F.filter(delivery_dates, lambda day: day >= F.col("delivered_on"))
        )
        keys_to_recheck = self._rejected(keys, key, cumulative_blocks).withColumn(
            "delivered_on", recheck_dates
        )
        missed_keys = self._rejected(keys_to_recheck, key, cumulative_blocks)

        def aggregate_by_date(df: DataFrame, metric: Column) -> DataFrame:
            return df.groupBy("delivered_on").agg(metric)

        cumulative_key_count = F.sum("new_keys").over(Window.orderBy("delivered_on"))
        return (
            aggregate_by_date(cumulative_blocks.rows, count_set_bits())
            .join(
                aggregate_by_date(keys, F.count("*").alias("new_keys")),
                "delivered_on",
                "left",
            )
            .join(
                aggregate_by_date(missed_keys, F.count("*").alias("keys_missed")),
                "delivered_on",
                "left",
            )
            .fillna(0)
            .select(
                "delivered_on",
                cumulative_key_count.alias("keys_so_far"),
                "keys_missed",
                "bits_set",
            )
        )

    def _running_merges(self, delivery_dates: Column) -> DataFrame:
        """Return the blocks of the cumulative filter as of each date in ``delivery_dates``.

        Uses a running bitwise OR per 64-bit word, so the cost is linear in the number of deliveries.
        """
        words = unpack_blocks(self.blocks)
        exploded_dates = F.explode(delivery_dates).alias("delivered_on")
        date_spine = (
            words.select("block", "word_no").distinct().select("*", exploded_dates)
        )
        window = Window.partitionBy("block", "word_no").orderBy("delivered_on")
        merged_words = F.sort_array(F.collect_list(F.struct("word_no", "so_far")))[
            "so_far"
        ]
        return (
            words.unionByName(date_spine, allowMissingColumns=True)
            .repartition("block")
            .withColumn("so_far", F.zeroifnull(F.bit_or("word").over(window)))
            .filter(F.isnull("word"))
            .groupBy("block", "delivered_on")
            .agg(merged_words.alias("words"))
        )

    def _rejected(
        self, keys: DataFrame, key: str, cumulative_blocks: Measured
    ) -> DataFrame:
        """Return the keys missing from the cumulative filter as of their ``delivered_on``."""
        hashed_keys = assign_key_blocks(keys, key, self.shape.bits)
        blocks = cumulative_blocks.select(
            "delivered_on", F.col("block").alias("_block"), "words"
        )
        joined = lookup_join(hashed_keys, blocks, ["delivered_on", "_block"], "left")
        return joined.filter(~has_key_bits("words", self.shape.hashes)).select(
            *keys.columns
        )


def extend_series(df: DataFrame, key: str, shape: BloomShape, path: str) -> BloomSeries:
    """Append one filter per ``delivered_on`` in ``df`` to the series at ``path``.

    Raises ``ValueError`` if ``shape`` differs from the saved one, as the filters could not be merged.
    """
    table = VersionedTable(df.sparkSession, path)
    if table.exists:
        require_same_shape(BloomShape(**table.notes), shape)
    hashed_keys = assign_key_blocks(
        df.select("delivered_on", key).dropna(), key, shape.bits
    )
    blocks = build_blocks(
        hashed_keys, shape.hashes, ["delivered_on"], combine_first=shape.is_small
    )
    table.append(blocks, asdict(shape))
    return load_series(df.sparkSession, path)


def load_series(spark: SparkSession, path: str) -> BloomSeries:
    """Load all filters saved at ``path``."""
    table = VersionedTable(spark, path)
    blocks = table.read()
    return BloomSeries(BloomShape(**table.notes), blocks)

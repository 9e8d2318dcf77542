"""A data-skipping index with one Bloom filter per file, so point lookups can skip most files."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.bloom import (
    DEFAULT_FALSE_POSITIVE_RATE,
    bits_per_member,
    build_blocks,
    has_key_bits,
    assign_key_blocks,
)
from linemill.operators.lookup import lookup_join, store
from linemill.storage.scratch import materialize

# A full 64-bit word is stored anyway, and tiny filters far exceed their target false-positive rate.
_MIN_BITS = 64


@dataclass(frozen=True)
class FileIndex:
    """Per-file Bloom filters on the ``key`` column, as ``file_name, bits, block, words`` rows."""

    key: str
    rate: float = DEFAULT_FALSE_POSITIVE_RATE

    @property
    def hashes(self) -> int:
        """The number of hash functions, which depends only on the false-positive rate."""
        return max(1, round(bits_per_member(self.rate) * math.log(2)))

    def build(self, df: DataFrame) -> DataFrame:
        """Build one filter per ``file_name``, sized for that file's distinct keys."""
        keys = materialize(df.select("file_name", self.key).dropna().distinct())
        num_bits = F.greatest(
            F.ceil(F.count("*") * bits_per_member(self.rate)), F.lit(_MIN_BITS)
        )
        filter_sizes = store(keys.groupBy("file_name").agg(num_bits.alias("bits")))
        hashed_keys = assign_key_blocks(
            lookup_join(keys, filter_sizes, "file_name"), self.key, "bits"
        )
        return build_blocks(
            hashed_keys, self.hashes, ["file_name", "bits"], combine_first=False
        )

    def search(self, filters: DataFrame, search_keys: Sequence[str]) -> DataFrame:
        """Return a ``must_read`` flag for each combination of search key and indexed file.

        Only the filters are read. A file that contains the key is never skipped.
        """
        probes = filters.withColumn(
            self.key, F.explode(F.lit(list(search_keys)).cast("array<string>"))
        )
        is_hit = (F.col("block") == F.col("_block")) & has_key_bits(
            "words", self.hashes
        )
        return (
            assign_key_blocks(probes, self.key, "bits")
            .groupBy(self.key, "file_name")
            .agg(F.bool_or(is_hit).alias("must_read"))
        )

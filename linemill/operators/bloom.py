"""Bloom filters that are built, stored and probed as DataFrames.

A Bloom filter (Bloom, CACM 13(7), 1970) reports a key as definitely absent or probably present.
These are blocked filters (Putze, Sanders and Singler, WEA 2007): the bit array is split into
blocks, one per row, and all bits for a key fall in the same block. A probe is then an equi-join on
the block number, so no single machine has to hold a very large filter. Blocks are wide enough to
leave the false-positive rate practically unchanged.

Keys are hashed as strings, so 7 and "7" are the same key. Null is never a member.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.lookup import NO_HOT_KEYS, HotKeys, Measured, lookup_join
from linemill.storage.versioned import VersionedTable

DEFAULT_FALSE_POSITIVE_RATE = 0.01

# Size of Spark's aggregate bitmaps. Saved filters depend on this value and on the hash function.
BLOCK_BITS = 1 << 15

_SMALL_FILTER_BITS = 1 << 27


class StaleFilterError(ValueError):
    """Raised when a filter rejects keys it should contain, so pruning with it would lose rows."""


def bits_per_member(rate: float) -> float:
    """Return the number of bits per key needed for a false-positive ``rate``."""
    if not 0 < rate < 1:
        raise ValueError(
            f"the false-positive rate must lie between 0 and 1, not {rate}"
        )
    return -math.log(rate) / math.log(2) ** 2


@dataclass(frozen=True)
class BloomShape:
    """Bloom filter parameters: the number of ``bits`` (m) and of ``hashes`` per key (k)."""

    bits: int
    hashes: int

    @classmethod
    def sized_for(
        cls, members: int, rate: float = DEFAULT_FALSE_POSITIVE_RATE
    ) -> "BloomShape":
        """Return the smallest shape that holds ``members`` keys at a false-positive ``rate``."""
        if members < 1:
            raise ValueError(
                f"a filter is sized for at least one member, not {members}"
            )
        bits = max(1, int(members * bits_per_member(rate)))
        return cls(bits, max(1, round(bits * math.log(2) / members)))

    @property
    def block_count(self) -> int:
        """The number of rows in a filter of this shape, if every block has a bit set."""
        return math.ceil(self.bits / BLOCK_BITS)

    @property
    def is_small(self) -> bool:
        """Whether a task's keys are likely to share blocks, making map-side combining worthwhile."""
        return self.bits <= _SMALL_FILTER_BITS

    def columns(self) -> list[Column]:
        """Return the shape as the report columns ``m`` and ``k``."""
        return [F.lit(self.bits).cast("long").alias("m"), F.lit(self.hashes).alias("k")]


@dataclass(frozen=True)
class BloomFilter:
    """A filter's shape and its ``blocks``, as ``block, words`` rows. Missing blocks are all zero."""

    shape: BloomShape
    blocks: DataFrame

    @property
    def measured(self) -> Measured:
        """The blocks, with an upper bound on their size derived from the shape."""
        return Measured.bounded(self.blocks, self.shape.block_count, BLOCK_BITS // 8)


def build_bloom(df: DataFrame, key: str, shape: BloomShape) -> BloomFilter:
    """Build a filter of the given shape. Duplicates and row order do not affect the result."""
    hashed_keys = assign_key_blocks(df.select(key).dropna(), key, shape.bits)
    return BloomFilter(
        shape, build_blocks(hashed_keys, shape.hashes, combine_first=shape.is_small)
    )


def train_bloom(
    df: DataFrame,
    key: str,
    rate: float = DEFAULT_FALSE_POSITIVE_RATE,
    members: int | None = None,
) -> BloomFilter:
    """Build a filter sized for the distinct keys, counting them unless ``members`` is given."""
    if members is None:
        members = df.select(key).dropna().distinct().count()
    return build_bloom(df, key, BloomShape.sized_for(max(1, members), rate))


def merge_blooms(filters: Sequence[BloomFilter]) -> BloomFilter:
    """Return the union of ``filters``, equivalent to one filter built from all their keys."""
    shape = require_same_shape(*(bloom.shape for bloom in filters))
    blocks = reduce(DataFrame.unionByName, (bloom.blocks for bloom in filters))
    return BloomFilter(shape, union_blocks(blocks))


def require_same_shape(*shapes: BloomShape) -> BloomShape:
    """Return the common shape, or raise ``ValueError`` if the shapes differ and cannot be merged."""
    if len(set(shapes)) != 1:
        raise ValueError(f"only filters of one shape can be merged, not {shapes}")
    return shapes[0]


def save_bloom(bloom: BloomFilter, path: str) -> BloomFilter:
    """Save a filter and its shape, replacing any previous version, and return the saved copy."""
    spark = bloom.blocks.sparkSession
    VersionedTable(spark, path).replace(bloom.blocks, asdict(bloom.shape))
    return load_bloom(spark, path)


def load_bloom(spark: SparkSession, path: str) -> BloomFilter:
    """Load the latest filter saved at ``path``."""
    table = VersionedTable(spark, path)
    blocks = table.read()
    return BloomFilter(BloomShape(**table.notes), blocks)


def add_bloom_flag(
    df: DataFrame,
    key: str,
    bloom: BloomFilter,
    flag_col: str = "passes",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key may be in the filter.

    Distinct keys spread evenly across blocks. In that case, pass ``hot=NO_HOT_KEYS`` to skip skew
    handling in the join with a large filter.
    """
    hashed_df = assign_key_blocks(df, key, bloom.shape.bits)
    blocks = bloom.measured.select(
        F.col("block").alias("_block"), F.col("words").alias("_words")
    )
    might_contain = F.col(key).isNotNull() & has_key_bits("_words", bloom.shape.hashes)
    joined = lookup_join(hashed_df, blocks, "_block", "left", hot)
    return joined.select(*df.columns, might_contain.alias(flag_col))


def probe_bloom(df: DataFrame, key: str, bloom: BloomFilter) -> DataFrame:
    """Keep the rows whose key may be in the filter. There are no false negatives."""
    return add_bloom_flag(df, key, bloom, "_passes").filter("_passes").drop("_passes")


def aggregate_with_bloom(
    facts: DataFrame,
    key: str,
    bloom: BloomFilter,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the facts to one row per key that passes the filter, setting rejected keys to null.

    Null-key rows therefore summarise the pruned facts and never match in a join. A filter small
    enough to broadcast is probed map-side, before aggregation. A larger one is joined by block
    after aggregation, so that the probe shuffles one row per key rather than every fact.
    """

    def nullify_rejected_keys(df: DataFrame) -> DataFrame:
        flagged = add_bloom_flag(df, key, bloom, "_passes", NO_HOT_KEYS)
        return flagged.withColumn(key, F.when(F.col("_passes"), F.col(key))).drop(
            "_passes"
        )

    if bloom.measured.fits_broadcast:
        return aggregate_fn(nullify_rejected_keys(facts))
    return nullify_rejected_keys(aggregate_fn(facts))


def find_rejected_keys(df: DataFrame, key: str, bloom: BloomFilter) -> DataFrame:
    """Return the distinct keys that are not in the filter."""
    flagged = add_bloom_flag(df.select(key).dropna(), key, bloom)
    return flagged.filter(~F.col("passes")).select(key).distinct()


def require_covers_keys(bloom: BloomFilter, dimension: DataFrame, key: str) -> None:
    """Raise :class:`StaleFilterError` unless every key of the dimension passes the filter."""
    if rejected_count := find_rejected_keys(dimension, key, bloom).count():
        raise StaleFilterError(
            f"the filter rejects {rejected_count} of the keys in {key}; train it again"
        )


def count_set_bits() -> Column:
    """Return an aggregate that counts the set bits across a filter's blocks."""
    zero = F.lit(0).cast("long")
    block_popcount = F.aggregate(
        "words", zero, lambda acc, word: acc + F.bit_count(word)
    )
    return F.coalesce(F.sum(block_popcount), zero).alias("bits_set")


def assign_key_blocks(df: DataFrame, key: str, num_bits: int | str) -> DataFrame:
    """Add each key's ``_hash``, its ``_block``, and that block's ``_width``.

    ``num_bits`` is the filter size, or the name of a column containing it. Block widths differ by
    at most one and sum to exactly that size.
    """
    block_count = f"ceil({num_bits} / {BLOCK_BITS})"
    block = f"pmod(_hash, {block_count})"
    return df.withColumn("_hash", F.xxhash64(F.col(key).cast("string"))).selectExpr(
        "*",
        f"{block} AS _block",
        f"ceil(({num_bits} - {block}) / {block_count}) AS _width",
    )


def build_blocks(
    hashed_keys: DataFrame,
    num_hashes: int,
    group_cols: Sequence[str] = (),
    *,
    combine_first: bool,
) -> DataFrame:
    """Build one filter's blocks per ``group_cols`` group from :func:`assign_key_blocks` output.

    With ``combine_first``, each task builds partial blocks map-side and those are shuffled. For a
    large filter this saves nothing, and it is cheaper to shuffle one hash per key to its block.
    """
    keys = hashed_keys.select(
        *group_cols, F.col("_block").alias("block"), "_hash", "_width"
    )
    if not combine_first:
        keys = keys.distinct().repartition(*group_cols, "block")
    # Words are read from the bitmap as big-endian. XOR 56 reverses the byte order to match.
    bitmap = "bitmap_construct_agg(position ^ 56)"
    word = "bigint(conv(hex(substring(bitmap, 8 * word_no + 1, 8)), 16, -10))"
    words = f"transform(sequence(0, int((width - 1) div 64)), word_no -> {word})"
    return (
        keys.withColumn(
            "position",
            F.expr(f"explode(array({', '.join(_bit_positions_sql(num_hashes))}))"),
        )
        .groupBy(*group_cols, "block")
        .agg(F.expr(bitmap).alias("bitmap"), F.max("_width").alias("width"))
        .select(*group_cols, "block", F.expr(words).alias("words"))
    )


def has_key_bits(words_col: str, num_hashes: int) -> Column:
    """Return whether all of a hashed key's bits are set in the block in ``words_col``."""
    # Shifts on a long use the distance modulo 64, which is the bit's offset within its word.
    bits = (
        f"shiftright(get({words_col}, shiftright({pos}, 6)), {pos})"
        for pos in _bit_positions_sql(num_hashes)
    )
    return F.expr(f"({' & '.join(bits)} & 1) <=> 1")


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Explode each block into one ``word_no, word`` row per 64-bit word."""
    return blocks.select("*", F.posexplode("words").alias("word_no", "word")).drop(
        "words"
    )


def empty_block() -> Column:
    """Return a block with no bits set."""
    return F.array().cast("array<bigint>")


def union_words(left: Column, right: Column) -> Column:
    """Return the bitwise OR of two blocks."""
    return F.zip_with(left, right, lambda a, b: F.coalesce(a.bitwiseOR(b), a, b))


def union_blocks(blocks: DataFrame) -> DataFrame:
    """Merge the blocks of several filters with bitwise OR. Each group buffers 4 KiB per filter."""
    merged = F.aggregate(F.collect_list("words"), empty_block(), union_words)
    return blocks.groupBy("block").agg(merged.alias("words"))


def _bit_positions_sql(num_hashes: int) -> list[str]:
    """Return SQL expressions for a hashed key's bit positions within its block."""
    return [f"int(pmod(xxhash64({i}, _hash), _width))" for i in range(num_hashes)]

"""Join strategies for counting fact rows per dimension key.

The variants agree when dimension keys are unique and all have facts. Otherwise, for a key with
``d`` dimension rows and ``f`` facts:

=====================  ===========  =============
operator               ``f > 0``    ``f = 0``
=====================  ===========  =============
``semi_join_count``    ``f``        no row
``outer_join_count``   ``f``        a row with 0
``bloom_join_count``   ``f``        a row with 0
``inner_join_count``   ``d * f``    no row
=====================  ===========  =============

The join key has the same name on both sides, and null keys never match. Facts are always
pre-aggregated before the shuffle, so a hot key contributes only one row per task.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from linemill.operators.aggregates import count_by_key
from linemill.operators.bloom import (
    DEFAULT_FALSE_POSITIVE_RATE,
    BloomFilter,
    add_bloom_flag,
    require_covers_keys,
    aggregate_with_bloom,
    train_bloom,
)
from linemill.operators.lookup import BROADCAST_LIMIT_SETTING, measure, store

Side = Literal["facts", "dimension"]


def semi_join_count(facts: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Count the facts for each key present in the dimension, as ``on, n``.

    If the dimension keys can be broadcast, unmatched facts are filtered out before the shuffle.
    """
    keys = measure(dimension.select(on))
    if keys.fits_broadcast:
        return count_by_key(facts.join(F.broadcast(keys.rows), on, "left_semi"), on)
    return count_by_key(facts, on).join(keys.rows.distinct().hint("merge"), on)


def outer_join_count(
    facts: DataFrame, dimension: DataFrame, on: str, value: str | None = None
) -> DataFrame:
    """Return each distinct dimension key with its fact count ``n`` and, if given, max ``value``.

    Both sides may be of any size. Each is shuffled once for aggregation, and the sort-merge
    join reuses that partitioning.
    """
    if value is None:
        keys = dimension.select(on).distinct()
    else:
        keys = dimension.groupBy(on).agg(F.max(value).alias(value))
    return attach_counts(keys, count_by_key(facts, on), on)


def attach_counts(keys: DataFrame, counts: DataFrame, on: str) -> DataFrame:
    """Left-join ``counts``, which has one row per key, filling ``n`` with 0 for unmatched keys."""
    return keys.join(counts.hint("merge"), on, "left").fillna({"n": 0})


def bloom_join_count(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    bloom: BloomFilter | None = None,
    rate: float = DEFAULT_FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Like :func:`outer_join_count`, but prune facts with a Bloom filter before the join.

    The join removes false positives, so the result is exact. A supplied filter must contain every
    dimension key; if none is supplied, one is built with false positive rate ``rate``.
    """
    key_types = [side.schema[on].dataType for side in (facts, dimension)]
    if not any(
        all(isinstance(t, allowed) for t in key_types)
        for allowed in (StringType, IntegralType)
    ):
        raise TypeError(
            f"keys must be text on both sides or integers on both, not {key_types}"
        )
    keys = store(dimension.select(on).distinct())
    if bloom is None:
        bloom = train_bloom(keys.rows, on, rate, members=keys.count)
    else:
        require_covers_keys(bloom, keys.rows, on)
    return attach_counts(keys.rows, count_with_bloom(facts, on, bloom), on)


def count_with_bloom(facts: DataFrame, on: str, bloom: BloomFilter) -> DataFrame:
    """Count facts per key that passes a Bloom filter of any size, grouping the rest under null."""
    return aggregate_with_bloom(
        facts.select(on), on, bloom, lambda df: count_by_key(df, on)
    )


def inner_join_count(
    facts: DataFrame, dimension: DataFrame, on: str, small_side: Side | None = None
) -> DataFrame:
    """Count the inner join's rows per key, as ``on, n``, without generating those rows.

    ``small_side`` names the side to broadcast after aggregating it to one count per key. Raises
    ``ValueError`` if that side still exceeds the broadcast limit.
    """
    counts_by_side = {
        "facts": facts.groupBy(on).agg(F.count("*").alias("_facts")),
        "dimension": dimension.groupBy(on).agg(F.count("*").alias("_listings")),
    }
    if small_side is not None:
        if small_side not in counts_by_side:
            raise ValueError(
                f"small_side is one of {list(counts_by_side)}, not {small_side!r}"
            )
        broadcast_side = measure(counts_by_side[small_side])
        if not broadcast_side.fits_broadcast:
            raise ValueError(
                f"broadcasting the {small_side} takes {broadcast_side.size} bytes; "
                f"name no side, or raise {BROADCAST_LIMIT_SETTING}"
            )
        counts_by_side[small_side] = F.broadcast(broadcast_side.rows)
    joined = counts_by_side["facts"].join(counts_by_side["dimension"], on)
    return joined.select(on, (F.col("_facts") * F.col("_listings")).alias("n"))


def audit_pruning(
    facts: DataFrame, dimension: DataFrame, on: str, bloom: BloomFilter
) -> DataFrame:
    """Return one row of metrics on how much join input a Bloom filter prunes.

    ``rows_read`` counts all facts. The ``rows_*`` and ``keys_*`` columns count the facts that are
    ``offered`` (have a non-null key), ``passed`` by the filter, and ``matched`` by the dimension.
    """
    dim_keys = dimension.select(on).distinct().withColumn("_listed", F.lit(True))
    key_counts = add_bloom_flag(
        count_by_key(facts, on).join(dim_keys, on, "left"), on, bloom
    )
    stages: dict[str, Column] = {
        "offered": F.col(on).isNotNull(),
        "passed": F.col("passes"),
        "matched": F.col("_listed"),
    }
    return key_counts.agg(
        F.sum("n").alias("rows_read"),
        *(
            F.sum(F.when(cond, F.col("n"))).alias(f"rows_{name}")
            for name, cond in stages.items()
        ),
        *(F.count_if(cond).alias(f"keys_{name}") for name, cond in stages.items()),
    ).fillna(0)

"""Item co-occurrence counting. The input has one array of distinct items per row."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linemill.operators.lookup import HotKeys, Measured, lookup_join, store
from linemill.storage.scratch import materialize

# Maximum items on each side of a tile, so no row explodes into more than TILE_ITEMS^2 pairs.
TILE_ITEMS = 256

# Itemset mining materializes its progress at this interval to keep query plans short.
_LEVELS_PER_WRITE = 5


def find_frequent_pairs(
    rows: DataFrame, items: str, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find item pairs that co-occur in at least two rows, as ``item_a, item_b, n, lift``.

    ``lift`` is the ratio of observed co-occurrences to those expected by chance. Duplicate rows
    are exploded only once, and long rows are pruned by :func:`_count_pairs_with_long_sets`.
    """
    itemsets = _build_weighted_itemsets(rows, items)
    members = itemsets.rows.selectExpr(
        "explode(items) AS name", "weight", "size(items) AS size"
    )
    counts = members.groupBy("name").agg(
        F.sum("weight").alias("n"), F.sum("size").alias("pairs")
    )
    encoded_sets, repeated = _encode_item_keys(itemsets.rows, counts)
    hot_keys = HotKeys(repeated.rows.select("item", "pairs"))
    is_long = F.size("items") > tile_items
    short_tiles = encoded_sets.filter(~is_long).select(
        F.col("items").alias("left"), F.col("items").alias("right"), "weight"
    )
    if itemsets.totals["longest"] > tile_items:
        long_sets = encoded_sets.filter(is_long)
        pairs = _count_pairs_with_long_sets(
            short_tiles, long_sets, repeated, hot_keys, tile_items
        )
    else:
        pairs = _count_pairs(short_tiles).filter(F.col("n") >= 2)
        pairs = _join_item_columns(
            pairs, repeated.select("item", "name", "n"), hot_keys
        )
    support_product = F.col("n_a").cast("double") * F.col("n_b")
    lift = F.col("n").cast("double") * itemsets.totals["weight"] / support_product
    first = F.least("name_a", "name_b")
    second = F.greatest("name_a", "name_b")
    return pairs.select(
        first.alias("item_a"), second.alias("item_b"), "n", lift.alias("lift")
    )


def find_frequent_itemsets(
    rows: DataFrame, items: str, min_rows: int, min_share: Fraction
) -> DataFrame:
    """Find the frequent itemsets of every size, as sorted ``items`` and their support ``n``.

    An itemset must occur in at least ``min_rows`` rows and ``min_share`` of the non-empty rows.
    Infrequent items are pruned first, which turns most rows into duplicates. Itemsets then grow by
    one item per pass (Apriori; Agrawal and Srikant, VLDB 1994): each row extends only the frequent
    itemsets it contains, and only their counts are shuffled.
    """
    transactions = store(
        rows.filter(F.size(items) > 0).select(
            F.col(items).alias("items"),
            F.lit(1).alias("weight"),
            F.monotonically_increasing_id().alias("set_id"),
        )
    )
    is_frequent = F.col("n") >= max(min_rows, ceil(min_share * transactions.count))
    level = store(_item_counts(transactions.rows).filter(is_frequent))
    frequent_by_level = [level.rows.select(F.array("item").alias("items"), "n")]

    members = transactions.rows.select("set_id", F.explode("items").alias("item"))
    pruned_sets = (
        lookup_join(members, level.select("item"), "item", "left_semi")
        .groupBy("set_id")
        .agg(F.collect_list("item").alias("items"))
    )
    candidates = _extend_itemsets(
        _build_weighted_itemsets(pruned_sets, "items").rows.select(
            F.slice("items", 1, 0).alias("items"),
            F.col("items").alias("later_items"),
            "weight",
        )
    )
    # A frequent itemset of size k + 1 requires at least k + 1 frequent itemsets of size k.
    while level.count > len(frequent_by_level):
        if len(frequent_by_level) % _LEVELS_PER_WRITE == 0:
            candidates = materialize(candidates)
        candidates = _extend_itemsets(candidates)
        level = store(
            candidates.groupBy("items")
            .agg(F.sum("weight").alias("n"))
            .filter(is_frequent)
        )
        candidates = lookup_join(
            candidates, level.select("items"), "items", "left_semi"
        )
        frequent_by_level.append(level.rows)
    return reduce(DataFrame.unionByName, frequent_by_level)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Return one row per element of ``later_items``, with that element appended to ``items``."""
    exploded = candidates.select(
        "*", F.posexplode("later_items").alias("index", "item")
    )
    return exploded.select(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("later_items", F.col("index") + 2, F.size("later_items")).alias(
            "later_items"
        ),
        "weight",
    )


def _build_weighted_itemsets(rows: DataFrame, items: str) -> Measured:
    """Materialize the distinct non-empty itemsets, each sorted, with row counts as ``weight``."""
    itemsets = (
        rows.groupBy(F.sort_array(items).alias("items"))
        .agg(F.count("*").alias("weight"))
        .filter(F.size("items") * F.col("weight") > 0)
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    return store(
        itemsets,
        weight=F.coalesce(F.sum("weight"), F.lit(0)),
        longest=F.coalesce(F.max(F.size("items")), F.lit(0)),
    )


def _encode_item_keys(
    itemsets: DataFrame, counts: DataFrame
) -> tuple[DataFrame, Measured]:
    """Encode items as keys, and materialize the ``counts`` of repeated items, keyed by ``item``.

    An item is shuffled once per pair it belongs to, so strings are encoded as 64-bit hashes. Items
    are left unencoded if they are not plain strings, or if any repeated item has a hash collision.
    """
    is_repeated = F.col("n") >= 2
    identity_key = F.col("name").alias("item")
    if counts.schema["name"].dataType != StringType():
        return itemsets, store(counts.filter(is_repeated).select("*", identity_key))
    has_collision = F.count("*").over(Window.partitionBy("item")) > 1
    hashed = counts.withColumn("item", _hash(F.col("name"))).withColumn(
        "collides", has_collision
    )
    repeated = store(hashed.filter(is_repeated), collisions=F.count_if("collides"))
    if repeated.totals["collisions"]:
        return itemsets, store(repeated.rows.select(*counts.columns, identity_key))
    return itemsets.withColumn("items", F.transform("items", _hash)), repeated


def _hash(item: Column) -> Column:
    return F.when(item.isNotNull(), F.xxhash64(item))


def _item_counts(itemsets: DataFrame) -> DataFrame:
    members = itemsets.select(F.explode("items").alias("item"), "weight")
    return members.groupBy("item").agg(F.sum("weight").alias("n"))


def _count_pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.select(F.explode("left").alias("item_a"), "right", "weight")
        .select("item_a", F.explode("right").alias("item_b"), "weight")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("n"))
    )


def _join_item_columns(
    pairs: DataFrame, items: Measured, hot_keys: HotKeys
) -> DataFrame:
    """Join the columns of ``items`` to both sides of each pair, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        renamed = (F.col(name).alias(f"{name}_{side}") for name in items.rows.columns)
        pairs = lookup_join(pairs, items.select(*renamed), f"item_{side}", hot=hot_keys)
    return pairs


def _count_pairs_with_long_sets(
    short_tiles: DataFrame,
    long_sets: DataFrame,
    repeated: Measured,
    hot_keys: HotKeys,
    tile_items: int,
) -> DataFrame:
    """Return exact counts of pairs that occur at least twice, without fully exploding long sets.

    A pair that occurs in two sets can be found in the shorter one, so each item is excluded from
    the longest weight-1 set containing it (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE
    2006). This misses at most one occurrence of a pair, in the shorter of the sets its items were
    excluded from, and a lookup corrects the count. A single very large set is never exploded into
    pairs.
    """
    members = long_sets.select(
        F.struct(F.size("items").alias("size"), "set_id").alias("set"),
        F.explode("items").alias("item"),
        "weight",
    )
    members = store(lookup_join(members, repeated.select("item"), "item", "left_semi"))
    unique_set_members = members.rows.filter(F.col("weight") == 1)
    excluded = store(unique_set_members.groupBy("item").agg(F.max("set").alias("set")))
    included = lookup_join(members.rows, excluded, ["item", "set"], "left_anti")
    pairs = _count_pairs(
        short_tiles.unionByName(_split_into_tiles(included, tile_items))
    )

    items = store(
        repeated.rows.select("item", "name", "n").join(excluded.rows, "item", "left")
    )
    may_undercount = F.isnotnull("set_a") & F.isnotnull("set_b")
    pairs = _join_item_columns(pairs, items, hot_keys)
    pairs = materialize(pairs.filter(may_undercount | (F.col("n") >= 2)))
    probe_item = F.when(F.col("set_a") <= F.col("set_b"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    join_keys = {"set": F.least("set_a", "set_b"), "item": probe_item}
    probes = pairs.filter(may_undercount).withColumns(join_keys)
    joined = lookup_join(probes, members, ["set", "item"], "left")
    corrected = joined.withColumn("n", F.col("n") + F.zeroifnull("weight")).select(
        *pairs.columns
    )
    return pairs.filter(~may_undercount).union(corrected.filter(F.col("n") >= 2))


def _split_into_tiles(members: DataFrame, tile_items: int) -> DataFrame:
    """Split each set's pairs into tiles of two item slices, repartitioned across all tasks."""
    sets = members.groupBy("set", "weight").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    end, step = F.size("items"), F.lit(tile_items)
    tiles = (
        sets.withColumn("left_start", F.explode(F.sequence(F.lit(1), end, step)))
        .withColumn("right_start", F.explode(F.sequence("left_start", end, step)))
        .select(
            F.slice("items", F.col("left_start"), step).alias("left"),
            F.slice("items", F.col("right_start"), step).alias("right"),
            "weight",
        )
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(num_partitions, "left", "right")

"""Shard assignment by hierarchical weighted hashing (based on CRUSH; Weil et al., SC 2006).

A key is routed from the root through a region and a rack to a shard, using weighted rendezvous
hashing at each level. Every child gets an exponentially distributed score, derived from a hash of
the key and the child's name with its weight as the rate, and the lowest score is selected. Scores
are independent, so when a weight changes, keys move only into or out of that child's subtree.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.evaluation import prevent_inlining
from linemill.operators.lookup import HotKeys
from linemill.operators.ordering import hash_chunk, running_total
from linemill.storage.scratch import materialize

_LEVELS = ("region", "rack", "shard")
_CHILDREN_TYPE = "array<array<struct<number: int, name: int, weight: double>>>"
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class Node:
    """The root, a region, a rack or a shard. ``name`` is unique among the nodes of its level."""

    name: int
    weight: float = 1.0
    children: tuple["Node", ...] = ()

    def __post_init__(self):
        if not self.weight > 0:
            raise ValueError("a weight must be positive; to drain a node, leave it out")

    @classmethod
    def over(cls, name: int, *children: "Node") -> "Node":
        """Create a parent node whose weight is the sum of its children's weights."""
        return cls(name, sum(child.weight for child in children), children)

    def with_shard(self, *path: int, weight: float = 1.0) -> "Node":
        """Add the shard at ``region, rack, shard`` so that keys move only into it.

        Existing nodes keep their weights, so a shard added to an existing rack takes keys only from
        that rack. :meth:`rebalanced` evens out the load later, at the cost of moving more keys.
        """
        if not path:
            return self
        children = {child.name: child for child in self.children}
        branch = children.get(path[0], Node(path[0], weight))
        children[branch.name] = branch.with_shard(*path[1:], weight=weight)
        return replace(self, children=tuple(children.values()))

    def rebalanced(self) -> "Node":
        """Return a tree in which each region and rack has the total weight of its shards."""
        if not self.children:
            return self
        return Node.over(self.name, *(child.rebalanced() for child in self.children))


@dataclass(frozen=True)
class ShardLayout:
    """A layout that groups equally weighted shards, numbered from 0, into racks and regions."""

    shards_per_rack: int = 5
    racks_per_region: int = 2

    def path(self, shard: int) -> tuple[int, int, int]:
        """Return the ``(region, rack, shard)`` path of a shard."""
        rack = shard // self.shards_per_rack
        return rack // self.racks_per_region, rack, shard

    def tree(self, num_shards: int) -> Node:
        """Build a tree of ``num_shards`` equally weighted shards."""
        root = Node(0)
        for shard in range(num_shards):
            root = root.with_shard(*self.path(shard))
        return root.rebalanced()


def shard_for_key(key: Column, tree: Node) -> Column:
    """Return a key's shard, based only on the tree and the key's string value. Null is valid."""
    key_hash = F.xxhash64(key.cast("string"))
    selected = F.struct(F.lit(0).alias("number"))
    for level, children in zip(_LEVELS, _children_by_level(tree)):
        candidates = F.from_json(F.lit(json.dumps(children)), _CHILDREN_TYPE)[
            selected["number"]
        ]
        selected = _rendezvous_select(candidates, key_hash, level)
    return selected["name"]


def assign_shards(df: DataFrame, key: str, tree: Node) -> DataFrame:
    """Add ``shard`` and ``slot`` (position in the shard), replacing any columns of those names.

    Slots are consecutive from 0 and ordered by key hash, so a shard is read in shuffled order.
    Rows with equal keys, or with null keys, share a shard and get distinct slots. Numbering is
    parallelised over chunks of each shard, and hot keys are salted to spread them across tasks.
    """
    keyed = df.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    hot_keys = HotKeys.sampled(keyed, "key")
    salted = (
        materialize(hot_keys.salt(keyed, ["key"]))
        if hot_keys
        else keyed.withColumn("_salt", F.lit(0))
    )
    sharded = salted.select(
        "row",
        F.xxhash64("key", F.col("_salt").cast("long")).alias("order"),
        prevent_inlining(shard_for_key(F.col("key"), tree)).alias("shard"),
    )
    chunked = sharded.withColumn("chunk", hash_chunk(sharded, "order"))
    numbered = running_total(
        chunked, F.lit(1), "chunk", ["order", _content_hash()], ["shard"]
    )
    data_columns = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered.select(*data_columns, "shard", (F.col("total") - 1).alias("slot"))


def write_shards(df: DataFrame, key: str, tree: Node, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard, with each file sorted by slot."""
    sorted_df = assign_shards(df, key, tree).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder)


def _content_hash() -> Column:
    return F.xxhash64(F.to_json("row"))


def _children_by_level(tree: Node) -> Iterator[list[list[dict]]]:
    """Yield each node's children, level by level. A child's ``number`` indexes the next level."""
    parents = [tree]
    for level in _LEVELS:
        nodes = [child for parent in parents for child in parent.children]
        if not all(parent.children for parent in parents):
            raise ValueError(f"a branch of the tree has no {level}")
        if len({node.name for node in nodes}) < len(nodes):
            raise ValueError(f"the name of a {level} is used twice")
        indices = count()
        yield [
            [
                {"number": next(indices), "name": n.name, "weight": n.weight}
                for n in parent.children
            ]
            for parent in parents
        ]
        parents = nodes


def _rendezvous_select(candidates: Column, key_hash: Column, level: str) -> Column:
    def score_child(child: Column) -> Column:
        bits = F.xxhash64(key_hash, F.lit(level), child["name"])
        uniform = (
            F.shiftrightunsigned(bits, 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS
        score = -F.log(uniform) / child["weight"]
        return F.struct(
            score, child["name"].alias("name"), child["number"].alias("number")
        )

    return F.array_min(F.transform(candidates, score_child))

"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999) with a fixed number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.lookup import (
    NO_HOT_KEYS,
    ReusableFacts,
    HotKeys,
    Measured,
    get_hot_key_threshold,
    lookup_join,
    store,
)
from linemill.storage.scratch import discard, materialize

# Virtual node that collects all uniformly redistributed rank: the teleport mass and the rank of
# dangling nodes. This avoids a separate global aggregation in each iteration.
_POOL_NODE_ID = -1

_CHECKPOINT_INTERVAL = 5


def pagerank(
    edges_df: DataFrame, nodes_df: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of each distinct ``node``. Ranks start uniform and always sum to 1.

    ``edges_df`` has columns ``source, target``, both of which must appear in ``nodes_df``. A node's
    rank is split evenly over its outgoing rows, so duplicate edges add weight. A dangling node (one
    with no outgoing edges) distributes its rank uniformly over all nodes.
    """
    weighted_edges_df = materialize(
        edges_df.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    indexed_nodes = _index_nodes(nodes_df, weighted_edges_df)
    if not indexed_nodes.count:
        return indexed_nodes.rows.select("node", F.lit(0.0).alias("rank"))
    transitions = store(_build_transitions(weighted_edges_df, indexed_nodes, damping))

    max_slices = (
        indexed_nodes.count
        + 1
        + transitions.count // get_hot_key_threshold(edges_df.sparkSession)
    )
    initial_pool_rank = (
        1 - damping + damping * indexed_nodes.totals["idle"] / indexed_nodes.count
    )
    ranks_df = indexed_nodes.rows.select(
        "id", "slices", F.lit(1 / indexed_nodes.count).alias("rank")
    ).union(
        _build_pool_node(indexed_nodes).withColumn("rank", F.lit(initial_pool_rank))
    )
    reusable_transitions = ReusableFacts(
        transitions.rows, ["id", "slice"], NO_HOT_KEYS, iterations
    )
    checkpoint_df = weighted_edges_df
    for iteration in range(1, iterations + 1):
        ranks_df = _propagate_ranks(ranks_df, reusable_transitions, max_slices, damping)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks_df = materialize(ranks_df)
            discard(checkpoint_df)
            checkpoint_df = ranks_df
    return indexed_nodes.rows.join(ranks_df, "id").select("node", "rank")


def _index_nodes(nodes_df: DataFrame, weighted_edges_df: DataFrame) -> Measured:
    """Materialise ``node, id, out_weight, slices``. High out-degree nodes are salted into slices."""
    out_stats_df = weighted_edges_df.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / get_hot_key_threshold(nodes_df.sparkSession)).alias(
            "slices"
        ),
    )
    node_stats_df = (
        nodes_df.select("node")
        .distinct()
        .join(out_stats_df, "node", "left")
        .fillna({"slices": 1})
    )
    return store(
        node_stats_df.withColumn("id", F.monotonically_increasing_id()),
        idle=F.count_if(F.col("out_weight").isNull()),
    )


def _pool_slice_count(indexed_nodes: Measured) -> Column:
    return F.ceil(
        F.lit(
            indexed_nodes.count / get_hot_key_threshold(indexed_nodes.rows.sparkSession)
        )
    )


def _build_pool_node(indexed_nodes: Measured) -> DataFrame:
    pool_df = indexed_nodes.rows.sparkSession.range(
        _POOL_NODE_ID, _POOL_NODE_ID + 1, numPartitions=1
    )
    return pool_df.withColumn("slices", _pool_slice_count(indexed_nodes))


def _build_transitions(
    weighted_edges_df: DataFrame, indexed_nodes: Measured, damping: float
) -> DataFrame:
    """Compute the fraction (``share``) of rank each node slice sends to each target per iteration."""
    source_nodes = indexed_nodes.select(
        F.col("node").alias("source"), "id", "slices", "out_weight"
    )
    target_nodes = indexed_nodes.select(
        F.col("node").alias("target"),
        F.col("id").alias("to_id"),
        F.col("slices").alias("to_slices"),
        F.col("out_weight").isNull().alias("to_idle"),
    )
    pool_id = F.lit(_POOL_NODE_ID).cast("long")
    pool_slices = _pool_slice_count(indexed_nodes)
    with_source_df = lookup_join(weighted_edges_df, source_nodes, "source")
    edge_transitions_df = (
        lookup_join(
            with_source_df,
            target_nodes,
            "target",
            hot=HotKeys.sampled(weighted_edges_df, "target"),
        )
        .withColumn("share", damping * F.col("weight") / F.col("out_weight"))
        .drop("source", "weight", "out_weight")
    )
    from_pool_df = target_nodes.rows.withColumns(
        {"id": pool_id, "slices": pool_slices, "share": F.lit(1 / indexed_nodes.count)}
    )
    to_nodes_df = edge_transitions_df.unionByName(from_pool_df)
    # Rank sent to a dangling node is forwarded to the pool in the same iteration. The pool's
    # self-loop keeps its row in the output even when there are no dangling nodes.
    to_pool_df = (
        to_nodes_df.filter(F.col("to_idle") | (F.col("id") == _POOL_NODE_ID))
        .groupBy("id", "slices")
        .agg(
            F.sum(damping * F.col("share") * F.col("to_idle").cast("int")).alias(
                "share"
            )
        )
        .withColumns({"to_id": pool_id, "to_slices": pool_slices})
    )
    transitions_df = to_nodes_df.select(*to_pool_df.columns).union(to_pool_df)
    return transitions_df.withColumn(
        "slice", F.pmod(F.xxhash64("to_id"), "slices")
    ).drop("slices")


def _propagate_ranks(
    ranks_df: DataFrame, transitions: ReusableFacts, max_slices: int, damping: float
) -> DataFrame:
    """Run one PageRank iteration without reshuffling the transitions."""
    slice_col = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    salted_ranks = Measured.bounded(
        ranks_df.select("id", "rank", slice_col), max_slices
    )
    teleport_mass = F.when(F.col("to_id") == _POOL_NODE_ID, 1 - damping).otherwise(0.0)
    return (
        transitions.join(salted_ranks)
        .groupBy("to_id", "to_slices")
        .agg(F.sum(F.col("rank") * F.col("share")) + teleport_mass)
        .toDF("id", "slices", "rank")
    )

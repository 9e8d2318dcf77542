"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.lookup import NO_HOT_KEYS, HotKeys, Measured, lookup_join, store
from linemill.storage.scratch import discard, materialize

# Reusing a seed for a few passes lets one leader's label spread quickly through a dense graph.
# Reseeding keeps the number of passes logarithmic on long chains.
_PASSES_PER_SEED = 4


def connected_members(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Assign each member a ``component`` (its smallest member id) and the component size ``n``.

    Members are connected if they share a group. Each group is modelled as a star around one
    representative member rather than as a clique.
    """
    pairs_df = materialize(memberships.select(member, group).dropna().distinct())
    representative = F.min_by(member, _node_priority(member, 0))
    representatives = store(
        pairs_df.groupBy(group).agg(
            representative.alias("b"), F.count("*").alias("_members")
        )
    )
    hot_groups = HotKeys(representatives.rows.select(group, "_members"))
    edges_df = lookup_join(pairs_df, representatives, group, hot=hot_groups).select(
        F.col(member).alias("a"), "b"
    )
    initial_labels_df = (
        pairs_df.select(member).distinct().withColumn("label", F.col(member))
    )
    labelled_df = relabel(
        initial_labels_df, "label", connected_components(edges_df), NO_HOT_KEYS
    )
    components_df = assign_cluster_ids(labelled_df, member, "component")
    discard(pairs_df)
    return components_df


def assign_cluster_ids(
    labelled_df: DataFrame, member: str, output_col: str
) -> DataFrame:
    """Replace each arbitrary ``label`` with the cluster's smallest member id and its size ``n``."""
    members_df = materialize(labelled_df.select(member, "label"))
    cluster_id = F.min(member).alias(output_col)
    cluster_size = F.count("*").alias("n")
    clusters = store(members_df.groupBy("label").agg(cluster_id, cluster_size))
    hot_labels = HotKeys(clusters.rows.select("label", "n"))
    return lookup_join(members_df, clusters, "label", hot=hot_labels).drop("label")


def connected_components(edges_df: DataFrame) -> Measured:
    """Return ``node, label`` for the endpoints of edges ``a, b``; a label is a node in the component.

    Each pass contracts every node into its leader, the node with the lowest priority hash among
    itself and its neighbours, which shrinks the graph by a constant factor. Labels are then
    propagated back through the passes in reverse order. Only one pass's edges are retained at a
    time, and node degrees are used to detect hot keys.
    """
    remaining_edges = _deduplicate_edges(edges_df)
    passes = []
    while not passes or remaining_edges.count:
        leaders = store(
            _choose_leaders(remaining_edges.rows, len(passes) // _PASSES_PER_SEED)
        )
        hot_nodes = HotKeys(leaders.rows.select("node", "degree"))
        prev_edges_df = remaining_edges.rows
        remaining_edges = _deduplicate_edges(
            relabel(
                relabel(prev_edges_df, "a", leaders, hot_nodes), "b", leaders, hot_nodes
            )
        )
        discard(prev_edges_df)
        passes.append((leaders.select("node", "label"), hot_nodes))
    labels, _ = passes.pop()
    for leaders, hot_nodes in reversed(passes):
        labels = store(relabel(leaders.rows, "label", labels, hot_nodes))
    return labels


def relabel(
    df: DataFrame, column: str, labels: Measured, hot_keys: HotKeys
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_mapping = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined_df = lookup_join(df, label_mapping, column, "left", hot_keys)
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _node_priority(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def _deduplicate_edges(edges_df: DataFrame) -> Measured:
    canonical_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return store(canonical_df.filter(F.col("a") != F.col("b")).distinct())


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    symmetric_df = edges_df.toDF("node", "other").unionByName(
        edges_df.toDF("other", "node")
    )
    min_neighbour = F.min_by("other", _node_priority("other", seed))
    candidates_df = symmetric_df.groupBy("node").agg(
        min_neighbour.alias("other"), F.count("*").alias("degree")
    )
    neighbour_is_leader = _node_priority("other", seed) < _node_priority("node", seed)
    leader = F.when(neighbour_is_leader, F.col("other")).otherwise(F.col("node"))
    return candidates_df.select("node", leader.alias("label"), "degree")

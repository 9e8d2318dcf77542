"""Community detection on bipartite member-group graphs, such as users and the posts they comment on.

The objective is bipartite modularity (Barber, Phys. Rev. E 76, 2007): the fraction of edges within
communities, minus the fraction expected by chance. The second term prevents a bot or a popular
post from collapsing the graph into one community. Modularity is optimised by alternating label
propagation with community merging (Liu and Murata, 2010).
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.graphs.components import assign_cluster_ids
from linemill.operators.lookup import (
    ReusableFacts,
    HotKeys,
    Measured,
    lookup_join,
    store,
)
from linemill.storage.scratch import discard, materialize, scratch_scope

log = logging.getLogger(__name__)

# Gains are rounded up to tenths of an edge. Ties go to the larger community, since propagation
# otherwise stalls in communities of two or three. Remaining ties are broken by label modulo 1000.
_LABEL_SCORE_SQL = """
    ceil(10 * (votes - degree * (volume / {links})))
    + (volume + pmod(label, 1000) / 1000) / ({links} + 1)
"""


@dataclass(frozen=True)
class _PartitionedEdges:
    """Membership edges, pre-partitioned for joins on either side so only labels are shuffled."""

    by_side: dict[str, ReusableFacts]
    crowded: HotKeys
    count: int


def find_communities(
    memberships: DataFrame, member: str, group: str, tolerance: float = 0.001
) -> DataFrame:
    """Assign each member a ``community`` (its smallest member id) and the community size ``n``.

    The algorithm converges when a sweep improves modularity, which is at most 1, by no more than
    ``tolerance``. The best-scoring labels are returned. Sweeps operate on hashed ids; a hash
    collision only puts two members in the same community.
    """
    edges_df = materialize(
        memberships.dropna(subset=[member, group])
        .select(F.col(member).alias("name"), F.xxhash64(group).alias("group"))
        .distinct()
    ).withColumn("member", F.xxhash64("name"))
    member_nodes = store(
        edges_df.groupBy("member", "name").agg(F.count("*").alias("member_degree"))
    )
    group_degrees = store(
        edges_df.groupBy("group").agg(F.count("*").alias("group_degree"))
    )
    hot_members = HotKeys(member_nodes.rows.select("member", "member_degree"))
    hot_groups = HotKeys(group_degrees.rows)
    members = member_nodes.select(
        "member", "member_degree", F.col("member").alias("label")
    )
    member_degrees = member_nodes.select("member", "member_degree")
    with_degree_df = lookup_join(
        edges_df.drop("name"), member_degrees, "member", hot=hot_members
    )
    stored_edges = store(
        lookup_join(with_degree_df, group_degrees, "group", hot=hot_groups)
    )
    by_side = {
        "member": ReusableFacts(stored_edges.rows, ["member"], hot_members),
        "group": ReusableFacts(stored_edges.rows, ["group"], hot_groups),
    }
    edges = _PartitionedEdges(by_side, hot_groups, stored_edges.count)

    best_df = (
        _optimize_modularity(edges, members, tolerance) if edges.count else members.rows
    )
    labels_df = best_df.groupBy("member").agg(F.min("label").alias("label"))
    labelled_df = member_nodes.rows.join(labels_df, "member").select(
        F.col("name").alias(member), "label"
    )
    return assign_cluster_ids(labelled_df, member, "community")


def _optimize_modularity(
    edges: _PartitionedEdges, members: Measured, tolerance: float
) -> DataFrame:
    """Run sweeps until modularity converges, and return the best-scoring ``member, label`` rows."""
    best, best_modularity = _run_sweep(edges, members)
    gain = float("inf")
    while gain > tolerance:
        candidate, modularity = _run_sweep(edges, best.select(*members.rows.columns))
        gain = modularity - best_modularity
        log.info("modularity %.4f after a gain of %.4f", modularity, gain)
        discard(best.rows if gain > 0 else candidate.rows)
        if gain > 0:
            best, best_modularity = candidate, modularity
    return best.rows.select("member", F.col("scored").alias("label"))


def _run_sweep(edges: _PartitionedEdges, members: Measured) -> tuple[Measured, float]:
    """Relabel groups, then members, then merge communities. Only member labels are persisted.

    Also returns the modularity of the pre-merge labels, which are kept in the ``scored`` column.
    """
    with scratch_scope(members.rows.sparkSession) as persist_result:
        groups = _choose_labels(edges, "group", members, "member")
        members = _choose_labels(edges, "member", groups, "group")
        fractions_df = _compute_edge_fractions(edges, members, groups)
        community_stats = _compute_community_stats(fractions_df)
        joined_df = lookup_join(
            members.rows,
            _find_merge_targets(fractions_df, community_stats),
            "label",
            "left",
        )
        label_cols = {"scored": F.col("label"), "label": F.coalesce("partner", "label")}
        merged_df = joined_df.withColumns(label_cols).drop("partner")
        updated_members = Measured.bounded(persist_result(merged_df), members.count)
    return updated_members, community_stats.totals["modularity"]


def _choose_labels(
    edges: _PartitionedEdges, side: str, neighbours: Measured, other_side: str
) -> Measured:
    """Assign each node on one side the highest-scoring label among its neighbours.

    A node's gain depends only on the other side's labels, so all nodes on a side can be updated
    synchronously without conflicting.
    """
    volumes_df = neighbours.rows.groupBy("label").agg(
        F.sum(f"{other_side}_degree").alias("volume")
    )
    with_volume_df = lookup_join(
        neighbours.rows, Measured.bounded(volumes_df, neighbours.count), "label"
    )
    return store(
        edges.by_side[other_side]
        .join(Measured.bounded(with_volume_df, neighbours.count))
        .groupBy(side, F.col(f"{side}_degree").alias("degree"), "label", "volume")
        .agg(F.count("*").alias("votes"))
        .groupBy(side, F.col("degree").alias(f"{side}_degree"))
        .agg(
            F.max_by(
                "label", F.expr(_LABEL_SCORE_SQL.format(links=f"{edges.count}L"))
            ).alias("label")
        )
    )


def _compute_edge_fractions(
    edges: _PartitionedEdges, members: Measured, groups: Measured
) -> DataFrame:
    """Compute the fraction (``share``) of all edges between each ``label`` and ``partner``.

    Each pair is emitted in both directions. ``outward`` is true when ``label`` is the member-side
    community and false when it is the group-side one.
    """
    group_labels = groups.select("group", F.col("label").alias("partner"))
    edge_counts_df = (
        edges.by_side["member"]
        .join(members.select("member", "label"))
        .withColumn("n", F.lit(1))
    )
    if not group_labels.fits_broadcast:
        edge_counts_df = edge_counts_df.groupBy("group", "label").agg(
            F.count("*").alias("n")
        )
    edge_counts_df = lookup_join(
        edge_counts_df, group_labels, "group", hot=edges.crowded
    )
    fraction = (F.sum("n") / edges.count).alias("share")
    fractions_df = materialize(edge_counts_df.groupBy("label", "partner").agg(fraction))
    outward_df = fractions_df.withColumn("outward", F.lit(True))
    return outward_df.union(
        fractions_df.select("partner", "label", "share", F.lit(False))
    )


def _compute_community_stats(fractions_df: DataFrame) -> Measured:
    """Materialise each community's member-side, group-side and internal edge fractions."""
    stats_df = fractions_df.groupBy("label").agg(
        F.expr("sum(if(outward, share, 0)) AS of_members"),
        F.expr("sum(if(outward, 0, share)) AS of_groups"),
        F.expr("sum(if(outward AND label = partner, share, 0)) AS inside"),
    )
    return store(stats_df, modularity=F.expr("sum(inside - of_members * of_groups)"))


def _find_merge_targets(fractions_df: DataFrame, community_stats: Measured) -> Measured:
    """Find each community's best merge ``partner`` by modularity gain, keeping only larger ones.

    Merging only into larger communities prevents two communities from swapping labels.
    """
    partner_stats = community_stats.select(
        F.col("label").alias("partner"),
        F.col("of_members").alias("their_members"),
        F.col("of_groups").alias("their_groups"),
    )
    grouped_pairs = fractions_df.filter("label <> partner").groupBy("label", "partner")
    candidates_df = lookup_join(
        grouped_pairs.agg(F.sum("share").alias("share")), community_stats, "label"
    )
    merge_targets_df = (
        lookup_join(candidates_df, partner_stats, "partner")
        .selectExpr(
            "label",
            "partner",
            "share - of_members * their_groups - of_groups * their_members AS gain",
            "(their_members + their_groups, partner) > (of_members + of_groups, label) AS larger",
        )
        .filter("gain > 0")
        .groupBy("label")
        .agg(F.max(F.struct("gain", "partner", "larger")).alias("best"))
        .filter("best.larger")
        .select("label", "best.partner")
    )
    return Measured.bounded(merge_targets_df, community_stats.count)

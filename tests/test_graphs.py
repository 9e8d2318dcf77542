"""Tests for connected components, PageRank and community detection against known results."""

import random
from collections import Counter, defaultdict
from copy import deepcopy

import numpy as np
import pytest

from linemill.graphs.communities import find_communities
from linemill.graphs.components import connected_members
from linemill.graphs.pagerank import pagerank
from linemill.operators.lookup import BROADCAST_LIMIT_SETTING
from linemill.plans import network
from linemill.plans.common_sql import COMMENTS
from tests.support import (
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)


def create_memberships_df(spark, pairs):
    users, posts = zip(*pairs)
    return create_df(spark, user=users, post=posts)


def test_long_chain_is_one_component_and_user_and_post_ids_do_not_collide(spark):
    chain = [(user, post) for user in range(100, 400) for post in (user, user + 1)]
    components_df = connected_members(
        create_memberships_df(spark, [*chain, (1, 2), (2, 1)]), "user", "post"
    )
    assert collect_sorted_rows(components_df) == [
        (1, 1, 1),
        (2, 2, 1),
        *((n, 100, 300) for n in range(100, 400)),
    ]


@pytest.mark.parametrize(
    "links",
    [["ab", "ab", "ac", "bc", "ca", "cd"], ["ab", "bc", "cd", "de", "ea", "ac"]],
    ids=["idle nodes", "no idle node"],
)
def test_pagerank_matches_reference_power_iteration(spark, links):
    nodes = "abcde"
    sources = [source for source, _ in links]
    ranks = dict.fromkeys(nodes, 1 / 5)
    for _ in range(7):
        dangling_mass = sum(rank for node, rank in ranks.items() if node not in sources)
        contributions = Counter()
        for source, target in links:
            contributions[target] += ranks[source] / sources.count(source)
        ranks = {
            node: 0.15 / 5 + 0.85 * (contributions[node] + dangling_mass / 5)
            for node in nodes
        }
    edges_df = create_df(spark, source=sources, target=[target for _, target in links])
    ranks_df = pagerank(edges_df, create_df(spark, node=list(nodes)), iterations=7)
    assert dict(ranks_df.collect()) == pytest.approx(ranks)


def test_pagerank_skips_broadcast_when_total_across_iterations_exceeds_limit(spark):
    nodes_df = spark.range(100).toDF("node")
    ring_df = nodes_df.selectExpr("node AS source", "(node + 1) % 100 AS target")
    single_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, single_broadcast_conf):
        ranks_df = pagerank(ring_df, nodes_df, iterations=3)
        assert "Broadcast" not in get_executed_plan(ranks_df)
    assert dict(ranks_df.collect()) == pytest.approx(dict.fromkeys(range(100), 0.01))


def test_finds_planted_communities_despite_high_degree_user_and_post(spark):
    rng, users = random.Random(4), range(240)
    pairs = [
        (user, user // 40 * 100 + rng.randrange(30)) for user in users for _ in range(6)
    ]
    pairs += [(user, -1) for user in users] + [(999, post) for _, post in pairs]
    communities_df = find_communities(
        create_memberships_df(spark, pairs), "user", "post"
    ).filter("user <> 999")
    assert collect_sorted_rows(communities_df.drop("n")) == [
        (user, user // 40 * 40) for user in users
    ]


def compute_modularity(pairs, labels):
    """Compute bipartite modularity, assigning each post to the community with the highest gain."""
    volume = Counter(labels[user] for user, _ in pairs)
    post_degree = Counter(post for _, post in pairs)
    gain = Counter()
    for (post, label), internal_edges in Counter(
        (post, labels[user]) for user, post in pairs
    ).items():
        gain[post] = max(
            gain[post], internal_edges - post_degree[post] * volume[label] / len(pairs)
        )
    return gain.total() / max(1, len(pairs))


def run_sequential_louvain(pairs):
    """Run the Louvain method, alternating single-node moves with community aggregation."""
    edges = [(("user", user), ("post", post)) for user, post in pairs]
    while True:
        adjacency, degrees = defaultdict(Counter), defaultdict(lambda: np.zeros(2))
        for user, post in edges:
            degrees[user][0] += 1
            degrees[post][1] += 1
            adjacency[user][post] += user != post
            adjacency[post][user] += user != post
        labels, volumes = {node: node for node in adjacency}, deepcopy(degrees)
        for node in list(adjacency) * 5:
            label_weights = Counter({labels[node]: 1e-9})
            for neighbor, weight in adjacency[node].items():
                label_weights[labels[neighbor]] += weight
            volumes[labels[node]] -= degrees[node]
            degree_share = degrees[node][::-1] / len(pairs)
            labels[node] = max(
                (n - degree_share @ volumes[label], label)
                for label, n in label_weights.items()
            )[1]
            volumes[labels[node]] += degrees[node]
        if len(set(labels.values())) == len(labels):
            return {user: label for (user, _), (label, _) in zip(pairs, edges)}
        edges = [(labels[user], labels[post]) for user, post in edges]


@pytest.mark.parametrize("tables", ["sample", "awkward", "huge", "empty"])
@pytest.mark.parametrize("query", [network.commenter_communities])
def test_community_modularity_is_comparable_to_sequential_louvain(result, data_dir):
    pairs_sql = "SELECT DISTINCT user_id, post_id FROM records WHERE user_id <> '' AND post_id <> ''"
    pairs = collect_sorted_rows(run_sql(data_dir, f"WITH {COMMENTS} {pairs_sql}"))
    rows = collect_sorted_rows(result)
    assert [user for user, _, _ in rows] == sorted({user for user, _ in pairs})
    labels = {user: label for user, label, _ in rows}
    sizes = Counter(labels.values())
    assert all(
        labels[label] == label <= user and n == sizes[label] for user, label, n in rows
    )
    assert compute_modularity(pairs, labels) >= 0.95 * compute_modularity(
        pairs, run_sequential_louvain(pairs)
    )

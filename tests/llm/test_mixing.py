"""Tests that source mixing follows weighted fair queuing order and approximates each target."""

import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from linemill.llm import queries
from linemill.llm.documents import document_key
from linemill.llm.mixing import assign_round_robin_weights, plan_mix
from tests.llm import corpus
from tests.llm.corpus import SAMPLE_DIR, documents, generate_text, read_sample_rows
from tests.support import get_executed_plan, collect_sorted_rows


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def compute_expected_targets(sizes, weights, budget):
    capped = set()
    while True:
        remaining_budget = budget - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        if not (
            over_cap := {
                source for source in shares if shares[source] > 3 * sizes[source]
            }
        ):
            return shares | {source: 3 * sizes[source] for source in capped}
        capped |= over_cap


def test_sample_mix_approximates_source_targets(spark):
    sizes = Counter()
    max_doc_sizes = Counter()
    selected_sizes = Counter()
    for row in read_sample_rows("documents"):
        size = len(row["text"].encode().split())
        sizes[row["source"]] += size
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], size)
    targets = compute_expected_targets(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))), sizes.total()
    )
    mix_df = queries.source_mix(spark, SAMPLE_DIR)
    for row in mix_df.collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in range(0, 3 * row.size + 1, row.size)
        selected_sizes[row.source] += row.taken
    assert (
        sizes.total() - max(max_doc_sizes.values())
        < selected_sizes.total()
        <= sizes.total()
    )
    assert all(
        -max_doc_sizes[s] < selected_sizes[s] - target < 0.05 * target
        for s, target in targets.items()
    )
    assert not re.search("Python|Arrow", get_executed_plan(mix_df))


def test_mix_order_matches_reference_fair_queue(spark):
    sources = ["hot"] * 120 + ["tiny"] * 3 + [None] * 40
    rows = [
        (n, generate_text(1 + n % 17, n), source) for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    weights = {"hot": 1, "tiny": 5, None: 2}
    sizes = Counter()
    for n, _, source in rows:
        sizes[source] += 1 + n % 17
    targets = compute_expected_targets(sizes, weights, 1_000)
    queued_sizes = Counter()
    entries = []
    for epoch in range(3):
        sort_key = F.xxhash64(F.lit(4), F.lit(epoch), document_key())
        for _, n, source in collect_sorted_rows(
            docs_df.select(sort_key, "doc_id", "source")
        ):
            queued_sizes[source] += 1 + n % 17
            entries.append((queued_sizes[source] / targets[source], source or "", n))
    expected, position = [], 0
    for _, _, n in sorted(entries):
        if position + 1 + n % 17 > 1_000:
            break
        expected.append((position, n))
        position += 1 + n % 17
    mix = plan_mix(
        docs_df.repartition(5), create_weights_df(spark, weights), budget=1_000, seed=4
    )
    assert (
        collect_sorted_rows(mix.rows(docs_df, "position").select("position", "doc_id"))
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_mix_handles_null_duplicate_and_unweighted_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (None, "no id", "a"),
        (3, generate_text(50_000, 1), "long"),
    ]
    rows += [(4, "three words each", "a")] * 8 + [
        (5, "left out", "unweighted"),
        (6, "", "hollow"),
    ]
    docs_df = documents(spark, rows)
    mix = plan_mix(
        docs_df,
        create_weights_df(spark, {"a": 1, "long": 1, "hollow": 9}),
        budget=10**6,
    )
    assert collect_sorted_rows(
        mix.summary().select("doc_id", "source_size", "target", "taken", "repeats")
    ) == [
        (None, 26, 78.0, 6, 1),
        (1, 26, 78.0, 0, 1),
        (2, 26, 78.0, 0, 1),
        (3, 50_000, 150_000.0, 150_000, 1),
        (4, 26, 78.0, 72, 8),
        (5, 2, 0.0, 0, 1),
        (6, 0, 0.0, 0, 1),
    ]
    shares = Counter(collect_sorted_rows(mix.shares(docs_df).select("doc_id", "taken")))
    assert shares == {(None, 6): 1, (3, 150_000): 1, (4, 9): 8} | {
        (n, 0): 1 for n in (1, 2, 5, 6)
    }
    mixed_df = mix.rows(docs_df)
    corpus.assert_extra_columns_preserved(mixed_df, docs_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 3, 3: 3, 4: 24}


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(0, "x", name) for name in (None, "é", "b", "B", "b", "a10", "a2")]
    )
    weights = dict(collect_sorted_rows(assign_round_robin_weights(docs_df, (5, 2, 1))))
    assert weights == {"B": 5, "a10": 2, "a2": 1, "b": 5, "é": 2, None: 1}


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    mix = queries.plan_weighted_mix(docs_df)
    assert mix.summary().count() == mix.shares(docs_df).count() == 0

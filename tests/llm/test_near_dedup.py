"""Tests that near-duplicate detection matches a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm import near_dedup, queries, queries_sql
from linemill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from linemill.llm.similarity_sketch import SimilarityConfig, compute_sketch
from linemill.operators.lookup import salted_join, store
from tests.llm import corpus
from tests.llm.corpus import (
    SAMPLE_DIR,
    documents,
    generate_text,
    run_sample_sql,
    generate_words,
)
from tests.support import assert_tables_equal, collect_sorted_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_dedup(texts):
    shingle_sets, component_ids = [*map(shingles, texts)], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def generate_edge_case_texts():
    """Return overlap chains, edited copies near the threshold, and short texts sharing a passage."""
    rng = random.Random(0)
    chain_words = generate_words(600, 1)
    base_words = generate_words(120, 2)
    texts = [" ".join(chain_words[start : start + 74]) for start in range(0, 400, 10)]
    variants = [base_words]
    for variant_id in range(120):
        edited = list(rng.choice(variants))
        for position in rng.sample(range(len(edited)), rng.randint(2, 4)):
            edited[position] = f"edit{variant_id}"
        variants.append(edited)
    texts += map(" ".join, variants)
    texts += (
        f"{generate_text(60, 3)} {generate_text(5 + n // 2, 100 + n)}"
        for n in range(60)
    )
    texts += (
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "é b",
        "É b",
        "a b c d e",
        "a b c d e f",
    )
    texts += (
        "la " * 50,
        "la " * 9,
        generate_text(30_000, 4),
        generate_text(24_000, 4),
        generate_text(15_000, 4),
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(union):
    rng = np.random.default_rng(union)
    config = SimilarityConfig()
    estimates = []
    for _ in range(300):
        full_set = rng.integers(0, 1 << 64, union, np.uint64)
        subset = full_set[: union * 3 // 4]
        assert len(set(compute_sketch(subset, 320))) == 320
        assert set(config.buckets(full_set)) & set(config.buckets(subset))
        estimates.append(
            np.mean(compute_sketch(full_set, 320) == compute_sketch(subset, 320))
        )
    assert abs(np.mean(estimates) - 0.75) < 0.005
    assert np.std(estimates) < 1.1 * (0.75 * 0.25 / 320) ** 0.5


def test_union_sketch_equals_elementwise_minimum_of_sketches():
    elements = np.random.default_rng(0).integers(0, 1 << 64, 500, np.uint64)
    for size in (1, 3, 250):
        sketches = compute_sketch(elements[:size], 64), compute_sketch(
            elements[size : 2 * size], 64
        )
        assert (compute_sketch(elements[: 2 * size], 64) == np.minimum(*sketches)).all()


def test_hashed_set_sizes_match_shingle_counts():
    texts = [text or "" for text in generate_edge_case_texts()]
    sizes = [*map(len, SimilarityConfig().hashed_sets(pa.array(texts)))]
    assert sizes == [len(shingles(text)) for text in texts]


def test_sample_matches_reference_sql(spark):
    expected = run_sample_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_tables_equal(queries.near_duplicates(spark, SAMPLE_DIR), expected)


def test_edge_case_texts_match_brute_force(spark):
    texts = generate_edge_case_texts()
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts)).drop("key")
    ) == brute_force_near_dedup(texts)


def test_sample_mode_matches_brute_force(spark):
    texts = generate_edge_case_texts()
    result_df = find_near_duplicates(documents(spark, texts), is_sample=True)
    assert collect_sorted_rows(result_df.drop("key")) == brute_force_near_dedup(texts)


def test_sample_mode_skips_shuffle_join_for_texts_without_shared_buckets(
    spark, monkeypatch
):
    join_row_counts = []

    def spy_salted_join(fact_df, *args, **kwargs):
        join_row_counts.append(fact_df.count())
        return salted_join(fact_df, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "salted_join", spy_salted_join)
    texts = [
        *(generate_text(40, seed) for seed in range(30)),
        f"{generate_text(40, 0)} more",
    ]
    result_df = find_near_duplicates(documents(spark, texts), is_sample=True)
    assert collect_sorted_rows(result_df.drop("key")) == brute_force_near_dedup(texts)
    assert max(join_row_counts) <= 2 * SimilarityConfig().bands


def test_tiled_comparison_finds_edges_missed_by_pivots(spark, monkeypatch):
    class SingleBucketConfig(SimilarityConfig):
        def buckets(self, hashed_set):
            return np.zeros(min(1, len(hashed_set)), np.int64)

    original_links_in_tiles = near_dedup._links_in_tiles
    captured_edges = []

    def spy_links_in_tiles(*args):
        captured_edges.append(store(original_links_in_tiles(*args)))
        return captured_edges[0].rows

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    texts = generate_edge_case_texts()
    result_df = find_near_duplicates(
        documents(spark, texts), SingleBucketConfig(), block_load=10_000
    )
    assert collect_sorted_rows(result_df.drop("key")) == brute_force_near_dedup(texts)
    assert captured_edges[0].count > 0


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_one_row_per_cluster_with_skewed_and_null_ids(spark):
    rows = [(100 + n, f"{generate_text(80, 1)} {n}") for n in range(30)]
    rows += [
        (None, generate_text(80, 1)),
        (None, generate_text(9, 2)),
        (1, None),
        (2, None),
        (3, ""),
    ]
    rows += [(7, generate_text(20, 3))] * 12 + [(7, generate_text(20, 4))]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    corpus.assert_extra_columns_preserved(deduplicated_df, docs_df)
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (2,),
        (3,),
        (7,),
        (7,),
        (100,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("texts", [[], [None, "", "a b", "c d"]])
def test_sample_mode_keeps_all_rows_when_no_bucket_is_shared(spark, texts):
    result_df = find_near_duplicates(documents(spark, texts), is_sample=True)
    assert collect_sorted_rows(result_df.drop("key")) == brute_force_near_dedup(texts)

"""Tests for position-independent text fingerprints that use closed syncmers as anchors."""

import re
import struct

import pytest
import xxhash

from linemill.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    compare_texts,
    fingerprint_documents,
    find_matching_passages,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows


def spark_hash(*values):
    seed = 42
    for value in values:
        encoded = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxhash.xxh64_intdigest(encoded, seed)
    return seed - (seed >> 63 << 64)


def find_closed_syncmer_positions(tokens, k, s):
    hashes = [*map(spark_hash, tokens)]
    smer_hashes = [spark_hash(*hashes[i : i + s]) for i in range(len(tokens) - s + 1)]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(tokens) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ] or [0]


def collect_anchors(spark, texts, syncmers=SyncmerConfig()):
    fingerprints_df = fingerprint_documents(documents(spark, texts), syncmers)
    return [row.anchors for row in sorted(fingerprints_df.collect())]


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [
        (SyncmerConfig(), str.split),
        (SyncmerConfig(3, 1), str.split),
        (SyncmerConfig(15, 5, CHARACTER_PATTERN), list),
    ],
)
def test_anchors_match_reference_implementation(spark, syncmers, split):
    texts = [
        None,
        "",
        "one",
        generate_text(6, 1),
        generate_text(7, 2),
        "la " * 30,
        "é🙂\n" * 9,
        generate_text(20_000, 3),
    ]
    for text, anchors in zip(
        texts, collect_anchors(spark, texts, syncmers), strict=True
    ):
        expected = find_closed_syncmer_positions(
            split(text or ""), syncmers.k, syncmers.s
        )
        assert [anchor.position for anchor in anchors] == expected


def test_texts_sharing_nine_consecutive_words_share_an_anchor(spark):
    texts = [
        f"{generate_text(n % 7, n)} {generate_text(9, 300 + n // 2)} {generate_text(3, 500 + n)}"
        for n in range(200)
    ]
    hashes = [
        {anchor.hash for anchor in anchors} for anchors in collect_anchors(spark, texts)
    ]
    assert all(left & right for left, right in zip(hashes[::2], hashes[1::2]))


def test_generates_anchors_for_scripts_without_spaces(spark):
    (anchors,) = collect_anchors(spark, ["".join(map(chr, range(0x4E00, 0x4F00)))])
    assert 0.3 < len(anchors) / 256 < 0.5


def test_finds_shifted_passage_and_its_offset(spark):
    passage = generate_text(100, 1)
    texts = [
        f"{generate_text(10, 2)} {passage}",
        f"{generate_text(45, 3)} {passage} {generate_text(20, 4)}",
        generate_text(99, 5),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, texts))
    pairs_df = spark.createDataFrame([(0, 1), (0, 2)], "left_id long, right_id long")
    for side in ("left", "right"):
        pairs_df = pairs_df.join(
            fingerprints_df.toDF(f"{side}_id", f"{side}_anchors"), f"{side}_id"
        )
    (match,) = find_matching_passages(pairs_df).collect()
    assert (match.left_id, match.right_id, match.shift) == (0, 1, 35)
    assert 10 <= match.first <= 13 and 101 <= match.last <= 104


def test_similarity_and_digests_for_edge_cases(spark):
    shared_text = generate_text(500, 1)
    pairs = [
        (None, ""),
        (shared_text, shared_text),
        (shared_text, None),
        (f"{shared_text} {generate_text(500, 2)}", shared_text),
        ("a", "b"),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)] * 2, ["n", "x", "y"]
    )
    result_df = compare_texts(add_conflicting_columns(pairs_df), "x", "y")
    actual = collect_sorted_rows(
        result_df.selectExpr("n", "x_digest = y_digest", "round(y_likeness, 1)")
    )
    expected = [
        (0, True, 1.0),
        (1, True, 1.0),
        (2, False, 0.0),
        (3, False, 0.5),
        (4, False, 0.0),
    ]
    assert actual == sorted(expected * 2)
    added_columns = ("x_digest", "y_digest", "y_likeness")
    corpus.assert_extra_columns_preserved(
        result_df.drop(*added_columns), add_conflicting_columns(pairs_df)
    )
    plan = get_executed_plan(result_df)
    assert plan.count("regexp_extract_all") == 2
    assert not re.search("Python|Arrow|Exchange", plan)


def test_short_texts_with_shared_prefix_are_more_similar_than_unrelated_texts(spark):
    prefixes = [generate_text(2 + n % 7, n) for n in range(70)] + ["horse", "é🙂é🙂x"]
    texts = [
        (
            f"{prefix} {generate_text(3, 100 + n)}",
            f"{prefix} {generate_text(3, 200 + n)}",
            generate_text(6, 300 + n),
        )
        for n, prefix in enumerate(prefixes)
    ]
    texts.append((generate_text(4, 1), generate_text(40, 1), generate_text(40, 2)))
    result_df = compare_texts(
        spark.createDataFrame(texts, ["x", "y", "z"]), "x", "y", "z"
    )
    assert all(row.y_likeness > row.z_likeness for row in result_df.collect())


def test_appending_one_word_keeps_similarity_high_across_lengths(spark):
    pairs_df = spark.createDataFrame(
        [(generate_text(n, 1), generate_text(n + 1, 1)) for n in range(5, 40)],
        ["x", "y"],
    )
    assert all(
        row.y_likeness > 0.6 for row in compare_texts(pairs_df, "x", "y").collect()
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert collect_anchors(spark, []) == []

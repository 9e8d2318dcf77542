"""Tests for detecting and redacting plain and obfuscated PII."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import queries
from linemill.llm.pii import find_pii, find_spans, redact_pii
from tests.llm import corpus
from tests.llm.corpus import SAMPLE_DIR, documents, read_sample_rows
from tests.support import collect_sorted_rows

# All addresses and numbers in this file are synthetic test data.


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        sum(extract_digits(str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.-+ (0é٣\u200b",
    *"b.c,25,256,1.2.,4111,1111 , dot ,[at], one".split(","),
]


def find_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_plain_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_expected_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "text", ["a@b.c@d.e", "@b.c@d.e", "a@b@c.d", "a@b.c_x@d.e", "300.1.1.1.1"]
)
def test_adjacent_and_overlapping_candidates_match_reference_patterns(text):
    assert [span[:3] for span in find_spans(text)] == find_expected_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann(AT)mail.example.org"),
        ("email", "ann dot lee at example dot com"),
        ("email", "ann AT example.com"),
        ("email", "\u0430nn\u200b＠ex\u0430mple．c\u03bfm"),
        ("email", "𝐚𝐧𝐧 @ 𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 ١١١١ １１１１"),
        ("phone", "plus one (555) zero one zero-four four seven seven"),
        ("email", "anna (ät) example punkt de"),
        ("email", "anne arobase example point fr"),
        ("email", "ana punto luz arroba example punto es"),
        ("ip", "uno nueve dos punto cero punto dos punto uno siete"),
        ("card", "vier eins eins eins 1111 1111 Eins-Eins-Eins-Eins"),
        ("phone", "plus trois trois un, neuf neuf, zéro zéro, cinq six, sept un"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    text = f"🙂 one\u200d [dot] first: {disguised}; two more"
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ]
    assert actual == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com today",
        "Look at the dot product",
        "One or two",
        "Это текст.",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_spans_exclude_surrounding_words():
    text = "Au +33 1 99 00 56 71 un ami répond. Stop at some point it says: ann@x.org point taken"
    assert [text[span.start : span.end] for span in find_spans(text)] == [
        "ann@x.org",
        "+33 1 99 00 56 71",
    ]


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_text = f"{'a' * 300_000} {'7' * 100_000} {'0' * 9_000}1.2.3.4 x@y.z"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(None, "Ask ann [at] x.org, 1.2.3.4@x.org!")] * 2,
    ]
    docs_df = documents(spark, rows)
    pii_rows = collect_sorted_rows(find_pii(docs_df).select("doc_id", "spans.kind"))
    assert [kinds for _, kinds in pii_rows] == [
        *[["email", "email", "ip"]] * 2,
        [],
        [],
        ["email", "ip"],
    ]
    redacted_df = redact_pii(docs_df)
    corpus.assert_extra_columns_preserved(redacted_df, docs_df)
    texts = [
        text and text[-21:]
        for _, text in collect_sorted_rows(redacted_df.select("doc_id", "text"))
    ]
    assert texts == [*["Ask <EMAIL>, <EMAIL>!"] * 2, None, "", "77777777 <IP> <EMAIL>"]
    assert find_pii(documents(spark, [])).count() == 0


def test_sample_matches_reference_patterns(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    for row in queries.personal_data(spark, SAMPLE_DIR).collect():
        spans = find_expected_spans(texts.pop(row.doc_id))
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind in REFERENCE_PII_RULES
        )
    assert not texts

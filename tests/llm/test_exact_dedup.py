"""Tests for exact deduplication, including under hash collisions."""

import re

import pytest

from linemill.llm import queries, queries_sql
from linemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    SAMPLE_DIR,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    run_sample_sql,
)
from tests.support import assert_tables_equal, get_executed_plan, collect_sorted_rows

LONG_TEXT = generate_text(100_000, 1)
EDGE_CASE_ROWS = [
    (9, "a b"),
    (4, "a \t\r\n\x0b\x0cb"),
    (None, "a\nb"),
    (5, " a b"),
    (6, "a\xa0b"),
    (7, "A b"),
    (3, None),
    (8, ""),
    (10, LONG_TEXT),
    (11, LONG_TEXT + "."),
    (12, LONG_TEXT.replace(" ", "\n")),
    *[(20, "repeated")] * 12,
    (20, "same id, other text"),
    (None, "no id"),
]
EXPECTED_EDGE_CASE_ROWS = [
    (None, None, 1, True),
    (None, 4, 3, False),
    (3, 3, 2, True),
    (4, 4, 3, True),
    (5, 5, 1, True),
    (6, 6, 1, True),
    (7, 7, 1, True),
    (8, 3, 2, False),
    (9, 4, 3, False),
    (10, 10, 2, True),
    (11, 11, 1, True),
    (12, 10, 2, False),
    (20, 20, 1, True),
    *[(20, 20, 12, True)] * 12,
]


def test_sample_matches_reference_sql(spark):
    result_df = queries.exact_duplicates(spark, SAMPLE_DIR)
    assert_tables_equal(
        result_df, run_sample_sql(queries_sql.EXACT_DUPLICATE_GROUPS_SQL)
    )
    assert not re.search("Python|Arrow|Window", get_executed_plan(result_df))


@pytest.mark.parametrize("hash_bits", [128, 4, 0])
def test_hash_collisions_do_not_group_different_texts(spark, hash_bits):
    result_df = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS), hash_bits)
    assert (
        collect_sorted_rows(result_df.select("doc_id", "keep_id", "group_size", "kept"))
        == EXPECTED_EDGE_CASE_ROWS
    )


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert_extra_columns_preserved(deduped_df, docs_df)
    rows = collect_sorted_rows(deduped_df.select("doc_id", "text"))
    assert [doc_id for doc_id, _ in rows] == [None, 3, 4, 5, 6, 7, 10, 11, 20, 20]
    assert set(rows) <= set(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0

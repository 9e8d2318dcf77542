"""Helpers that build small synthetic corpora for testing the corpus operators."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SAMPLE_DIR = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row hash size node label kept score verdict origin start total chunk order ids length "
    "count toxic host rule spans _salt _slices a.b"
).split()


def generate_words(count, seed):
    """Return random pseudo-words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghjkmnpqvwxz", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_text(count, seed):
    return " ".join(generate_words(count, seed))


def documents(spark, rows):
    """Create a documents DataFrame from texts or ``(doc_id, text[, source])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows_with_source = [(*row, "web")[:3] for row in tuples]
    return add_conflicting_columns(
        spark.createDataFrame(
            rows_with_source, "doc_id long, text string, source string"
        )
    )


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def add_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(result_df, input_df):
    assert result_df.columns == input_df.columns
    assert all(
        row[name] == name
        for row in result_df.collect()
        for name in CONFLICTING_COLUMN_NAMES
    )


def read_sample_rows(table_name):
    return pq.read_table(f"{SAMPLE_DIR}/{table_name}.parquet").to_pylist()


def run_sample_sql(sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{SAMPLE_DIR}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()

"""Shared helpers for document text, word counts, keys, filtering and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.lookup import HotKeys, lookup_join, store

# Word separators for use in a regex character class: space, and tab through CR.
WHITE_SPACE = r"\x20\x09-\x0D"

_SAMPLING_STEPS = 1 << 53


def clean_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count whitespace-separated words."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def document_key() -> Column:
    """Return a composite ``key`` that identifies documents even with null or duplicate IDs.

    The key is never null and sorts by ``doc_id`` with nulls last. Rows with the same ID and text
    share a key and are treated as duplicate rows of one document.
    """
    is_id_null = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_id_null, "doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def filter_kept_documents(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Return one row for each document flagged as ``kept``, preserving all columns.

    ``flags`` must have ``key`` and ``kept`` for every row of ``docs``. Among duplicate rows of a
    document, the one whose JSON representation sorts first is retained.
    """
    flag_counts = flags.groupBy("key", "kept").agg(F.count("*").alias("repeats"))
    dropped_or_duplicated = store(
        flag_counts.filter("NOT kept OR repeats > 1"), repeated=F.count_if("kept")
    )
    hot_keys = HotKeys(dropped_or_duplicated.rows.select("key", "repeats"))
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    kept_docs = lookup_join(
        keyed_docs, dropped_or_duplicated.select("key"), "key", "left_anti", hot_keys
    )
    if dropped_or_duplicated.totals["repeated"]:
        duplicates = lookup_join(
            keyed_docs, dropped_or_duplicated, "key", hot=hot_keys
        ).filter("kept")
        kept_docs = kept_docs.union(
            duplicates.groupBy("key").agg(F.min_by("row", F.to_json("row")))
        )
    return kept_docs.select("row.*")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, keeping all rows if they fit."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(_SAMPLING_STEPS))
    fraction = max_rows / max(df.count(), 1)
    return (
        df.filter(hash_bucket < fraction * _SAMPLING_STEPS)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )

"""Exact deduplication of documents whose texts are identical after whitespace normalization.

Rows are grouped by a 128-bit hash of the normalized text. Texts in multi-row groups are then
compared byte for byte, so a hash collision can never drop a document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.evaluation import prevent_inlining
from linemill.llm.documents import WHITE_SPACE, document_key, filter_kept_documents
from linemill.operators.lookup import HotKeys, lookup_join, salted_join, store
from linemill.storage.scratch import materialize

# Matches any whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_WHITE_SPACE_PATTERN = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"


def normalise_white_space(text: Column) -> Column:
    """Collapse each whitespace run to one space without trimming. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITE_SPACE_PATTERN, " "
    )


def find_exact_duplicates(docs: DataFrame, hash_bits: int = 128) -> DataFrame:
    """Return ``key, doc_id, keep_id, group_size, kept, text_sha256`` for every input row.

    Each duplicate group keeps the document with the smallest ID, with nulls last and ties broken
    by a hash of the raw text. Duplicate rows of one document count toward ``group_size`` and get
    the same flag. Null and empty texts form one group. The content hash is a prefix of the
    SHA-256, and the result does not depend on ``hash_bits``.
    """
    texts = docs.select(
        document_key(),
        prevent_inlining(normalise_white_space(F.col("text"))).alias("text"),
    )
    texts = texts.withColumn("text_sha256", prevent_inlining(F.sha2("text", 256)))
    texts = texts.withColumn(
        "hash", F.unhex(F.substring("text_sha256", 1, hash_bits // 4))
    )
    doc_hashes = materialize(texts.drop("text"))
    hash_groups = store(doc_hashes.groupBy("hash").count().filter("count > 1"))
    hot_keys = HotKeys(hash_groups.rows)

    text_groups = store(
        _group_identical_texts(
            lookup_join(texts, hash_groups, "hash", "left_semi", hot_keys)
        ).drop("text")
    )
    if text_groups.count == hash_groups.count:
        return _flag_duplicates(
            lookup_join(doc_hashes, text_groups, "hash", "left", hot_keys)
        )

    # A colliding hash does not identify a row's group, so add the text to those rows' join key.
    collisions = store(text_groups.rows.groupBy("hash").count().filter("count > 1"))
    non_colliding = lookup_join(doc_hashes, collisions, "hash", "left_anti", hot_keys)
    colliding = lookup_join(texts, collisions, "hash", "left_semi", hot_keys)
    joined_on_text = salted_join(
        colliding, _group_identical_texts(colliding), ["hash", "text"]
    )
    return _flag_duplicates(
        lookup_join(non_colliding, text_groups, "hash", "left", hot_keys)
    ).union(_flag_duplicates(joined_on_text))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per duplicate group, with its columns and text unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _group_identical_texts(texts: DataFrame) -> DataFrame:
    """Group by exact text, so that partial aggregation shuffles only one copy per task."""
    canonical_key = F.min("key").alias("keeper")
    group_size = F.count("*").alias("group_size")
    return texts.groupBy("hash", "text").agg(canonical_key, group_size)


def _flag_duplicates(df: DataFrame) -> DataFrame:
    canonical_key = F.coalesce("keeper", "key")
    return df.select(
        "key",
        "key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == F.col("key")).alias("kept"),
        "text_sha256",
    )

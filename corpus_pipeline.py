"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves the input schema. See each stage's operator for how it
handles null and duplicate ids, null and empty texts, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from linemill.llm.exact_dedup import drop_exact_duplicates
from linemill.llm.near_dedup import drop_near_duplicates
from linemill.llm.queries import (
    build_packing_manifest,
    fit_toxicity_model,
    plan_weighted_mix,
)
from linemill.llm.toxicity import drop_toxic
from linemill.sources.archive import read_table
from linemill.storage.scratch import discard, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, after normalising runs of whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero to three times."""
    return plan_weighted_mix(docs).rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest of each row's chunks and their sequence positions, including repeats."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing each stage's input once it finishes."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as persist_result:
            result = persist_result(stage(spark, docs, sf_dir))
        discard(docs)
        docs = result
    return docs

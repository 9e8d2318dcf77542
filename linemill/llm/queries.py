"""Queries that run each operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import html_extraction, mixing, packing, pii, sharding, url_filter
from linemill.llm.exact_dedup import find_exact_duplicates
from linemill.llm.near_dedup import find_near_duplicates
from linemill.llm.toxicity import ToxicityModel, score_toxicity
from linemill.llm.toxicity_training import train_toxicity
from linemill.sources.archive import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its aliases."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the 25% ``held_out`` split are never used."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    terms = F.array_join(F.array_distinct("hits.term"), ",").alias("terms")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", terms
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by id, and report its shard if a 41st is added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    layout = sharding.ShardLayout()
    tree = layout.tree(NUM_SHARDS)
    shard_after_resize = sharding.shard_for_key(
        F.col("doc_id"), tree.with_shard(*layout.path(NUM_SHARDS))
    )
    return sharding.assign_shards(records, "doc_id", tree).withColumn(
        "grown_shard", shard_after_resize
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document kept among those with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document when sources get round-robin weights of 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return plan_weighted_mix(docs).shares(docs)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's unobfuscated PII spans, and list all of its ``spans``."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        F.sha2(serialize_spans(unobfuscated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    classifier = html_extraction.train_block_classifier(pages)
    texts = html_extraction.extract_main_text(pages, classifier)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labels of 75% of the documents, holding out the rest as a test set."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix whose budget is the total word count of the documents."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    return mixing.plan_mix(docs, weights, max_epochs=MAX_EPOCHS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(piece_metadata, SEQUENCE_LENGTH)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)

"""Near-duplicate detection: connected components of documents with similar shingle sets.

Sets whose sketches match in a band share an LSH bucket. Buckets are never capped in size or
exploded into all of their pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node in a bucket is compared with two pivots. This connects a cluster of near-identical
   documents of any size in linear time.
3. A bucket that still contains several components is unresolved. Nodes with too many unique
   shingles to reach the similarity threshold are pruned, which handles shared boilerplate.
4. The remaining nodes are compared exhaustively, across components only, in tiles of bounded size.

Edges are verified on the full sets, so the result equals an all-pairs comparison in every bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.graphs.components import connected_components, assign_cluster_ids, relabel
from linemill.llm.documents import document_key, filter_kept_documents, clean_text
from linemill.llm.similarity_sketch import SimilarityConfig
from linemill.llm.workers import arrow_batch_udf, prepare_workers
from linemill.operators.lookup import (
    NO_HOT_KEYS,
    HotKeys,
    Measured,
    lookup_join,
    salted_join,
    store,
)
from linemill.storage.scratch import materialize, scratch_scope

# Fixed overhead, in shingles, added to each node when sizing blocks. This bounds the number of
# comparisons per tile as well as its memory usage.
_LOAD_PER_NODE = 500


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = 250_000,
    *,
    is_sample: bool = False,
) -> DataFrame:
    """Return ``key, doc_id, n_shingles, component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest document id in the component, and that document is kept. Null
    ids sort last, and ties are broken by text hash. Duplicate rows of a document get the same
    result. A text that is null or has no words matches nothing and is kept. ``block_load`` is
    about half the number of shingles per tile and does not affect the result.

    ``is_sample`` does not affect the result either. Set it only if the document count does not grow
    with the corpus, so that broadcast joins can filter out documents that share no bucket before
    the shuffle.
    """
    prepare_workers(docs.sparkSession)
    with scratch_scope(docs.sparkSession) as retain:
        texts = docs.select(document_key(), clean_text().alias("text"))
        sketches = materialize(_compute_sketches(texts, similarity))
        candidates = _filter_lsh_candidates(sketches) if is_sample else sketches
        nodes = materialize(
            candidates.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("key"), F.first("buckets"), F.count("*"))
            .toDF("digest", "size", "key", "buckets", "copies")
            .withColumn("node", F.monotonically_increasing_id())
        )
        labels = _cluster_similar_nodes(nodes, texts, similarity, block_load)
        return retain(_flag_duplicates(sketches, nodes, labels))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_batch_udf("size long, digest binary, buckets array<long>")
    def compute_sketch(batch: pa.Array) -> Iterator[tuple]:
        for hashes in similarity.hashed_sets(batch):
            yield len(hashes), xxhash.xxh3_128_digest(hashes), similarity.buckets(
                hashes
            )

    return texts.select("key", compute_sketch("text").alias("sketch")).select(
        "key", "sketch.*"
    )


def _filter_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Keep rows that share a bucket with another row. The rest have no identical set or edge."""
    banded = sketches.select("digest", F.explode("buckets").alias("bucket"))
    shared_buckets = store(banded.groupBy("bucket").count().filter("count > 1"))
    hot_buckets = HotKeys(shared_buckets.rows)
    members = lookup_join(
        banded, shared_buckets.select("bucket"), "bucket", "left_semi", hot_buckets
    )
    return lookup_join(
        sketches, store(members.select("digest").distinct()), "digest", "left_semi"
    )


def _cluster_similar_nodes(
    nodes: DataFrame,
    all_texts: DataFrame,
    similarity: SimilarityConfig,
    block_load: int,
) -> Measured:
    """Return ``node, label`` for each node that is similar to at least one other node."""
    banded = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    # Any pivot works for near-identical texts. The smallest set works for texts sharing a passage.
    pivots = F.array(F.min("node"), F.min_by("node", "size")).alias("pivots")
    buckets = banded.groupBy("bucket").agg(pivots, F.count("*").alias("members"))
    shared_buckets = materialize(buckets.filter("members > 1"))
    hot_buckets = HotKeys(shared_buckets.select("bucket", "members"))
    members = materialize(
        salted_join(banded, shared_buckets.drop("members"), ["bucket"], hot=hot_buckets)
    )

    member_keys = store(nodes.select("key", "node").join(members, "node", "left_semi"))
    member_texts = lookup_join(
        all_texts, member_keys, "key", hot=HotKeys(nodes.select("key", "copies"))
    )
    texts = materialize(member_texts.select("node", "text").distinct())
    labels = connected_components(_find_pivot_edges(members, texts, similarity))

    non_pivots = members.filter(~F.array_contains("pivots", F.col("node"))).drop(
        "pivots"
    )
    labelled = relabel(
        non_pivots.withColumn("label", F.col("node")), "label", labels, NO_HOT_KEYS
    )
    unresolved = _filter_unresolved_buckets(labelled, hot_buckets)
    if unresolved.count:
        unresolved = _filter_unresolved_buckets(
            _prune_candidates(unresolved.rows, texts, similarity), hot_buckets
        )
    if not unresolved.count:
        return labels
    new_edges = store(_links_in_tiles(unresolved.rows, texts, similarity, block_load))
    return (
        connected_components(new_edges.rows.union(labels.rows))
        if new_edges.count
        else labels
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @arrow_batch_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> Iterator[bool]:
        return (similarity.confirms(a.as_py(), b.as_py()) for a, b in zip(left, right))

    pivot_pairs = members.select("node", F.explode("pivots").alias("pivot")).filter(
        "node <> pivot"
    )
    ordered_pairs = pivot_pairs.select(
        F.least("node", "pivot"), F.greatest("node", "pivot")
    ).toDF("a", "b")
    candidates = pairs = materialize(ordered_pairs.distinct())
    for node_col in pairs.columns:
        hot_keys = HotKeys.sampled(candidates, node_col)
        pairs = salted_join(
            pairs, texts.toDF(node_col, f"text_{node_col}"), [node_col], hot=hot_keys
        )
    return pairs.filter(is_similar("text_a", "text_b")).select("a", "b")


def _filter_unresolved_buckets(members: DataFrame, hot_buckets: HotKeys) -> Measured:
    """Keep buckets with more than one label, deduplicating buckets that have the same members.

    Each member row gets its bucket's minimum set size (``smallest``) and total ``load``, plus the
    label (``main``) and load (``main_load``) of the bucket's largest component.
    """
    members = members.select("bucket", "node", "size", "label")
    components = members.groupBy("bucket", "label").agg(
        F.min("size").alias("smallest"),
        F.sum(F.col("size") + _LOAD_PER_NODE).alias("own_load"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    buckets = components.groupBy("bucket").agg(
        F.min("smallest").alias("smallest"),
        F.sum("own_load").alias("load"),
        F.max_by("label", "own_load").alias("main"),
        F.max("own_load").alias("main_load"),
        F.bit_xor("roster").alias("roster"),
    )
    distinct_buckets = materialize(
        buckets.filter("load > main_load").dropDuplicates(["roster", "load"])
    )
    return store(
        salted_join(
            members, distinct_buckets.drop("roster"), ["bucket"], hot=hot_buckets
        )
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any other bucket member.

    The upper bound assumes a match that contains all of the node's non-unique shingles, plus only
    as many others as needed to reach the bucket's minimum set size.
    """

    @arrow_batch_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> Iterator[np.ndarray]:
        return (hashes.view(np.int64) for hashes in similarity.hashed_sets(batch))

    unique_counts = (
        texts.join(members, "node", "left_semi")
        .select("node", F.explode(hash_shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    max_intersection = F.col("size") - F.zeroifnull("own")
    min_union = F.col("size") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    members_with_counts = members.join(unique_counts, "node", "left")
    return materialize(
        members_with_counts.filter(similarity.is_reached(max_intersection, min_union))
    )


def _links_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_load: int
) -> DataFrame:
    """Split each bucket into blocks and compare every block pair (tile) that may yield a new edge.

    The largest component of a large bucket gets dedicated blocks, which do not need to be compared
    with each other.
    """

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / block_load)

    def find_tile_edges(tile_key: tuple, tile: pa.Table) -> pa.Table:
        return _compare_blocks(
            tile, tile_key[1].as_py(), tile_key[2].as_py(), similarity
        )

    is_large = F.col("load") > block_load
    in_main_block = is_large & (F.col("label") == F.col("main"))
    main_load = F.when(is_large, F.col("main_load")).otherwise(0)
    num_mixed = count_blocks(F.col("load") - main_load)
    num_main = count_blocks(main_load)
    node_hash = F.xxhash64("node")
    block = F.when(in_main_block, num_mixed + F.pmod(node_hash, num_main)).otherwise(
        F.pmod(node_hash, num_mixed)
    )
    num_partners = F.when(in_main_block, num_mixed).otherwise(num_mixed + num_main)
    return (
        members.select(
            "bucket",
            "node",
            "label",
            block.alias("block"),
            num_partners.alias("partners"),
        )
        .join(texts, "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _compare_blocks(
    tile: pa.Table, low: int, high: int, similarity: SimilarityConfig
) -> pa.Table:
    """Compare two blocks and return only the edges that merge previously separate components."""
    texts = tile["text"].combine_chunks()
    nodes, blocks, labels = (
        np.array(tile[name]) for name in ("node", "block", "label")
    )
    hashed_sets = list(similarity.hashed_sets(texts))
    sizes = np.array([len(hashes) for hashes in hashed_sets])
    offsets = np.cumsum(sizes) - sizes
    vocabulary, shingle_ids = np.unique(
        np.concatenate(hashed_sets), return_inverse=True
    )
    edges = []
    for row in np.flatnonzero(blocks == low):
        is_candidate = (blocks == high) & (labels != labels[row])
        if not is_candidate.any():
            continue
        shingle_mask = np.zeros(len(vocabulary), bool)
        shingle_mask[shingle_ids[offsets[row] : offsets[row] + sizes[row]]] = True
        intersection_sizes = np.add.reduceat(
            shingle_mask[shingle_ids], offsets, dtype=np.int64
        )
        is_similar = similarity.is_reached(
            intersection_sizes, sizes + sizes[row] - intersection_sizes
        )
        for other in np.flatnonzero(is_candidate & is_similar):
            labels_differ = labels[other] != labels[row]
            if labels_differ and similarity.confirms(
                texts[row].as_py(), texts[other].as_py()
            ):
                edges.append({"a": nodes[row], "b": nodes[other]})
                labels = np.where(labels == labels[other], labels[row], labels)
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _flag_duplicates(
    sketches: DataFrame, nodes: DataFrame, labels: Measured
) -> DataFrame:
    duplicate_nodes = nodes.join(labels.rows, "node", "left").filter(
        "label IS NOT NULL OR copies > 1"
    )
    labelled = duplicate_nodes.select(
        F.struct("key", "digest"), F.coalesce("label", "node")
    )
    clusters = assign_cluster_ids(labelled.toDF("member", "label"), "member", "first")
    canonical_keys = store(
        clusters.select("member.digest", F.col("first.key").alias("keeper"))
    )
    hot_digests = HotKeys(nodes.select("digest", "copies"))
    canonical_key = F.coalesce("keeper", "key")
    return lookup_join(
        sketches.drop("buckets"), canonical_keys, "digest", "left", hot_digests
    ).select(
        "key",
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )

"""Tests that keys are distributed by shard weight and reassigned only where weights change."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linemill.llm import queries
from linemill.llm.sharding import (
    ShardLayout,
    Node,
    assign_shards,
    shard_for_key,
    write_shards,
)
from tests.llm import corpus
from tests.llm.corpus import SAMPLE_DIR, documents, generate_text, read_sample_rows
from tests.support import get_executed_plan, collect_sorted_rows, settings

NUM_KEYS = 40_000


def get_shard_assignments(spark, *trees):
    return collect_sorted_rows(
        spark.range(NUM_KEYS).select(
            *(shard_for_key(F.col("id"), tree) for tree in trees)
        )
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_follows_weights_at_every_level(spark):
    east_region = Node.over(
        0, Node.over(0, Node(0, 1), Node(1, 3)), Node.over(1, Node(2, 2))
    )
    tree = Node.over(0, east_region, Node.over(1, Node.over(2, Node(3, 4))))
    counts = Counter(shard for (shard,) in get_shard_assignments(spark, tree))
    assert [counts[n] / NUM_KEYS for n in range(4)] == pytest.approx(
        [0.1, 0.3, 0.2, 0.4], abs=0.01
    )


@pytest.mark.parametrize(
    ("shards", "share"), [(40, 1 / 41), (35, 5 / 35 / 6), (42, 2 / 42 / 3)]
)
def test_adding_shard_moves_keys_only_to_new_shard(spark, shards, share):
    tree = ShardLayout().tree(shards)
    assignments = get_shard_assignments(
        spark, tree, tree.with_shard(*ShardLayout().path(shards))
    )
    destinations = [after for before, after in assignments if before != after]
    assert set(destinations) == {shards}
    assert len(destinations) / NUM_KEYS == pytest.approx(share, rel=0.15)


def test_increasing_region_weight_moves_keys_only_to_that_region(spark):
    tree = ShardLayout().tree(40)
    assignments = get_shard_assignments(
        spark, tree, tree.with_shard(0, 0, 40, weight=5).rebalanced()
    )
    assert {after for before, after in assignments if before != after} == {
        *range(10),
        40,
    }


def test_invalid_trees_raise_value_error(spark):
    with pytest.raises(ValueError, match="positive"):
        Node(0, 0)
    with pytest.raises(ValueError, match="no rack"):
        shard_for_key(F.col("id"), Node.over(0, Node(0)))
    with pytest.raises(ValueError, match="twice"):
        shard_for_key(F.col("id"), ShardLayout().tree(10).with_shard(0, 1, 0))


@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_rows_get_unique_slots_and_hot_key_spans_partitions(spark):
    rows = (
        [(7, "same")] * 300
        + [(None, "no id")] * 3
        + [(1, None), (2, ""), (3, generate_text(50_000, 1))]
    )
    docs_df = documents(spark, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(
            docs_df.withColumn("slot", F.lit("old")), "doc_id", ShardLayout().tree(4)
        )
        result_rows = sharded_df.select(
            "doc_id", "shard", "slot", F.spark_partition_id()
        ).collect()
    assert_contiguous_slots(result_rows)
    assert len(result_rows) == len(rows)
    assert len({(row.doc_id, row.shard) for row in result_rows}) == 5
    assert max(Counter(row[-1] for row in result_rows).values()) < 150
    corpus.assert_extra_columns_preserved(sharded_df.drop("shard", "slot"), docs_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = documents(spark, [generate_text(5, n) for n in range(50)]).select(
        "doc_id", "text"
    )
    write_shards(docs_df, "doc_id", ShardLayout().tree(3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs_df)
    assert_contiguous_slots(written_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, []), "doc_id", ShardLayout().tree(2)).count()
        == 0
    )


def test_sample_shard_assignment_is_independent_of_partitioning(spark):
    sharded_df = queries.document_shards(spark, SAMPLE_DIR)
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows("documents")
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert not re.search("SinglePartition|Python", get_executed_plan(sharded_df))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(queries.document_shards(spark, SAMPLE_DIR).collect()) == sorted(
            rows
        )

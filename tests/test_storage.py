"""Tests for scratch storage and crash-safe tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from linemill.storage import versioned
from linemill.storage.keyed import KeyedTable
from linemill.storage.scratch import (
    CHECKPOINT_SETTING,
    discard,
    materialize,
    scratch_path,
    scratch_scope,
)
from linemill.storage.versioned import VersionedTable
from tests.support import create_df, collect_sorted_rows, stopped_before_commit


def get_input_files(df):
    return [Path(file.removeprefix("file:")) for file in df.inputFiles()]


def create_mock_session(spark, master, checkpoint_dir):
    checkpoint_dirs = [None]
    spark_context = Mock(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    conf = {CHECKPOINT_SETTING: checkpoint_dir}
    return Mock(conf=conf, sparkContext=spark_context, _jvm=spark._jvm, _jsc=spark._jsc)


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    path = scratch_path(create_mock_session(spark, "yarn", str(tmp_path)), "rows")
    assert Path(path).is_relative_to(tmp_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(create_mock_session(spark, "yarn", None), "rows")


def test_local_session_creates_checkpoint_dir_when_unset(spark):
    session = create_mock_session(spark, "local[2]", None)
    path = scratch_path(session, "rows")
    assert Path(path).is_relative_to(session.sparkContext.getCheckpointDir())


def test_materialized_dataframe_is_computed_once(spark):
    df = materialize(spark.range(3).select(F.current_timestamp().alias("computed_at")))
    assert collect_sorted_rows(df) == collect_sorted_rows(df)
    assert materialize(df) is df


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope(spark) as retain:
        scoped_df = materialize(spark.range(2))
        retained_df = retain(scoped_df)
    after_df = materialize(spark.range(3))
    assert not any(map(Path.exists, get_input_files(scoped_df)))
    assert (before_df.count(), retained_df.count(), after_df.count()) == (1, 2, 3)


def test_discard_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(2))
    discard(external_df)
    discard(scratch_df)
    assert all(map(Path.exists, get_input_files(external_df)))
    assert not any(map(Path.exists, get_input_files(scratch_df)))


def test_replace_accepts_dataframe_derived_from_same_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")), {"step": 3})
    reopened = VersionedTable(spark, str(tmp_path))
    assert (collect_sorted_rows(reopened.read()), reopened.notes) == (
        [(10,), (10,), (11,)],
        {"step": 3},
    )
    assert collect_sorted_rows(snapshot_df) == [(0,), (0,), (1,)]
    assert len(reopened.unused_folders()) == 2


@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.replace])
def test_interrupted_write_preserves_last_committed_version(spark, tmp_path, write):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1), {"step": 1})
    with stopped_before_commit(tmp_path):
        write(VersionedTable(spark, str(tmp_path)), spark.range(5), {"step": 2})
    table = VersionedTable(spark, str(tmp_path))
    assert (collect_sorted_rows(table.read()), table.notes) == ([(0,)], {"step": 1})


def test_append_requires_same_columns_in_any_order(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(create_df(spark, key=["a"], n=[1]))
    table.append(create_df(spark, n=[2], key=["b"]))
    with pytest.raises(ValueError, match="other columns"):
        table.append(create_df(spark, key=["c"]))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_writer = VersionedTable(spark, str(tmp_path))
    other_writer = VersionedTable(spark, str(tmp_path))
    other_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(2))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


@pytest.mark.usefixtures("as_if_huge")
def test_large_table_is_compacted_only_when_pending_rows_reach_threshold(
    spark, tmp_path
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), sum_by_id)
    part_counts = []
    for num_keys in (5000, 1, 2, 4000, 3):
        table.upsert(spark.range(num_keys).withColumn("n", F.lit(1)), {})
        part_counts.append(len(VersionedTable(spark, str(tmp_path)).part_sizes))
        assert collect_sorted_rows(table.read().filter("id = 0")) == [
            (0, len(part_counts))
        ]
    assert part_counts == [1, 2, 3, 4, 1]


@pytest.mark.parametrize("partition_by", [(), ("odd",)])
def test_repeated_appends_do_not_exceed_max_parts(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 4)
    table = VersionedTable(spark, str(tmp_path))
    for n in range(9):
        table.append(
            spark.range(n, n + 1).selectExpr("id", "id % 2 AS odd"), None, partition_by
        )
        assert len(table.part_sizes) <= 4
    assert collect_sorted_rows(table.read()) == [(n, n % 2) for n in range(9)]

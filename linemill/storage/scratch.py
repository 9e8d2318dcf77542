"""Intermediate results, stored in the cluster's shared checkpoint directory.

They do not depend on executor-local disk or memory, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from linemill.storage.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BUCKET_LIMIT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)

_app_scratch_dirs: dict[str, str] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_current_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    return f"{_current_scope_dir.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def app_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that persists until application exit, regardless of scope."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Create a dedicated scratch directory for the context, and delete it on exit.

    Yields a function like :func:`materialize` for results that must outlive the scope.
    """
    app_dir = _get_app_scratch_dir(spark)
    outer_scope_dir = _current_scope_dir.get() or app_dir
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as scope_dir:
        reset_token = _current_scope_dir.set(scope_dir)
        try:
            yield partial(_write_table, outer_scope_dir)
        finally:
            _current_scope_dir.reset(reset_token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space once and read it back, truncating its lineage."""
    if rows in _cleanup_callbacks:
        return rows
    return _write_table(
        _current_scope_dir.get() or _get_app_scratch_dir(rows.sparkSession), rows
    )


def discard(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. No-op for any other DataFrame."""
    if df in _cleanup_callbacks:
        _cleanup_callbacks.pop(df)()


def materialize_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``keys``, so later joins on them need not shuffle it.

    Spark stores bucketing metadata only in the catalog, so the table is registered just long
    enough to be read. Its files persist until the application exits.
    """
    spark = rows.sparkSession
    num_buckets = min(
        int(spark.conf.get(setting)) for setting in _BUCKET_LIMIT_SETTINGS
    )
    table_name = f"linemill_bucketed_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=app_scratch_path(spark, "bucketed")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _write_table(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/table-{uuid.uuid4().hex}"
    cleanup = FileSystem(rows.sparkSession, path).remover_of_new(path)
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    if shared_dir not in _app_scratch_dirs:
        _app_scratch_dirs[shared_dir] = FileSystem(spark, shared_dir).folder_until_exit(
            shared_dir
        )
    return _app_scratch_dirs[shared_dir]


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linemill-"))
    return sc.getCheckpointDir()

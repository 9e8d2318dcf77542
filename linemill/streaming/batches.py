"""File stream sources and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from linemill.sources.archive import LINE_SCHEMA
from linemill.storage.keyed import CombineFn, KeyedTable
from linemill.storage.scratch import scratch_scope
from linemill.storage.versioned import CommitMetadata, VersionedTable


def watch_text_files(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Recursively stream the text files under ``folder`` as a single ``line`` column."""
    return (
        _build_stream_reader(spark, max_files)
        .text(folder)
        .withColumnRenamed("value", "line")
    )


def watch_line_table(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Recursively stream the line-table Parquet files under ``folder``."""
    return _build_stream_reader(spark, max_files).schema(LINE_SCHEMA).parquet(folder)


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints in ``folder``, next to its output tables."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.foreachBatch(process_with_cleanup)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def has_deterministic_order(batch_df: DataFrame) -> bool:
    """Return whether Spark guarantees a stable row order: true for file scans, not shuffles."""
    level = batch_df._jdf.queryExecution().toRdd().outputDeterministicLevel()
    return level.toString() == "DETERMINATE"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> VersionedTable:
    """Append rows unless this batch is already committed, and return the table."""
    table = VersionedTable(rows.sparkSession, path)
    if _is_new_batch(table.notes, batch_id):
        table.append(rows, {"last_batch": batch_id}, partition_by)
    return table


def upsert_batch(rows: DataFrame, path: str, batch_id: int, combine: CombineFn) -> None:
    """Upsert rows into a keyed table unless this batch is already committed."""
    table = KeyedTable(rows.sparkSession, path, combine)
    if _is_new_batch(table.notes, batch_id):
        table.upsert(rows, {"last_batch": batch_id})


def _is_new_batch(metadata: CommitMetadata, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed.

    Only the latest batch is ever retried. Any other out-of-sequence ID raises an error, since it
    would lose or duplicate rows.
    """
    last_batch_id = metadata.get("last_batch", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise ValueError(
            f"the checkpoint is at batch {batch_id} and the table at {last_batch_id}; "
            "they do not belong together"
        )
    return batch_id > last_batch_id


def _build_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which could drop late files.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

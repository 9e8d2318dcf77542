"""Line tables: the Parquet archive of delivered text files, with one row per line."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.times import format_sql_dates
from linemill.sources.sinks import write_lines
from linemill.sources.text import Paths, read_numbered_lines
from linemill.storage.filesystem import FileSystem
from linemill.storage.scratch import scratch_path, scratch_scope

LINE_SCHEMA = "line_id bigint, file_name string, delivered_on date, line string"
LINE_COLUMNS = ("line_id", "file_name", "delivered_on", "line")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a line table from ``data_dir``. The explicit schema avoids a schema inference job."""
    return (
        spark.read.schema(LINE_SCHEMA)
        .parquet(table_path(data_dir, name))
        .select(*LINE_COLUMNS)
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the line table at ``archive``. Filtering on ``delivered_on`` prunes partitions."""
    lines_df = spark.read.schema(LINE_SCHEMA).parquet(archive)
    if "delivery" in lines_df.columns:
        lines_df = lines_df.withColumn("delivered_on", F.col("delivery").cast("date"))
    return lines_df.select(*LINE_COLUMNS)


def archive_delivery(
    spark: SparkSession, inputs: Paths, archive: str, delivered_on: date
) -> None:
    """Append one day's text files to a line table, continuing from its highest ``line_id``.

    Raises ``FileExistsError`` if the partition for that date already exists.
    """
    fs = FileSystem(spark, archive)
    max_line_id = 0
    if fs.names_in(archive):
        max_line_id = read_archive(spark, archive).agg(F.max("line_id")).first()[0] or 0
    with fs.publishing(
        delivery_path(archive, delivered_on)
    ) as staging_path, scratch_scope(spark):
        lines_df = read_numbered_lines(spark, inputs).withColumns(
            {
                "line_id": F.col("line_id") + max_line_id,
                "delivered_on": F.lit(delivered_on),
            }
        )
        lines_df.select(*LINE_COLUMNS).write.parquet(staging_path)


def delivery_path(archive: str, delivery_date: date) -> str:
    """Return the archive's partition path for a delivery date."""
    return f"{archive}/delivery={delivery_date}"


def restore_files(lines_df: DataFrame) -> str:
    """Write archived lines to text files in scratch space, and return the output directory."""
    output_dir = scratch_path(lines_df.sparkSession, "files")
    write_lines(lines_df, output_dir)
    return output_dir


def restore_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Restore an entire line table as text files, and return the output directory."""
    return restore_files(read_line_table(spark, data_dir, name))


def split_deliveries(
    lines_df: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those delivered before ``cutoff_date`` and those on or after it."""
    is_earlier = F.col("delivered_on") < F.lit(cutoff_date)
    return lines_df.filter(is_earlier), lines_df.filter(~is_earlier)


def list_delivery_dates(lines_df: DataFrame) -> list[date]:
    """Return the sorted, distinct delivery dates. One row per day is small enough to collect."""
    return sorted(
        row.delivered_on for row in lines_df.select("delivered_on").distinct().collect()
    )


def is_delivered_on(dates: Iterable[date]) -> Column:
    """Return a predicate matching the given delivery dates. It can be pushed down to Parquet."""
    date_literals = format_sql_dates(dates)
    return (
        F.expr(f"delivered_on IN ({date_literals})") if date_literals else F.lit(False)
    )

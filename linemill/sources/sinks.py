"""Writers for text files. Each commits atomically and fails if the output path already exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linemill.functions.text import NULL_MARKER
from linemill.operators.routing import RoutingRules, partition_by_rules
from linemill.storage.filesystem import FileSystem

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# monotonically_increasing_id() stores the row number within each partition in the lower 33 bits.
_IS_FIRST_ROW_IN_PARTITION = "monotonically_increasing_id() % shiftleft(1L, 33) = 0"


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column as text lines, with one file per partition, preserving row order."""
    with FileSystem(df.sparkSession, path).publishing(path) as staging_path:
        _write_text(df, F.col(column), staging_path)


def write_kv_text(df: DataFrame, path: str) -> None:
    """Write all columns as unquoted, tab-separated lines, encoding nulls as ``\\N``."""
    write_lines(df.select(_tab_separated(df.columns).alias("line")), path)


def write_routed_files(
    df: DataFrame, path: str, key: str, routing: RoutingRules
) -> None:
    """Write exactly one sorted, tab-separated file per output, including empty outputs.

    File ``part-0000N`` holds output N and is written by a single task, so this is intended for
    aggregated results. Use :func:`write_routed_folders` for raw rows.
    """
    routed_df = partition_by_rules(df, key, routing).sortWithinPartitions(key)
    fs = FileSystem(df.sparkSession, path)
    with fs.publishing(path) as staging_path:
        _write_text(routed_df, _tab_separated(df.columns), staging_path)
        written_outputs = {
            int(name.split("-")[1]) for name in fs.names_in(staging_path)
        }
        for output_no in set(range(routing.outputs)) - written_outputs:
            fs.write_text(f"{staging_path}/part-{output_no:05d}-empty.txt", "")


def routed_file_no() -> Column:
    """Extract the output number from the name of a file written by :func:`write_routed_files`."""
    return F.regexp_extract("_metadata.file_name", r"\Apart-(\d+)", 1).cast("int")


def write_routed_folders(
    df: DataFrame, path: str, key: str, routing: RoutingRules
) -> None:
    """Write ``line`` to one ``output_no=N`` directory per output, each file sorted by ``key``.

    Every task writes its own files for each output, so there is no shuffle and a skewed output
    does not become a bottleneck.
    """
    output_no = F.col("output_no")
    routed_df = df.withColumn("output_no", routing.output_no(F.col(key)))
    # The rare lines that start with a byte order mark (BOM) go to separate files; see _write_text.
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    bom_observation = Observation()
    observed_df = routed_df.observe(
        bom_observation, F.collect_set(F.when(has_bom, output_no)).alias("outputs")
    )
    sorted_df = observed_df.filter(~has_bom).sortWithinPartitions(output_no, key)
    fs = FileSystem(df.sparkSession, path)
    with fs.publishing(path) as staging_path:
        sorted_df.select(output_no, "line").write.partitionBy("output_no").text(
            staging_path
        )
        for output_index in range(routing.outputs):
            partition_dir = f"{staging_path}/output_no={output_index}"
            if output_index in bom_observation.get["outputs"]:
                bom_df = routed_df.filter(has_bom & (output_no == output_index))
                _write_text(
                    bom_df.sortWithinPartitions(key), F.col("line"), partition_dir
                )
            elif not fs.exists(partition_dir):
                fs.write_text(f"{partition_dir}/part-00000-empty.txt", "")


def _tab_separated(columns: Sequence[str]) -> Column:
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER)) for name in columns
    )
    return F.concat_ws("\t", *fields)


def _write_text(df: DataFrame, line_expr: Column, folder: str) -> None:
    prepare_text_lines(df, line_expr).write.mode("append").option(
        "maxRecordsPerFile", 0
    ).text(folder)


def prepare_text_lines(df: DataFrame, line_expr: Column) -> DataFrame:
    """Build a ``line`` column that round-trips exactly when written as one file per partition.

    Nulls and embedded line breaks raise an error. Readers strip a byte order mark (BOM) from the
    start of a file, so an extra BOM is prepended if a partition's first line starts with one.
    """
    return df.select(
        line_expr.alias("line"), F.expr(_IS_FIRST_ROW_IN_PARTITION).alias("opens_file")
    ).selectExpr(
        rf"""
        CASE
            WHEN line IS NULL OR contains(line, '\n') OR contains(line, '\r')
                THEN raise_error(format_string('not a single line: %s', line))
            WHEN opens_file AND startswith(line, '{_BYTE_ORDER_MARK}')
                THEN '{_BYTE_ORDER_MARK}' || line
            ELSE line
        END AS line
        """
    )

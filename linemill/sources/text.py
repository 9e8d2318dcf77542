"""Readers for text files with LF or CRLF endings. A path may be a file, a directory or a glob."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import NULL_MARKER, split_fields
from linemill.operators.ordering import number_rows
from linemill.operators.records import project_fields, with_attribute_map

Paths = str | list[str]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one ``line`` per row, including blank lines."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``line_id, file_name, line``, numbering lines from 1 across files in path order."""
    lines_df = read_lines(spark, paths).select(
        "line",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    escaped_name = F.replace(
        F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return number_rows(lines_df, ["file", "split_start"], "line_id").select(
        "line_id", F.url_decode(escaped_name).alias("file_name"), "line"
    )


def read_delimited(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    *,
    sep: str = ",",
    strict: bool = False,
) -> DataFrame:
    """Read the leading fields of each line as strings, with no quoting, trimming or header.

    Extra fields are ignored. Missing fields are null, or raise an error if ``strict`` is set.
    """
    positions = {name: position for position, name in enumerate(columns)}
    fields_df = project_fields(
        read_lines(spark, paths), positions, sep=sep, strict=strict
    )
    return fields_df.select(*columns)


def read_xml_rows(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parse one XML element per line into an ``attributes`` map, empty for unparseable lines."""
    return with_attribute_map(read_lines(spark, paths)).select("attributes")


def read_kv_text(
    spark: SparkSession, paths: Paths, key: str, value_types: Mapping[str, str]
) -> DataFrame:
    """Read ``key<TAB>value...`` lines; ``value_types`` maps each value column to its SQL type."""
    return read_lines(spark, paths).select(*parse_kv_columns(key, value_types))


def parse_kv_columns(key: str, value_types: Mapping[str, str]) -> list[Column]:
    """Parse a tab-separated ``line`` from the right, so that the key may contain tabs."""
    line = F.col("line")
    values_text = F.substring_index(line, "\t", -len(value_types))
    fields = split_fields(values_text, "\t")
    return [
        F.left(line, F.length(line) - F.length(values_text) - 1).alias(key),
        *(
            F.nullif(fields[position], F.lit(NULL_MARKER)).cast(sql_type).alias(name)
            for position, (name, sql_type) in enumerate(value_types.items())
        ),
    ]

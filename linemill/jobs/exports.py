"""Jobs that export full datasets as text files for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.layouts.football import parse_player_fields
from linemill.layouts.forum import parse_comment_records
from linemill.operators.ordering import sort_by_key
from linemill.operators.routing import RoutingRules
from linemill.sources.sinks import write_kv_text, write_routed_folders
from linemill.sources.text import parse_kv_columns, read_numbered_lines
from linemill.storage.filesystem import FileSystem
from linemill.storage.scratch import materialize, scratch_scope


def export_routed_players(lines: DataFrame, output: str, routing: RoutingRules) -> None:
    """Write every raw player line unchanged, partitioned into directories by nationality."""
    write_routed_folders(parse_player_fields(lines), output, "nationality", routing)


def read_routed_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a routed export as ``output_no, line``."""
    lines = spark.read.schema("value string, output_no int").text(path)
    return lines.select("output_no", F.col("value").alias("line"))


def export_comments_by_user(lines: DataFrame, output: str) -> None:
    """Write user_id<TAB>line_id for every record, globally sorted across the output files.

    The line id is part of the sort key, so a high-volume user can span several files rather than
    skew one. A sort scans its input twice; materializing the two columns first avoids reparsing.
    """
    FileSystem(lines.sparkSession, output).require_absent(output)
    with scratch_scope(lines.sparkSession):
        sort_keys = materialize(
            parse_comment_records(lines).select("user_id", "line_id")
        )
        write_kv_text(sort_by_key(sort_keys, "user_id", "line_id"), output)


def read_comment_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a sorted export as ``line_id, user_id, place``; ``place`` is the 1-based row number."""
    lines = read_numbered_lines(spark, path).withColumnRenamed("line_id", "place")
    parsed = lines.select("place", *parse_kv_columns("user_id", {"line_id": "bigint"}))
    return parsed.select("line_id", "user_id", "place")

"""Single-input, file-to-file aggregation jobs and readers for their output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.times import format_timestamp
from linemill.layouts.football import parse_players
from linemill.layouts.forum import parse_comment_records
from linemill.operators.aggregates import count_by_key, min_max_count, word_count
from linemill.operators.ordering import sort_by_key
from linemill.operators.records import union_inputs
from linemill.operators.routing import RoutingRules
from linemill.sources.sinks import routed_file_no, write_kv_text, write_routed_files
from linemill.sources.text import Paths, read_kv_text, read_lines

# Map a key's first letter to an output number. K matches both rules; the first takes precedence.
FIRST_LETTER_RULES = (("[A-K].*", 1), ("[K-Z].*", 2))
FIRST_LETTER_ROUTING = RoutingRules(FIRST_LETTER_RULES, outputs=2)


def count_tokens(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Count trimmed, case-insensitive comma-separated tokens and write sorted word<TAB>n lines."""
    save_token_counts(read_lines(spark, inputs), output)


def save_token_counts(lines: DataFrame, output: str) -> None:
    """Like :func:`count_tokens`, but take a DataFrame of lines instead of input paths."""
    write_kv_text(sort_by_key(word_count(lines), "word"), output)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved token counts as ``word, n``."""
    return read_kv_text(spark, path, "word", {"n": "bigint"})


def merge_token_counts(
    spark: SparkSession, saved: Mapping[str, str], output: str
) -> DataFrame:
    """Sum saved token counts without reprocessing the raw files.

    ``saved`` maps each source name to its result directory. Totals are written to ``output`` in the
    same format. Returns the breakdown: ``word``, an ``n_<name>`` column per source, and ``n``.
    """
    counts = union_inputs(
        {name: read_token_counts(spark, path) for name, path in saved.items()}
    )
    per_source_sums = (
        F.sum(F.when(F.col("origin") == name, F.col("n")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in saved
    )
    breakdown = counts.groupBy("word").agg(*per_source_sums, F.sum("n").alias("n"))
    write_kv_text(sort_by_key(breakdown.select("word", "n"), "word"), output)
    return breakdown


def summarise_users(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write each commenter's first and last timestamps and record count, sorted by user id."""
    summary = min_max_count(
        parse_comment_records(read_lines(spark, inputs)), "user_id", "created_at"
    )
    formatted_timestamps = {
        name: format_timestamp(F.col(name)) for name in ("first_seen", "last_seen")
    }
    write_kv_text(
        sort_by_key(summary, "user_id").withColumns(formatted_timestamps), output
    )


def read_user_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved user summary as ``user_id, first_seen, last_seen, n``, with string timestamps."""
    value_types = {"first_seen": "string", "last_seen": "string", "n": "bigint"}
    return read_kv_text(spark, path, "user_id", value_types)


def count_nationalities(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    strict: bool = True,
    routing: RoutingRules = FIRST_LETTER_ROUTING,
) -> None:
    """Write sorted player counts per nationality, by default A-K to file 1 and L-Z to file 0.

    If ``strict``, a line without a nationality field fails the job; otherwise it is skipped.
    """
    counts = count_by_key(
        parse_players(read_lines(spark, inputs), strict=strict), "nationality"
    )
    write_routed_files(counts, output, "nationality", routing)


def read_nationality_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved nationality counts as ``nationality, n, file_no``."""
    counts = read_kv_text(spark, path, "nationality", {"n": "bigint"})
    return counts.withColumn("file_no", routed_file_no())

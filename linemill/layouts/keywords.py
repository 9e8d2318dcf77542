"""Parsers for comma-separated keyword lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.evaluation import prevent_inlining
from linemill.functions.text import normalize_token, split_fields


def parse_word_lists(lines: DataFrame) -> DataFrame:
    """Add a sorted ``words`` array of each line's non-empty keywords, keeping duplicates."""
    words = F.array_remove(
        F.transform(split_fields(F.col("line")), normalize_token), ""
    )
    return lines.withColumn("words", prevent_inlining(F.sort_array(words)))


def parse_word_sets(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_word_lists`, but deduplicate the words within each line."""
    return parse_word_lists(lines).withColumn("words", F.array_distinct("words"))

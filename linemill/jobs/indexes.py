"""Persistent indexes that map tokens and users to the delivered files containing them."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.deliveries import append_deliveries, get_merged_dates
from linemill.layouts.forum import parse_comment_records, parse_comments_for_users
from linemill.layouts.keywords import parse_word_lists
from linemill.operators.bloom import DEFAULT_FALSE_POSITIVE_RATE
from linemill.operators.bloom_index import FileIndex
from linemill.operators.lookup import lookup_join, store
from linemill.sources.archive import is_delivered_on
from linemill.storage.versioned import VersionedTable

# File name lists up to this size are pushed down to the scan. Larger ones are joined after it.
_SCAN_FILTER_BYTES = 1 << 19


def index_tokens(lines: DataFrame, table: str) -> None:
    """Add new keyword deliveries to an inverted index with one compact row per token and file."""

    def build_postings(new_lines: DataFrame) -> DataFrame:
        previous_word = F.get("words", F.col("position") - 1)
        is_first_in_line = ~previous_word.eqNullSafe(F.col("word"))
        return (
            parse_word_lists(new_lines)
            .select(
                "file_name", "words", F.posexplode("words").alias("position", "word")
            )
            .groupBy("word", "file_name")
            .agg(F.count("*").alias("n"), F.count_if(is_first_in_line).alias("n_lines"))
        )

    append_deliveries(lines, table, build_postings)


def read_token_index(spark: SparkSession, table: str) -> DataFrame:
    """Return the occurrence count ``n``, ``n_lines`` and sorted ``file_names`` for each ``word``.

    File names are collected into an array only at read time, so row size grows with the number of
    files and never with the number of occurrences.
    """
    postings = VersionedTable(spark, table).read()
    return postings.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.sum("n_lines").alias("n_lines"),
        F.sort_array(F.collect_set("file_name")).alias("file_names"),
    )


def index_commenters(
    lines: DataFrame, table: str, rate: float = DEFAULT_FALSE_POSITIVE_RATE
) -> None:
    """Index new comment deliveries with one Bloom filter of user ids per file."""
    index = FileIndex("user_id", rate)
    append_deliveries(
        lines,
        table,
        lambda new_lines: index.build(parse_comment_records(new_lines)),
        parameters=asdict(index),
    )


def find_candidate_files(
    spark: SparkSession, table: str, user_ids: Sequence[str]
) -> DataFrame:
    """Return ``user_id, file_name, must_read`` for a small set of users, reading only the index."""
    return _search_index(VersionedTable(spark, table), user_ids)


def find_comments(lines: DataFrame, table: str, user_ids: Sequence[str]) -> DataFrame:
    """Return all records for a small set of users, using the index to prune files.

    Deliveries that are not yet indexed are scanned in full, so a stale index never drops records.
    """
    index_table = VersionedTable(lines.sparkSession, table)
    index_hits = (
        _search_index(index_table, user_ids)
        .filter("must_read")
        .select("file_name", "must_read")
    )
    candidate_files = store(index_hits.distinct())
    is_unindexed = ~is_delivered_on(get_merged_dates(index_table.notes))
    if candidate_files.size <= _SCAN_FILTER_BYTES:
        file_names = [row.file_name for row in candidate_files.rows.collect()]
        lines = lines.filter(F.col("file_name").isin(file_names) | is_unindexed)
    else:
        flagged = lookup_join(lines, candidate_files, "file_name", "left")
        lines = flagged.filter(F.col("must_read") | is_unindexed)
    return parse_comments_for_users(lines, user_ids).select(
        "user_id", "file_name", "line_id", "created_at"
    )


def _search_index(index_table: VersionedTable, user_ids: Sequence[str]) -> DataFrame:
    filters = index_table.read()
    return FileIndex(**index_table.notes["parameters"]).search(filters, user_ids)

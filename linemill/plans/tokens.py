"""Queries over lists of comma-separated keywords."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.counts import (
    count_tokens,
    merge_token_counts,
    read_token_counts,
    save_token_counts,
)
from linemill.jobs.indexes import index_tokens, read_token_index
from linemill.jobs.sketches import estimate_token_counts, sketch_tokens
from linemill.layouts.keywords import parse_word_sets
from linemill.operators.aggregates import count_by_key
from linemill.operators.cooccurrence import find_frequent_itemsets, find_frequent_pairs
from linemill.operators.ordering import top_per_group
from linemill.operators.records import explode_words
from linemill.plans.cutoffs import MID_YEAR
from linemill.sources.archive import read_line_table, restore_table, split_deliveries
from linemill.storage.scratch import scratch_path, scratch_scope


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in the keyword files, write the counts as sorted text, and read them back.

    Case and surrounding whitespace are ignored. Empty tokens are counted unless they are trailing.
    """
    output_path = scratch_path(spark, "token-counts")
    with scratch_scope(spark):
        count_tokens(spark, restore_table(spark, data_dir, "token_lines"), output_path)
    return read_token_counts(spark, output_path)


def token_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens for each half of the year, then merge the two text outputs.

    The merge reads only the saved counts. A word missing from one half gets a count of 0 for it.
    """
    half_year_dfs = split_deliveries(_read_token_lines(spark, data_dir), MID_YEAR)
    count_paths = {name: scratch_path(spark, name) for name in ("earlier", "later")}
    for lines_df, output_path in zip(half_year_dfs, count_paths.values()):
        save_token_counts(lines_df, output_path)
    return merge_token_counts(spark, count_paths, scratch_path(spark, "merged"))


def top_tokens_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent non-empty tokens per delivery.

    Ties are broken by token in ascending order, so ``place`` is unique within a delivery.
    """
    words_df = explode_words(_read_token_lines(spark, data_dir)).filter(
        F.col("word") != ""
    )
    counts_df = count_by_key(words_df, "delivered_on", "word")
    top_df = top_per_group(counts_df, "delivered_on", [F.desc("n"), "word"], k=20)
    return top_df.select("delivered_on", "place", "word", "n")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of non-empty tokens: occurrence count, line count and file names."""
    index_path = scratch_path(spark, "token-index")
    index_tokens(_read_token_lines(spark, data_dir), index_path)
    return read_token_index(spark, index_path)


def token_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and lift of token pairs that co-occur in at least two lines.

    ``lift`` is ``n`` divided by the expected co-occurrence count if the tokens were independent.
    """
    pairs_df = find_frequent_pairs(
        parse_word_sets(_read_token_lines(spark, data_dir)), "words"
    )
    return pairs_df.withColumnsRenamed({"item_a": "word_a", "item_b": "word_b"})


def frequent_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent token sets with a minimum support of both 10 lines and 0.5% of lines.

    ``words`` holds the sorted, comma-separated tokens, and ``n`` is the set's line count.
    """
    word_sets_df = parse_word_sets(_read_token_lines(spark, data_dir))
    return find_frequent_itemsets(
        word_sets_df, "words", min_rows=10, min_share=Fraction(1, 200)
    ).select(
        F.array_join("items", ",").alias("words"), F.size("items").alias("n_words"), "n"
    )


def token_frequency_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a fixed-size sketch per delivery, and estimate token counts from the merged sketches.

    Estimates never undercount, and rarely overcount by more than 0.01% of the total token count.
    """
    sketch_path = scratch_path(spark, "token-sketches")
    lines_df = _read_token_lines(spark, data_dir)
    sketch_tokens(lines_df, sketch_path)
    return estimate_token_counts(explode_words(lines_df), sketch_path)


def _read_token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "token_lines")

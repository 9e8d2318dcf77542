"""Persistent fixed-size sketches that estimate counts without rescanning the raw lines."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.times import utc_month
from linemill.jobs.deliveries import append_deliveries, upsert_deliveries
from linemill.layouts.forum import parse_timestamped_comments
from linemill.operators.aggregates import count_by_key
from linemill.operators.records import explode_words
from linemill.operators.sketches import CountMin, distinct_sketch
from linemill.storage.keyed import KeyedTable
from linemill.storage.versioned import VersionedTable

# With 99.5% probability, a token is overcounted by at most 0.01% of the total token count.
TOKEN_SKETCH = CountMin.sized_for(error=0.0001, miss_rate=0.005)


def sketch_monthly_users(lines: DataFrame, table: str) -> None:
    """Maintain a HyperLogLog sketch of commenters per UTC month, for sizing Bloom filters."""

    def build_sketches(new_lines: DataFrame) -> DataFrame:
        return (
            parse_timestamped_comments(new_lines)
            .groupBy(utc_month(F.col("created_at")).alias("month"))
            .agg(F.count("*").alias("n"), distinct_sketch("user_id").alias("users"))
            .select(
                F.substring_index(F.col("month").cast("string"), "-", 2), "n", "users"
            )
            .toDF("period", "n", "users")
        )

    upsert_deliveries(lines, table, build_sketches, _merge_periods)


def estimate_monthly_users(spark: SparkSession, table: str) -> DataFrame:
    """Return ``period, n, users_estimate`` for each month (yyyy-MM), plus an ``all`` total row."""
    monthly = KeyedTable(spark, table, _merge_periods).read()
    overall = _merge_periods(monthly.withColumn("period", F.lit("all")))
    estimate = F.hll_sketch_estimate("users").alias("users_estimate")
    return monthly.unionByName(overall).select("period", "n", estimate)


def sketch_tokens(
    lines: DataFrame, table: str, sketch: CountMin = TOKEN_SKETCH
) -> None:
    """Store one Count-Min sketch of token counts per delivery, regardless of vocabulary size."""

    def build_sketches(new_lines: DataFrame) -> DataFrame:
        counts = count_by_key(explode_words(new_lines), "delivered_on", "word")
        return sketch.build(counts, "word", ["delivered_on"])

    append_deliveries(lines, table, build_sketches, parameters=asdict(sketch))


def estimate_token_counts(words: DataFrame, table: str) -> DataFrame:
    """Return an upper-bound ``n_estimate`` for each distinct ``word`` across all deliveries."""
    sketch_table = VersionedTable(words.sparkSession, table)
    sketches = sketch_table.read()
    return CountMin(**sketch_table.notes["parameters"]).estimate(
        words, "word", sketches
    )


def _merge_periods(rows: DataFrame) -> DataFrame:
    return rows.groupBy("period").agg(
        F.sum("n").alias("n"), F.hll_union_agg("users").alias("users")
    )

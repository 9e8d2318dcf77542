"""File-to-file jobs that count players per champion country using different join strategies.

A ``strict`` job fails on a line with too few fields, or on a required ``wins`` value that cannot be
parsed. Otherwise such lines are skipped. Player counts are materialized before the join, so every
line is validated even if the champions input lets Spark optimize the join away.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import format_report
from linemill.layouts.football import (
    CHAMPION_FIELDS,
    PLAYER_FIELDS,
    parse_champion_fields,
    parse_champion_records,
    parse_player_countries,
)
from linemill.operators.aggregates import count_by_key
from linemill.operators.bloom import (
    BloomFilter,
    BloomShape,
    build_bloom,
    load_bloom,
    require_covers_keys,
    save_bloom,
)
from linemill.operators.joins import (
    Side,
    attach_counts,
    count_with_bloom,
    inner_join_count,
)
from linemill.operators.lookup import NO_HOT_KEYS, lookup_join, measure, store
from linemill.operators.ordering import sort_by_key
from linemill.sources.catalog import (
    create_database,
    create_delimited_table,
    load_table,
    scan_table,
)
from linemill.sources.sinks import write_kv_text
from linemill.sources.text import Paths, read_delimited, read_kv_text, read_lines
from linemill.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Template for the text before the tab in a report line, and the regex for parsing a full line.
REPORT_TEMPLATE = "%s win: %d times, boots count:  "
_REPORT_LINE_PATTERN = r"(?s)\A(.*) win: (-?\d+) times, boots count:  \t(\d+)\z"


@dataclass(frozen=True)
class TrainedFilter:
    """A saved Bloom filter, with its counts of input ``entries`` and distinct ``keys``."""

    bloom: BloomFilter
    entries: int
    keys: int


@dataclass(frozen=True)
class PruningStats:
    """The number of player rows checked against a Bloom filter, and the number it pruned."""

    offered: int
    pruned: int


def lookup_champions(
    spark: SparkSession,
    champions: Paths,
    players: Paths,
    output: str,
    *,
    strict: bool = True,
) -> None:
    """Count players per champion country, omitting countries with no players."""
    champion_records = parse_champion_fields(
        read_lines(spark, champions), strict=strict
    ).dropna(subset=["wins"])
    player_countries = parse_player_countries(read_lines(spark, players), strict=strict)
    with scratch_scope(spark):
        counts = materialize(count_by_key(player_countries, "country"))
        countries = champion_records.select("country")
        matched_counts = lookup_join(
            counts, measure(countries), "country", "left_semi", NO_HOT_KEYS
        )
        write_country_counts(matched_counts, output)


def report_champions(
    spark: SparkSession,
    champions: Paths,
    players: Paths,
    output: str,
    *,
    strict: bool = True,
) -> None:
    """Write one report line per champion with its wins and player count, including zero counts."""
    champion_records = parse_champion_records(
        read_lines(spark, champions), strict=strict
    )
    player_countries = parse_player_countries(read_lines(spark, players), strict=strict)
    max_wins = champion_records.groupBy("country").agg(F.max("wins").alias("wins"))
    report_text = format_report(REPORT_TEMPLATE, "country", "wins").alias("sentence")
    with scratch_scope(spark):
        report = attach_counts(
            max_wins, materialize(count_by_key(player_countries, "country")), "country"
        )
        write_kv_text(sort_by_key(report, "country").select(report_text, "n"), output)


def read_champion_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report as ``country, wins, n`` and the whole ``report_line``."""
    return read_lines(spark, path).select(
        F.regexp_extract("line", _REPORT_LINE_PATTERN, 1).alias("country"),
        F.regexp_extract("line", _REPORT_LINE_PATTERN, 2).cast("int").alias("wins"),
        F.regexp_extract("line", _REPORT_LINE_PATTERN, 3).cast("bigint").alias("n"),
        F.col("line").alias("report_line"),
    )


def train_filter(
    spark: SparkSession, inputs: Paths, members: int, rate: float, destination: str
) -> TrainedFilter:
    """Build and save a Bloom filter on the first field of each line, replacing any existing filter.

    The filter is sized for ``members`` distinct keys at a false positive rate of ``rate``. Exceeding
    that capacity logs a warning and raises the false positive rate, but causes no false negatives.
    """
    shape = BloomShape.sized_for(members, rate)
    with scratch_scope(spark):
        key_counts = store(
            count_by_key(read_delimited(spark, inputs, ["key"]), "key"),
            entries=_sum_counts_where(),
        )
        bloom = save_bloom(build_bloom(key_counts.rows, "key", shape), destination)
    trained = TrainedFilter(bloom, key_counts.totals["entries"], key_counts.count)
    log.info(
        "trained %s on %d entries with %d keys", shape, trained.entries, trained.keys
    )
    if trained.keys > members:
        log.warning(
            "the filter is overfull: it holds %d keys, not %d", trained.keys, members
        )
    return trained


def count_with_filter(
    spark: SparkSession,
    bloom_filter: str,
    champions: Paths,
    players: Paths,
    output: str,
    *,
    strict: bool = True,
) -> PruningStats:
    """Compute exact player counts per champion, pruning other rows early with a saved Bloom filter.

    The job fails if the filter rejects any champion, because that would cause an undercount.
    """
    champion_records = parse_champion_records(
        read_lines(spark, champions), strict=strict
    )
    player_countries = parse_player_countries(read_lines(spark, players), strict=strict)
    bloom = load_bloom(spark, bloom_filter)
    with scratch_scope(spark):
        countries = materialize(champion_records.select("country").distinct())
        require_covers_keys(bloom, countries, "country")
        counts = store(
            count_with_bloom(player_countries, "country", bloom),
            offered=_sum_counts_where(),
            pruned=_sum_counts_where(F.isnull("country")),
        )
        write_country_counts(attach_counts(countries, counts.rows, "country"), output)
    stats = PruningStats(**counts.totals)
    log.info("the filter stopped %d of %d players", stats.pruned, stats.offered)
    return stats


def write_country_counts(counts: DataFrame, output: str) -> None:
    """Write ``country, n`` as tab-separated lines, sorted by country."""
    write_kv_text(sort_by_key(counts, "country"), output)


def read_country_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved player counts as ``country, n``."""
    return read_kv_text(spark, path, "country", {"n": "bigint"})


def load_warehouse(
    spark: SparkSession,
    champions: Paths,
    players: Paths,
    database: str,
    location: str | None = None,
) -> None:
    """Append files to the managed champions and players tables.

    The database and tables are created if they do not exist.
    """
    create_database(spark, database, location)
    for table, columns, paths in (
        (f"{database}.champions", CHAMPION_FIELDS, champions),
        (f"{database}.players", PLAYER_FIELDS, players),
    ):
        create_delimited_table(spark, table, columns)
        load_table(spark, table, paths)


def count_in_warehouse(
    spark: SparkSession, database: str, small_side: Side | None = None
) -> DataFrame:
    """Run :func:`count_country_pairs` on the tables loaded by :func:`load_warehouse`."""
    champions, players = (
        scan_table(spark, f"{database}.{t}") for t in ("champions", "players")
    )
    return count_country_pairs(champions, players, small_side)


def count_country_pairs(
    champions: DataFrame, players: DataFrame, small_side: Side | None = None
) -> DataFrame:
    """Count the rows in the inner join of champions and players for each non-empty ``country``."""
    player_countries = players.select(F.col("nationality").alias("country"))
    return inner_join_count(
        player_countries,
        champions.filter(F.col("country") != ""),
        "country",
        small_side,
    )


def _sum_counts_where(condition: Column | None = None) -> Column:
    count_col = F.col("n") if condition is None else F.when(condition, F.col("n"))
    return F.coalesce(F.sum(count_col), F.lit(0))

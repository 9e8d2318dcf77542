"""Queries that load catalog tables, or report on tables that are already loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import CAPITALISED_PATTERN
from linemill.jobs.champions import (
    count_country_pairs,
    count_in_warehouse,
    load_warehouse,
)
from linemill.jobs.counts import count_nationalities, read_nationality_counts
from linemill.layouts.football import (
    CHAMPION_FIELDS,
    PLAYER_FIELDS,
    parse_champion_fields,
    parse_champions,
    cast_player_fields,
)
from linemill.operators.joins import outer_join_count
from linemill.operators.lookup import Measured, lookup_join, measure
from linemill.operators.ordering import limit_rows, top_per_group
from linemill.operators.records import filter_regex
from linemill.plans.cutoffs import MID_YEAR
from linemill.sources.archive import (
    read_line_table,
    read_table,
    restore_files,
    restore_table,
    split_deliveries,
)
from linemill.sources.catalog import (
    create_delimited_table,
    create_scratch_database,
    drop_external_table,
    load_table,
    scan_table,
)
from linemill.sources.sinks import write_lines
from linemill.storage.scratch import materialize, scratch_path, scratch_scope

_AUGUST_START = date(2023, 8, 1)


def warehouse_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load champion and player files into managed tables, and count their joined rows.

    Join keys are not deduplicated: a country listed twice has its players counted twice, as in SQL.
    """
    database = create_scratch_database(spark)
    with scratch_scope(spark):
        champions_dir = restore_table(spark, data_dir, "champion_lines")
        players_dir = restore_table(spark, data_dir, "player_lines")
        load_warehouse(spark, champions_dir, players_dir, database)
    return count_in_warehouse(spark, database)


def managed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the player files to a managed table in two batches, and read the table by name.

    Input is not validated, so headers and blank lines become rows. Missing fields are null.
    """
    table_name = f"{create_scratch_database(spark)}.players"
    create_delimited_table(spark, table_name, PLAYER_FIELDS)
    for lines_df in split_deliveries(
        read_line_table(spark, data_dir, "player_lines"), MID_YEAR
    ):
        with scratch_scope(spark):
            load_table(spark, table_name, restore_files(lines_df))
    return scan_table(spark, table_name)


def external_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the champion files into an external table twice, then drop and recreate the table.

    Dropping the table keeps its data files, so the result contains every line once per load.
    """
    table_name = f"{create_scratch_database(spark)}.champions"
    location = scratch_path(spark, "external")
    champions_dir = restore_table(spark, data_dir, "champion_lines")
    create_delimited_table(spark, table_name, CHAMPION_FIELDS, location)
    load_table(spark, table_name, champions_dir)
    load_table(spark, table_name, champions_dir)
    drop_external_table(spark, table_name)
    create_delimited_table(spark, table_name, CHAMPION_FIELDS, location)
    return scan_table(spark, table_name)


def plain_text_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share a directory of raw player files between an external table and a file-based job.

    The table is created over the files delivered before August, then the rest are loaded into it.
    Nationalities are counted from the table before and after the load, and then by the job.
    """
    table_name = f"{create_scratch_database(spark)}.players"
    players_dir = scratch_path(spark, "players")
    output_path = scratch_path(spark, "nationalities")
    earlier_df, later_df = split_deliveries(
        read_line_table(spark, data_dir, "player_lines"), _AUGUST_START
    )

    def count_by_nationality(count_col: str) -> DataFrame:
        return (
            scan_table(spark, table_name)
            .groupBy("nationality")
            .agg(F.count("*").alias(count_col))
        )

    write_lines(earlier_df, players_dir)
    create_delimited_table(spark, table_name, PLAYER_FIELDS, players_dir)
    counts_df = materialize(count_by_nationality("n_before"))
    with scratch_scope(spark):
        load_table(spark, table_name, restore_files(later_df))
    count_nationalities(spark, players_dir, output_path, strict=False)
    job_counts_df = read_nationality_counts(spark, output_path).selectExpr(
        "nationality", "n AS n_job"
    )
    for other_df in (count_by_nationality("n_after"), job_counts_df):
        counts_df = counts_df.unionByName(other_df, allowMissingColumns=True)
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:]
    )
    return counts_df.groupBy("nationality").agg(*sum_exprs)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows of the player archive."""
    return limit_rows(read_table(spark, data_dir, "player_archive"), 5)


def hinted_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined champion and archive rows per country, hinting champions as the small side."""
    champions_df = parse_champion_fields(
        read_line_table(spark, data_dir, "champion_lines")
    )
    archive_df = read_table(spark, data_dir, "player_archive")
    return count_country_pairs(champions_df, archive_df, small_side="dimension")


def club_champion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's share of players from champion countries and their total market value."""
    squads_df = _read_capitalised_archive(spark, data_dir).filter(
        F.col("club_id") != ""
    )
    fact_df = squads_df.select("club_id", "nationality", "market_value")
    champion_value = F.when(F.col("wins").isNotNull(), F.col("market_value"))
    return (
        lookup_join(
            fact_df,
            _read_champion_nationalities(spark, data_dir),
            "nationality",
            "left",
        )
        .groupBy("club_id")
        .agg(
            F.count("*").alias("n"),
            F.count("wins").alias("n_champion"),
            (F.count("wins") / F.count("*")).alias("champion_share"),
            F.zeroifnull(F.sum(champion_value)).alias("champion_value"),
        )
    )


def squad_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market values by nationality and position, labelling subtotals and the total ``*``.

    ``depth`` is the number of grouping keys in the row's rollup level. ``n_valued`` counts players
    with a numeric market value; only those contribute to the minimum, maximum and mean.
    """
    pre_aggregated_df = (
        _read_capitalised_archive(spark, data_dir)
        .fillna({"field_position": ""})
        .groupBy("nationality", "field_position")
        .agg(
            F.count("*").alias("n"),
            F.count("market_value").alias("n_valued"),
            F.min("market_value").alias("lowest"),
            F.max("market_value").alias("highest"),
            F.sum("market_value").alias("total"),
        )
    )
    # Rollup replicates each input row once per level, so run it on the pre-aggregated rows.
    rollup_df = pre_aggregated_df.rollup("nationality", "field_position").agg(
        (2 - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("n").alias("n"),
        F.sum("n_valued").alias("n_valued"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
        F.try_divide(F.sum("total"), F.sum("n_valued")).alias("mean_value"),
    )
    labelled_df = rollup_df.fillna("*", ["nationality", "field_position"])
    return labelled_df.select(
        "depth", *(name for name in rollup_df.columns if name != "depth")
    )


def top_players_per_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most valuable players of each champion country.

    Players are deduplicated by name, keeping the highest value. Ties are broken by name.
    """
    players_df = (
        cast_player_fields(
            read_table(spark, data_dir, "player_archive"), "market_value"
        )
        .filter((F.col("player_name") != "") & F.col("market_value").isNotNull())
        .select("nationality", "player_name", "market_value")
    )
    max_values_df = (
        lookup_join(
            players_df,
            _read_champion_nationalities(spark, data_dir),
            "nationality",
            "left_semi",
        )
        .groupBy(F.col("nationality").alias("country"), "player_name")
        .agg(F.max("market_value").alias("market_value"))
    )
    top_df = top_per_group(
        max_values_df, "country", [F.desc("market_value"), "player_name"], k=3
    )
    return top_df.select("country", "place", "player_name", "market_value")


def urgent_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count urgent orders per customer with a balance above 9000, including those with none."""
    balance = F.col("c_acctbal")
    customers_df = read_table(spark, data_dir, "customer").filter(
        (balance > 9000) & ~F.isnan(balance)
    )
    urgent_orders_df = read_table(spark, data_dir, "orders").filter(
        F.col("o_orderpriority") == "1-URGENT"
    )
    fact_df = urgent_orders_df.select(F.col("o_custkey").alias("c_custkey"))
    return outer_join_count(fact_df, customers_df, "c_custkey", value="c_nationkey")


def _read_capitalised_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_df = read_table(spark, data_dir, "player_archive")
    return cast_player_fields(
        filter_regex(archive_df, "nationality", CAPITALISED_PATTERN), "market_value"
    )


def _read_champion_nationalities(spark: SparkSession, data_dir: str) -> Measured:
    champions_df = parse_champions(read_line_table(spark, data_dir, "champion_lines"))
    return measure(champions_df.withColumnRenamed("country", "nationality"))

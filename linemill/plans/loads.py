"""Queries that load, upsert or export a table and read back the result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import identities
from linemill.jobs.counts import FIRST_LETTER_RULES
from linemill.jobs.exports import (
    export_comments_by_user,
    export_routed_players,
    read_comment_export,
    read_routed_export,
)
from linemill.jobs.ingest import (
    ingest_comments,
    ingest_players,
    read_ingested,
    read_quarantine,
)
from linemill.jobs.upserts import (
    merge_user_activity,
    read_current_comments,
    read_roster,
    read_user_activity,
    upsert_comments,
    upsert_roster,
)
from linemill.operators.routing import RoutingRules
from linemill.plans.cutoffs import LAST_QUARTER
from linemill.sources.archive import read_line_table, split_deliveries
from linemill.storage.scratch import scratch_path


def comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the comment dump into a typed table partitioned by month.

    Records must have a valid timestamp and a bigint Id. All other lines are quarantined.
    """
    return read_ingested(spark, _build_comments_table(spark, data_dir)).drop("month")


def comment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined during comment ingestion, with their rejection reasons."""
    return read_quarantine(spark, _build_comments_table(spark, data_dir))


def player_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the squad lists into a typed table.

    Numeric values that fail to cast become null. Invalid player lines are quarantined.
    """
    return read_ingested(spark, _build_players_table(spark, data_dir))


def player_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined during player ingestion, with their rejection reasons."""
    return read_quarantine(spark, _build_players_table(spark, data_dir))


def user_activity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's min/max timestamps and comment count, then merge in later deliveries."""
    lines = read_line_table(spark, data_dir, "comment_lines")
    return read_user_activity(
        spark, _run_initial_and_incremental_load(merge_user_activity, lines)
    )


def comment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per comment, then upsert duplicates and edits from later deliveries.

    The latest record is kept, and ``copies`` counts all records delivered for the comment.
    """
    lines = read_line_table(spark, data_dir, "comment_lines")
    return read_current_comments(
        spark, _run_initial_and_incremental_load(upsert_comments, lines)
    )


def player_roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per player, then upsert later squad lists.

    The merge key is name and nationality. Players missing from later lists are not deleted.
    """
    lines = read_line_table(spark, data_dir, "player_lines")
    return read_roster(spark, _run_initial_and_incremental_load(upsert_roster, lines))


def player_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each player to one id across lists, tolerating age changes and nationality typos.

    ``player_id`` is the id of the player's earliest line, and ``nationality`` is the most frequent
    spelling.
    """
    table_path = scratch_path(spark, "identities")
    identities.resolve_player_identities(
        read_line_table(spark, data_dir, "player_lines"), table_path
    )
    return identities.read_identities(spark, table_path)


def routed_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw player lines into three outputs: A to K, L to Z, and everything else."""
    output_path = scratch_path(spark, "routed")
    lines = read_line_table(spark, data_dir, "player_lines")
    export_routed_players(
        lines, output_path, RoutingRules(FIRST_LETTER_RULES, outputs=3)
    )
    return read_routed_export(spark, output_path)


def sorted_key_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all comments globally sorted by user, and return each one's position in the output."""
    output_path = scratch_path(spark, "sorted")
    export_comments_by_user(
        read_line_table(spark, data_dir, "comment_lines"), output_path
    )
    return read_comment_export(spark, output_path)


def _build_comments_table(spark: SparkSession, data_dir: str) -> str:
    table_path = scratch_path(spark, "comments")
    ingest_comments(read_line_table(spark, data_dir, "comment_lines"), table_path)
    return table_path


def _build_players_table(spark: SparkSession, data_dir: str) -> str:
    table_path = scratch_path(spark, "players")
    ingest_players(read_line_table(spark, data_dir, "player_lines"), table_path)
    return table_path


def _run_initial_and_incremental_load(
    job: Callable[[DataFrame, str], None], lines: DataFrame
) -> str:
    table_path = scratch_path(lines.sparkSession, "current")
    initial_df, incremental_df = split_deliveries(lines, LAST_QUARTER)
    job(initial_df, table_path)
    job(incremental_df, table_path)
    return table_path

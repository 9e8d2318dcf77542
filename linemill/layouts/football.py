"""Comma-separated squad lists, and the ``country,wins`` list of champions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.casts import cast_bigint, cast_int, cast_number, cast_percent
from linemill.functions.text import CAPITALISED_PATTERN
from linemill.operators.records import filter_regex, project_fields

CHAMPION_FIELDS = ("country", "wins")

# Squad list fields in file order, mapped to their cast functions (None for string fields).
_PLAYER_LAYOUT = {
    "player_name": None,
    "club": None,
    "age": cast_int,
    "field_position": None,
    "position_cat": cast_int,
    "market_value": cast_number,
    "page_views": cast_int,
    "fpl_value": cast_number,
    "fpl_sel": cast_percent,
    "fpl_points": cast_int,
    "region_code": cast_int,
    "nationality": None,
    "new_foreign": cast_int,
    "age_cat": cast_int,
    "club_id": cast_bigint,
    "big_club": cast_int,
    "new_signing": cast_int,
}
PLAYER_FIELDS = tuple(_PLAYER_LAYOUT)
PLAYER_CASTS = {name: cast for name, cast in _PLAYER_LAYOUT.items() if cast}


def parse_player_fields(
    lines: DataFrame, *extra_fields: str, strict: bool = False
) -> DataFrame:
    """Parse ``nationality`` and ``extra_fields`` from every line into string columns.

    If ``strict``, a line missing any of these fields fails the job.
    """
    positions = {
        name: PLAYER_FIELDS.index(name) for name in ("nationality", *extra_fields)
    }
    return project_fields(lines, positions, strict=strict)


def parse_players(
    lines: DataFrame, *extra_fields: str, strict: bool = False
) -> DataFrame:
    """Like :func:`parse_player_fields`, but keep only lines with a capitalised nationality.

    This filters out headers, lines with too few fields and lines with misaligned fields.
    """
    return filter_regex(
        parse_player_fields(lines, *extra_fields, strict=strict),
        "nationality",
        CAPITALISED_PATTERN,
    )


def parse_player_countries(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return only each player's nationality, aliased to ``country``, the join key for champions."""
    return parse_players(lines, strict=strict).select(
        F.col("nationality").alias("country")
    )


def cast_player_fields(rows: DataFrame, *fields: str) -> DataFrame:
    """Cast the numeric columns among ``fields``. Invalid values become null."""
    numeric_fields = (name for name in fields if name in PLAYER_CASTS)
    return rows.withColumns(
        {name: PLAYER_CASTS[name](F.col(name)) for name in numeric_fields}
    )


def parse_champion_fields(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse ``country`` and ``wins`` into string columns. If ``strict``, both are required."""
    positions = {name: position for position, name in enumerate(CHAMPION_FIELDS)}
    return project_fields(lines, positions, strict=strict)


def parse_champion_records(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Keep the lines whose ``wins`` is a valid int. If ``strict``, any other line fails the job."""
    wins = cast_int(F.col("wins"), strict=strict)
    return (
        parse_champion_fields(lines, strict=strict)
        .withColumn("wins", wins)
        .dropna(subset=["wins"])
    )


def parse_champions(lines: DataFrame) -> DataFrame:
    """Return one row per champion ``country`` with its maximum ``wins``."""
    return (
        parse_champion_records(lines)
        .groupBy("country")
        .agg(F.max("wins").alias("wins"))
    )

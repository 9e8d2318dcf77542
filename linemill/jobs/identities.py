"""Entity resolution that assigns each player one id across squad lists, which have no player ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import normalize_token
from linemill.graphs.components import connected_members
from linemill.layouts.football import parse_player_fields, cast_player_fields
from linemill.operators.lookup import HotKeys, lookup_join, store
from linemill.storage.scratch import materialize, scratch_scope
from linemill.storage.versioned import VersionedTable

_MATCH_COLUMNS = ["player_name", "field_position", "age", "nationality"]

# Only profiles (distinct combinations of the match columns) that share this key can be linked.
_BLOCKING_KEY = ["player_name", "field_position", "span"]


def resolve_player_identities(lines: DataFrame, table: str) -> None:
    """Write the ``player_id`` and canonical ``nationality`` for every line with a name and an age.

    Lines are linked if name and position are equal, ages differ by at most one, and the trimmed,
    upper-cased nationalities are within edit distance one. Each connected component is one player,
    identified by the id of its earliest line and assigned its most frequent nationality spelling.
    """
    with scratch_scope(lines.sparkSession):
        parsed = cast_player_fields(
            parse_player_fields(lines, *_MATCH_COLUMNS[:3]), "age"
        )
        records = materialize(
            parsed.filter(
                "player_name <> '' AND age IS NOT NULL AND nationality IS NOT NULL"
            ).select("line_id", "delivered_on", *_MATCH_COLUMNS)
        )
        earliest_line = F.min(F.struct("delivered_on", "line_id")).alias("oldest")
        profiles = materialize(
            records.groupBy(*_MATCH_COLUMNS).agg(
                earliest_line, F.count("*").alias("lines")
            )
        )
        components = connected_members(_build_cliques(profiles), "oldest", "clique")
        player_id = F.coalesce("component", "oldest")["line_id"].alias("player_id")
        resolved_profiles = materialize(
            profiles.join(components, "oldest", "left").select(
                *_MATCH_COLUMNS, "lines", player_id
            )
        )
        canonical_nationalities = store(_most_common_spellings(resolved_profiles))
        id_lookup = store(
            lookup_join(
                resolved_profiles.drop("lines"), canonical_nationalities, "player_id"
            )
        )
        hot_keys = HotKeys(profiles.select(*_MATCH_COLUMNS, "lines"))
        resolved_records = lookup_join(records, id_lookup, _MATCH_COLUMNS, hot=hot_keys)
        mapping = resolved_records.select(
            "line_id", "player_id", F.col("usual").alias("nationality")
        )
        VersionedTable(lines.sparkSession, table).replace(mapping)


def read_identities(spark: SparkSession, table: str) -> DataFrame:
    """Read the identity mapping as ``line_id, player_id, nationality``."""
    return VersionedTable(spark, table).read()


def _build_cliques(profiles: DataFrame) -> DataFrame:
    """Group profiles into cliques of mutually matching members, avoiding pairwise comparisons.

    Two strings are within edit distance one if and only if they share a prefix and suffix around a
    gap of at most one character. Two ages are within one if and only if they share a two-year span.

    Each gap adds a row, so gaps are only exploded in blocks with differing countries. A block with
    a single country is already a clique, and a block with a single profile produces no clique.
    """
    gap, country = F.col("gap"), F.col("country")
    age_spans = profiles.withColumn(
        "country", normalize_token(F.col("nationality"))
    ).withColumn("span", F.expr("explode(array(bigint(age), bigint(age) + 1))"))
    candidate_blocks = store(
        age_spans.groupBy(*_BLOCKING_KEY)
        .agg(
            F.count("*").alias("peers"),
            (F.min(country) != F.max(country)).alias("differ"),
        )
        .filter("peers > 1")
    )
    hot_keys = HotKeys(candidate_blocks.rows.select(*_BLOCKING_KEY, "peers"))
    max_gap_index = F.when(F.col("differ"), 2 * F.length(country)).otherwise(0)
    variants = (
        lookup_join(age_spans, candidate_blocks, _BLOCKING_KEY, hot=hot_keys)
        .withColumn("gap", F.explode(F.sequence(F.lit(0), max_gap_index)))
        .withColumn("head", F.left(country, _floor_half(gap)))
        .withColumn("tail", F.substr(country, _floor_half(gap + 1) + 1))
    )
    clique_key = F.concat_ws(",", *_BLOCKING_KEY, "head", "tail")
    return variants.select("oldest", F.unhex(F.md5(clique_key)).alias("clique"))


def _floor_half(number: Column) -> Column:
    return F.shiftright(number, 1)


def _most_common_spellings(resolved_profiles: DataFrame) -> DataFrame:
    counts = resolved_profiles.groupBy("player_id", "nationality").agg(
        F.sum("lines").alias("lines")
    )
    most_common = F.min(F.struct(-F.col("lines"), "nationality"))["nationality"]
    return counts.groupBy("player_id").agg(most_common.alias("usual"))

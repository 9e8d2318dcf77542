"""Narrow transformations that parse lines into records. None of them requires a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.attributes import (
    parse_attribute_pairs,
    is_last_occurrence,
    extract_slots_by_position,
    extract_slots_by_scan,
    get_slot_value,
)
from linemill.functions.evaluation import assert_valid, prevent_inlining
from linemill.functions.text import (
    is_full_match,
    normalize_token,
    split_fields,
    split_tokens,
)


def project_fields(
    df: DataFrame,
    positions: Mapping[str, int],
    *,
    column: str = "line",
    sep: str = ",",
    strict: bool = False,
) -> DataFrame:
    """Add string columns from delimited fields, given as ``{column: zero-based position}``.

    A position past the end of the line yields null, or raises an error if ``strict``.
    """
    min_fields = max(positions.values()) + 1
    line = F.col(column)
    fields = split_fields(line, sep, limit=min_fields + 1)
    if strict:
        fields = assert_valid(
            fields,
            F.size(fields) >= min_fields,
            f"fewer than {min_fields} fields",
            line,
        )
    field_cols = {
        name: F.get("_fields", position) for name, position in positions.items()
    }
    return (
        df.withColumn("_fields", prevent_inlining(fields))
        .withColumns(field_cols)
        .drop("_fields")
    )


def project_attributes(
    df: DataFrame,
    attributes: Mapping[str, str],
    *,
    column: str = "line",
    usual_layouts: Iterable[Sequence[str]] = (),
) -> DataFrame:
    """Add string columns from XML attributes, given as ``{column: attribute}``; null if absent.

    ``usual_layouts`` lists the most common attribute sequences. Matching lines are parsed by a
    fast path, which never changes the result.
    """
    names = list(dict.fromkeys(attributes.values()))
    fast_paths = (
        extract_slots_by_position("_pieces", names, layout) for layout in usual_layouts
    )
    slots = F.coalesce(*fast_paths, extract_slots_by_scan(F.col(column), names))
    values = {
        alias: get_slot_value("_slots", names.index(name))
        for alias, name in attributes.items()
    }
    return (
        df.withColumn("_pieces", F.split(column, '"'))
        .withColumn("_slots", prevent_inlining(slots))
        .withColumns(values)
        .drop("_pieces", "_slots")
    )


def with_attribute_map(df: DataFrame, column: str = "line") -> DataFrame:
    """Parse all of a line's XML attributes into the map column ``attributes``."""
    pairs = F.col("attributes")
    deduplicated = F.filter(
        pairs, lambda pair, index: is_last_occurrence(pairs, pair, index)
    )
    return (
        df.withColumn("attributes", parse_attribute_pairs(F.col(column)))
        .withColumn("attributes", deduplicated)
        .withColumn(
            "attributes",
            prevent_inlining(F.map_from_arrays(pairs["name"], pairs["value"])),
        )
    )


def explode_attributes(df: DataFrame, column: str = "line") -> DataFrame:
    """Explode each line into one ``attr_name, attr_value`` row per distinct attribute."""
    return (
        df.withColumn("_pairs", parse_attribute_pairs(F.col(column)))
        .select("*", F.posexplode_outer("_pairs").alias("_index", "_pair"))
        .filter(is_last_occurrence(F.col("_pairs"), F.col("_pair"), F.col("_index")))
        .withColumns(
            {"attr_name": F.col("_pair.name"), "attr_value": F.col("_pair.value")}
        )
        .drop(column, "_pairs", "_index", "_pair")
    )


def explode_tokens(df: DataFrame, column: str = "line", sep: str = ",") -> DataFrame:
    """Explode each line into one row per raw ``token``. Spaces are not delimiters."""
    return df.withColumn("token", F.explode(split_tokens(F.col(column), sep))).drop(
        column
    )


def explode_words(df: DataFrame, column: str = "line", sep: str = ",") -> DataFrame:
    """Explode each line into one row per normalized token, as ``word``."""
    tokens = explode_tokens(df, column, sep)
    return tokens.withColumn(
        "word", prevent_inlining(normalize_token(F.col("token")))
    ).drop("token")


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where ``column`` fully matches ``pattern``."""
    return df.filter(is_full_match(F.col(column), pattern))


def filter_attributes(
    df: DataFrame,
    required: Iterable[str] = (),
    forbidden: Iterable[str] = (),
    column: str = "attributes",
) -> DataFrame:
    """Keep rows whose attribute map is non-empty, with all required keys and no forbidden ones."""
    condition = F.size(column) > 0
    for name in required:
        condition &= F.map_contains_key(column, name)
    for name in forbidden:
        condition &= ~F.map_contains_key(column, name)
    return df.filter(condition)


def union_inputs(
    inputs: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Union inputs by column name, keeping duplicates, with each row's input in ``source_col``.

    Columns missing from an input are filled with null.
    """
    tagged_dfs = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in inputs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )

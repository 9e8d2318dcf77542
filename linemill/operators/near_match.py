"""Fuzzy string matching within an edit distance of one, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.lookup import lookup_join, measure


def join_within_one_edit(
    probes: DataFrame, probe_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Join rows whose strings differ by at most one inserted, deleted or replaced code point.

    A single edit leaves one half of a target intact, so the halves serve as blocking keys and
    ``distance`` is computed only for the resulting candidates. The output is deduplicated.
    """
    index = targets.withColumn(
        "_half", F.explode(_split_halves(target_col, F.length(target_col)))
    )
    target_lengths = F.sequence(F.length(probe_col) - 1, F.length(probe_col) + 1)
    keyed_probes = (
        probes.withColumn("_length", F.explode(target_lengths))
        .withColumn("_half", F.explode(_split_halves(probe_col, F.col("_length"))))
        .drop("_length")
    )
    return (
        lookup_join(keyed_probes, measure(index), "_half")
        .withColumn("distance", F.levenshtein(probe_col, target_col, threshold=1))
        .filter(F.col("distance") >= 0)
        .drop("_half")
        .distinct()
    )


def _split_halves(text_col: str, target_length: Column) -> Column:
    """Return prefix and suffix blocking keys, sized to the halves of a target of that length."""
    prefix_length = F.floor(target_length / 2).cast("int")
    return F.array(
        F.concat_ws("<", target_length, F.left(F.col(text_col), prefix_length)),
        F.concat_ws(
            ">", target_length, F.right(F.col(text_col), target_length - prefix_length)
        ),
    )

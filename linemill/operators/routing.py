"""Rule-based routing of rows to numbered outputs by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import is_full_match


@dataclass(frozen=True)
class RoutingRules:
    """Ordered ``(pattern, number)`` rules. The first pattern that fully matches the key applies.

    Unmatched and null keys are routed to ``fallback``. All numbers are taken modulo
    ``outputs``, so the same rules work for any number of outputs.
    """

    rules: Sequence[tuple[str, int]]
    outputs: int
    fallback: int = 0

    def __post_init__(self) -> None:
        if self.outputs < 1:
            raise ValueError(f"there must be at least one output, not {self.outputs}")

    def output_no(self, key: Column) -> Column:
        """Return the output number for a key."""
        cases = (
            F.when(is_full_match(key, pattern), number % self.outputs)
            for pattern, number in self.rules
        )
        return F.coalesce(*cases, F.lit(self.fallback % self.outputs))


def partition_by_rules(df: DataFrame, key: str, routing: RoutingRules) -> DataFrame:
    """Repartition rows using their output number as the partition ID.

    There is one partition per output, so aggregate large inputs first.
    """
    return df.repartitionById(routing.outputs, routing.output_no(F.col(key)))

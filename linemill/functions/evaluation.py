"""Helpers to avoid repeated evaluation of expressions and to fail on invalid input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse it instead of recomputing it.

    During predicate pushdown, Catalyst inlines a projected expression into every filter, which
    would parse a line once per condition. Generator output is not inlined. The result must be a
    top-level expression in a ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, even if it is used per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def assert_valid(
    value: Column, is_valid: Column, error_message: str, raw_value: Column
) -> Column:
    """Return ``value`` if ``is_valid``; otherwise fail the job, reporting ``raw_value``."""
    message = F.format_string("%s: '%s'", F.lit(error_message), raw_value)
    return F.when(is_valid, value).otherwise(F.raise_error(message))

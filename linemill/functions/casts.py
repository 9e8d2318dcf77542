"""String-to-number casts with exact format validation.

Spark's built-in casts accept padding, fractions, exponents and literals such as ``NaN``. These
return null for any value that does not match the expected format or is out of range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.evaluation import assert_valid
from linemill.functions.text import is_full_match

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def cast_int(text: Column, *, strict: bool = False) -> Column:
    """Cast optionally signed ASCII digits to a 32-bit int. If ``strict``, fail on invalid input."""
    value = F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("int"))
    return (
        assert_valid(value, value.isNotNull(), "not an int", text) if strict else value
    )


def cast_bigint(text: Column) -> Column:
    """Cast optionally signed ASCII digits to a 64-bit bigint."""
    return F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def cast_number(text: Column) -> Column:
    """Cast an unsigned number with an optional fractional part to the nearest double."""
    return F.when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))


def cast_percent(text: Column) -> Column:
    """Cast a percentage string to a double, so that ``2.30%`` becomes 2.3."""
    return F.when(
        is_full_match(text, f"{_NUMBER_PATTERN}%"),
        F.rtrim(text, F.lit("%")).try_cast("double"),
    )

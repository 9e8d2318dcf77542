"""Splitting, matching and normalising lines of text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid key starts with an uppercase ASCII letter. The dot excludes Unicode line separators.
CAPITALISED_PATTERN = "[A-Z].*"

# Represents null in text files.
NULL_MARKER = "\\N"

# Space and all the control characters below it (U+0000 to U+0020).
_TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))


def split_fields(line: Column, sep: str = ",", limit: int = -1) -> Column:
    """Split on ``sep``, keeping empty fields. Quotes get no special handling."""
    return F.split(line, re.escape(sep), limit)


def split_tokens(line: Column, sep: str = ",") -> Column:
    """Split like :func:`split_fields`, but drop trailing empty fields.

    An empty line yields one empty token. A line containing only separators yields null.
    """
    if len(sep) != 1:
        raise ValueError(f"a token separator is a single character, not {sep!r}")
    trimmed = F.rtrim(line, F.lit(sep))
    return F.when(~line.endswith(sep), split_fields(line, sep)).when(
        trimmed != "", split_fields(trimmed, sep)
    )


def normalize_token(token: Column) -> Column:
    """Trim spaces and control characters, and convert to uppercase (``ß`` becomes ``SS``)."""
    # Trimming a character set is slow and rarely needed, so check the first and last bytes first.
    token_bytes = token.cast("binary")
    min_visible_byte = F.lit(b"!")
    is_trimmed = (token_bytes >= min_visible_byte) & (
        F.substring(token_bytes, -1, 1) >= min_visible_byte
    )
    return F.upper(
        F.when(is_trimmed, token).otherwise(F.btrim(token, F.lit(_TRIM_CHARS)))
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_capitalised(text: Column) -> Column:
    """Return whether the text is a single line that starts with an uppercase ASCII letter."""
    return is_full_match(text, CAPITALISED_PATTERN)


def format_report(template: str, *values: Column | str) -> Column:
    """Format each row's values with a printf-style template such as ``"%s has %d"``."""
    return F.format_string(template, *values)

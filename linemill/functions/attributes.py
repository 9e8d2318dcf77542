"""Extract ``name="value"`` attribute pairs from the lines of an XML dump.

Dumps are often truncated or malformed, so lines are scanned with regular expressions instead of
being parsed as XML. Pairs are matched from left to right, regardless of the tag. Values are
returned raw, without decoding entities. An empty value counts as present, and the last occurrence
of a duplicate name takes precedence. Both patterns run in time linear in the line length, even
with very long values or malformed sections.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_PATTERN = r"[^\s=]+"
_VALUE_PATTERN = r'[^"]*'

# A name starts at the end of the previous match, or after whitespace or an equals sign.
_PAIR_PATTERN = rf'(?:\G|[\s=])({_NAME_PATTERN}="{_VALUE_PATTERN})"'

_XML_NAME_PATTERN = re.compile(r"[\w:.-]+")


def has_attributes(line: Column) -> Column:
    """Return whether a line contains at least one complete attribute pair."""
    return line.rlike(_PAIR_PATTERN)


def parse_attribute_pairs(line: Column) -> Column:
    """Parse a line into an array of ``name, position, value`` structs, sorted by those fields."""

    def parse_pair(pair: Column, position: Column) -> Column:
        name = F.substring_index(pair, "=", 1)
        value = F.substring_index(pair, '"', -1)
        return F.struct(
            name.alias("name"), position.alias("position"), value.alias("value")
        )

    return F.sort_array(
        F.transform(F.regexp_extract_all(line, F.lit(_PAIR_PATTERN), 1), parse_pair)
    )


def is_last_occurrence(pairs: Column, pair: Column, index: Column) -> Column:
    """Return whether ``pair`` is the last with its name in :func:`parse_attribute_pairs` output."""
    return ~F.get(pairs, index + 1)["name"].eqNullSafe(pair["name"])


def extract_slots_by_scan(line: Column, names: Sequence[str]) -> Column:
    """Extract the named attributes from any line in one regex scan, without copying the others.

    The result is an array with two slots per name: a presence marker (an equals sign) and the
    value. Read it with :func:`get_slot_value`. The pattern consumes the whole line, and each
    capture group retains its last match.
    """
    attributes_pattern = "|".join(
        f'{re.escape(name)}(=)"({_VALUE_PATTERN})"' for name in names
    )
    line_pattern = rf'\A(?:[\s=]*(?:{attributes_pattern}|{_NAME_PATTERN}(?:="{_VALUE_PATTERN}")?|\z))*+'
    replacement = '"'.join(f"${group + 1}" for group in range(2 * len(names)))
    return F.split(F.regexp_replace(line, line_pattern, replacement), '"')


def extract_slots_by_position(
    parts_col: str, names: Sequence[str], layout: Sequence[str]
) -> Column:
    """Fast path for :func:`extract_slots_by_scan` on lines that match ``layout`` exactly.

    ``parts_col`` names a column containing the line split on double quotes. Indexing into it is
    several times faster than a regex scan. Returns null for lines with any other layout.
    """
    if not layout or not all(map(_XML_NAME_PATTERN.fullmatch, layout)):
        raise ValueError(f"a layout is a list of XML attribute names, not {layout}")
    name_exprs = [f"get({parts_col}, {2 * i})" for i in range(len(layout))]
    conditions = [
        f"size({parts_col}) = {2 * len(layout) + 1}",
        f"endswith({name_exprs[0]}, ' {layout[0]}=')",
    ]
    conditions += [
        f"{name_expr} = ' {name}='"
        for name_expr, name in zip(name_exprs[1:], layout[1:])
    ]
    slots_by_name = {
        name: f"'=', get({parts_col}, {2 * i + 1})" for i, name in enumerate(layout)
    }
    slot_exprs = (slots_by_name.get(name, "'', ''") for name in names)
    return F.expr(
        f"CASE WHEN {' AND '.join(conditions)} THEN array({', '.join(slot_exprs)}) END"
    )


def get_slot_value(slots_col: str, index: int) -> Column:
    """Return the value of the attribute at ``index`` in a slots column, or null if it is absent."""
    return F.expr(
        f"if(get({slots_col}, {2 * index}) = '=', get({slots_col}, {2 * index + 1}), NULL)"
    )

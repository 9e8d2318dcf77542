"""Tests for column expressions, using hand-picked cases and plain Python references."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linemill.functions.casts import cast_bigint, cast_int, cast_number, cast_percent
from linemill.functions.text import (
    format_report,
    is_capitalised,
    normalize_token,
    split_fields,
    split_tokens,
)
from linemill.functions.times import (
    cast_timestamp,
    format_timestamp,
    utc_date,
    utc_hour,
    utc_month,
)
from linemill.operators.records import (
    explode_attributes,
    project_attributes,
    with_attribute_map,
)
from tests.awkward_tables import LINE_SEPARATOR, EDGE_CASE_DUMP_LINES
from tests.support import create_df, collect_sorted_rows


def assert_column_outputs(spark, column_fn, cases):
    input_df = create_df(spark, text=list(cases))
    assert (
        dict(collect_sorted_rows(input_df.select("text", column_fn(F.col("text")))))
        == cases
    )


def test_split_fields_preserves_quotes_whitespace_and_empty_fields(spark):
    cases = {'"Doe, J", x,': ['"Doe', ' J"', " x", ""], "": [""], ",": ["", ""]}
    assert_column_outputs(spark, split_fields, cases)


def test_split_fields_treats_separator_as_literal(spark):
    assert_column_outputs(
        spark, lambda line: split_fields(line, "|"), {"a|b.c": ["a", "b.c"]}
    )


def test_split_tokens_drops_only_trailing_empty_fields(spark):
    cases = {
        "red car": ["red car"],
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        "a, ": ["a", " "],
        "": [""],
        ",,,": None,
    }
    assert_column_outputs(spark, split_tokens, cases)


def test_normalize_token_trims_and_uppercases(spark):
    cases = {
        " bus ": "BUS",
        "\tstraße \x01": "STRASSE",
        "a\tb": "A\tB",
        "!é\x1f": "!É",
        "\x00🙂": "🙂",
        "": "",
        "\xa0bus": "\xa0BUS",
        "ﬁn": "FIN",
        "e\N{COMBINING ACUTE ACCENT}": "E\N{COMBINING ACUTE ACCENT}",
        " ": "",
    }
    assert_column_outputs(spark, normalize_token, cases)


def test_is_capitalised_requires_leading_ascii_capital_and_single_line(spark):
    valid = ["A", "Zeta Isles", "Côte ", "A\tb"]
    invalid = [
        "",
        "nationality",
        " Alba",
        "Éire",
        "1",
        "Alba\n",
        f"A{LINE_SEPARATOR}b",
        "A\x85",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_column_outputs(spark, is_capitalised, cases)


def test_cast_int_accepts_only_optional_sign_and_ascii_digits(spark):
    cases = {
        "5": 5,
        "+5": 5,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = ["", "x", " 5", "5 ", "5\n", "5.0", "+", "--5", "1e3", "٣", "2147483648"]
    assert_column_outputs(spark, cast_int, cases | dict.fromkeys(invalid))


def test_strict_cast_int_error_includes_invalid_value(spark):
    with pytest.raises(PySparkException, match="not an int: '5.0'"):
        create_df(spark, text=["5", "5.0"]).select(
            cast_int(F.col("text"), strict=True)
        ).collect()


def test_cast_bigint_enforces_64_bit_range(spark):
    cases = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    assert_column_outputs(spark, cast_bigint, cases)


def test_cast_number_rejects_sign_exponent_and_bare_decimal_point(spark):
    invalid = ["", "1.", ".5", "-1", "+1", "1e3", "NaN", "Infinity", "1d", " 2"]
    assert_column_outputs(
        spark, cast_number, {"0": 0.0, "007.50": 7.5} | dict.fromkeys(invalid)
    )


def test_cast_percent_requires_single_trailing_percent_sign(spark):
    assert_column_outputs(
        spark,
        cast_percent,
        {"2.30%": 2.3, "7%": 7.0, "2.3": None, "%": None, "1%%": None},
    )


VALID_TIMESTAMPS = [
    "2020-03-01T10:00:00.250",
    "0001-01-01T00:00:00.000",
    "1582-10-10T12:00:00.000",
    "1969-12-31T23:59:59.999",
    "2023-03-12T02:30:00.000",
    "2024-02-29T23:59:59.001",
    "9999-12-31T23:59:59.999",
]


def test_cast_timestamp_parses_strictly_in_utc(spark):
    invalid = [
        "",
        "0000-01-01T00:00:00.000",
        "2023-02-29T10:00:00.000",
        "2023-13-01T10:00:00.000",
        "2023-01-01T24:00:00.000",
        "2023-01-01T23:59:60.000",
        "2023-01-01T10:00:00",
        "2023-01-01T10:00:00.0000",
        "2023-01-01T10:00:00.000Z",
        "2023-1-01T10:00:00.000",
        " 2023-01-01T10:00:00.000",
    ]
    cases = {
        text: datetime.fromisoformat(text) for text in VALID_TIMESTAMPS
    } | dict.fromkeys(invalid)
    assert_column_outputs(spark, cast_timestamp, cases)


def test_timestamp_parsing_and_formatting_round_trip(spark):
    cases = {text: text for text in VALID_TIMESTAMPS} | {"junk": None}
    assert_column_outputs(
        spark, lambda text: format_timestamp(cast_timestamp(text)), cases
    )


def test_hour_date_and_month_truncation_use_utc(spark):
    timestamp = cast_timestamp(F.col("text"))
    input_df = create_df(
        spark, text=["1969-12-31T23:59:59.999", "2023-03-01T00:10:00.000"]
    )
    assert collect_sorted_rows(
        input_df.select(utc_hour(timestamp), utc_date(timestamp), utc_month(timestamp))
    ) == [
        (datetime(1969, 12, 31, 23), date(1969, 12, 31), date(1969, 12, 1)),
        (datetime(2023, 3, 1, 0), date(2023, 3, 1), date(2023, 3, 1)),
    ]


def test_format_report_ignores_format_specifiers_in_values(spark):
    assert_column_outputs(
        spark, lambda text: format_report("%s: %d", text, F.lit(-4)), {"5%d": "5%d: -4"}
    )


@pytest.fixture(scope="module")
def mangled_lines():
    """Map synthetic dump lines, most of them randomly corrupted, to their expected attributes."""
    rng = random.Random(1)
    valid_parts = [
        "<row",
        " ",
        "Id",
        "=",
        '"',
        "1",
        '"',
        " ",
        "UserId",
        "=",
        '"',
        "2",
        '"',
        " />",
    ]
    noise = [
        "",
        '"',
        "=",
        " ",
        "\t",
        "Id",
        ' Id="3"',
        ' UserId="',
        "Id=",
        "$1\\",
        "🙂",
        "\x85",
    ]
    lines = set(EDGE_CASE_DUMP_LINES)
    while len(lines) < 5000:
        parts = list(valid_parts)
        for _ in range(rng.randrange(5)):
            index = rng.randrange(len(parts))
            parts[index : index + rng.randrange(2)] = [rng.choice(noise)]
        lines.add("".join(parts))
    return {
        line: dict(re.findall(r'([^\s=]+)="([^"]*)"', line, re.ASCII)) for line in lines
    }


@pytest.mark.parametrize(
    "layouts", [[], [("Id", "UserId"), ("UserId",), ("Id", "UserId", "Id")]]
)
def test_project_attributes_matches_regex_reference(spark, mangled_lines, layouts):
    lines_df = create_df(spark, line=list(mangled_lines))
    projected_df = project_attributes(
        lines_df, {"id": "Id", "user": "UserId"}, usual_layouts=layouts
    )
    assert set(collect_sorted_rows(projected_df)) == {
        (line, attributes.get("Id"), attributes.get("UserId"))
        for line, attributes in mangled_lines.items()
    }


def test_with_attribute_map_matches_regex_reference(spark, mangled_lines):
    attributes_df = with_attribute_map(create_df(spark, line=list(mangled_lines)))
    assert dict(attributes_df.collect()) == mangled_lines


def test_explode_attributes_matches_regex_reference(spark, mangled_lines):
    lines_df = create_df(spark, source=list(mangled_lines), line=list(mangled_lines))
    assert collect_sorted_rows(explode_attributes(lines_df)) == sorted(
        (line, *pair)
        for line, attributes in mangled_lines.items()
        for pair in attributes.items()
    )


@pytest.mark.parametrize("filler", ["x", " ", "=", "a=", "a ", 'b="c" '])
def test_megabyte_line_is_fully_parsed(spark, filler):
    lines_df = create_df(
        spark, line=[f'<row Text="{"long " * 200_000}" {filler * 300_000} Id="9" />']
    )
    assert project_attributes(lines_df, {"id": "Id"}).first().id == "9"
    assert ("Id", "9") in collect_sorted_rows(explode_attributes(lines_df))
    assert with_attribute_map(lines_df).first().attributes["Id"] == "9"

"""Test data builders and helpers for inspecting and comparing results."""

import math
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linemill.layouts.football import PLAYER_FIELDS
from linemill.operators.lookup import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from linemill.sources.archive import LINE_SCHEMA
from linemill.storage.filesystem import FileSystem
from linemill.storage.keyed import REWRITE_LIMIT_SETTING

LINE_TABLES = (
    "comment_lines",
    "user_lines",
    "player_lines",
    "champion_lines",
    "token_lines",
)
FIRST_DELIVERY_DATE = date(2023, 2, 1)

LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    HOT_KEY_SETTING: "5",
    REWRITE_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_LINE_ARROW_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "delivered_on": pa.date32(),
        "line": pa.string(),
    }
)
_OTHER_TABLE_SCHEMAS = {
    "player_archive": pa.schema(
        {"row_id": pa.int64()} | dict.fromkeys(PLAYER_FIELDS, pa.string())
    ),
    "customer": pa.schema(
        {"c_custkey": pa.int64(), "c_nationkey": pa.int32(), "c_acctbal": pa.float64()}
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderpriority": pa.string(),
        }
    ),
}


def build_xml_row(**attributes):
    """Return an XML dump row, omitting attributes whose value is None."""
    pairs = (
        f'{name}="{value}"' for name, value in attributes.items() if value is not None
    )
    return f"  <row {' '.join(pairs)} />"


def build_comment_xml(user_id, time="2023-01-15T10:00:00.000", **attributes):
    return build_xml_row(**attributes, CreationDate=time, UserId=user_id)


def player(nationality, **fields):
    values = {"player_name": "Ana Example", "nationality": nationality} | fields
    return ",".join(str(values.get(name, "1")) for name in PLAYER_FIELDS)


def create_line_table(lines):
    """Build an Arrow line table from strings or ``(delivery date, string)`` pairs."""
    dated_lines = [
        (FIRST_DELIVERY_DATE, line) if isinstance(line, str) else line for line in lines
    ]
    rows = [
        {
            "line_id": 3 * index + 1,
            "file_name": f"{day}.txt",
            "delivered_on": day,
            "line": text,
        }
        for index, (day, text) in enumerate(dated_lines)
    ]
    return pa.Table.from_pylist(rows, _LINE_ARROW_SCHEMA)


def create_lines_df(spark, lines):
    return spark.createDataFrame(create_line_table(lines), LINE_SCHEMA)


def create_df(spark, **columns):
    """Build a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def write_tables(folder, **tables):
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in LINE_TABLES:
        pq.write_table(
            create_line_table(tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    for name, schema in _OTHER_TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def write_file(path, lines, ending="\n"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def read_part_files(folder):
    """Return the contents of each part file in a directory, ordered by file name."""
    return [file.read_bytes().decode() for file in sorted(Path(folder).glob("part-*"))]


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in (*LINE_TABLES, *_OTHER_TABLE_SCHEMAS):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples (nulls first, naive UTC timestamps)."""
    table = _to_normalized_arrow(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and using a tolerance for doubles."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(folder):
    """Make writes under ``folder`` fail after staging their output but before committing it."""
    original_publishing = FileSystem.publishing

    @contextmanager
    def fail_before_commit(fs, path):
        with original_publishing(fs, path) as staging_path:
            yield staging_path
            if Path(path).is_relative_to(folder):
                raise InterruptedError("stopped by the test")

    with (
        patch.object(FileSystem, "publishing", fail_before_commit),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _to_normalized_arrow(result):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )

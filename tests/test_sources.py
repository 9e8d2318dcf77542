"""Tests for reading and writing text files, line tables and catalog tables."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from linemill.cli import update_table
from linemill.jobs.counts import FIRST_LETTER_RULES
from linemill.jobs.indexes import read_token_index
from linemill.operators.ordering import sort_by_key
from linemill.operators.routing import RoutingRules
from linemill.sources import catalog
from linemill.sources.archive import archive_delivery, read_archive
from linemill.sources.sinks import (
    write_kv_text,
    write_lines,
    write_routed_files,
    write_routed_folders,
)
from linemill.sources.text import (
    read_delimited,
    read_kv_text,
    read_lines,
    read_numbered_lines,
    read_xml_rows,
)
from tests.awkward_tables import BOM
from tests.support import (
    create_df,
    read_part_files,
    collect_sorted_rows,
    settings,
    write_file,
)

EDGE_CASE_LINES = ["a", "", "  ", '"b,c" ', "\\N", "#x", "\x00", "é🙂"]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_lines_preserves_content_with_lf_and_crlf(spark, tmp_path, ending):
    path = write_file(tmp_path / "lines.txt", EDGE_CASE_LINES, ending)
    assert [row.line for row in read_lines(spark, path).collect()] == EDGE_CASE_LINES


def test_read_lines_handles_gzip_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"three\n"))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("one",),
        ("three",),
        ("two",),
    ]


def test_read_delimited_maps_columns_by_position(spark, tmp_path):
    path = write_file(tmp_path / "rows.txt", ["x;y", '"a;b";c', "short", ""])
    df = read_delimited(spark, path, ["x", "y"], sep=";")
    assert collect_sorted_rows(df) == [
        ("", None),
        ('"a', 'b"'),
        ("short", None),
        ("x", "y"),
    ]


def test_read_xml_rows_returns_raw_attribute_maps(spark, tmp_path):
    path = write_file(
        tmp_path / "dump.xml", ["<a>", '<row Id="1" Text="a &amp; b" Id="" />']
    )
    attribute_maps = [row.attributes for row in read_xml_rows(spark, path).collect()]
    assert attribute_maps == [{}, {"Id": "", "Text": "a &amp; b"}]


def test_line_numbers_are_contiguous_across_files_and_splits(spark, tmp_path):
    write_file(tmp_path / "b.txt", [str(number) for number in range(4, 501)])
    write_file(tmp_path / "a +1%.txt", ["1", "2", "3"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        numbered_rows = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    assert numbered_rows == [
        (n, "a +1%.txt" if n < 4 else "b.txt", str(n)) for n in range(1, 501)
    ]


def test_archive_continues_line_ids_and_rejects_duplicate_delivery_date(
    spark, tmp_path
):
    archive_path = str(tmp_path / "archive")
    dates = [date(2023, 2, 1), date(2023, 3, 1)]
    archive_delivery(
        spark, write_file(tmp_path / "x.txt", ["a", ""]), archive_path, dates[0]
    )
    archive_delivery(
        spark, write_file(tmp_path / "y.txt", ["b"]), archive_path, dates[1]
    )
    with pytest.raises(FileExistsError):
        archive_delivery(spark, str(tmp_path / "y.txt"), archive_path, dates[1])
    assert collect_sorted_rows(read_archive(spark, archive_path)) == [
        (1, "x.txt", dates[0], "a"),
        (2, "x.txt", dates[0], ""),
        (3, "y.txt", dates[1], "b"),
    ]


def test_incremental_update_skips_already_merged_deliveries(spark, tmp_path):
    archive_path = tmp_path / "archive"
    table_path = str(tmp_path / "index")
    for month in (2, 3):
        merged_files = list(archive_path.glob("*/part-*"))
        source_path = write_file(tmp_path / f"{month}.txt", ["a"])
        archive_delivery(spark, source_path, str(archive_path), date(2023, month, 1))
        for file in merged_files:
            file.write_bytes(b"corrupted on purpose, so that opening it would fail")
        update_table(spark, "token-index", str(archive_path), table_path)
    assert collect_sorted_rows(
        read_token_index(spark, table_path).select("word", "n")
    ) == [("A", 2)]


def test_kv_text_round_trip_is_lossless(spark, tmp_path):
    keys = [BOM + "first", "a\tb", "\t", *EDGE_CASE_LINES]
    df = create_df(spark, key=keys, note=[None, "", *"abcdefghi"], n=range(len(keys)))
    write_kv_text(df, f"{tmp_path}/out")
    loaded_df = read_kv_text(
        spark, f"{tmp_path}/out", "key", {"note": "string", "n": "bigint"}
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)


def test_part_files_preserve_global_sort_order(spark, tmp_path):
    keys_df = spark.range(500).selectExpr("string(id) AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_kv_text(sort_by_key(keys_df, "key"), f"{tmp_path}/out")
    file_contents = read_part_files(tmp_path / "out")
    assert len(file_contents) > 1
    assert "".join(file_contents).split() == sorted(map(str, range(500)))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="not a single line"):
        write_lines(create_df(spark, line=["fine", "two\nlines"]), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_routed_files_are_written_for_empty_partitions(spark, tmp_path):
    counts_df = create_df(spark, key=["Kenya", "x", "Chile"], n=[1, 2, 3])
    write_routed_files(
        counts_df, f"{tmp_path}/out", "key", RoutingRules(FIRST_LETTER_RULES, 3)
    )
    assert read_part_files(tmp_path / "out") == ["x\t2\n", "Chile\t3\nKenya\t1\n", ""]


def test_routed_folders_apply_custom_rules_and_sort_by_key(spark, tmp_path):
    df = create_df(
        spark, key=["9", "b", None, "10"], line=["w", "x", "y", "z"]
    ).coalesce(1)
    write_routed_folders(
        df, f"{tmp_path}/out", "key", RoutingRules([(r"\d+", 3)], 3, fallback=2)
    )
    outputs = [
        read_part_files(tmp_path / "out" / f"output_no={output_no}")
        for output_no in range(3)
    ]
    assert outputs == [["z\nw\n"], [""], ["y\nx\n"]]


def test_routed_folders_preserve_bom_on_first_line(spark, tmp_path):
    df = create_df(
        spark, key=["A", "B", "C"], line=[BOM + "x", BOM + "y", "z"]
    ).coalesce(1)
    write_routed_folders(
        df, f"{tmp_path}/out", "key", RoutingRules(FIRST_LETTER_RULES, 2)
    )
    assert collect_sorted_rows(
        read_lines(spark, f"{tmp_path}/out/output_no=1")
    ) == collect_sorted_rows(df.select("line"))


@pytest.fixture
def table(spark):
    return f"{catalog.create_scratch_database(spark)}.champions"


def test_load_appends_to_managed_table_and_keeps_source_files(spark, tmp_path, table):
    source_path = write_file(tmp_path / "list.csv", ["Alba,3,extra", "\\N,", ""])
    for _ in range(2):
        catalog.create_database(spark, table.split(".")[0])
        catalog.create_delimited_table(spark, table, ["country", "wins"])
        catalog.load_table(spark, table, source_path)
    assert (
        spark.catalog.getTable(catalog.lines_table_name(table)).tableType == "MANAGED"
    )
    assert collect_sorted_rows(catalog.scan_table(spark, table))[::2] == [
        (None, ""),
        ("", None),
        ("Alba", "3"),
    ]
    assert catalog.scan_table(spark, table).count() == 6
    assert Path(source_path).exists()


def test_create_table_rejects_existing_table_with_different_schema(spark, table):
    catalog.create_delimited_table(spark, table, ["country"])
    with pytest.raises(ValueError, match="other columns"):
        catalog.create_delimited_table(spark, table, ["country", "wins"])


def test_drop_external_table_keeps_data_files(spark, tmp_path, table):
    location = str(tmp_path / "it's here")
    catalog.create_delimited_table(spark, table, ["line"], location, sep="|")
    catalog.load_table(spark, table, write_file(tmp_path / "list.txt", EDGE_CASE_LINES))
    catalog.drop_external_table(spark, table)
    assert not spark.catalog.tableExists(table)
    assert read_part_files(location)
    catalog.create_delimited_table(spark, table, ["line"], location, sep="|")
    loaded_lines = [row.line for row in catalog.scan_table(spark, table).collect()]
    assert loaded_lines == [None if line == "\\N" else line for line in EDGE_CASE_LINES]


def test_drop_external_table_rejects_managed_table(spark, table):
    catalog.create_delimited_table(spark, table, ["country"])
    with pytest.raises(ValueError, match="not external"):
        catalog.drop_external_table(spark, table)


def test_external_table_over_source_files_matches_loaded_table(spark, tmp_path, table):
    lines = ['"Korea, South",2', "", ",", "\\N,3,extra"]
    source_path = write_file(tmp_path / "raw" / "list.csv", lines)
    catalog.create_delimited_table(
        spark, f"{table}_raw", ["a", "b"], str(tmp_path / "raw")
    )
    catalog.create_delimited_table(spark, table, ["a", "b"], str(tmp_path / "loaded"))
    catalog.load_table(spark, table, source_path)
    expected = [(None, "3"), ("", None), ("", ""), ('"Korea', ' South"')]
    assert (
        collect_sorted_rows(spark.table(table))
        == collect_sorted_rows(spark.table(f"{table}_raw"))
        == expected
    )
    assert read_part_files(tmp_path / "loaded") == [Path(source_path).read_text()]

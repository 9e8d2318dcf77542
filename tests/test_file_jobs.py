"""End-to-end tests that run the file-based jobs through the CLI and check their exact output."""

from pathlib import Path

import pytest

from linemill.cli import main
from linemill.jobs.champions import PruningStats, count_with_filter, train_filter
from linemill.layouts.football import PLAYER_FIELDS
from linemill.sources.catalog import create_scratch_database
from tests.support import (
    build_comment_xml,
    read_part_files,
    player,
    collect_sorted_rows,
    write_file,
)

pytestmark = pytest.mark.usefixtures("spark")

# Maps each champion country to (wins, player count in the synthetic player file).
CHAMPIONS = {
    "Brazil": (5, 12),
    "Germany": (4, 16),
    "Italy": (4, 4),
    "Argentina": (2, 17),
    "Uruguay": (2, 1),
    "France": (1, 25),
    "Spain": (1, 28),
}
EXPECTED_COUNTS_TSV = "".join(
    f"{country}\t{n}\n" for country, (_, n) in sorted(CHAMPIONS.items())
)


def run_cli(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def champions(tmp_path):
    lines = [f"{country},{wins}" for country, (wins, _) in CHAMPIONS.items()]
    return write_file(tmp_path / "winners" / "list.csv", lines, ending="\r\n")


@pytest.fixture
def players(tmp_path):
    matched_lines = [
        player(country) for country, (_, n) in CHAMPIONS.items() for _ in range(n)
    ]
    unmatched_lines = [player(f"Other {i % 54}") for i in range(358)]
    return write_file(
        tmp_path / "squads" / "list.csv",
        [",".join(PLAYER_FIELDS), *matched_lines, *unmatched_lines],
    )


@pytest.fixture
def bloom_filter(tmp_path, champions):
    assert run_cli("bloom-train", champions, 7, 0.1, tmp_path / "filter") == 0
    return tmp_path / "filter"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_token_counts_are_written_and_merged(tmp_path, output):
    words_path = write_file(
        tmp_path / "words.txt", ["bus,Car, bus ", ',a\tb,"q",', ",,"], "\r\n"
    )
    assert run_cli("token-count", words_path, output) == 0
    assert read_part_files(output) == ['\t1\n"Q"\t1\nA\tB\t1\nBUS\t2\nCAR\t1\n']
    assert run_cli("token-merge", output, output, tmp_path / "total") == 0
    assert read_part_files(tmp_path / "total") == [
        '\t2\n"Q"\t2\nA\tB\t2\nBUS\t4\nCAR\t2\n'
    ]


def test_user_activity_reports_min_and_max_timestamps(tmp_path, output):
    # Synthetic dump that includes deliberately malformed lines.
    dump_lines = [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<comments>",
        build_comment_xml(2, "2020-03-01T10:00:00.250"),
        build_comment_xml(2, "2020-01-05T08:30:00.000", Text="a &amp; b"),
        build_comment_xml(10, "2019-07-04T00:00:00.001"),
        build_comment_xml(10, "junk"),
        build_comment_xml(None),
        build_comment_xml(2, None),
        build_comment_xml(2, "2001-01-01T00:00:00.000", version=3),
        '<row CreationDate="2020-13-01T00:00:00.000" UserId="9" UserId="007" />',
        '<row CreationDate="2020-01-01T00:00:00.000" UserId="2',
    ]
    assert (
        run_cli("user-activity", write_file(tmp_path / "dump.xml", dump_lines), output)
        == 0
    )
    assert read_part_files(output) == [
        "007\t\\N\t\\N\t1\n"
        "10\t2019-07-04T00:00:00.001\t2019-07-04T00:00:00.001\t2\n"
        "2\t2020-01-05T08:30:00.000\t2020-03-01T10:00:00.250\t2\n"
    ]


def test_nationality_counts_are_partitioned_by_first_letter(tmp_path, output):
    nationalities = [
        "nationality",
        "Latvia",
        "Kenya",
        "Zambia",
        "Chile",
        "Kenya",
        "Éire",
        "",
    ]
    misaligned_line = player("Chile", player_name='"Doe, J"')
    players_path = write_file(
        tmp_path / "squad.csv", [*map(player, nationalities), misaligned_line]
    )
    assert run_cli("nationality-count", players_path, output) == 0
    assert read_part_files(output) == ["Latvia\t1\nZambia\t1\n", "Chile\t1\nKenya\t2\n"]


def test_champion_lookup_counts_players_per_champion(champions, players, output):
    assert run_cli("champion-lookup", champions, players, output) == 0
    assert read_part_files(output) == [EXPECTED_COUNTS_TSV]


def test_champion_report_writes_one_line_per_champion(champions, players, output):
    assert run_cli("champion-report", champions, players, output) == 0
    [report] = read_part_files(output)
    assert report.splitlines() == [
        f"{country} win: {wins} times, boots count:  \t{n}"
        for country, (wins, n) in sorted(CHAMPIONS.items())
    ]
    assert len(report) == 274


def test_bloom_join_counts_players_without_modifying_filter(
    bloom_filter, champions, players, output
):
    original_filter_files = sorted(bloom_filter.rglob("*"))
    assert run_cli("bloom-join", bloom_filter, champions, players, output) == 0
    assert read_part_files(output) == [EXPECTED_COUNTS_TSV]
    assert sorted(bloom_filter.rglob("*")) == original_filter_files


def test_bloom_join_fails_with_stale_filter(
    tmp_path, champions, players, output, capsys
):
    stale_champions_path = write_file(tmp_path / "older.csv", ["Brazil,5"])
    assert (
        run_cli("bloom-train", stale_champions_path, 100, 0.01, tmp_path / "filter")
        == 0
    )
    assert run_cli("bloom-join", tmp_path / "filter", champions, players, output) == 1
    assert "rejects 6 of the keys" in capsys.readouterr().err
    assert not output.exists()


@pytest.mark.parametrize(("members", "rate"), [(0, 0.01), (7, 1)])
def test_bloom_train_rejects_invalid_sizing_parameters(
    champions, output, members, rate
):
    assert run_cli("bloom-train", champions, members, rate, output) == 1
    assert not output.exists()


def test_warehouse_join_matches_spark_sql(spark, champions, players, output):
    assert run_cli("warehouse-load", champions, players, "league") == 0
    assert run_cli("warehouse-join", "league", output, "--small-side", "players") == 0
    assert read_part_files(output) == [EXPECTED_COUNTS_TSV]
    counts_df = spark.sql(
        "SELECT /*+ MAPJOIN(p) */ country, count(*) "
        "FROM league.champions JOIN league.players p ON nationality = country GROUP BY country"
    )
    assert (
        "".join(f"{country}\t{n}\n" for country, n in collect_sorted_rows(counts_df))
        == EXPECTED_COUNTS_TSV
    )


@pytest.mark.parametrize(
    ("command", "inputs", "damaged", "line", "complaint"),
    [
        ("nationality-count", ["players"], "players", "", "fewer than 12 fields"),
        (
            "champion-lookup",
            ["champions", "players"],
            "players",
            "a,b",
            "fewer than 12 fields",
        ),
        (
            "champion-lookup",
            ["champions", "players"],
            "champions",
            "Chile",
            "fewer than 2 fields",
        ),
        (
            "champion-report",
            ["champions", "players"],
            "players",
            "," * 10,
            "fewer than 12 fields",
        ),
        (
            "champion-report",
            ["champions", "players"],
            "champions",
            "Chile, 5",
            "not an int",
        ),
        (
            "bloom-join",
            ["bloom_filter", "champions", "players"],
            "champions",
            "X,",
            "not an int",
        ),
    ],
)
def test_malformed_line_fails_job_unless_lenient(
    request, output, capsys, command, inputs, damaged, line, complaint
):
    paths = {name: request.getfixturevalue(name) for name in inputs}
    with Path(paths[damaged]).open("a") as file:
        print(line, file=file)
    assert run_cli(command, *paths.values(), output) == 1
    assert complaint in capsys.readouterr().err
    assert not output.exists()
    assert run_cli(command, *paths.values(), output, "--lenient") == 0
    assert (output / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("command", "inputs"),
    [
        ("token-count", ["players"]),
        ("user-activity", ["players"]),
        ("nationality-count", ["players"]),
        ("route-players", ["players"]),
        ("sort-comments", ["players"]),
        ("champion-lookup", ["champions", "players"]),
        ("champion-report", ["champions", "players"]),
        ("bloom-join", ["bloom_filter", "champions", "players"]),
    ],
)
def test_job_fails_without_overwriting_existing_output(
    request, output, capsys, command, inputs
):
    write_file(output / "part-0", ["earlier"])
    assert run_cli(command, *map(request.getfixturevalue, inputs), output) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_part_files(output) == ["earlier\n"]


def test_route_players_writes_raw_lines_to_requested_partitions(tmp_path, output):
    lines = [player("Latvia"), player("Kenya"), "short"]
    players_path = write_file(tmp_path / "squad.csv", lines)
    assert run_cli("route-players", players_path, output, "--outputs", 2) == 0
    assert read_part_files(output / "output_no=0") == [f"short\n{lines[0]}\n"]
    assert read_part_files(output / "output_no=1") == [f"{lines[1]}\n"]


def test_sort_comments_exports_archive_in_user_id_byte_order(tmp_path, output):
    dump_path = write_file(
        tmp_path / "dump.xml", [build_comment_xml(user) for user in (2, 10, "", 2)]
    )
    assert run_cli("archive", dump_path, tmp_path / "archive", "2023-02-01") == 0
    assert run_cli("sort-comments", tmp_path / "archive", output) == 0
    assert "".join(read_part_files(output)) == "\t3\n10\t2\n2\t1\n2\t4\n"


def test_usage_error_exits_with_code_2():
    with pytest.raises(SystemExit, match="2"):
        run_cli("champion-report", "only-one-path")


def test_delivery_is_archived_and_upserted_into_table(spark, tmp_path, players, output):
    assert run_cli("archive", players, tmp_path / "archive", "2023-02-01") == 0
    assert run_cli("update", "roster", tmp_path / "archive", tmp_path / "roster") == 0
    assert run_cli("show", "roster", tmp_path / "roster", "--output", output) == 0
    assert spark.read.parquet(str(output)).count() == 61


def test_stream_processes_all_available_files(tmp_path, output, capsys):
    for index, word in enumerate(["word", "Word"]):
        write_file(tmp_path / "inbox" / f"{index}.txt", [word])
    assert (
        run_cli("stream", "token-counts", tmp_path / "inbox", output, "--max-files", 1)
        == 0
    )
    assert run_cli("show", "token-counts", output) == 0
    assert "|WORD|  2|" in capsys.readouterr().out
    assert run_cli("unused-folders", output / "counts") == 0
    [first_version_dir] = capsys.readouterr().out.splitlines()
    assert Path(first_version_dir).is_dir()


def test_named_query_is_saved_as_parquet(spark, folders, output):
    assert run_cli("query", "table_preview", folders["sample"], "--output", output) == 0
    assert spark.read.parquet(str(output)).count() == 5


@pytest.mark.parametrize(
    "command", ["champion-lookup", "champion-report", "bloom-join"]
)
def test_truncated_player_line_fails_join_even_without_champions(
    tmp_path, output, command
):
    empty_path = write_file(tmp_path / "none.csv", [])
    truncated_path = write_file(tmp_path / "p.csv", ["a,b"])
    filter_args = [tmp_path / "filter"] if command == "bloom-join" else []
    assert (
        not filter_args or run_cli("bloom-train", empty_path, 1, 0.1, *filter_args) == 0
    )
    assert run_cli(command, *filter_args, empty_path, truncated_path, output) == 1
    assert not output.exists()


def test_bloom_jobs_report_stats(spark, tmp_path, champions, players, output, caplog):
    filter_path = str(tmp_path / "filter")
    training_stats = train_filter(spark, [champions, champions], 6, 1e-9, filter_path)
    assert (training_stats.entries, training_stats.keys) == (14, 7)
    assert "overfull" in caplog.text
    assert count_with_filter(
        spark, filter_path, champions, players, str(output)
    ) == PruningStats(461, 358)


def test_file_job_reads_external_table_location(
    spark, tmp_path, champions, players, output, capsys
):
    table = f"{create_scratch_database(spark)}.champions"
    location = tmp_path / "external"
    assert run_cli("external-load", table, "country,wins", location, champions) == 0
    assert run_cli("preview", table, "--rows", 7) == 0
    assert "|Argentina|2 " in capsys.readouterr().out
    assert run_cli("champion-lookup", location, players, output) == 0
    assert "".join(read_part_files(output)) == EXPECTED_COUNTS_TSV

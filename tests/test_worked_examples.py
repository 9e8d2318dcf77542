"""Query tests with small hand-written inputs and explicit expected rows."""

from datetime import date, datetime

import pytest

from linemill.jobs import identities, upkeep
from linemill.plans import accounts, filters, history, loads, quality, warehouse
from linemill.storage.versioned import VersionedTable
from tests.support import (
    build_comment_xml,
    create_lines_df,
    player,
    collect_sorted_rows,
    stopped_before_commit,
    write_tables,
    build_xml_row,
)

FEB, MAR, APR, MAY, SEP = (date(2023, month, 1) for month in (2, 3, 4, 5, 9))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables))
    )


def test_player_transfers_ignore_records_without_club(run):
    clubs_by_player = {
        "Stays": ["A", "", "A", "\\N"],
        "Moves": ["A", "\\N", "B", "B"],
        "": list("ABCD"),
    }
    lines = [
        (day, player("Peru", player_name=name, club=club))
        for name, clubs in clubs_by_player.items()
        for day, club in zip((FEB, MAR, APR, MAY), clubs)
    ]
    assert run(history.player_transfers, player_lines=lines) == [
        ("Moves", "Peru", APR, "A", "B")
    ]


def test_account_history_adds_version_only_on_change(run):
    lines = [
        (FEB, build_xml_row(Id=1, Reputation=5)),
        (FEB, build_xml_row(Id=1, Reputation=6, Location="Peru")),
        (MAR, build_xml_row(Id=1, Reputation=6, Location="Peru")),
        (APR, build_xml_row(Id=1, Reputation="many")),
    ]
    assert run(history.account_history, user_lines=lines) == [
        ("1", FEB, APR, 6, "Peru"),
        ("1", APR, None, None, None),
    ]


def test_comment_edits_detect_score_or_text_changes_between_deliveries(run):
    versions = [(FEB, 1, "a"), (MAR, 1, "a"), (APR, 2, "a"), (MAY, 2, "b")]
    lines = [
        (day, build_comment_xml(7, Id=9, Score=score, Text=text))
        for day, score, text in versions
    ]
    assert run(history.comment_edits, comment_lines=lines) == [
        ("9", APR, 1, 2, False),
        ("9", MAY, 2, 2, True),
    ]


def test_monthly_completeness_increases_with_late_arriving_comments(run):
    lines = [
        *[(FEB, build_comment_xml(1))] * 3,
        (APR, build_comment_xml(2)),
        (APR, build_comment_xml(3, "no time")),
    ]
    assert [row[1:] for row in run(history.delivery_lateness, comment_lines=lines)] == [
        (FEB, 0, 3, 0.75),
        (APR, 2, 1, 1.0),
    ]


def test_near_misses_are_ids_that_match_only_after_normalization(run):
    comment_lines = [
        build_comment_xml(user_id)
        for user_id in ("7", "007", "007", " 7", "08", "09", "00")
    ]
    user_lines = [build_xml_row(Id=user_id) for user_id in ("7", "8", "08", "0")]
    assert run(
        accounts.user_id_near_misses, comment_lines=comment_lines, user_lines=user_lines
    ) == [
        (" 7", "7", 1),
        ("00", "0", 1),
        ("007", "7", 2),
    ]


def test_audit_distinguishes_duplicates_within_and_across_deliveries(run):
    lines = [(FEB, "a"), (FEB, "a"), (FEB, "b"), (MAR, "a"), (MAR, "a"), (MAR, "c")]
    actual = run(quality.repeated_line_audit, comment_lines=lines)
    assert [row[1:] for row in actual] == [(FEB, 3, 2, 1, 0), (MAR, 3, 1, 0, 2)]


def test_field_profile_reports_missing_empty_and_invalid_counts_and_range(run):
    lines = [player("Peru", age=age) for age in (19, 35, "", "old")] + [
        "1," * 11 + "Peru"
    ]
    profile = {
        row[0]: row[1:] for row in run(quality.player_field_profile, player_lines=lines)
    }
    assert profile["age"] == (0, 1, 1, 1.0, 35.0)
    assert profile["club_id"] == (1, 0, 0, 1.0, 1.0)
    assert profile["nationality"] == (0, 0, 0, None, None)


def test_asof_join_uses_account_version_valid_at_comment_time(run):
    user_lines = [(FEB, build_xml_row(Id=1, Reputation=5, Location="Peru"))]
    user_lines += [(APR, build_xml_row(Id=1, Reputation=9))]
    times = [
        "2023-01-31T23:59:59.999",
        "2023-02-01T00:00:00.000",
        "2023-04-02T00:00:00.000",
        "",
    ]
    comment_lines = [build_comment_xml(1, time) for time in times]
    assert run(
        accounts.comment_account_asof,
        comment_lines=comment_lines,
        user_lines=user_lines,
    ) == [
        (1, "1", datetime(2023, 1, 31, 23, 59, 59, 999_000), None, None, None),
        (4, "1", datetime(2023, 2, 1), FEB, 5, "Peru"),
        (7, "1", datetime(2023, 4, 2), APR, 9, None),
        (10, "1", None, None, None, None),
    ]


def test_identity_resolution_tolerates_age_increments_and_misspellings(run):
    records = [
        (MAR, "Peru", 20),
        (FEB, " pery", 21),
        (MAR, "Per", 22),
        (MAR, "Peru", 22),
    ]
    records += [(FEB, "Peru", 24), (FEB, "Preu", 20), (FEB, "Peru", "old")]
    lines = [(day, player(nationality, age=age)) for day, nationality, age in records]
    assert run(loads.player_identity_job, player_lines=lines) == [
        *((line_id, 4, "Peru") for line_id in (1, 4, 7, 10)),
        (13, 13, "Peru"),
        (16, 16, "Preu"),
    ]


@pytest.mark.usefixtures("any_size")
def test_fuzzy_matching_runs_only_when_countries_differ(spark, run, monkeypatch):
    original_connected_members = identities.connected_members
    member_line_ids = []

    def connected_members_spy(cliques_df, *columns):
        if cliques_df.sparkSession is spark:
            member_line_ids.extend(row.oldest.line_id for row in cliques_df.collect())
        return original_connected_members(cliques_df, *columns)

    monkeypatch.setattr(identities, "connected_members", connected_members_spy)
    records = [
        ("Alone", "Argentina", 20),
        ("Ages", "Argentina", 20),
        ("Ages", "argentina", 21),
    ]
    records += [("Ages", "argentina", 21), ("Ages", "Argentine", 23)]
    records += [("Typo", "", 20), ("Typo", "É", 21), ("Typo", "Chile", 21)]
    lines = [
        player(country, player_name=name, age=age) for name, country, age in records
    ]
    assert run(loads.player_identity_job, player_lines=lines) == [
        (1, 1, "Argentina"),
        *((line_id, 4, "argentina") for line_id in (4, 7, 10)),
        (13, 13, "Argentine"),
        (16, 16, ""),
        (19, 16, ""),
        (22, 22, "Chile"),
    ]
    assert sorted(line_id for line_id in member_line_ids if line_id < 16) == [4, 7]


def test_catalog_table_and_file_job_count_same_input_files(run):
    lines = [
        (FEB, player("Peru")),
        (FEB, ""),
        (SEP, player("Peru")),
        (SEP, player("\\N")),
    ]
    assert run(
        warehouse.plain_text_table_job, player_lines=[*lines, (SEP, player(""))]
    ) == [
        (None, 1, 2, 0),
        ("", 0, 1, 0),
        ("Peru", 1, 2, 2),
    ]


def test_bloom_filter_resizes_with_accounts_and_interrupted_run_is_logged_once(
    spark, tmp_path
):
    user_records = [
        (FEB, 1),
        (FEB, 2),
        (FEB, 2),
        (FEB, 3),
        (MAR, 4),
        (MAR, 1),
        (APR, 5),
    ]
    users_df = create_lines_df(
        spark, [(day, build_xml_row(Id=user_id)) for day, user_id in user_records]
    )
    comments_df = create_lines_df(
        spark,
        [(day, build_comment_xml(4)) for day in (FEB, MAR, MAR)]
        + [build_comment_xml(1)],
    )
    february_dfs = [df.filter(df.delivered_on == FEB) for df in (comments_df, users_df)]
    upkeep.join_deliveries(*february_dfs, str(tmp_path))
    with stopped_before_commit(tmp_path / "log"):
        upkeep.join_deliveries(comments_df, users_df, str(tmp_path))
    upkeep.join_deliveries(comments_df, users_df, str(tmp_path))
    assert collect_sorted_rows(upkeep.read_run_log(spark, str(tmp_path))) == [
        (FEB, 4, 3, 4, True, 2, 1, 1, 2, 1, 1),
        (MAR, 2, 4, 4, False, 2, 2, 2, 1, 1, 1),
        (APR, 1, 5, 8, True, 0, 0, 0, 0, 0, 0),
    ]
    counts_df = VersionedTable(spark, f"{tmp_path}/counts").read()
    assert collect_sorted_rows(counts_df) == [("1", 1, FEB), ("4", 2, MAR)]


def test_run_log_is_empty_without_deliveries(run):
    assert run(filters.bloom_join_upkeep_job) == []

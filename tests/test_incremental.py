"""Tests that incremental and streaming results are unaffected by batching, replays and failures."""

import random
import re
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linemill.jobs import indexes, ingest, sketches, upserts
from linemill.operators.lookup import store
from linemill.operators.sketches import CountMin
from linemill.plans import loads_sql, streams_sql, tokens_sql
from linemill.plans.cutoffs import MID_YEAR
from linemill.sources.archive import read_line_table, split_deliveries
from linemill.storage.versioned import VersionedTable
from linemill.streaming import comments, summaries
from linemill.streaming.batches import (
    run_available_now,
    watch_line_table,
    watch_text_files,
)
from tests.awkward_tables import BOM
from tests.support import (
    assert_tables_equal,
    build_comment_xml,
    create_df,
    create_lines_df,
    create_line_table,
    get_executed_plan,
    player,
    collect_sorted_rows,
    run_sql,
    stopped_before_commit,
    write_file,
    write_tables,
    build_xml_row,
)

LATER_DELIVERY_DATE = date(2023, 9, 1)

TABLE_JOBS = {
    ingest.ingest_players: (
        ingest.read_ingested,
        "player_lines",
        loads_sql.TYPED_PLAYERS,
    ),
    ingest.ingest_comments: (
        ingest.read_quarantine,
        "comment_lines",
        loads_sql.QUARANTINED_COMMENTS,
    ),
    upserts.merge_user_activity: (
        upserts.read_user_activity,
        "comment_lines",
        loads_sql.USER_ACTIVITY_WITH_DELIVERY,
    ),
    upserts.upsert_comments: (
        upserts.read_current_comments,
        "comment_lines",
        loads_sql.CURRENT_COMMENTS,
    ),
    upserts.upsert_roster: (
        upserts.read_roster,
        "player_lines",
        loads_sql.CURRENT_ROSTER,
    ),
    indexes.index_tokens: (
        indexes.read_token_index,
        "token_lines",
        tokens_sql.TOKEN_FILE_INDEX,
    ),
}


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_jobs_handle_late_duplicate_and_interrupted_deliveries(
    spark, folders, tmp_path, job
):
    read, source, sql = TABLE_JOBS[job]
    table_path = str(tmp_path)
    lines_df = read_line_table(spark, folders["awkward"], source)
    earlier_df, later_df = split_deliveries(lines_df, MID_YEAR)
    job(later_df, table_path)
    with stopped_before_commit(table_path):
        job(earlier_df, table_path)
    job(lines_df, table_path)
    job(earlier_df, table_path)
    assert_tables_equal(read(spark, table_path), run_sql(folders["awkward"], sql))


def test_interrupted_refresh_keeps_previous_report_and_can_be_retried(spark, tmp_path):
    folder, old_champions = str(tmp_path), ["Alba,1"]
    new_champions = [*old_champions, (LATER_DELIVERY_DATE, "Lumia,2")]
    new_players = [(LATER_DELIVERY_DATE, player("Alba"))]

    def refresh(champions, players):
        inputs = (create_lines_df(spark, lines) for lines in (champions, players))
        return upserts.refresh_champion_report(*inputs, folder)

    refresh(old_champions, [player("Alba"), player("Lumia")])
    with stopped_before_commit(tmp_path / "report"):
        refresh(new_champions, new_players)
    assert collect_sorted_rows(upserts.read_refreshed_report(spark, folder)) == [
        ("Alba", 1, 1)
    ]
    assert collect_sorted_rows(refresh(new_champions, new_players)) == [
        ("Alba", 1, 1, 1, 2, "changed"),
        ("Lumia", None, None, 2, 1, "added"),
    ]


def test_supports_edge_case_delivery_dates(spark, tmp_path):
    days = [date.min, date(1582, 10, 10), date.max]
    indexes.index_tokens(
        create_lines_df(spark, [(day, "a") for day in days]), str(tmp_path)
    )
    assert indexes.read_token_index(spark, str(tmp_path)).first().n == 3


def test_comments_are_partitioned_by_utc_month(spark, tmp_path):
    timestamps = ["2023-02-28T23:59:59.999", "2023-03-01T00:00:00.000"]
    lines_df = create_lines_df(
        spark, [build_comment_xml(7, timestamp, Id=1) for timestamp in timestamps]
    )
    ingest.ingest_comments(lines_df, str(tmp_path))
    partitions = sorted(
        folder.name for folder in tmp_path.glob("data/*/area=stored/month=*")
    )
    assert partitions == ["month=2023-02-01", "month=2023-03-01"]


def test_late_comment_is_merged_into_sketch_for_its_event_month(spark, tmp_path):
    initial_lines = [build_comment_xml(1), build_comment_xml("")]
    late_lines = [
        (LATER_DELIVERY_DATE, row)
        for row in (
            build_comment_xml(1),
            build_comment_xml(2),
            build_comment_xml(1, "2023-08-02T00:00:00.000"),
        )
    ]
    for lines in (initial_lines, initial_lines + late_lines):
        sketches.sketch_monthly_users(create_lines_df(spark, lines), str(tmp_path))
    estimates_df = sketches.estimate_monthly_users(spark, str(tmp_path))
    assert collect_sorted_rows(estimates_df) == [
        ("2023-01", 4, 3),
        ("2023-08", 1, 1),
        ("all", 5, 3),
    ]


def test_token_sketches_merge_only_with_matching_dimensions(spark, tmp_path):
    table_path = str(tmp_path)
    later_df = create_lines_df(spark, [(LATER_DELIVERY_DATE, "a,b")])
    sketches.sketch_tokens(create_lines_df(spark, ["a,A"]), table_path)
    with pytest.raises(ValueError, match="was built with"):
        sketches.sketch_tokens(later_df, table_path, CountMin(width=10, depth=2))
    sketches.sketch_tokens(later_df, table_path)
    estimates_df = sketches.estimate_token_counts(
        create_df(spark, word=["A", "B", "C"]), table_path
    )
    assert collect_sorted_rows(estimates_df) == [("A", 3), ("B", 1), ("C", 0)]


@pytest.mark.parametrize("scan_bytes", [0, 1000])
def test_search_includes_unindexed_deliveries(spark, tmp_path, monkeypatch, scan_bytes):
    monkeypatch.setattr(indexes, "_SCAN_FILTER_BYTES", scan_bytes)
    indexed_lines = [build_comment_xml(1), build_comment_xml(2, EditorUserId=3)]
    indexes.index_commenters(create_lines_df(spark, indexed_lines), str(tmp_path))
    lines_df = create_lines_df(
        spark, [*indexed_lines, (LATER_DELIVERY_DATE, build_comment_xml(3))]
    )
    matches_df = indexes.find_comments(lines_df, str(tmp_path), ["1", "3"])
    assert collect_sorted_rows(matches_df.select("user_id", "line_id")) == [
        ("1", 1),
        ("3", 7),
    ]


def test_search_pushes_file_filter_down_to_scan(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        comment_lines=[
            build_comment_xml(1),
            (LATER_DELIVERY_DATE, build_comment_xml(2)),
        ],
    )
    lines_df = read_line_table(spark, data_dir, "comment_lines")
    index_path = str(tmp_path / "index")
    indexes.index_commenters(lines_df, index_path)
    indexes.find_comments(lines_df, index_path, ["2"]).explain("formatted")
    assert f"EqualTo(file_name,{LATER_DELIVERY_DATE}.txt)" in capsys.readouterr().out


def test_search_skips_pruned_files_even_with_many_candidate_files(spark, tmp_path):
    def create_dump_df(user_expr):
        line = F.format_string(build_comment_xml("%s"), F.expr(user_expr)).alias("line")
        files_df = spark.range(12_000).selectExpr(
            "id AS line_id", "string(id) AS file_name"
        )
        return files_df.select(
            "*", F.lit(LATER_DELIVERY_DATE).alias("delivered_on"), line
        )

    indexes.index_commenters(
        create_dump_df("if(line_id < 11000, 'wanted', 'other')"), str(tmp_path)
    )
    # Every file now contains the user, so any file that is not pruned increases the count.
    assert (
        indexes.find_comments(
            create_dump_df("'wanted'"), str(tmp_path), ["wanted"]
        ).count()
        == 11_000
    )


def test_rejects_new_lines_for_already_merged_delivery_date(spark, tmp_path):
    original_df = create_lines_df(spark, [build_comment_xml(1)])
    extended_df = create_lines_df(spark, [build_comment_xml(1), build_comment_xml(2)])
    upserts.merge_user_activity(original_df, str(tmp_path))
    upserts.merge_user_activity(original_df, str(tmp_path))
    for changed_df in (
        extended_df,
        original_df.withColumn("file_name", F.lit("late.txt")),
    ):
        with pytest.raises(ValueError, match="was merged with 1 lines"):
            upserts.merge_user_activity(changed_df, str(tmp_path))
    assert collect_sorted_rows(
        upserts.read_user_activity(spark, str(tmp_path)).select("n")
    ) == [(1,)]


def test_digest_lookup_prunes_partitions_by_batch_weeks(spark, tmp_path):
    write_file(
        tmp_path / "inbox" / "a.txt",
        [build_comment_xml(1), build_comment_xml(1, "2023-06-01T00:00:00.000")],
    )
    folder = str(tmp_path / "stream")
    run_available_now(
        comments.keep_distinct_comments(
            watch_text_files(spark, f"{tmp_path}/inbox"), folder
        )
    )
    table = VersionedTable(spark, f"{folder}/comments")
    batch = store(table.read().limit(1), weeks=F.collect_set("week"))
    plan = get_executed_plan(comments.find_existing_digests(table, batch))
    assert re.search(r"PartitionFilters: \[[^]]*week", plan)
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("any_size")
def test_deduplicates_without_writing_line_text_to_scratch_space(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path / "stream")
    scratch_columns = set()

    def store_spy(rows, **aggregates):
        scratch_columns.update(rows.columns)
        return store(rows, **aggregates)

    monkeypatch.setattr(comments, "store", store_spy)
    frequent = build_comment_xml(1)
    rare = build_comment_xml(2)
    bad_timestamp = build_comment_xml(3, "no time")
    later = build_comment_xml(4)
    deliveries = [
        [frequent] * 12 + [rare, "", ""],
        [frequent, frequent, rare, bad_timestamp, bad_timestamp, later],
    ]
    for index, lines in enumerate(deliveries):
        write_file(tmp_path / "inbox" / f"{index}.txt", lines)
        run_available_now(
            comments.keep_distinct_comments(
                watch_text_files(spark, f"{tmp_path}/inbox"), folder
            )
        )
    stored_df = comments.read_distinct_comments(spark, folder).select("user_id", "line")
    assert collect_sorted_rows(stored_df) == [
        ("1", frequent),
        ("2", rare),
        ("3", bad_timestamp),
        ("4", later),
    ]
    assert "digest" in scratch_columns and "line" not in scratch_columns


def test_batch_with_duplicates_across_files_is_scanned_only_twice(spark, tmp_path):
    folder = str(tmp_path / "stream")
    records = [
        build_comment_xml(1),
        build_comment_xml(2, "no time"),
        build_comment_xml(3),
    ]
    for num_records in (2, 3):
        lines = [*records[:num_records], "", records[0]]
        for name, content in (("a", lines), ("b", lines[::-1])):
            write_file(tmp_path / "inbox" / f"{num_records}{name}.txt", content)
        writer = comments.keep_distinct_comments(
            watch_text_files(spark, f"{tmp_path}/inbox"), folder
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        input_row_count = 2 * len(lines)
        assert (
            sum(batch.numInputRows for batch in query.recentProgress)
            == 2 * input_row_count
        )
    stored_df = comments.read_distinct_comments(spark, folder).select("line")
    assert collect_sorted_rows(stored_df) == sorted((line,) for line in records)


@pytest.mark.parametrize("shuffled", [False, True])
def test_deduplicates_records_among_malformed_lines_in_any_order(
    spark, tmp_path, shuffled
):
    def randomize_row_order(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )

    folder = str(tmp_path / "stream")
    input_dir = StreamInputDir(spark, tmp_path / "inbox", as_text=False)
    records = [build_comment_xml(user, Id=1) for user in range(30)]
    input_dir.deliver(
        create_line_table(
            [*records, (LATER_DELIVERY_DATE, None), "", build_comment_xml(None)] * 2
        )
    )
    lines_df = input_dir.stream
    if shuffled:
        lines_df = lines_df.repartition(2).mapInArrow(
            randomize_row_order, lines_df.schema
        )
    run_available_now(comments.keep_distinct_comments(lines_df, folder))
    stored_df = comments.read_distinct_comments(spark, folder).select("line")
    assert collect_sorted_rows(stored_df) == sorted((line,) for line in records)


class StreamInputDir:
    """A streaming source directory that tests write line table rows to, as text or Parquet."""

    def __init__(self, spark, folder, as_text):
        folder.mkdir()
        self.stream = (watch_text_files if as_text else watch_line_table)(
            spark, str(folder)
        )
        self._folder, self._as_text = folder, as_text

    def deliver(self, rows):
        path = self._folder / f"delivery-{len(list(self._folder.iterdir()))}"
        if self._as_text:
            first, *rest = rows["line"].to_pylist()
            write_file(path, [BOM + first, *rest])
        else:
            pq.write_table(rows, path)


def delete_checkpoint_commit(folder, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash right after its output was written."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (folder / "checkpoint" / "commits" / name).unlink()


STREAMING_JOBS = {
    "token counts": (
        summaries.keep_token_counts,
        summaries.read_token_counts,
        {"token_lines": "text"},
        tokens_sql.TOKEN_COUNTS,
    ),
    "user activity": (
        summaries.keep_user_activity,
        summaries.read_user_activity,
        {"comment_lines": "text"},
        streams_sql.USER_ACTIVITY,
    ),
    "champion report": (
        summaries.keep_champion_report,
        summaries.read_champion_report,
        {"player_lines": "text", "champion_lines": "fixed"},
        streams_sql.PLAYERS_PER_CHAMPION,
    ),
    "hourly activity": (
        summaries.keep_hourly_activity,
        summaries.read_hourly_activity,
        {"comment_lines": "table"},
        streams_sql.HOURLY_ACTIVITY,
    ),
    "distinct comments": (
        comments.keep_distinct_comments,
        comments.read_distinct_comments,
        {"comment_lines": "text"},
        streams_sql.DISTINCT_RECORDS,
    ),
    "reputable comments": (
        comments.keep_reputable_comments,
        comments.read_reputable_comments,
        {"comment_lines": "table", "user_lines": "fixed"},
        streams_sql.REPUTABLE_COMMENTS,
    ),
    "first-week comments": (
        comments.keep_first_week_comments,
        comments.read_first_week_comments,
        {"comment_lines": "table", "user_lines": "table"},
        streams_sql.FIRST_WEEK_COMMENTS,
    ),
}


@pytest.mark.parametrize(
    ("keep", "read", "sources", "sql"), STREAMING_JOBS.values(), ids=STREAMING_JOBS
)
def test_batch_replay_after_restart_is_idempotent(
    spark, folders, tmp_path, keep, read, sources, sql
):
    data_dir = folders["awkward"]
    folder = tmp_path / "stream"
    input_dirs = {
        name: StreamInputDir(spark, tmp_path / name, as_text=source_type == "text")
        for name, source_type in sources.items()
        if source_type != "fixed"
    }
    inputs = [
        (
            input_dirs[name].stream
            if name in input_dirs
            else read_line_table(spark, data_dir, name)
        )
        for name in sources
    ]
    for batch_id in (0, 1):
        for name, input_dir in input_dirs.items():
            lines = pq.read_table(f"{data_dir}/{name}.parquet")
            input_dir.deliver(lines.take(list(range(batch_id, len(lines), 2))))
        run_available_now(keep(*inputs, str(folder)))
        delete_checkpoint_commit(folder, batch_id=batch_id)
    assert_tables_equal(read(spark, str(folder)), run_sql(data_dir, sql))


def test_stream_join_interrupted_between_table_commits_loses_no_matches(
    spark, tmp_path
):
    folder = str(tmp_path / "stream")
    comments_input, accounts_input = (
        StreamInputDir(spark, tmp_path / name, as_text=False)
        for name in ("dump", "accounts")
    )
    create_writer = partial(
        comments.keep_first_week_comments,
        comments_input.stream,
        accounts_input.stream,
        folder,
    )
    timestamps = [
        "2023-01-10T00:00:00.000",
        "2023-01-16T23:59:59.999",
        "2023-01-17T00:00:00.000",
    ]
    sign_up = create_line_table([build_xml_row(Id=7, CreationDate=timestamps[0])])

    comments_input.deliver(
        create_line_table([build_comment_xml(7, timestamp) for timestamp in timestamps])
    )
    run_available_now(create_writer())
    accounts_input.deliver(sign_up)
    with stopped_before_commit(f"{folder}/matches"):
        run_available_now(create_writer())
    accounts_input.deliver(sign_up)
    run_available_now(create_writer())

    matches_df = comments.read_first_week_comments(spark, folder).select("created_at")
    assert collect_sorted_rows(matches_df) == [
        (datetime.fromisoformat(timestamp),) for timestamp in timestamps[:2]
    ]


def test_table_rejects_batches_from_different_checkpoint(spark, tmp_path):
    folder = str(tmp_path / "stream")
    input_dir = StreamInputDir(spark, tmp_path / "inbox", as_text=True)
    for line in ("a", "b"):
        input_dir.deliver(create_line_table([line]))
        run_available_now(summaries.keep_token_counts(input_dir.stream, folder))
    writer = summaries.keep_token_counts(input_dir.stream, folder)
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        run_available_now(
            writer.option("checkpointLocation", str(tmp_path / "elsewhere"))
        )
    assert collect_sorted_rows(summaries.read_token_counts(spark, folder)) == [
        ("A", 1),
        ("B", 1),
    ]

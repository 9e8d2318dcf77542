"""Tests for physical plan properties that only matter at scale, and for failure recovery."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from linemill.jobs import champions
from linemill.layouts.forum import (
    parse_comment_records,
    get_reputable_users,
    parse_timestamped_comments,
)
from linemill.operators import joins
from linemill.operators.bloom import probe_bloom, train_bloom
from linemill.operators.lookup import ReusableFacts, lookup_join, store
from linemill.operators.ordering import add_global_row_number
from linemill.plans import (
    accounts,
    activity,
    countries,
    network,
    quality,
    steps,
    streams,
    tokens,
    warehouse,
)
from linemill.sources.archive import read_line_table
from linemill.streaming import comments
from tests.support import (
    build_comment_xml,
    get_executed_plan,
    player,
    collect_sorted_rows,
    settings,
    write_tables,
    build_xml_row,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def tables():
    return "awkward"


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (accounts.user_comment_counts, 2),
        (accounts.champion_country_activity, 4),
        (activity.post_thread_summary, 2),
        (activity.user_sessions, 2),
        (activity.daily_activity, 3),
        (quality.dump_input_check, 1),
        (quality.xml_attribute_profile, 2),
        (tokens.top_tokens_by_delivery, 2),
        (warehouse.squad_value_rollup, 2),
        (warehouse.urgent_orders_per_customer, 2),
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, data_dir, query, shuffles):
    plan = get_executed_plan(query(spark, data_dir))
    plan_nodes = re.findall("Exchange|partial_|FileScan", plan)
    assert ("Exchange", "FileScan") not in zip(plan_nodes, plan_nodes[1:])
    assert plan_nodes.count("Exchange") == shuffles
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_thread_summary_finds_first_and_last_user_without_sorting_input(
    spark, tmp_path
):
    min_time = "0001-01-01T00:00:00.000"
    max_time = "9999-12-31T23:59:59.999"
    user_times = [
        ("c", max_time),
        ("b", max_time),
        ("z", min_time),
        ("a", min_time),
        ("x", "no time"),
    ]
    lines = [build_comment_xml(user, time, PostId="1") for user, time in user_times]
    input_dir = write_tables(
        tmp_path, comment_lines=[*lines, build_comment_xml("x", "no time", PostId="2")]
    )
    threads_df = activity.post_thread_summary(spark, input_dir)
    assert "Sort" not in get_executed_plan(threads_df).rpartition("Exchange")[2]
    actual = collect_sorted_rows(
        threads_df.select("post_id", "first_user", "last_user", "n")
    )
    assert actual == [("1", "z", "b", 5), ("2", None, None, 1)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    warehouse.urgent_orders_per_customer(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(o_orderpriority,1-URGENT)" in plan
    assert "GreaterThan(c_acctbal,9000.0)" in plan
    assert "o_orderkey" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 20, Partial" in get_executed_plan(
        tokens.top_tokens_by_delivery(spark, data_dir)
    )


def test_downstream_filters_do_not_reparse_lines(spark, data_dir):
    comments_df = parse_timestamped_comments(
        read_line_table(spark, data_dir, "comment_lines"), "post_id"
    )
    plan = get_executed_plan(comments_df.filter("user_id <> '' AND post_id <> ''"))
    assert plan.count("regexp_replace(") == plan.count("split(line") == 1


def test_largest_codegen_methods_stay_under_jit_limit(spark, data_dir, capsys):
    lines_df = read_line_table(spark, data_dir, "comment_lines")
    stored_users = store(
        get_reputable_users(read_line_table(spark, data_dir, "user_lines"))
    )
    candidates_df = probe_bloom(
        parse_comment_records(lines_df),
        "user_id",
        train_bloom(stored_users.rows, "user_id"),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parse_comment_records(
            lines_df, "comment_id", "post_id", "score", "body"
        ).explain("codegen")
        lookup_join(candidates_df, stored_users, "user_id").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < _MAX_JIT_METHOD_BYTES


@pytest.mark.usefixtures("as_if_huge")
def test_task_retries_do_not_change_results(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(60, numPartitions=2).mapInArrow(fail_on_first_attempt, "id bigint")
    stored = store(df)
    assert stored.count == 60
    assert collect_sorted_rows(add_global_row_number(df, "id")) == [
        (n, n + 1) for n in range(60)
    ]
    skewed_df = df.select((F.col("id") % 2).alias("id"))
    assert (
        collect_sorted_rows(lookup_join(skewed_df, stored, "id"))
        == [(0,)] * 30 + [(1,)] * 30
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("query", "module", "exact_join", "facts_at"),
    [
        (accounts.reputable_user_activity, accounts, "attach_counts", 1),
        (countries.bloom_pruned_join_job, champions, "attach_counts", 1),
        (steps.join_bloom_count, joins, "attach_counts", 1),
        (streams.stream_reputable_comments, comments, "lookup_join", 0),
    ],
)
def test_large_bloom_filter_prunes_before_exact_join(
    spark, tmp_path, monkeypatch, query, module, exact_join, facts_at
):
    member_keys = [f"K{n}" for n in range(50)]
    original_join = getattr(module, exact_join)
    seen_keys = set()

    def join_spy(*args):
        seen_keys.update(key for (key,) in args[facts_at].select(args[2]).collect())
        return original_join(*args)

    monkeypatch.setattr(module, exact_join, join_spy)
    data_dir = write_tables(
        tmp_path,
        user_lines=[build_xml_row(Id=key, Reputation=1000) for key in member_keys],
        champion_lines=[f"{key},1" for key in member_keys],
        comment_lines=[build_comment_xml("K1"), build_comment_xml("Stranger")],
        player_lines=[player("K1"), player("Stranger")],
    )
    query(spark, data_dir)
    # Queries from other tests run in the background and may add unrelated keys.
    assert seen_keys & {"K1", "Stranger"} == {"K1"}


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", [network.reply_rank, network.commenter_communities])
def test_large_graph_iteration_does_not_shuffle_edges(
    spark, tmp_path, monkeypatch, query
):
    original_join = ReusableFacts.join

    def raise_with_plan(edges, labels):
        if labels.rows.sparkSession is not spark:
            return original_join(edges, labels)
        raise InterruptedError(get_executed_plan(original_join(edges, labels)))

    monkeypatch.setattr(ReusableFacts, "join", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        query(
            spark,
            write_tables(
                tmp_path,
                comment_lines=[build_comment_xml(n, PostId=1) for n in range(9)],
            ),
        )
    plan_above_edge_scan = str(exc_info.value).split("Bucketed: true")[0]
    assert "ShuffledHashJoin" in plan_above_edge_scan
    assert not re.search("Exchange|Sort", plan_above_edge_scan)

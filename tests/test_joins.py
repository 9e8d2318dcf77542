"""Tests for the results and physical plans of the join operators."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linemill.operators.bloom import StaleFilterError, train_bloom
from linemill.operators.joins import (
    audit_pruning,
    bloom_join_count,
    count_with_bloom,
    inner_join_count,
    outer_join_count,
    semi_join_count,
)
from linemill.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    ReusableFacts,
    HotKeys,
    lookup_join,
    measure,
    store,
)
from linemill.storage.scratch import scratch_scope
from tests.support import create_df, get_executed_plan, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def dimension(spark):
    return create_df(
        spark, key=["Alpha", "Beta", "Delta", "Delta", "Ten"], wins=[3, 1, 1, 2, 10]
    )


@pytest.fixture(scope="module")
def facts(spark):
    return create_df(
        spark, key=["Alpha"] * 2 + ["Gamma"] * 4 + ["Delta"] * 3 + ["Ten"] * 2 + [None]
    )


@pytest.mark.usefixtures("any_size")
def test_semi_join_excludes_keys_without_facts(facts, dimension):
    counts_df = semi_join_count(facts, dimension, "key")
    assert collect_sorted_rows(counts_df) == [("Alpha", 2), ("Delta", 3), ("Ten", 2)]


def test_outer_join_returns_one_row_per_dimension_key_with_max_value(facts, dimension):
    counts_df = outer_join_count(facts, dimension, "key", value="wins")
    assert collect_sorted_rows(counts_df) == [
        ("Alpha", 3, 2),
        ("Beta", 1, 0),
        ("Delta", 2, 3),
        ("Ten", 10, 2),
    ]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("rate", [0.001, 0.99])
def test_bloom_join_excludes_false_positives(facts, dimension, rate):
    counts_df = bloom_join_count(facts, dimension, "key", rate=rate)
    assert collect_sorted_rows(counts_df) == [
        ("Alpha", 2),
        ("Beta", 0),
        ("Delta", 3),
        ("Ten", 2),
    ]


def test_bloom_join_rejects_stale_filter(facts, dimension):
    stale_filter = train_bloom(dimension.filter("key <> 'Ten'"), "key", rate=1e-6)
    with pytest.raises(StaleFilterError, match="rejects 1 of the keys"):
        bloom_join_count(facts, dimension, "key", stale_filter)


def test_bloom_join_matches_integer_keys_of_different_widths(spark):
    tinyint_df = spark.range(3).select(F.col("id").cast("tinyint"))
    assert collect_sorted_rows(bloom_join_count(spark.range(2), tinyint_df, "id")) == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_bloom_join_rejects_incompatible_key_types(spark):
    with pytest.raises(TypeError):
        bloom_join_count(create_df(spark, key=["07"]), create_df(spark, key=[7]), "key")


@pytest.mark.parametrize("small_side", [None, "facts", "dimension"])
def test_inner_join_counts_all_matching_pairs(facts, dimension, small_side):
    counts_df = inner_join_count(facts, dimension, "key", small_side)
    assert collect_sorted_rows(counts_df) == [("Alpha", 2), ("Delta", 6), ("Ten", 2)]


def test_inner_join_counts_trillion_pairs_without_materializing_them(spark):
    hot_key_df = spark.range(1_000_000).select(F.expr("id div 1000000").alias("key"))
    assert collect_sorted_rows(inner_join_count(hot_key_df, hot_key_df, "key")) == [
        (0, 10**12)
    ]


@pytest.mark.parametrize(
    ("side", "build"), [("facts", "BuildLeft"), ("dimension", "BuildRight")]
)
def test_inner_join_broadcasts_specified_small_side(facts, dimension, side, build):
    assert f"Inner, {build}" in get_executed_plan(
        inner_join_count(facts, dimension, "key", side)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_inner_join_rejects_small_side_over_broadcast_limit(facts, dimension):
    with pytest.raises(
        ValueError, match=rf"facts takes \d+ bytes.*{BROADCAST_LIMIT_SETTING}"
    ):
        inner_join_count(facts, dimension, "key", "facts")
    counts_df = inner_join_count(facts, dimension, "key")
    assert collect_sorted_rows(counts_df) == [("Alpha", 2), ("Delta", 6), ("Ten", 2)]


@pytest.mark.usefixtures("any_size")
def test_count_with_bloom_drops_rejected_keys_at_any_filter_size(facts, dimension):
    counts_df = count_with_bloom(facts, "key", train_bloom(dimension, "key", rate=1e-6))
    assert {key for key, _ in collect_sorted_rows(counts_df)} == {
        None,
        "Alpha",
        "Delta",
        "Ten",
    }


def test_broadcast_semi_join_filters_facts_before_shuffle(facts, dimension):
    plan = get_executed_plan(semi_join_count(facts, dimension, "key"))
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_outer_join_shuffles_each_side_once_after_partial_aggregation(facts, dimension):
    plan = get_executed_plan(outer_join_count(facts, dimension, "key", value="wins"))
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == plan.count("partial_") == 2


def test_bloom_filter_is_applied_before_aggregation(facts, dimension):
    plan = get_executed_plan(bloom_join_count(facts, dimension, "key"))
    assert plan.index("partial_count") < plan.index("shiftright(_words")


@pytest.mark.parametrize(
    ("rate", "rows_passed", "keys_passed"), [(1e-6, 7, 3), (0.99, 11, 4)]
)
def test_pruning_audit_reports_passed_and_matched_counts_separately(
    facts, dimension, rate, rows_passed, keys_passed
):
    audit_df = audit_pruning(
        facts, dimension, "key", train_bloom(dimension, "key", rate)
    )
    assert audit_df.first().asDict() == {
        "rows_read": 12,
        "rows_offered": 11,
        "rows_passed": rows_passed,
        "rows_matched": 7,
        "keys_offered": 4,
        "keys_passed": keys_passed,
        "keys_matched": 3,
    }


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, dimension, how):
    skewed_df = create_df(
        spark, key=["Delta"] * 40 + ["Gamma"] * 20 + [None] * 20 + ["Alpha", "Omega"]
    )
    joined_df = lookup_join(skewed_df, measure(dimension), "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(dimension, "key", how)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_identical_hot_key_rows_are_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).select(F.expr("if(id % 3 = 0, 7, id)").alias("id"))
    conf_overrides = {
        HOT_KEY_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        joined_df = lookup_join(skewed_df, measure(spark.range(30_000)), "id")
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.select(F.spark_partition_id()))
        ).values()
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 5


@pytest.mark.parametrize("size_up", [measure, store])
def test_broadcast_size_check_accounts_for_row_width(spark, size_up):
    wide_df = spark.range(70).select(
        F.expr("repeat(string(id % 10), 1000000)").alias("text")
    )
    assert size_up(spark.range(70)).fits_broadcast
    assert not size_up(wide_df).fits_broadcast


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_does_not_materialize_facts(spark):
    skewed_df = spark.range(100).select(F.expr("if(id % 3 = 0, 7, id)").alias("id"))
    plan = get_executed_plan(lookup_join(skewed_df, store(spark.range(50)), "id"))
    assert "_salt" in plan and "Range (0, 100" in plan


@pytest.mark.usefixtures("as_if_huge")
def test_reusable_facts_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000).select(F.expr("if(id % 3 = 0, 7, id)").alias("id"))
    reusable_facts = ReusableFacts(
        skewed_df, ["id"], HotKeys(skewed_df.groupBy("id").count())
    )
    joined_df = reusable_facts.join(measure(spark.range(3_000)))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(skewed_df)
    assert (
        max(
            Counter(
                collect_sorted_rows(joined_df.select(F.spark_partition_id()))
            ).values()
        )
        < 3_000 / 5
    )


def test_reusable_facts_share_broadcast_limit_across_joins(spark):
    reusable_facts = ReusableFacts(spark.range(20), ["id"], HotKeys())
    lookup = measure(spark.range(10))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(2 * lookup.size)}):
        joined_dfs = [reusable_facts.join(lookup) for _ in range(3)]
    assert [
        "Broadcast" in get_executed_plan(joined_df) for joined_df in joined_dfs
    ] == [True, True, False]
    assert all(
        collect_sorted_rows(joined_df) == collect_sorted_rows(lookup.rows)
        for joined_df in joined_dfs
    )


@pytest.mark.usefixtures("as_if_huge")
def test_reusable_facts_outlive_scratch_scope_of_first_join(spark):
    skewed_df = spark.range(30).select(F.expr("if(id % 3 = 0, 7, id)").alias("id"))
    reusable_facts = ReusableFacts(
        skewed_df, ["id"], HotKeys(skewed_df.groupBy("id").count())
    )
    for _ in range(2):
        with scratch_scope(spark):
            assert collect_sorted_rows(
                reusable_facts.join(measure(spark.range(30)))
            ) == collect_sorted_rows(skewed_df)

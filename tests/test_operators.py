"""Tests for row-level transforms, aggregations, ordering and routing."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linemill.jobs.counts import FIRST_LETTER_RULES
from linemill.operators import cooccurrence
from linemill.operators.aggregates import min_max_count, sessionize, word_count
from linemill.operators.cooccurrence import find_frequent_itemsets, find_frequent_pairs
from linemill.operators.near_match import join_within_one_edit
from linemill.operators.ordering import (
    limit_rows,
    sort_by_key,
    top_per_group,
    add_global_row_number,
)
from linemill.operators.records import (
    filter_attributes,
    filter_regex,
    project_fields,
    union_inputs,
    with_attribute_map,
)
from linemill.operators.routing import RoutingRules, partition_by_rules
from tests.support import create_df, get_executed_plan, collect_sorted_rows, settings

NOON = datetime(2023, 5, 1, 12)


def test_project_fields_returns_null_for_missing_field(spark):
    fields_df = project_fields(
        create_df(spark, line=["a,b,c,d", "a,b,", "a", ""]), {"x": 0, "z": 2}
    )
    assert collect_sorted_rows(fields_df.drop("line")) == [
        ("", None),
        ("a", None),
        ("a", ""),
        ("a", "c"),
    ]


def test_strict_projection_allows_empty_fields_and_rejects_missing_fields(spark):
    assert (
        project_fields(create_df(spark, line=["a,b,"]), {"z": 2}, strict=True).first().z
        == ""
    )
    with pytest.raises(PySparkException, match="fewer than 3 fields: 'a,b'"):
        project_fields(create_df(spark, line=["a,b"]), {"z": 2}, strict=True).collect()


def test_filter_regex_requires_full_match(spark):
    keys_df = create_df(spark, key=["ab", "cd", "abcd", "xab", "ab\n", None])
    assert collect_sorted_rows(filter_regex(keys_df, "key", "ab|cd")) == [
        ("ab",),
        ("cd",),
    ]


def test_filter_attributes_applies_required_and_forbidden_lists(spark):
    lines_df = with_attribute_map(
        create_df(spark, line=['a="1"', 'a=""', 'a="1" b=""', 'A="1"', "junk"])
    )
    filtered_df = filter_attributes(lines_df, required=["a"], forbidden=["b"])
    assert collect_sorted_rows(filtered_df.select("line")) == [('a=""',), ('a="1"',)]
    assert filter_attributes(lines_df).count() == 4


def test_union_preserves_duplicates_and_tags_source(spark):
    union_df = union_inputs(
        {
            "x": create_df(spark, key=["a", "a"]),
            "y": create_df(spark, wins=[3], key=["a"]),
        }
    )
    assert collect_sorted_rows(union_df) == [
        ("x", "a", None),
        ("x", "a", None),
        ("y", "a", 3),
    ]


def test_word_count_includes_empty_tokens(spark):
    lines = ["bus,Car, bus ", "red car", "a,,b,,", ",a", "a, ", "", ",,,", "\tstraße "]
    counts = dict(collect_sorted_rows(word_count(create_df(spark, line=lines))))
    assert counts == {
        "": 4,
        "A": 3,
        "B": 1,
        "BUS": 2,
        "CAR": 1,
        "RED CAR": 1,
        "STRASSE": 1,
    }


def test_nulls_are_counted_but_excluded_from_min_and_max(spark):
    df = create_df(spark, key=["7", "7", "7", "007"], time=[5, None, 2, None])
    assert collect_sorted_rows(min_max_count(df, "key", "time")) == [
        ("007", None, None, 1),
        ("7", 2, 5, 3),
    ]


def test_sessionize_splits_only_when_gap_exceeds_max(spark):
    times = [
        NOON + timedelta(milliseconds=ms) for ms in (0, 0, 1000, 1999, 3000, 4000, 9000)
    ]
    utc_times = [time.replace(tzinfo=timezone.utc) for time in times]
    sessions_df = sessionize(
        create_df(spark, key=["a"] * 7, time=utc_times), "key", "time", max_gap_ms=1000
    )
    assert collect_sorted_rows(sessions_df) == [
        ("a", times[0], times[3], 4),
        ("a", times[4], times[5], 2),
        ("a", times[6], times[6], 1),
    ]


def test_strings_sort_in_utf8_byte_order(spark):
    expected = ["", "10", "2", "Z", "a", "é", "ｚ", "🙂"]
    sorted_df = sort_by_key(create_df(spark, key=expected[::-1]), "key")
    assert [row.key for row in sorted_df.collect()] == expected


def test_sort_by_key_supports_sorting_within_partitions(spark):
    df = spark.range(6, 0, -1, numPartitions=2)
    sorted_df = sort_by_key(df, "id", within_partitions=True)
    assert [row.id for row in sorted_df.collect()] == [4, 5, 6, 1, 2, 3]


@pytest.mark.usefixtures("any_size")
def test_global_row_numbers_are_contiguous_across_hot_key_partitions(spark):
    df = spark.range(300).withColumn("key", F.expr("if(id % 3 = 0, id, 7)"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted_rows(
            add_global_row_number(df, "key", "id").select("key", "id", "place")
        )
    assert [row_number for _, _, row_number in numbered_rows] == list(range(1, 301))


def test_limit_rows_caps_row_count(spark):
    df = spark.range(10)
    assert (limit_rows(df, 3).count(), limit_rows(df, 30).count()) == (3, 10)
    assert collect_sorted_rows(limit_rows(df, 2, order_by=[F.desc("id")])) == [
        (8,),
        (9,),
    ]


def test_top_per_group_assigns_unique_ranks(spark):
    df = create_df(
        spark, group=[1, 1, 1, 2], name=["c", "b", "a", "d"], score=[5, 5, 1, 0]
    )
    top_df = top_per_group(df, "group", [F.desc("score"), "name"], k=2)
    assert collect_sorted_rows(top_df.select("name", "place")) == [
        ("b", 1),
        ("c", 2),
        ("d", 1),
    ]


@pytest.mark.parametrize(
    ("outputs", "a_to_k", "l_to_z"), [(1, 0, 0), (2, 1, 0), (3, 1, 2)]
)
def test_first_matching_rule_determines_partition(spark, outputs, a_to_k, l_to_z):
    expected = {
        "Argentina": a_to_k,
        "Kenya": a_to_k,
        "Latvia": l_to_z,
        "Zambia": l_to_z,
    }
    expected |= dict.fromkeys(["nationality", "Éire", "", None], 0)
    keys_df = create_df(spark, key=list(expected))
    routed_df = partition_by_rules(
        keys_df, "key", RoutingRules(FIRST_LETTER_RULES, outputs)
    )
    assert (
        dict(collect_sorted_rows(routed_df.select("key", F.spark_partition_id())))
        == expected
    )


def test_routing_rules_require_at_least_one_output():
    with pytest.raises(ValueError, match="at least one output"):
        RoutingRules(FIRST_LETTER_RULES, outputs=0)


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_fuzzy_join_matches_brute_force(spark):
    strings = [
        "".join(chars) for size in range(5) for chars in product("a<🙂", repeat=size)
    ]
    matches_df = join_within_one_edit(
        create_df(spark, a=strings), "a", create_df(spark, b=strings), "b"
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in product(strings, strings))
    assert collect_sorted_rows(matches_df) == sorted(
        row for row in distances if row[2] <= 1
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(3)
    samples = [
        rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randrange(13)) for _ in range(30)
    ]
    return samples + samples[:3] + [list("abcdefg")] * 3


def count_subsets(baskets, sizes):
    return Counter(
        subset
        for basket in baskets
        for size in sizes
        for subset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("tile_items", [1, 4, 100])
def test_pair_counts_are_independent_of_tile_size(spark, baskets, tile_items):
    pairs_df = find_frequent_pairs(create_df(spark, items=baskets), "items", tile_items)
    expected = [(*pair, n) for pair, n in count_subsets(baskets, [2]).items() if n >= 2]
    assert collect_sorted_rows(pairs_df.drop("lift")) == sorted(expected)


def test_string_pairs_are_shuffled_on_long_keys(spark, baskets):
    plan = get_executed_plan(
        find_frequent_pairs(create_df(spark, items=baskets), "items")
    )
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert re.fullmatch(r"item_a#\d+L, item_b#\d+L", shuffle_keys)


@pytest.mark.parametrize("tile_items", [2, 100])
@pytest.mark.parametrize("colliding", ["ab", "ax", "xy"])
def test_hash_collisions_do_not_affect_pair_counts(
    spark, monkeypatch, colliding, tile_items
):
    def colliding_hash(item):
        return F.when(item.isin(*colliding), 0).otherwise(F.xxhash64(item))

    monkeypatch.setattr(cooccurrence, "_hash", colliding_hash)
    df = create_df(spark, items=[list(basket) for basket in ("abc", "abc", "cx", "cy")])
    expected = [("a", "b", 2, 2.0), ("a", "c", 2, 1.0), ("b", "c", 2, 1.0)]
    assert collect_sorted_rows(find_frequent_pairs(df, "items", tile_items)) == expected


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("tile_items", [2, 100])
def test_null_items_and_empty_baskets_produce_no_pairs(spark, tile_items):
    items = [
        ["é", None, "z"],
        ["z", "é", None],
        ["", "z", None],
        ["z", ""],
        [None],
        [],
        None,
    ]
    pairs_df = find_frequent_pairs(create_df(spark, items=items), "items", tile_items)
    assert collect_sorted_rows(pairs_df) == [("", "z", 2, 1.25), ("z", "é", 2, 1.25)]


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    large_basket = list(range(50_000))
    df = create_df(
        spark, items=[large_basket, *([item] for item in large_basket), [3, 49_999]]
    )
    assert collect_sorted_rows(find_frequent_pairs(df, "items").drop("lift")) == [
        (3, 49_999, 2)
    ]


@pytest.mark.parametrize(
    ("min_rows", "min_share"), [(3, Fraction(0)), (1, Fraction(1, 6))]
)
def test_frequent_itemsets_match_brute_force(spark, baskets, min_rows, min_share):
    min_support = max(min_rows, min_share * sum(map(bool, baskets)))
    counts = count_subsets(baskets, range(1, 13))
    itemsets_df = find_frequent_itemsets(
        create_df(spark, items=baskets), "items", min_rows, min_share
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= min_support
    )

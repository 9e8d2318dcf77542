"""Tests for sizing, building, merging, persisting and probing Bloom filters."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from linemill.operators.bloom import (
    BLOCK_BITS,
    BloomShape,
    count_set_bits,
    build_blocks,
    build_bloom,
    load_bloom,
    assign_key_blocks,
    merge_blooms,
    probe_bloom,
    save_bloom,
    train_bloom,
)
from linemill.operators.bloom_index import FileIndex
from linemill.operators.bloom_series import extend_series
from tests.support import create_df, collect_sorted_rows

DELIVERY_DATES = [date(2023, 2, 1), date(2023, 3, 1), date(2023, 4, 1)]


@pytest.mark.parametrize(
    ("members", "rate", "bits", "hashes"),
    [
        (7, 0.1, 33, 3),
        (7, 0.01, 67, 7),
        (153, 0.01, 1466, 7),
        (1000, 0.01, 9585, 7),
        (10, 0.9, 2, 1),
        (1, 0.99, 1, 1),
        (10**11, 0.01, 958_505_837_736, 7),
    ],
)
def test_sizes_filter_from_capacity_and_false_positive_rate(
    members, rate, bits, hashes
):
    assert BloomShape.sized_for(members, rate) == BloomShape(bits, hashes)


@pytest.mark.parametrize(
    ("members", "rate"), [(0, 0.01), (5, 0), (5, 1), (5, float("nan"))]
)
def test_rejects_invalid_sizing_parameters(members, rate):
    with pytest.raises(ValueError):
        BloomShape.sized_for(members, rate)


@pytest.mark.parametrize("rate", [0.1, 0.01, 0.001])
def test_has_no_false_negatives_and_meets_false_positive_rate(spark, tmp_path, rate):
    members_df = spark.range(20_000)
    non_members_df = spark.range(20_000, 520_000)
    bloom = save_bloom(train_bloom(members_df, "id", rate), str(tmp_path))
    assert probe_bloom(members_df, "id", bloom).count() == 20_000
    assert probe_bloom(non_members_df, "id", bloom).count() / 500_000 == pytest.approx(
        rate, rel=0.2
    )


def test_probes_100_gb_filter_without_broadcast(spark):
    bloom = build_bloom(spark.range(500), "id", BloomShape.sized_for(10**11))
    assert not bloom.measured.fits_broadcast
    assert collect_sorted_rows(
        probe_bloom(spark.range(2000), "id", bloom)
    ) == collect_sorted_rows(spark.range(500))


@pytest.mark.parametrize("bits", [1, 63, 64, 65, BLOCK_BITS + 1])
def test_saturated_filter_set_bit_count_equals_size(spark, bits):
    bloom = build_bloom(spark.range(100_000), "id", BloomShape(bits, hashes=4))
    assert bloom.blocks.agg(count_set_bits()).first()[0] == bits


def test_bits_depend_only_on_distinct_keys(spark):
    def collect_blocks(keys_df, combine_first):
        assigned_df = assign_key_blocks(keys_df, "id", 5 * BLOCK_BITS)
        return collect_sorted_rows(
            build_blocks(assigned_df, 7, combine_first=combine_first)
        )

    duplicated_df = (
        spark.range(600).select(F.expr("string(id % 300)").alias("id")).repartition(5)
    )
    assert collect_blocks(spark.range(300), True) == collect_blocks(
        duplicated_df, False
    )


def test_probe_excludes_null_but_matches_empty_string(spark):
    keys_df = create_df(spark, key=["", None])
    assert collect_sorted_rows(
        probe_bloom(keys_df, "key", build_bloom(keys_df, "key", BloomShape(1, 1)))
    ) == [("",)]


def test_empty_filter_preserves_shape_and_matches_nothing(spark, tmp_path):
    save_bloom(train_bloom(spark.range(0), "id"), str(tmp_path))
    loaded_bloom = load_bloom(spark, str(tmp_path))
    assert loaded_bloom.shape == BloomShape(9, 6)
    assert probe_bloom(spark.range(100), "id", loaded_bloom).count() == 0


def test_saving_new_version_does_not_affect_existing_readers(spark, tmp_path):
    old_bloom = save_bloom(train_bloom(spark.range(3), "id", 1e-6), str(tmp_path))
    save_bloom(train_bloom(spark.range(5, 7), "id", 1e-6), str(tmp_path))
    new_bloom = load_bloom(spark, str(tmp_path))
    assert collect_sorted_rows(probe_bloom(spark.range(9), "id", old_bloom)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(probe_bloom(spark.range(9), "id", new_bloom)) == [
        (5,),
        (6,),
    ]


def test_loading_missing_filter_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_bloom(spark, str(tmp_path))


def test_merged_filter_equals_filter_built_from_all_keys(spark):
    shape = BloomShape.sized_for(10_000)
    ranges = [(0, 2), (1, 900), (900, 903)]
    partial_blooms = [
        build_bloom(spark.range(*bounds), "id", shape) for bounds in ranges
    ]
    expected_bloom = build_bloom(spark.range(903), "id", shape)
    assert collect_sorted_rows(
        merge_blooms(partial_blooms).blocks
    ) == collect_sorted_rows(expected_bloom.blocks)


def test_merge_rejects_mismatched_shapes(spark, tmp_path):
    keys_df = create_df(spark, key=["a"], delivered_on=DELIVERY_DATES[:1])
    shapes = [BloomShape(100, 3), BloomShape(100, 4)]
    with pytest.raises(ValueError, match="one shape"):
        merge_blooms([build_bloom(keys_df, "key", shape) for shape in shapes])
    extend_series(keys_df, "key", shapes[0], str(tmp_path))
    with pytest.raises(ValueError, match="one shape"):
        extend_series(keys_df, "key", shapes[1], str(tmp_path))


def test_cumulative_merge_equals_filter_built_from_keys_to_date(spark, tmp_path):
    shape = BloomShape.sized_for(10_000)
    keys_df = create_df(
        spark,
        key=range(503),
        delivered_on=[DELIVERY_DATES[0]] * 2
        + [DELIVERY_DATES[1]] * 500
        + [DELIVERY_DATES[2]],
    )
    extend_series(keys_df.filter("key % 2 = 0"), "key", shape, str(tmp_path))
    series = extend_series(keys_df.filter("key % 2 = 1"), "key", shape, str(tmp_path))

    def build_blocks_as_of(day):
        return build_bloom(
            keys_df.filter(F.col("delivered_on") <= day), "key", shape
        ).blocks

    assert collect_sorted_rows(series.merged().blocks) == collect_sorted_rows(
        build_blocks_as_of(DELIVERY_DATES[-1])
    )
    assert collect_sorted_rows(series.audit(keys_df, "key")) == [
        (
            day,
            cumulative_key_count,
            0,
            build_blocks_as_of(day).agg(count_set_bits()).first()[0],
        )
        for day, cumulative_key_count in zip(DELIVERY_DATES, [2, 502, 503])
    ]


def test_audit_counts_key_as_missed_until_inserted(spark, tmp_path):
    inserted_keys_df = create_df(
        spark, key=["a", "b", "late"], delivered_on=DELIVERY_DATES
    )
    series = extend_series(
        inserted_keys_df, "key", BloomShape.sized_for(1000), str(tmp_path)
    )
    expected_keys_df = create_df(
        spark,
        key=["a", "late", "lost"],
        delivered_on=[DELIVERY_DATES[0], DELIVERY_DATES[0], DELIVERY_DATES[1]],
    )
    audit_df = series.audit(expected_keys_df, "key").select(
        "delivered_on", "keys_missed"
    )
    assert collect_sorted_rows(audit_df) == list(zip(DELIVERY_DATES, [1, 2, 1]))


def test_file_index_sizes_filters_per_file(spark):
    df = spark.range(5100).withColumn(
        "file_name", F.expr("if(id < 100, 'small', 'large')")
    )
    index = FileIndex("id")
    filters_df = index.build(df.union(df))
    assert dict(filters_df.select("file_name", "bits").collect()) == {
        "small": 959,
        "large": 47926,
    }
    results_df = index.search(filters_df, ["5", "4000", "absent"])
    assert results_df.count() == 6
    assert collect_sorted_rows(results_df.filter("must_read")) == [
        ("4000", "large", True),
        ("5", "small", True),
    ]

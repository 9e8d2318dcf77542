"""Tests that each model performs comparably to a simple baseline and has no data leakage."""

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linemill.layouts.forum import parse_timestamped_comments
from linemill.models.common import load_report
from linemill.models.market_value import estimate_market_values
from linemill.models.player_profiles import assign_profiles
from linemill.models.user_return import estimate_returns
from linemill.plans import learning
from linemill.plans.common_sql import COMMENTS, as_int, as_number
from linemill.sources.archive import read_line_table, read_table
from tests.support import (
    assert_tables_equal,
    build_comment_xml,
    create_lines_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ALL_DATASETS = ["sample", "awkward", "empty"]


def load_valid_players(data_dir, condition):
    int_columns = ", ".join(
        f"{as_int(name)} AS {name}" for name in ("age", "page_views", "fpl_points")
    )
    market_value_expr = as_number("market_value")
    typed_sql = f"SELECT row_id, big_club, {market_value_expr} AS worth, {int_columns} FROM player_archive"
    valid_condition = (
        f"age >= 0 AND page_views >= 0 AND fpl_points >= 0 AND {condition}"
    )
    return run_sql(
        data_dir, f"FROM ({typed_sql}) WHERE {valid_condition} ORDER BY row_id"
    ).to_pandas()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", ALL_DATASETS)
@pytest.mark.parametrize("query", [learning.market_value_model])
def test_market_value_holdout_error_is_comparable_to_least_squares(result, data_dir):
    players = load_valid_players(data_dir, "worth > 0 AND big_club IN ('0', '1')")
    scored = result.sort_by("row_id").to_pandas()
    actual = np.log(players.worth)
    is_test = players.row_id % 5 == 0
    assert list(zip(scored.row_id, scored.is_test)) == list(
        zip(players.row_id, is_test)
    )
    assert list(scored.actual) == pytest.approx(list(actual))

    age_features = [players.age**power for power in range(3)]
    other_features = [
        np.log1p(players.page_views),
        players.fpl_points,
        players.big_club.astype(int),
    ]
    features = np.column_stack(age_features + other_features).astype(float)
    weights = np.linalg.lstsq(features[~is_test], actual[~is_test])[0]
    baseline_error = np.linalg.norm((features @ weights - actual)[is_test])
    assert np.linalg.norm((scored.predicted - actual)[is_test]) <= 1.1 * baseline_error


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", [learning.player_profile_clusters])
def test_profile_clusters_have_lower_inertia_than_market_value_quintiles(
    result, data_dir
):
    players = load_valid_players(data_dir, "worth >= 0")
    assignments = result.sort_by("row_id").to_pandas()
    assert list(assignments.row_id) == list(players.row_id)
    assert set(assignments.profile) == set(range(5))

    features = [
        players.age,
        np.log1p(players.worth),
        np.log1p(players.page_views),
        players.fpl_points,
    ]
    points = pd.concat(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features],
        axis=1,
    )
    centroids = points.groupby(assignments.profile).mean().to_numpy()
    nearest = np.argmin(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )
    assert np.mean(nearest == assignments.profile) >= 0.97

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    quintiles = (players.worth.rank(method="first") - 1) * 5 // len(players)
    assert compute_inertia(assignments.profile) < compute_inertia(quintiles)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", [learning.player_profile_clusters])
def test_empty_input_returns_no_profiles(result):
    assert (result.column_names, result.num_rows) == (["row_id", "profile"], 0)


@pytest.mark.parametrize("tables", ALL_DATASETS)
@pytest.mark.parametrize("query", [learning.user_return_model])
def test_user_return_auc_is_comparable_to_recency_baseline(result, data_dir):
    expected_sql = f"""
        WITH {COMMENTS}
        SELECT user_id,
            count(*) FILTER (created_at < '2023-10-01') AS n_past,
            max(created_at) FILTER (created_at < '2023-10-01') AS last_seen,
            bool_or(created_at >= '2023-10-01' AND created_at < '2024-01-01') AS returned
        FROM timed_records GROUP BY user_id HAVING n_past > 0
    """
    assert_tables_equal(
        result.drop_columns("probability"), run_sql(data_dir, expected_sql)
    )
    users = pd.DataFrame(collect_sorted_rows(result), columns=result.column_names)
    assert users.probability.between(0, 1).all()
    if min(users.returned.sum(), (~users.returned).sum()) >= 100:
        recency_auc = compute_roc_auc(users.last_seen, users.returned)
        assert compute_roc_auc(users.probability, users.returned) >= recency_auc - 0.05


def test_holdout_labels_do_not_leak_into_saved_model(spark, folders, tmp_path):
    archive_df = read_table(spark, folders["sample"], "player_archive")
    inflated_value = F.expr(
        "if(row_id % 5 = 0 AND market_value > '1', '9', '') || market_value"
    )
    scored = estimate_market_values(archive_df, f"{tmp_path}/a").toPandas()
    rescored_df = estimate_market_values(
        archive_df.withColumn("market_value", inflated_value), f"{tmp_path}/b"
    )
    predicted = dict(rescored_df.select("row_id", "predicted").collect())
    assert [predicted[row_id] for row_id in scored.row_id] == pytest.approx(
        list(scored.predicted)
    )

    errors = (scored.predicted - scored.actual)[scored.is_test]
    report = load_report(spark, f"{tmp_path}/a/report.json")
    assert report["test_rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert (tmp_path / "a" / "model").exists()


def test_future_comments_do_not_leak_into_return_probability(spark, folders, tmp_path):
    cutoff, horizon_end = (
        datetime(2023, month, 1, tzinfo=timezone.utc) for month in (7, 9)
    )
    comments_df = parse_timestamped_comments(
        read_line_table(spark, folders["sample"], "comment_lines")
    )
    scored_df = estimate_returns(comments_df, cutoff, horizon_end, f"{tmp_path}/a")
    past_only_df = estimate_returns(
        comments_df.where(F.col("created_at") < cutoff),
        cutoff,
        horizon_end,
        f"{tmp_path}/b",
    )
    assert_tables_equal(scored_df.drop("returned"), past_only_df.drop("returned"))

    users = scored_df.toPandas()
    report = load_report(spark, f"{tmp_path}/a/report.json")
    assert report["auc"] == pytest.approx(
        compute_roc_auc(users.probability, users.returned)
    )
    assert (tmp_path / "a" / "model").exists()


@pytest.mark.parametrize(
    ("row_ids", "predicted"), [([5], None), ([1], 0.0), ([1, 2, 5], 0.0)]
)
def test_models_handle_tiny_datasets_of_identical_rows(
    spark, tmp_path, row_ids, predicted
):
    base_row = dict.fromkeys(
        ["market_value", "age", "page_views", "fpl_points", "big_club"], "1"
    )
    data_dir = write_tables(
        tmp_path, player_archive=[base_row | {"row_id": n} for n in row_ids]
    )
    scored_df = learning.market_value_model(spark, data_dir).select(
        "row_id", "predicted"
    )
    assert collect_sorted_rows(scored_df) == [(row_id, predicted) for row_id in row_ids]
    profiles_df = learning.player_profile_clusters(spark, data_dir)
    assert collect_sorted_rows(profiles_df) == [(row_id, 0) for row_id in row_ids]


def test_clustering_returns_five_profiles_despite_extreme_outliers(spark, tmp_path):
    base_row = dict.fromkeys(["market_value", "page_views", "fpl_points"], "1")
    ages = [2_000_000_000, 1_000_000, *range(120)]
    rows = [
        base_row | {"row_id": row_id, "age": str(age)}
        for row_id, age in enumerate(ages)
    ]
    profiles_df = learning.player_profile_clusters(
        spark, write_tables(tmp_path, player_archive=rows)
    )
    assert {profile for _, profile in collect_sorted_rows(profiles_df)} == set(range(5))


@pytest.mark.parametrize(
    "months",
    [{1: [3, 6], 2: [4]}, {1: [4], 2: [1]}, {1: [6], 2: [5]}],
    ids=["few", "one outcome", "none"],
)
def test_user_return_model_is_saved_with_degenerate_training_data(
    spark, tmp_path, months
):
    cutoff, horizon_end = (
        datetime(2023, month, 1, tzinfo=timezone.utc) for month in (7, 9)
    )
    lines = [
        build_comment_xml(user, f"2023-0{n}-15T00:00:00.000")
        for user in months
        for n in months[user]
    ]
    scored_df = estimate_returns(
        parse_timestamped_comments(create_lines_df(spark, lines)),
        cutoff,
        horizon_end,
        str(tmp_path),
    )
    (_, recent_user_prob), (_, inactive_user_prob) = collect_sorted_rows(
        scored_df.select("user_id", "probability")
    )
    assert 0 < inactive_user_prob < recent_user_prob < 1
    assert (tmp_path / "model").exists()


def test_clustering_reports_and_logs_non_convergence(spark, folders, tmp_path, caplog):
    archive_df = read_table(spark, folders["sample"], "player_archive")
    assign_profiles(archive_df, str(tmp_path), max_iterations=1)
    assert load_report(spark, f"{tmp_path}/profiles.json")["converged"] is False
    assert "has not converged" in caplog.text

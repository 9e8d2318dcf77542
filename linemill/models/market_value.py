"""Least-squares linear regression of a player's log market value."""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.layouts.football import cast_player_fields
from linemill.models.common import feature_vector, save_report
from linemill.operators.lookup import store

# Every fifth row is held out as the test set. All rows are scored.
TEST_SPLIT_MODULUS = 5

_NUMERIC_FEATURES = ("age", "page_views", "fpl_points", "big_club")


def estimate_market_values(archive: DataFrame, folder: str) -> DataFrame:
    """Train on the valid archive rows and score them as ``row_id, is_test, actual, predicted``.

    Writes ``model`` and a ``report.json`` with the test RMSE to the new ``folder``. Training uses
    the single-pass normal equation solver. Predictions are null if there are no training rows.
    """
    is_training = ~F.col("is_test") & (F.col("actual") < math.inf)
    valid = store(_filter_valid_rows(archive), training_rows=F.count_if(is_training))
    age = F.col("age").cast("double")
    features = feature_vector(
        age, age * age, F.log1p("page_views"), F.col("fpl_points"), F.col("big_club")
    )
    features_df = valid.rows.withColumn("features", features)

    if valid.totals["training_rows"]:
        estimator = LinearRegression(
            labelCol="actual", predictionCol="predicted", solver="normal"
        )
        estimator.fit(features_df.filter(is_training)).save(f"{folder}/model")
        predictions = LinearRegressionModel.load(f"{folder}/model").transform(
            features_df
        )
    else:
        predictions = features_df.withColumn("predicted", F.lit(None).cast("double"))

    error = F.col("predicted") - F.col("actual")
    test_metrics = predictions.filter("is_test").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(error * error)).alias("test_rmse")
    )
    report = valid.totals | test_metrics.first().asDict()
    save_report(archive.sparkSession, f"{folder}/report.json", report)
    return predictions.select("row_id", "is_test", "actual", "predicted")


def _filter_valid_rows(archive: DataFrame) -> DataFrame:
    with_club_flag = archive.filter(F.col("big_club").isin("0", "1"))
    return (
        cast_player_fields(with_club_flag, "market_value", *_NUMERIC_FEATURES)
        .filter("market_value > 0 AND age >= 0 AND page_views >= 0 AND fpl_points >= 0")
        .select(
            "row_id",
            (F.col("row_id") % TEST_SPLIT_MODULUS == 0).alias("is_test"),
            F.log("market_value").alias("actual"),
            *_NUMERIC_FEATURES,
        )
    )

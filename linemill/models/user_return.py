"""Logistic regression that predicts commenter retention from recency, tenure and comment count."""

from datetime import datetime, timedelta
from itertools import product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.times import DAY_MS
from linemill.models.common import feature_vector, save_report
from linemill.operators.lookup import store
from linemill.storage.scratch import materialize

# Weight, in training examples, of the prior that recently active users return sooner.
PRIOR_EXAMPLES = 40


def estimate_returns(
    records: DataFrame, cutoff: datetime, until: datetime, folder: str
) -> DataFrame:
    """Predict the ``probability`` that each user seen before ``cutoff`` comments again before ``until``.

    The model is trained on the preceding period of the same length, so no data from ``cutoff``
    onward leaks into training. Later records only populate the ``returned`` label used for
    evaluation. Writes ``model`` and a ``report.json`` with the ROC AUC to the new ``folder``.

    Training always includes a recency-only prior. It has little effect on large training sets, and
    keeps the model well behaved on small or single-class ones.
    """
    spark = records.sparkSession
    train_cutoff = cutoff - (until - cutoff)
    users = store(
        records.groupBy("user_id")
        .agg(
            *_history_aggregates("then", train_cutoff, cutoff),
            *_history_aggregates("now", cutoff, until),
        )
        .filter("now_n > 0"),
        examples=F.count_if(F.col("then_n") > 0),
        returning_examples=F.count_if((F.col("then_n") > 0) & F.col("then_returned")),
        returning_users=F.count_if("now_returned"),
    )

    examples = users.rows.filter("then_n > 0").select(
        _history_features("then", train_cutoff),
        F.col("then_returned").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    train_df = examples.union(
        _build_prior_examples(spark, (until - cutoff) / timedelta(days=1))
    )
    estimator = LogisticRegression(regParam=0.01, tol=1e-4, weightCol="weight")
    estimator.fit(train_df).save(f"{folder}/model")
    model = LogisticRegressionModel.load(f"{folder}/model")
    predictions = model.transform(
        users.rows.select("*", _history_features("now", cutoff))
    )
    probability = vector_to_array(F.col("probability"))[1]

    result = materialize(
        predictions.select(
            "user_id",
            F.col("now_n").alias("n_past"),
            F.col("now_last").alias("last_seen"),
            F.col("now_returned").alias("returned"),
            probability.alias("probability"),
        )
    )
    has_both_classes = 0 < users.totals["returning_users"] < users.count
    metrics = {
        "users": users.count,
        "auc": _area_under_roc(result) if has_both_classes else None,
    }
    save_report(spark, f"{folder}/report.json", users.totals | metrics)
    return result


def _build_prior_examples(spark: SparkSession, period_days: float) -> DataFrame:
    """Build weighted synthetic examples whose odds of returning are ``period_days / recency_days``."""
    days = (1.0, period_days, 4 * period_days)
    grid = [list(point) for point in product(days, days, (1.0, 100.0))]
    points = spark.range(1, numPartitions=1).select(F.explode(F.lit(grid)).alias("at"))
    recency_days, tenure_days, comment_count = (F.col("at")[i] for i in range(3))
    label_prob = F.when(F.col("label") == 1, period_days).otherwise(recency_days) / (
        period_days + recency_days
    )
    return points.withColumn("label", F.explode(F.lit([0.0, 1.0]))).select(
        _feature_vector(recency_days, tenure_days, comment_count),
        "label",
        label_prob * PRIOR_EXAMPLES / len(grid),
    )


def _history_aggregates(prefix: str, cutoff: datetime, end: datetime) -> list[Column]:
    """Aggregate a user's activity before ``cutoff``, and whether they returned before ``end``."""
    time = F.col("created_at")
    past_time = F.when(time < cutoff, time)
    return [
        F.min(past_time).alias(f"{prefix}_first"),
        F.max(past_time).alias(f"{prefix}_last"),
        F.count(past_time).alias(f"{prefix}_n"),
        F.bool_or((time >= cutoff) & (time < end)).alias(f"{prefix}_returned"),
    ]


def _history_features(prefix: str, cutoff: datetime) -> Column:
    recency_days, tenure_days = (
        _days_before(f"{prefix}_{suffix}", cutoff) for suffix in ("last", "first")
    )
    return _feature_vector(recency_days, tenure_days, F.col(f"{prefix}_n"))


def _feature_vector(
    recency_days: Column, tenure_days: Column, comment_count: Column
) -> Column:
    log_features = F.log1p(recency_days), F.log1p(tenure_days), F.log(comment_count)
    return feature_vector(*log_features).alias("features")


def _days_before(time: str, cutoff: datetime) -> Column:
    return (F.unix_millis(F.lit(cutoff)) - F.unix_millis(time)) / DAY_MS


def _area_under_roc(predictions: DataFrame) -> float:
    labelled = predictions.select(
        "probability", F.col("returned").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )

"""K-means clustering of players into profiles by age, market value, page views and points."""

import logging
import sys

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.layouts.football import cast_player_fields
from linemill.models.common import feature_vector, load_report, save_report
from linemill.operators.lookup import store

log = logging.getLogger(__name__)

_FEATURE_COLUMNS = ("age", "log_value", "log_views", "fpl_points")


def assign_profiles(
    archive: DataFrame, folder: str, num_profiles: int = 5, max_iterations: int = 100
) -> DataFrame:
    """Assign each valid archive row to a zero-based cluster, returning ``row_id, profile``.

    The scaling parameters and centroids are saved to ``profiles.json`` in the new ``folder``, and
    each row is assigned to the nearest saved centroid. A fit that reaches ``max_iterations`` logs a
    warning and is saved with ``converged`` set to false.
    """
    spark = archive.sparkSession
    path = f"{folder}/profiles.json"
    features = store(
        _prepare_features(archive),
        means=F.array(*(F.avg(column) for column in _FEATURE_COLUMNS)),
        deviations=F.array(
            *(
                F.when(F.min(column) < F.max(column), F.stddev_pop(column))
                for column in _FEATURE_COLUMNS
            )
        ),
    )
    scaled = features.rows.select(
        feature_vector(*_standardize_features(features.totals)).alias("features")
    )
    fit_result = (
        _fit_centroids(scaled, num_profiles, max_iterations)
        if features.count
        else {"centres": []}
    )
    save_report(
        spark, path, {"axes": _FEATURE_COLUMNS, **features.totals, **fit_result}
    )
    return features.rows.select(
        "row_id", _nearest_centroid(load_report(spark, path)).alias("profile")
    )


def _prepare_features(archive: DataFrame) -> DataFrame:
    # A value with several hundred digits parses as infinity, which would corrupt the mean.
    finite_value = F.least("market_value", F.lit(sys.float_info.max))
    return (
        cast_player_fields(archive, "market_value", "age", "page_views", "fpl_points")
        .filter(
            "market_value >= 0 AND age >= 0 AND page_views >= 0 AND fpl_points >= 0"
        )
        .withColumns(
            {"log_value": F.log1p(finite_value), "log_views": F.log1p("page_views")}
        )
        .select("row_id", *_FEATURE_COLUMNS)
    )


def _standardize_features(scaling: dict) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    return [
        (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
        for column, mean, stddev in zip(
            _FEATURE_COLUMNS, scaling["means"], scaling["deviations"]
        )
    ]


def _fit_centroids(features: DataFrame, num_profiles: int, max_iterations: int) -> dict:
    """Fit k-means, retrying with more initialization steps if outliers cause too few clusters."""
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_profiles, seed=1, maxIter=max_iterations, tol=0.005, solver="row"
    )
    model = kmeans.fit(features)
    if len(model.clusterCenters()) < num_profiles:
        model = kmeans.setInitSteps(2 * num_profiles).fit(features)
    converged = model.summary.numIter < max_iterations
    if not converged:
        log.warning("k-means has not converged within %d iterations", max_iterations)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return {"centres": centroids, "converged": converged}


def _nearest_centroid(model_params: dict) -> Column:
    point = _standardize_features(model_params)
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid))
            for centroid in model_params["centres"]
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

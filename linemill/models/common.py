"""Shared model utilities: feature vectors and the JSON report saved alongside a model."""

import json
import logging
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linemill.storage.filesystem import FileSystem

log = logging.getLogger(__name__)


def feature_vector(*features: Column) -> Column:
    """Assemble numeric columns into an MLlib feature vector."""
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def save_report(spark: SparkSession, path: str, report: dict[str, Any]) -> None:
    """Log a model report and write it to a new JSON file."""
    log.info("%s: %s", path, report)
    fs = FileSystem(spark, path)
    with fs.publishing(path) as staging_path:
        fs.write_text(staging_path, json.dumps(report))


def load_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load a report written by :func:`save_report`."""
    return json.loads(FileSystem(spark, path).read_text(path))

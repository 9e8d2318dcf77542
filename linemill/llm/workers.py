"""Support for the steps that run in Python on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import linemill
from linemill.storage.filesystem import FileSystem
from linemill.storage.scratch import app_scratch_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 4 << 20

_prepared_applications: set[str] = set()


class Words(NamedTuple):
    """The words of several texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def prepare_workers(spark: SparkSession) -> None:
    """Make a session ready to run this library's Python code on its executors.

    Unless the session has a limit of its own, batches of text are made small. Each is held several
    times over outside the JVM's heap, where Spark cannot spill.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Let the executors import this library even where it is not installed on them."""
    context = spark.sparkContext
    if context.applicationId in _prepared_applications:
        return
    package = Path(linemill.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{app_scratch_path(spark, 'linemill')}.zip"
    FileSystem(spark, path).write_bytes(path, content.getvalue())
    context.addPyFile(path)
    _prepared_applications.add(context.applicationId)


def arrow_batch_udf(
    spark_type: str,
) -> Callable[[Callable[..., Iterable]], Callable[..., Column]]:
    """Make a column function of one that takes Arrow arrays and yields a value for each row."""

    def decorate(function: Callable[..., Iterable]) -> Callable[..., Column]:
        arrow_type = to_arrow_type(DataType.fromDDL(spark_type))

        def on_batch(*columns: pa.Array) -> pa.Array:
            pa.default_memory_pool().release_unused()
            return pa.array(list(function(*columns)), arrow_type)

        on_batch.__name__ = function.__name__
        return F.arrow_udf(on_batch, spark_type)

    return decorate


def iter_chunks(texts: pa.Array, chunk_bytes: int = _BATCH_BYTES) -> Iterator[pa.Array]:
    """Split a batch between its texts, so that the arrays made for one chunk stay small."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    cuts = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, stop in pairwise([0, *cuts, len(texts)]):
        yield texts[start:stop]


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space, and number their distinct words."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    words_before = np.concatenate([[0], np.cumsum(is_word)])
    words = pieces.filter(pa.array(is_word)).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        words_before[lists.offsets.to_numpy()],
    )

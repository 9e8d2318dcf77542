"""Replay archived deliveries through a streaming job in arrival order, e.g. for a backfill."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.sources.archive import is_delivered_on, list_delivery_dates
from linemill.sources.sinks import write_lines
from linemill.storage.scratch import scratch_path, scratch_scope
from linemill.streaming.batches import (
    run_available_now,
    watch_line_table,
    watch_text_files,
)


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    *,
    as_text: bool = False,
    waves: int = 3,
) -> None:
    """Stage line tables in up to ``waves`` chunks by delivery date, running ``job`` after each.

    ``job`` is called with one stream per table. Deliveries are staged as plain text files if
    ``as_text`` is set, and as line-table files otherwise. The staged files are deleted at the end.
    """
    spark = tables[0].sparkSession
    read_stream = watch_text_files if as_text else watch_line_table
    with scratch_scope(spark):
        staging_dirs, writer = [scratch_path(spark, "inbox") for _ in tables], None
        for wave_index, wave_filter in enumerate(
            _build_wave_filters(reduce(DataFrame.unionByName, tables), waves)
        ):
            for lines, staging_dir in zip(tables, staging_dirs):
                if as_text:
                    write_lines(
                        lines.filter(wave_filter), f"{staging_dir}/wave-{wave_index}"
                    )
                else:
                    lines.filter(wave_filter).write.parquet(
                        f"{staging_dir}/wave-{wave_index}"
                    )
            # A source directory must exist before a stream can be created on it.
            writer = writer or job(
                *(read_stream(spark, staging_dir) for staging_dir in staging_dirs)
            )
            run_available_now(writer)


def _build_wave_filters(lines: DataFrame, waves: int) -> list[Column]:
    """Return one filter per equal-sized chunk of delivery dates. Empty input still gets one."""
    dates = list_delivery_dates(lines)
    if not dates:
        return [F.lit(True)]
    chunk_size = math.ceil(len(dates) / waves)
    return [
        is_delivered_on(dates[start : start + chunk_size])
        for start in range(0, len(dates), chunk_size)
    ]

"""Idempotent incremental loads that apply each delivery of a line table exactly once.

A delivery is the batch of lines sharing a ``delivered_on`` date, and must be passed in full.
Deliveries can be loaded in any order, individually or together. An already loaded delivery is not
parsed again, and is rejected if its file names or line count have changed.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.sources.archive import is_delivered_on
from linemill.storage.keyed import CombineFn, KeyedTable
from linemill.storage.versioned import CommitMetadata, VersionedTable

RowTransform = Callable[[DataFrame], DataFrame]

# A prime small enough that no delivery's checksum can overflow.
_NAME_CHECKSUM_MODULUS = 65_521


def append_deliveries(
    lines: DataFrame,
    path: str,
    transform: RowTransform,
    *,
    partition_by: Sequence[str] = (),
    parameters: CommitMetadata | None = None,
) -> None:
    """Apply ``transform`` to new deliveries and append the resulting rows.

    ``parameters`` holds any settings needed to interpret those rows. They are stored in the table's
    commit metadata and must be the same for every append.
    """
    table = VersionedTable(lines.sparkSession, path)
    if table.exists and table.notes["parameters"] != parameters:
        raise ValueError(
            f"{path} was built with {table.notes['parameters']}, not {parameters}"
        )
    new_deliveries = _find_new_deliveries(lines, table.notes)
    if new_deliveries or not table.exists:
        metadata = _add_delivery_metadata(table.notes, new_deliveries) | {
            "parameters": parameters
        }
        table.append(
            transform(lines.filter(is_delivered_on(new_deliveries))),
            metadata,
            partition_by,
        )


def upsert_deliveries(
    lines: DataFrame, path: str, transform: RowTransform, combine: CombineFn
) -> None:
    """Apply ``transform`` to new deliveries and upsert the resulting rows into a keyed table."""
    table = KeyedTable(lines.sparkSession, path, combine)
    new_deliveries = _find_new_deliveries(lines, table.notes)
    if new_deliveries or not table.notes:
        table.upsert(
            transform(lines.filter(is_delivered_on(new_deliveries))),
            _add_delivery_metadata(table.notes, new_deliveries),
        )


def get_merged_dates(metadata: CommitMetadata) -> list[date]:
    """Return the dates of the loaded deliveries recorded in a table's commit ``metadata``."""
    return [date.fromisoformat(day) for day in metadata.get("deliveries", ())]


def _find_new_deliveries(
    lines: DataFrame, metadata: CommitMetadata
) -> dict[date, CommitMetadata]:
    """Return a fingerprint for each new delivery, and validate the rest against ``metadata``."""
    checksum_expr = F.sum(
        F.crc32(F.col("file_name").cast("binary")) % _NAME_CHECKSUM_MODULUS
    )
    new_deliveries = {}
    merged_dates = set(get_merged_dates(metadata))
    for day, count, checksum in (
        lines.groupBy("delivered_on").agg(F.count("*"), checksum_expr).collect()
    ):
        fingerprint = {"lines": count, "file_names": checksum}
        if day not in merged_dates:
            new_deliveries[day] = fingerprint
        elif (
            previous := metadata.get("contents", {}).get(day.isoformat(), fingerprint)
        ) != fingerprint:
            raise ValueError(
                f"the delivery of {day} was merged with {previous['lines']} lines, and now comes "
                f"with {count} other ones; deliver late files under a new day"
            )
    return new_deliveries


def _add_delivery_metadata(
    metadata: CommitMetadata, new_deliveries: dict[date, CommitMetadata]
) -> CommitMetadata:
    fingerprints = {
        day.isoformat(): fingerprint for day, fingerprint in new_deliveries.items()
    }
    return {
        "deliveries": sorted([*metadata.get("deliveries", ()), *fingerprints]),
        "contents": metadata.get("contents", {}) | fingerprints,
    }

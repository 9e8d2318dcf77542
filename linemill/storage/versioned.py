"""A versioned Parquet table with atomic commits, so a failed job never leaves a partial write.

Each write goes to a new directory under ``data/`` and becomes visible only once a JSON manifest
under ``versions/`` references it. The manifest also holds the writer's commit metadata, such as
which deliveries have been ingested, so data and metadata are always consistent.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linemill.storage.filesystem import FileSystem

CommitMetadata = dict[str, Any]

_PART_COLUMN = "table_part"

MAX_PARTS = 40


class VersionedTable:
    """The latest version of the table at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._version = {"number": 0, "schema": None, "parts": {}, "notes": {}}
        if versions := self._files.names_in(f"{self._path}/versions"):
            manifest_path = f"{self._path}/versions/{versions[-1]}"
            self._version = json.loads(self._files.read_text(manifest_path))

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self._version["number"] > 0

    @property
    def notes(self) -> CommitMetadata:
        """The metadata recorded with the latest commit."""
        return self._version["notes"]

    @property
    def part_sizes(self) -> list[int]:
        """The size in bytes of each part: the last overwrite, then each subsequent append."""
        return list(self._version["parts"].values())

    def read(self) -> DataFrame:
        """Return a snapshot of this version, unaffected by later writes."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self._path}")
        return self._read_parts(self._version["parts"])

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows, notes, (), kept_parts={})

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``rows``. Every append to a table must use the same ``partition_by``.

        Once the table reaches ``MAX_PARTS``, the smaller half of its appended parts is compacted
        with the new rows into a single part, so large parts are rarely rewritten.
        """
        if self.exists:
            if set(rows.columns) != set(self._schema.names):
                raise ValueError(
                    f"{self._path} has other columns: {self._schema.names}"
                )
            rows = rows.select(self._schema.names)
        parts = self._version["parts"]
        if len(parts) >= MAX_PARTS:
            parts_to_compact = sorted(list(parts)[1:], key=parts.get)[: MAX_PARTS // 2]
            rows = rows.union(self._read_parts(parts_to_compact)).hint(
                "rebalance", *partition_by
            )
            parts = {
                part: size
                for part, size in parts.items()
                if part not in parts_to_compact
            }
        self._commit(rows, notes, partition_by, kept_parts=parts)

    def unused_folders(self) -> list[str]:
        """List the data directories left by superseded versions and uncommitted writes.

        They are not deleted automatically because a reader may still be using them. The caller
        can remove them once no such reader is active.
        """
        parts = self._files.names_in(f"{self._path}/data")
        return [
            self._folder(part) for part in parts if part not in self._version["parts"]
        ]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._version["schema"])

    def _read_parts(self, parts: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "basePath", f"{self._path}/data"
        )
        return reader.parquet(*map(self._folder, parts)).select(self._schema.names)

    def _folder(self, part: str) -> str:
        return f"{self._path}/data/{part}"

    def _commit(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None,
        partition_by: Sequence[str],
        kept_parts: dict[str, int],
    ) -> None:
        part = f"{_PART_COLUMN}=p{uuid.uuid4().hex}"
        rows.write.parquet(self._folder(part), partitionBy=list(partition_by))
        next_version = self._version["number"] + 1
        manifest = {
            "number": next_version,
            "schema": rows.schema.jsonValue(),
            "parts": {**kept_parts, part: self._files.size(self._folder(part))},
            "notes": notes or {},
        }
        with self._files.publishing(
            f"{self._path}/versions/{next_version:010d}.json"
        ) as temp_path:
            self._files.write_text(temp_path, json.dumps(manifest))
        self._version = manifest

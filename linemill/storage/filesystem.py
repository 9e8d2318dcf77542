"""File and directory operations on any file system that Spark can write to."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def require_absent(self, path: str) -> None:
        """Raise ``FileExistsError`` if ``path`` exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def names_in(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def remover_of_new(self, path: str) -> Callable[[], None]:
        """Return a cleanup callback that deletes ``path``. The path must not exist yet."""
        self.require_absent(path)
        return lambda: self._hadoop.delete(self._path(path), True)

    def folder_until_exit(self, parent_dir: str) -> str:
        """Create a directory in ``parent_dir`` that is deleted when the Spark application exits."""
        folder = self._make_new_folder(parent_dir)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a directory in ``parent_dir`` that is deleted when the context exits."""
        folder = self._make_new_folder(parent_dir)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)

    @contextmanager
    def publishing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path to write to, and rename it to ``path`` on success.

        The output is committed atomically, so a failed job can safely be rerun. If ``path``
        already exists, it is left untouched and ``FileExistsError`` is raised before any work.
        """
        self.require_absent(path)
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging_path = posixpath.join(posixpath.dirname(path.rstrip("/")), staging_name)
        try:
            yield staging_path
            self.require_absent(path)
            if not self._hadoop.rename(self._path(staging_path), self._path(path)):
                raise OSError(f"could not rename {staging_path} to {path}")
        except BaseException:
            self._hadoop.delete(self._path(staging_path), True)
            raise

    def _make_new_folder(self, parent_dir: str) -> str:
        folder = posixpath.join(parent_dir, f"linemill-{uuid.uuid4().hex}")
        self._hadoop.mkdirs(self._path(folder))
        return folder

"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the Hadoop FileSystem for its URI scheme."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def holds(self, pattern: str) -> bool:
        """Return whether this directory contains an entry matching a glob pattern."""
        fs, path = (Location(self.spark, escape_glob(self.path)) / pattern)._resolve()
        return self.is_folder() and len(fs.globStatus(path) or ()) > 0

    def children(self) -> list[Location]:
        """List non-hidden entries sorted by name. A missing directory yields an empty list."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def touch(self) -> None:
        fs, path = self._resolve()
        fs.createNewFile(path)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, such as a schema."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str) -> None:
        """Rename this entry within its parent directory."""
        fs, path = self._resolve()
        _, target_path = Location(
            self.spark, f"{path.getParent().toString()}/{name}"
        )._resolve()
        if not fs.rename(path, target_path):
            raise OSError(f"Could not rename {self.path} to {name}")

    def remove(self) -> None:
        """Delete recursively. Use only on directories created by the current job."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

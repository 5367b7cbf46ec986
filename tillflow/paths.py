"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import time
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A minimal wrapper around Hadoop's FileSystem API for the file operations used by sinks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.uri.rpartition("/")[0])

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[SharedPath]:
        """List this directory's entries sorted by name, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def count(self) -> int:
        """Return the number of entries in this directory, including hidden ones."""
        return len(self._fs.listStatus(self._hadoop_path)) if self.exists() else 0

    def read_text(self) -> str:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f"_{self.name}"
        with closing(self._fs.create(temp_path._hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self)

    def date_now(self) -> None:
        """Set the file's modification time to the current time."""
        self._fs.setTimes(self._hadoop_path, time.time_ns() // 10**6, -1)

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        if not self._fs.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create the folder {self}")

    def touch(self) -> None:
        """Create an empty file. It has no content, so readers can never see a partial write."""
        self._fs.create(self._hadoop_path, False).close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, whose parent must exist."""
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the current run."""
        self._fs.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

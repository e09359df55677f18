"""Utilities for working with small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class Location:
    """A fully qualified path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        raw_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self.file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.file_system.makeQualified(raw_path)
        self._text = self.hadoop_path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this directory, or ``[]`` if it doesn't exist."""
        if not self.exists():
            return []
        entry_names = (
            s.getPath().getName() for s in self.file_system.listStatus(self.hadoop_path)
        )
        return sorted(
            name for name in entry_names if not name.startswith(_HIDDEN_PREFIXES)
        )

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of this file, or of each non-hidden file in this directory."""
        statuses = self.file_system.listStatus(self.hadoop_path)
        return [
            s.getLen()
            for s in statuses
            if not s.getPath().getName().startswith(_HIDDEN_PREFIXES)
        ]

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Write ``text`` atomically via a temporary file. This path must not already exist."""
        parent_dir = self.hadoop_path.getParent().toString()
        temp_path = Location(self._spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        with closing(self.file_system.create(temp_path.hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

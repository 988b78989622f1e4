"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
import re
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return _get_file_system(spark, path).exists(_hadoop_path(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files and directories directly under `path`."""
    statuses = _get_file_system(spark, path).listStatus(_hadoop_path(spark, path))
    return [status.getPath().getName() for status in statuses]


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under `base_dir` that match a glob pattern."""
    escaped = re.sub(r"[][{}*?\\]", r"\\\g<0>", base_dir)
    statuses = _get_file_system(spark, base_dir).globStatus(
        _hadoop_path(spark, f"{escaped}/{pattern}")
    )
    return [status.getPath().toString() for status in statuses or ()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    _get_file_system(spark, path).mkdirs(_hadoop_path(spark, path))


class ScratchFolder:
    """A temporary directory under `parent_dir`; the only kind of path this package deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.name = uuid.uuid4().hex
        self._system = _get_file_system(spark, parent_dir)
        self._folder = _hadoop_path(spark, f"{parent_dir}/{self.name}")
        self._system.mkdirs(self._folder)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._folder, True)


@dataclass(frozen=True)
class Journal:
    """An append-only log of job progress, stored as numbered JSON entries written atomically."""

    spark: SparkSession
    path: str

    def size(self) -> int:
        """Return the entry count, using exponential search to avoid listing the directory."""
        fs = _get_file_system(self.spark, self.path)
        upper_bound = 1
        while fs.exists(self._entry(upper_bound - 1)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda n: not fs.exists(self._entry(n))
        )

    def entries(self, start: int = 0) -> list[dict[str, Any]]:
        """Return the entries from index `start` onward, oldest first."""
        return [self._read(index) for index in range(start, self.size())]

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        size = self.size()
        return self._read(size - 1) if size else {}

    def append(self, **entry: Any) -> None:
        """Append an entry by writing a temporary file and renaming it."""
        fs = _get_file_system(self.spark, self.path)
        temp_path = _hadoop_path(self.spark, f"{self.path}/draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, self._entry(self.size())):
            raise OSError(
                f"Could not add to {self.path}; is another run of this job active?"
            )

    def _entry(self, index: int) -> Any:
        return _hadoop_path(self.spark, f"{self.path}/{index:010d}.json")

    def _read(self, index: int) -> dict[str, Any]:
        stream = _get_file_system(self.spark, self.path).open(self._entry(index))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str) -> Any:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return _hadoop_path(spark, path).getFileSystem(hadoop_conf)

"""File operations for publishing tables on any Hadoop-compatible file system. None of them deletes data."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class StorageFolder:
    """A folder on shared storage, with a log of numbered JSON commit records that track its published contents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def exists(self, subfolder: str = "") -> bool:
        """Return whether the folder or the given subfolder exists and is a directory."""
        return self._file_system.isDirectory(self._locate(subfolder))

    def files_in(self, subfolder: str = "") -> Iterator[tuple[str, int]]:
        """Lazily yield the path and modification time of each non-hidden file, recursing into subfolders."""

        def walk(status) -> Iterator[tuple[str, int]]:
            if status.isFile():
                yield status.getPath().toString(), status.getModificationTime()
                return
            for child in self._file_system.listStatus(status.getPath()):
                if not child.getPath().getName().startswith(_HIDDEN_PREFIXES):
                    yield from walk(child)

        for match in self._file_system.globStatus(self._locate(subfolder)) or ():
            yield from walk(match)

    def names_in(self, subfolder: str = "") -> list[str]:
        """Return the sorted non-hidden names in the folder or subfolder, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._locate(subfolder))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def latest_record(self) -> dict:
        """Return the latest commit record, including its ``number``, or ``{"number": 0}`` if there is none.

        Numbers are contiguous, so binary search finds the latest and stays fast after years of micro-batches.
        """

        def is_missing(number: int) -> bool:
            return not self._file_system.exists(self._record_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if number == 0:
            return {"number": 0}
        stream = self._file_system.open(self._record_path(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, content: dict, after: dict) -> None:
        """Atomically publish the commit record that follows ``after``. Never overwrites an existing record."""
        number = after["number"] + 1
        temp_path = self._locate(f"_published/_draft-{uuid.uuid4().hex}")
        target_path = self._record_path(number)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps({**content, "number": number}).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise OSError(
                f"could not publish record {number} of {self.path}; is another run writing there?"
            )

    def _record_path(self, number: int):
        return self._locate(f"_published/{number:012d}.json")

    def _locate(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

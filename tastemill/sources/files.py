"""Directory listing and small-file I/O on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

_FIRST_LINE = re.compile(rb"(?:\xef\xbb\xbf)?+[\r\n]*+([^\r\n]*+(?:\r\n?|\n)?)")
_HEAD_BYTES = 4096


class DataFile(NamedTuple):
    """A file's ``path`` as passed to readers, its ``uri`` as reported by scans, and its ``size`` in bytes."""

    path: str
    uri: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def data_files(self, path: str) -> list[DataFile]:
        """List the file at ``path``, or the files in that folder, excluding those Spark treats as hidden."""
        files = []
        for status in self._fs.listStatus(self._path(path)):
            if status.isFile():
                file_path = status.getPath().toString()
                files.append(
                    DataFile(
                        file_path,
                        self._path(file_path).toUri().toString(),
                        status.getLen(),
                    )
                )
        return sorted(file for file in files if not file.name.startswith(("_", ".")))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def first_line(self, path: str) -> str | None:
        """Return the first non-empty line of a UTF-8 file, including its line terminator."""
        stream = self._fs.open(self._path(path))
        head = b""
        try:
            while _FIRST_LINE.match(head).end() == len(head) and (
                chunk := stream.readNBytes(_HEAD_BYTES + len(head))
            ):
                head += chunk
        finally:
            stream.close()
        return _FIRST_LINE.match(head).group(1).decode(errors="replace") or None

    def publish_line(self, path: str, line: str) -> None:
        """Atomically create a single-line file."""
        staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to its final path, which must not already exist."""
        if self.exists(path) or not self._fs.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(f"cannot publish {path}: the name is taken")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time of a file, or of every file under a folder."""
        statuses = self._fs.listFiles(self._path(path), True)
        while statuses.hasNext():
            self._fs.setTimes(statuses.next().getPath(), epoch_millis, -1)


class TemporaryFolder(HadoopFileSystem):
    """A new, randomly named folder under ``parent``. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/tastemill-{uuid.uuid4().hex}"
        self._made = self._path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)

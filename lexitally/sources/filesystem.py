"""Helpers for listing, renaming and creating files through the Hadoop FileSystem API."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    @property
    def path(self) -> str:
        """The path without its scheme and host."""
        return self._path.toUri().getPath()

    @property
    def pattern(self) -> str:
        return escape_glob(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            uri.rpartition("/")[2]
            for uri in self._uris(self._fs.listStatus(self._path))
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob. Raises ``FileNotFoundError`` if nothing matches."""
        if not (uris := self._uris(self._fs.globStatus(self._path))):
            raise FileNotFoundError(f"The input {self.uri} does not exist")
        return uris

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        glob = self._java("org.apache.hadoop.fs.Path")(f"{self.pattern}/{pattern}")
        return [
            uri[len(self.uri) + 1 :] for uri in self._uris(self._fs.globStatus(glob))
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def head(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of this file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Could not create {self.uri}")

    def write(self, content: bytes) -> None:
        """Write a small file. Fails if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def touch(self) -> None:
        """Create an empty file. Fails if it already exists."""
        self._fs.create(self._path, False).close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. Fails if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(f"{target.uri} already exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def _uris(self, statuses: JavaObject | None) -> list[str]:
        # Fetch all paths as one "{uri,uri}" string to avoid Py4J round trips for each path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_uris = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(filter(None, re.split(r",(?=\w+:/)", joined_uris)))

    def _java(self, class_name: str) -> JavaClass:
        return JavaClass(class_name, self._spark._jvm._gateway_client)


class TemporaryFolder(Location):
    """A uniquely named temporary directory created by this run. No other path is ever deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent._spark, (parent / f"{prefix}-{uuid4().hex}").uri)
        self.make_folder()

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._fs.deleteOnExit(self._path)

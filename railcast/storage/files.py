"""File utilities built on Spark's Hadoop client, so they work on any file system that Spark can read."""

from __future__ import annotations

import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Folders that this process created for its own writes. ``remove_own`` never deletes anything outside them.
_own_folders: set[str] = set()


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    @property
    def uri_path(self) -> str:
        """The folder's path without scheme and host."""
        return self._root.toUri().getPath()

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local or mounted file system, which supports fast listing and file timestamps."""
        return self.path.startswith("file:")

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or ``name`` inside it, exists."""
        return self._fs.exists(self._child(name))

    def create(self, name: str = ".") -> None:
        """Create the folder, or its subfolder ``name``."""
        self._fs.mkdirs(self._child(name))

    def create_own(self, name: str) -> None:
        """Create the new subfolder ``name`` and register it as deletable by this process."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self.create(name)
        _own_folders.add(f"{self.path}/{name}")

    def remove_own(self, name: str) -> int:
        """Delete ``name`` if it is, or is inside, a folder created by ``create_own``; return the bytes freed."""
        top_level, *subpath_parts = name.split("/")
        if (
            f"{self.path}/{top_level}" not in _own_folders
            or ".." in subpath_parts
            or not self.exists(name)
        ):
            return 0
        size = self._fs.getContentSummary(self._child(name)).getLength()
        self._fs.delete(self._child(name), True)
        _own_folders.discard(f"{self.path}/{name}")
        return size

    def create_temporary(self, label: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._child(f"{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``. Both the pattern and the paths are relative to the folder."""
        matches = self._fs.globStatus(self._child(pattern))
        if not matches:
            return []
        # Fetching the paths as a single string takes one JVM call instead of three per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.path.rstrip('/')}/")[1:]

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def for_tasks(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return an Arrow file system and path for Python tasks, which have no Hadoop client."""
        scheme, _, rest = self.path.partition(":")
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), self.uri_path
        return arrow_fs.FileSystem.from_uri(
            f"s3:{rest}" if scheme == "s3a" else self.path
        )

    def _child(self, name: str):
        return self._new_path(self._root, name)

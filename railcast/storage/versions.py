"""Atomic writes on plain files: write a new version folder, then commit it with a marker file."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from railcast.storage.files import Folder

# Version folders use Hive-style partition naming, so one scan can read many versions and expose each row's version.
VERSION = "version"

_COMMIT_MARKER = "_complete.json"


@dataclass(frozen=True)
class Version:
    """A committed version and the metadata recorded by its writer."""

    number: int
    notes: dict[str, Any]


class VersionStore:
    """Manages the folders ``version=1``, ``version=2``, ... under one path.

    An interrupted write leaves a folder without a commit marker, which readers ignore. Nothing is overwritten, so
    an older version stays readable until it is explicitly deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)
        self.path = self._root.path

    def folder(self, version: int) -> str:
        """Return the path of a version folder."""
        return f"{self.path}/{VERSION}={version}"

    def numbers(self) -> list[int]:
        """Return all version numbers, committed or not, newest first."""
        return sorted(
            (int(path.rpartition("=")[2]) for path in self._root.glob(f"{VERSION}=*")),
            reverse=True,
        )

    def get(self, version: int) -> Version | None:
        """Return the given version, or None if it is not committed."""
        marker = f"{VERSION}={version}/{_COMMIT_MARKER}"
        return (
            Version(version, json.loads(self._root.read_text(marker)))
            if self._root.exists(marker)
            else None
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(filter(None, map(self.get, self.numbers())), None)

    def is_interrupted(self) -> bool:
        """Return whether the newest version was started but not committed."""
        versions = self.numbers()
        return bool(versions) and self.get(versions[0]) is None

    def begin(self) -> int:
        """Create the next version folder and return its number."""
        version = max(self.numbers(), default=0) + 1
        self._root.create_own(f"{VERSION}={version}")
        return version

    def subfolders(self, pattern: str) -> list[tuple[int, str]]:
        """Return ``(version, name)`` for each direct child of a version folder that matches ``pattern``."""
        paths = (
            path.removeprefix(f"{VERSION}=").split("/")
            for path in self._root.glob(f"{VERSION}=*/{pattern}")
        )
        return [(int(version), name) for version, name in paths]

    def remove_own(self, folder: str) -> int:
        """Delete a version or one of its subfolders if this process wrote it; return the bytes freed."""
        return self._root.remove_own(folder.removeprefix(f"{self.path}/"))

    def complete(self, version: int, metadata: dict[str, Any]) -> None:
        """Commit a version by writing its marker, making it visible to readers."""
        self._root.write_text(
            f"{VERSION}={version}/{_COMMIT_MARKER}", json.dumps(metadata, indent=1)
        )

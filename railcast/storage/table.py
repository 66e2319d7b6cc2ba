"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's ``overwrite`` mode deletes before it writes, and a retried ``append`` duplicates rows. Here every write
goes to a new version folder, whose commit marker lists the folders that make up the table as of that version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    map_from_arrays,
    spark_partition_id,
    try_element_at,
)
from pyspark.sql.types import LongType, StructType

from railcast.session import default_settings
from railcast.storage.files import Folder
from railcast.storage.versions import VERSION, VersionStore

# A lookup that touches more partitions than this falls back to a full table scan.
MAX_LISTED_PARTITIONS = 5_000

WRITES_PER_COMPACTION = 20

# A shuffle is not worthwhile if output files would already average at least this many rows.
MIN_ROWS_PER_FILE = 20_000

# Let a task that writes few partitions keep a file open for each. By default it would sort all its rows first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "50"}

# Spark's partition name for null and empty string values.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Counting rows works with any schema, even a column that does not exist in the files.
_PLACEHOLDER_SCHEMA = "_any int"

CompactionFn = Callable[[DataFrame], DataFrame]


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because another writer committed to the table first."""


@dataclass
class _Manifest:
    """Table metadata, as stored in the latest commit marker."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[int] = field(default_factory=list)
    # Partition value -> the version that last overwrote it. Its rows in older versions are ignored.
    replaced: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


class Table:
    """A Parquet table that supports a single writer and concurrent readers.

    A write may record *progress*, such as a streaming batch ID. Progress is committed atomically with the rows,
    so a restarted job knows exactly what it has already processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        on_change: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self._partition_by = partition_by
        self._versions = VersionStore(spark, path)
        self._on_change = on_change
        self._last_scan: tuple[_Manifest | None, DataFrame | None] = (None, None)
        self.path = self._versions.path

    @property
    def partition_by(self) -> str | None:
        """The partition column passed to the constructor, falling back to the one in the manifest."""
        return self._partition_by or self._contents().partition_by

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._contents().version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def progress(self, source: str) -> int:
        """Return the last progress recorded for ``source``, or -1 if there is none."""
        return self._contents().progress.get(source, -1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_versioned().drop(VERSION)

    def read_versioned(self) -> DataFrame:
        """Read the current snapshot, including the ``version`` that wrote each row."""
        manifest = self._contents()
        if not manifest.version:
            raise MissingTableError(f"No table has been written at {self.path}")
        # Creating a scan lists all the table's files, so reuse it until the next write.
        cached_manifest, df = self._last_scan
        if cached_manifest != manifest:
            df = self._scan(manifest)
            self._last_scan = (manifest, df)
        return df

    def partitions(self) -> list[str]:
        """Return the sorted values of the non-empty partitions without opening any data file."""
        manifest = self._contents()
        return sorted(
            {
                value
                for _, value, is_current in self._partition_folders(manifest)
                if is_current
            }
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct non-null partition values in ``df``, one per existing or new partition folder."""
        return [
            row[0] for row in df.select(self.partition_by).dropna().distinct().collect()
        ]

    def is_arranged(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would produce reasonably sized files."""
        file_keys = df.select(spark_partition_id().alias("_task"), self.partition_by)
        return (
            file_keys.groupBy(file_keys.columns).count().agg(avg("count")).first()[0]
            or 0
        ) >= MIN_ROWS_PER_FILE

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that occur in ``keys_df``. Pruning is best-effort, so others may be included."""
        return self.read().filter(self.in_partitions_of(keys_df))

    def in_partitions_of(self, keys_df: DataFrame) -> Column:
        """Build the partition pruning predicate used by ``read_partitions``."""
        partition_col = self.partition_by
        values = [
            row[0]
            for row in keys_df.select(partition_col)
            .distinct()
            .take(MAX_LISTED_PARTITIONS + 1)
        ]
        return (
            col(partition_col).isin(values)
            if len(values) <= MAX_LISTED_PARTITIONS
            else lit(True)
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if older rows may also have changed."""
        manifest = self._contents()
        if (
            max([*manifest.folders[:1], *manifest.replaced.values()], default=0)
            > version
        ):
            return None
        return self.read_versioned().filter(col(VERSION) > version).drop(VERSION)

    def ensure(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            new_version = self._versions.begin()
            self._complete(
                0,
                _Manifest(
                    new_version, schema.jsonValue(), self.partition_by, [new_version]
                ),
            )

    def replace(
        self,
        df: DataFrame,
        progress: Mapping[str, int] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table and reset its progress. ``df`` may be derived from the table itself.

        Set ``arranged`` to skip the shuffle if ``df`` is already clustered so that each task holds few partitions.
        """
        self._write(df, _Manifest(self.version()), progress, arranged=arranged)

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> None:
        """Append rows, creating the table if needed. Columns not in an existing table's schema are dropped.

        If there are no rows and no progress, an existing table keeps its version.
        """
        self.replace_partitions([], df, progress)

    def replace_partitions(
        self,
        values: Sequence[str],
        df: DataFrame,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Drop the partitions in ``values`` and append ``df``, leaving all other files untouched."""
        manifest = self._contents()
        self._write(
            df,
            manifest,
            progress,
            values,
            only_if_rows=manifest.version > 0 and not (progress or values),
        )

    def compact(
        self, after: int = 0, keep: CompactionFn = lambda df: df, arranged: bool = False
    ) -> None:
        """Compact the small writes since version ``after`` into one. Older files and progress are preserved.

        ``keep`` receives the rows with their ``version`` and may filter them. Set ``arranged`` if its output is
        already clustered by partition.
        """
        manifest = self._contents()
        manifest.folders = [version for version in manifest.folders if version <= after]
        df = keep(self.read_versioned().filter(col(VERSION) > after)).drop(VERSION)
        self._write(df, manifest, None, arranged=arranged)

    def compact_when_due(self, keep: CompactionFn = lambda df: df) -> None:
        """Compact the last ``WRITES_PER_COMPACTION`` writes unless one of them is itself a much larger compaction.

        When called after every append, this tiered compaction keeps the folder count and write amplification
        logarithmic.
        """
        recent_versions = self._contents().folders[-WRITES_PER_COMPACTION - 1 :]
        spans = [later - earlier for earlier, later in pairwise(recent_versions)]
        if (
            len(spans) == WRITES_PER_COMPACTION
            and spans[0] < WRITES_PER_COMPACTION * spans[-1]
        ):
            self.compact(recent_versions[0], keep)
            self.compact_when_due(keep)

    def obsolete_folders(self) -> list[str]:
        """Return the version and partition folders that the table no longer references."""
        manifest = self._contents()
        unreferenced = set(self._versions.numbers()) - set(manifest.folders)
        version_paths = [
            self._versions.folder(version)
            for version in sorted(unreferenced)
            if version < manifest.version
        ]
        return version_paths + [
            path
            for path, _, is_current in self._partition_folders(manifest)
            if not is_current
        ]

    def free_obsolete(self) -> int:
        """Delete the obsolete folders that this process wrote, and return their size in bytes.

        Folders from other runs are left for the storage administrator to clean up. DataFrames read before the
        table's last write may become invalid.
        """
        return sum(map(self._versions.remove_own, self.obsolete_folders()))

    def count_rows_on_disk(self) -> int:
        """Count the rows in all data files under the table path, including obsolete ones."""
        return (
            self.spark.read.schema(_PLACEHOLDER_SCHEMA)
            .parquet(self.path, recursiveFileLookup=True)
            .count()
        )

    def _contents(self) -> _Manifest:
        latest = self._versions.latest()
        return _Manifest(**latest.notes) if latest else _Manifest()

    def _scan(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(VERSION, LongType())
        folders = [self._versions.folder(version) for version in manifest.folders]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        if partition_col := manifest.partition_by:
            # Spark writes empty strings to the null partition.
            df = df.fillna({partition_col: ""})
            if manifest.replaced:
                values, versions = map(list, zip(*manifest.replaced.items()))
                replaced_by = try_element_at(
                    map_from_arrays(lit(values), lit(versions)), partition_col
                )
                df = df.filter(col(VERSION) >= coalesce(replaced_by, lit(0)))
        return df.selectExpr(*schema.names)

    def _partition_folders(
        self, manifest: _Manifest
    ) -> Iterator[tuple[str, str, bool]]:
        """Yield ``(path, value, is_current)`` for each partition folder in the manifest's versions."""
        for version, name in (
            self._versions.subfolders(f"{manifest.partition_by}=*")
            if manifest.partition_by
            else []
        ):
            if version in manifest.folders:
                escaped = name.partition("=")[2]
                value = "" if escaped == _DEFAULT_PARTITION else unquote(escaped)
                yield f"{self._versions.folder(version)}/{name}", value, version >= manifest.replaced.get(
                    value, 0
                )

    def _holds_no_rows(self, folder: str, partition_col: str | None) -> bool:
        if partition_col:
            return not Folder(self.spark, folder).glob(f"{partition_col}=*")
        return self.spark.read.schema(_PLACEHOLDER_SCHEMA).parquet(folder).isEmpty()

    def _write(
        self,
        df: DataFrame,
        kept: _Manifest,
        progress: Mapping[str, int] | None,
        replaced: Sequence[str] = (),
        only_if_rows: bool = False,
        arranged: bool = False,
    ) -> None:
        partition_col = kept.partition_by if kept.folders else self.partition_by
        if kept.folders:
            df = df.selectExpr(*StructType.fromJson(kept.schema).names)
        if partition_col and not arranged:
            # Rebalancing produces few files per partition while splitting skewed partitions across tasks.
            df = df.hint("rebalance", partition_col)
        writer = df.write.partitionBy(partition_col) if partition_col else df.write
        new_version = self._versions.begin()
        folder = self._versions.folder(new_version)
        with default_settings(
            df.sparkSession, _UNSORTED_WRITE_CONF if arranged else {}
        ):
            writer.mode("append").parquet(folder)
        if only_if_rows and self._holds_no_rows(folder, partition_col):
            self._versions.remove_own(folder)
            return
        folders = [*kept.folders, new_version]
        # A partition overwrite only needs tracking while the manifest still references an older version.
        replacements = kept.replaced | dict.fromkeys(replaced, new_version)
        manifest = _Manifest(
            version=new_version,
            schema=kept.schema or df.schema.jsonValue(),
            partition_by=partition_col,
            folders=folders,
            replaced={
                value: version
                for value, version in replacements.items()
                if version > folders[0]
            },
            progress={**kept.progress, **(progress or {})},
        )
        self._complete(kept.version, manifest)

    def _complete(self, expected_version: int, manifest: _Manifest) -> None:
        if self.version() != expected_version:
            raise ConcurrentWriteError(self.path)
        self._versions.complete(manifest.version, asdict(manifest))
        if self._on_change:
            self._on_change()

"""Readers for the landing zone, which holds the raw files in this layout::

    FEED/connections/YYYY-MM-DDTHH-MM.json    timetable pages, one multi-line JSON document each
    REGION/stations/stations.json             station lists, one multi-line JSON document each
    feedback/*                                passenger feedback log, one JSON object per line
    numbered-feedback/*                       feedback log as JSON lines with ``line_no`` and the raw ``line_json``
    @stations/PATH                            restored station lists, regardless of their original path

``FEED`` and ``REGION`` are zero or more directory levels. Names may be percent-encoded; those that start with a dot
or an underscore are hidden.
"""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    when,
)

from railcast.functions.clock import timestamp_ntz_literal
from railcast.functions.slots import page_slot
from railcast.operators.rows import get_shuffle_partitions
from railcast.schemas import LOG_LINE_SCHEMA
from railcast.sources import records
from railcast.sources.records import DEFAULT_PREFIXES, Prefixes
from railcast.storage.files import Folder

LOG_FOLDER = "feedback"
NUMBERED_LOG_FOLDER = "numbered-feedback"

# "@" is percent-encoded in restored paths, so no page path can collide with this folder.
RESTORED_STATIONS_FOLDER = "@stations"

# A task emits a record batch whenever its buffered documents reach this size.
_BATCH_BYTES = 16 << 20

# Options for streaming whole documents and reading log lines. ``binaryFile`` opens files much faster than ``wholetext``.
_DOCUMENT_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}
_LINE_READ_OPTIONS = {"format": "text", "schema": "content string", "lineSep": "\n"}

# By default a file stream ignores files over a week older than the newest one, which would skip restored backups.
_MAX_FILE_AGE = "36500d"


class Landing:
    """Reads a landing folder as validated rows, in the format described in :mod:`railcast.sources.records`.

    Each multi-line document and each log line is read whole and parsed as JSON against its declared schema.
    Spark's JSON source would silently skip blank lines and accept trailing garbage, both of which must be
    quarantined.
    """

    def __init__(
        self, spark: SparkSession, path: str, prefixes: Prefixes = DEFAULT_PREFIXES
    ):
        self.spark = spark
        self.prefixes = prefixes
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def connections(self, since: datetime | None = None) -> DataFrame:
        """Return validated connections. If ``since`` is given, pages with an earlier slot are not opened."""
        files = self._page_files()
        if since is not None:
            files = files.filter(col("slot") >= timestamp_ntz_literal(since))
        return records.validate_pages(
            self._open(files, "page_path", "page_json"), self.prefixes
        )

    def page_texts(
        self, include: DataFrame | None = None, without: DataFrame | None = None
    ) -> DataFrame:
        """Return ``page_path`` and ``page_json`` for the pages in ``include`` (default: all) and not in ``without``."""
        files = (
            self._page_files()
            if include is None
            else self._page_files().join(include, "page_path", "left_semi")
        )
        if without is not None:
            files = files.join(without, "page_path", "left_anti")
        return self._open(files, "page_path", "page_json")

    def stations(self) -> DataFrame:
        """Return the validated entries of all station lists."""
        is_restored = col("name").startswith(RESTORED_STATIONS_FOLDER)
        is_station_file = (
            col("name").rlike(r"(?s)(\A|/)stations/.*\.json\z")
            & page_slot("path").isNull()
        )
        path = when(
            is_restored, substr("path", lit(len(RESTORED_STATIONS_FOLDER) + 2))
        ).otherwise(col("path"))
        files = (
            self._listing()
            .filter(is_restored | is_station_file)
            .withColumn("document_path", path)
        )
        return records.validate_station_documents(
            self._open(files, "document_path", "document_json"), self.prefixes
        )

    def reports(self) -> DataFrame:
        """Return validated reports from the feedback log."""
        return records.validate_log_lines(self.log_lines(), self.prefixes)

    def log_lines(self) -> DataFrame:
        """Return each raw ``line_json`` with its ``log_path``: the line number if present, otherwise the file path."""
        folders = [f"{self.path}/{name}" for name in self.folder.glob(LOG_FOLDER)]
        lines = self._texts(
            self.spark.read.load(folders, **_LINE_READ_OPTIONS), "log_path", "line_json"
        )
        return (
            lines.union(self.numbered_lines())
            if self.folder.exists(NUMBERED_LOG_FOLDER)
            else lines
        )

    def numbered_lines(self) -> DataFrame:
        """Return the numbered log lines. The line number is the key for finding later versions of a line."""
        folders = [
            f"{self.path}/{name}" for name in self.folder.glob(NUMBERED_LOG_FOLDER)
        ]
        lines = self.spark.read.load(folders, format="json", schema=LOG_LINE_SCHEMA)
        return lines.selectExpr(
            f"coalesce(string(line_no), '{NUMBERED_LOG_FOLDER}') AS log_path",
            "line_json",
        )

    def empty_pages(self) -> DataFrame:
        """Return an ``unreadable`` row for each zero-byte page, since file streams skip empty files."""
        empty_df = (
            self._page_files()
            .filter("size = 0")
            .selectExpr("page_path", "'' AS page_json")
        )
        return records.validate_pages(empty_df, self.prefixes)

    def connection_stream(self, files_per_batch: int) -> DataFrame:
        """Stream validated connections, oldest file first, with the file modification time as ``landed_at``."""
        files = self._stream(self.path, files_per_batch, _DOCUMENT_READ_OPTIONS)
        pages = self._texts(
            files, "page_path", "page_json", "modificationTime AS landed_at"
        )
        return records.validate_pages(pages, self.prefixes)

    def report_stream(self, files_per_batch: int) -> DataFrame:
        """Stream validated reports from incoming log files. A file must be complete when it appears."""
        self.folder.create(LOG_FOLDER)
        lines = self._stream(
            f"{self.path}/{LOG_FOLDER}", files_per_batch, _LINE_READ_OPTIONS
        )
        return records.validate_log_lines(
            self._texts(lines, "log_path", "line_json"), self.prefixes
        )

    def files(self) -> DataFrame:
        """Return the ``page_path`` and ``size`` of every visible file."""
        return self._listing().selectExpr("path AS page_path", "size")

    def _page_files(self) -> DataFrame:
        files = self._listing().filter(
            ~col("name").startswith(RESTORED_STATIONS_FOLDER)
        )
        return records.filter_page_files(files.withColumnRenamed("path", "page_path"))

    def _listing(self) -> DataFrame:
        """Return each visible file's raw ``name``, decoded ``path`` and ``size``. Folders are listed in parallel."""
        filesystem, root = self.folder.for_tasks()
        root_names = [
            info.base_name
            for info in filesystem.get_file_info(arrow_fs.FileSelector(root))
        ]

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                entry = filesystem.get_file_info(f"{root}/{name}")
                selector = arrow_fs.FileSelector(entry.path, recursive=True)
                files = (
                    [entry]
                    if entry.is_file
                    else [
                        info
                        for info in filesystem.get_file_info(selector)
                        if info.is_file
                    ]
                )
                names = pa.array(
                    [info.path.removeprefix(f"{root}/") for info in files], pa.string()
                )
                yield pa.record_batch(
                    {
                        "name": names,
                        "size": pa.array([info.size for info in files], pa.int64()),
                    }
                )

        root_names_df = self.spark.createDataFrame(
            pa.table({"name": pa.array(root_names, pa.string())})
        )
        files_df = root_names_df.mapInArrow(list_files, "name string, size bigint")
        return files_df.filter(~col("name").rlike(r"(\A|/)[._]")).withColumn(
            "path", _percent_decode(col("name"))
        )

    def _open(self, files: DataFrame, path_col: str, text_col: str) -> DataFrame:
        """Read the listed files, returning ``path_col`` and each file's full content as ``text_col``.

        Spark's built-in file sources would list the whole folder again in a single process, and skip empty files.
        """
        filesystem, root = self.folder.for_tasks()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                for end, name in enumerate(batch["name"].to_pylist(), start=1):
                    with filesystem.open_input_stream(
                        f"{root}/{name}", compression=None
                    ) as file:
                        contents.append(file.readall())
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                        yield pa.record_batch(
                            {
                                path_col: batch[path_col][end - len(contents) : end],
                                text_col: contents,
                            }
                        )
                        contents, buffered_bytes = [], 0

        repartitioned_df = files.select("name", path_col).repartition(
            get_shuffle_partitions(files), "name"
        )
        contents_df = repartitioned_df.mapInArrow(
            read_files, f"{path_col} string, {text_col} binary"
        )
        return contents_df.withColumn(text_col, col(text_col).cast("string"))

    def _stream(self, path: str, files_per_batch: int, options: dict) -> DataFrame:
        return self.spark.readStream.load(
            path,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            **options,
        )

    def _texts(
        self, files: DataFrame, path_col: str, text_col: str, *extra_exprs: str
    ) -> DataFrame:
        """Select the content as ``text_col`` and the file path relative to the landing folder as ``path_col``."""
        absolute = _percent_decode(
            regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
        )
        relative = _percent_decode(
            substr(absolute, lit(len(self.folder.uri_path.rstrip("/")) + 2))
        )
        return files.withColumn(path_col, relative).selectExpr(
            path_col, f"CAST(content AS STRING) AS {text_col}", *extra_exprs
        )


def _percent_decode(path: Column) -> Column:
    """Percent-decode a path, preserving plus signs. A path with an invalid escape is returned unchanged."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

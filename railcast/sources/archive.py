"""Restore archived raw files to a landing zone so that a load can be replayed from its original input."""

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, replace

from railcast.operators.rows import ensure_min_parallelism
from railcast.sources.landing import (
    LOG_FOLDER,
    NUMBERED_LOG_FOLDER,
    RESTORED_STATIONS_FOLDER,
    Landing,
)

# Characters to escape to prevent path traversal and keep Spark from treating files as hidden: special characters,
# a leading dot or underscore in a path segment, and leading, trailing or repeated slashes.
_UNSAFE_PATH_PATTERN = re.compile(r"[^A-Za-z0-9._/-]|(?<![^/])[._/]|/\Z")


def restore_pages(
    pages: DataFrame, landing: Landing, mtime_col: str | None = None
) -> None:
    """Write each archived page to its ``page_path``.

    On a mounted filesystem, ``mtime_col`` can name a column with each file's modification time in epoch seconds.
    """
    _write_files(
        pages.select("page_path", "page_json", *([mtime_col] if mtime_col else [])),
        landing,
    )


def restore_station_documents(documents: DataFrame, landing: Landing) -> None:
    """Write each archived station list to its ``document_path``, in a folder whose files are all read as stations."""
    unescaped_prefix = RESTORED_STATIONS_FOLDER[0]
    folder = RESTORED_STATIONS_FOLDER[1:]
    _write_files(
        documents.selectExpr(f"'{folder}/' || document_path", "document_json"),
        landing,
        unescaped_prefix,
    )


def restore_log_lines(lines: DataFrame, landing: Landing) -> None:
    """Append archived lines to the feedback log as new files. Null lines are written as blank lines."""
    # An embedded line feed would split the record. Replace it with a carriage return, which JSON treats identically.
    text = replace(coalesce("line_json", lit("")), lit("\n"), lit("\r"))
    lines.sortWithinPartitions("line_no").select(text).write.mode("append").text(
        f"{landing.path}/{LOG_FOLDER}"
    )


def restore_numbered_lines(lines: DataFrame, landing: Landing) -> None:
    """Append archived lines to the feedback log with their line numbers, so they can be corrected individually."""
    lines.select("line_no", "line_json").write.mode("append").json(
        f"{landing.path}/{NUMBERED_LOG_FOLDER}"
    )


def _write_files(df: DataFrame, landing: Landing, prefix: str = "") -> None:
    """Write each (path after ``prefix``, text, optional mtime) row as a file on the executors. Safe to retry."""
    filesystem, root = landing.folder.for_tasks()

    def escape(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match[0].encode())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                f"{root}/{prefix}{_UNSAFE_PATH_PATTERN.sub(escape, path)}"
                for path in batch["path"].to_pylist()
            ]
            for folder in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(folder)
            for path, text in zip(paths, batch["text"]):
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write(text.as_buffer() or b"")
            if "time" in batch.column_names:
                for path, mtime in zip(paths, batch["time"].to_pylist()):
                    os.utime(path, (mtime, mtime))
            yield batch.select(["path"])

    files_df = ensure_min_parallelism(
        df.toDF(*["path", "text", "time"][: len(df.columns)]).filter("path != ''")
    )
    files_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()

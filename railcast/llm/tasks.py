"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from railcast.operators.rows import get_shuffle_partitions
from railcast.storage.files import Folder
from railcast.storage.scratch import create_scratch_folder

# Intermediate arrays use tens of bytes per byte of text, so this keeps task memory near 50 MB.
BATCH_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` after shipping this library to the Python workers."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches with about ``BATCH_BYTES`` of ``text_col`` data, plus at most one oversized value."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch[text_col]).to_numpy(), dtype=np.int64)
                // BATCH_BYTES
            )
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield func(batch.slice(start, end - start))
            # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return map_batches(df, process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by the integer column ``key`` and apply ``func`` to each group. The caller must bound the group size.

    Consecutive keys are assigned round-robin, since hash partitioning would overload some tasks and leave others idle.
    The partition count is fixed because adaptive query execution would coalesce small but compute-heavy partitions.
    """
    ship_library(df.sparkSession)
    n_tasks = get_shuffle_partitions(df)
    partitioned_df = df.withColumn(
        "_task", pmod(key, lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, col("_task"))
    return partitioned_df.groupBy("_task", key).applyInArrow(
        lambda group: func(group.drop_columns("_task")), schema
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a null-free string or binary array, and its start offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so Python workers can import it even if it is not installed on the executors."""
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(files(package), package):
            archive.writestr(path, source)
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    zip_name = f"{package}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()

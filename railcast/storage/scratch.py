"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railcast.storage.files import Folder

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_CONF_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF_KEY} to a folder that all executors share."
        )
    context.setCheckpointDir(
        Folder(spark, Path(tempfile.gettempdir()).as_uri()).create_temporary("railcast")
    )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).create_temporary(label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block that reuses them. Lineage is preserved."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

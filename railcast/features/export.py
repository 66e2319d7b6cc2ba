"""Export a table as globally sorted Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from railcast.operators.rows import get_shuffle_partitions
from railcast.storage.scratch import materialize
from railcast.storage.versions import VersionStore

FEATURE_EXPORT_ORDER = ["occupancy", "trip", "departuretime"]

# Spark pads part file numbers to five digits; a sixth digit would break their lexicographic order.
MAX_EXPORT_FILES = 100_000


def export_sorted(df: DataFrame, sort_cols: Sequence[str], path: str) -> str:
    """Write ``df`` as Parquet, sorted by ``sort_cols`` across files in name order, and return the output folder.

    Each export creates a new version under ``path``, so an interrupted export is safe to retry.
    """
    # Materialize first because range partitioning scans the input an extra time to sample it. A hash of each
    # row's file position breaks ties, which lets a skewed sort key span several files.
    salted = materialize(df).selectExpr(
        "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS _tie"
    )
    partitioned = salted.repartitionByRange(
        min(get_shuffle_partitions(df), MAX_EXPORT_FILES), *sort_cols, "_tie"
    )
    store = VersionStore(df.sparkSession, path)
    version = store.begin()
    writer = (
        partitioned.sortWithinPartitions(*sort_cols)
        .drop("_tie")
        .write.option("maxRecordsPerFile", 0)
    )
    writer.mode("append").parquet(store.folder(version))
    store.complete(version, {"order": list(sort_cols)})
    return store.folder(version)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete export, adding a 1-based row ``position`` across the files in name order."""
    store = VersionStore(spark, path)
    if not (latest := store.latest()):
        raise FileNotFoundError(f"Nothing has been exported to {path}")
    export_df = spark.read.parquet(store.folder(latest.number))
    with_metadata = export_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    # One row per file, so MAX_EXPORT_FILES bounds both the unpartitioned window and the broadcast.
    file_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets = (
        with_metadata.groupBy("_file")
        .count()
        .select("_file", file_offset.alias("_offset"))
    )
    with_position = with_metadata.join(broadcast(offsets), "_file").selectExpr(
        "_offset + _row + 1 AS position", "*"
    )
    return with_position.drop("_file", "_row", "_offset")

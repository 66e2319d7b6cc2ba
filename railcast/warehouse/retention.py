"""Cleanup of obsolete data left by deletes, merges, rebuilds and truncations.

A process deletes only what it wrote itself. Folders from earlier runs are listed for removal with storage tooling.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from railcast.session import run_concurrently
from railcast.storage.table import Table
from railcast.warehouse.catalog import Warehouse

_OBSOLETE_FOLDERS_SCHEMA = pa.schema({"table_name": pa.string(), "folder": pa.string()})
_VACUUM_RESULT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "n_rows": pa.int64(),
        "n_rows_on_disk": pa.int64(),
        "bytes_freed": pa.int64(),
    }
)


def obsolete_folders(warehouse: Warehouse) -> DataFrame:
    """List each ``folder`` that contains no live rows of its table and can be deleted entirely."""
    rows = [
        {"table_name": name, "folder": folder}
        for name, table in warehouse.tables().items()
        for folder in table.obsolete_folders()
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(rows, _OBSOLETE_FOLDERS_SCHEMA)
    )


def vacuum_warehouse(warehouse: Warehouse) -> DataFrame:
    """Delete obsolete folders written by this process; return each table's row count, rows on disk and bytes freed.

    These folders contain no live rows, so an interruption loses no data and the next call completes the cleanup.
    """

    def vacuum_table(name: str, table: Table) -> dict:
        bytes_freed = table.free_obsolete()
        return dict(
            zip(
                _VACUUM_RESULT_SCHEMA.names,
                (name, table.read().count(), table.count_rows_on_disk(), bytes_freed),
            )
        )

    jobs = [
        partial(vacuum_table, name, table)
        for name, table in warehouse.tables().items()
        if table.exists()
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(
            run_concurrently(warehouse.spark, *jobs), _VACUUM_RESULT_SCHEMA
        )
    )

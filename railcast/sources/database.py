"""Read from and write to an external SQL database over JDBC. The JDBC driver must be on Spark's classpath."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, md5, to_json

from railcast.operators.joins import find_new_rows
from railcast.operators.rows import repeat_rows
from railcast.schemas import MAX_TEXT_LENGTH
from railcast.storage.files import Folder
from railcast.storage.scratch import materialize, create_scratch_folder

URL_CONF_KEY = "spark.railcast.database.url"

ROW_KEY = "row_key"

MAX_INSERT_ATTEMPTS = 3

_JDBC_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}

# Spark types with a different SQL name. Some databases measure text in UTF-16 code units, up to two per character.
_SQL_TYPES = {
    "string": f"VARCHAR({2 * MAX_TEXT_LENGTH + 1})",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database with ANSI identifier quoting, limited to ``max_connections`` concurrent connections."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``URL_CONF_KEY``.

        In local mode, an unset URL falls back to an empty embedded Derby database, which opens no
        port and is not accessible to other processes.
        """
        if url := spark.conf.get(URL_CONF_KEY, None):
            return cls(spark, url)
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"Set {URL_CONF_KEY} to a database that all executors can reach."
            )
        folder = Folder(spark, create_scratch_folder(spark, "database")).uri_path
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/rail;create=true", max_connections=2)

    def read(self, source: str, partition_col: str | None = None) -> DataFrame:
        """Read a table or view, in parallel ranges of the integer or timestamp ``partition_col`` if given."""
        predicates = (
            self._ranges(source, f'"{partition_col}"') if partition_col else None
        )
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._options()
        )

    def query(self, sql: str, partition_col: str | None = None) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.read(f"({sql}) AS query_result", partition_col)

    def execute(self, sql: str) -> None:
        """Execute a statement that returns no rows."""
        with self._connect() as connection:
            connection.createStatement().execute(sql)

    def has(self, name: str) -> bool:
        """Return whether a table or view with the given unquoted name exists."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            return metadata.getTables(None, None, normalized_name, None).next()

    def ensure_table(self, table: str, df: DataFrame, key: str = "id") -> None:
        """Create a table with the schema of ``df`` and primary key ``key`` if it does not exist."""
        if not self.has(table):
            column_defs = ", ".join(
                f'"{name}" {_SQL_TYPES.get(dtype, dtype)}' for name, dtype in df.dtypes
            )
            self.execute(f'CREATE TABLE {table} ({column_defs}, PRIMARY KEY ("{key}"))')

    def insert_if_absent(
        self,
        table: str,
        df: DataFrame,
        key: str = "id",
        partition_col: str | None = None,
    ) -> None:
        """Insert the rows whose unique ``key`` is not yet in the table. Existing rows are never updated.

        Each task inserts in a single transaction. If an executor is lost just after committing, the primary key
        prevents the retried task from inserting duplicates, and the next attempt adds only the remaining rows.
        """
        for attempt in range(1, MAX_INSERT_ATTEMPTS + 1):
            new_rows = materialize(
                find_new_rows(df, self.read(table, partition_col), [key])
            )
            writer = (
                new_rows.repartitionByRange(self.max_connections, key)
                .sortWithinPartitions(key)
                .write
            )
            try:
                return writer.jdbc(
                    self.url, table, mode="append", properties=self._options()
                )
            except (Py4JJavaError, PySparkException):
                if attempt == MAX_INSERT_ATTEMPTS:
                    raise

    def delete_others(
        self,
        table: str,
        df: DataFrame,
        key: str = "id",
        partition_col: str | None = None,
    ) -> None:
        """Delete the rows whose ``key`` is not in ``df``, using a staging table for the keys to delete."""
        stale_keys = materialize(
            self.read(table, partition_col).select(key).join(df, key, "left_anti")
        )
        if not stale_keys.isEmpty():
            staging_table = f"{table}_stale_{uuid.uuid4().hex[:8]}"
            self.ensure_table(staging_table, stale_keys, key)
            self.insert_if_absent(staging_table, stale_keys, key)
            self.execute(
                f'DELETE FROM {table} WHERE "{key}" IN (SELECT "{key}" FROM {staging_table})'
            )
            self.execute(f"DROP TABLE {staging_table}")

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _options(self) -> dict[str, str]:
        return {**_JDBC_OPTIONS, **self.properties}

    def _ranges(self, source: str, column: str) -> list[str] | None:
        """Build partition predicates that cover every row exactly once, even rows added after reading the bounds."""
        low, high = self.query(
            f"SELECT min({column}) AS low, max({column}) AS high FROM {source}"
        ).first()
        if low is None or self.max_connections < 2:
            return None
        bounds = [
            low + (high - low) * i // self.max_connections
            for i in range(1, self.max_connections)
        ]
        bounds = [
            f"{{ts '{bound}'}}" if isinstance(bound, datetime) else bound
            for bound in bounds
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *[
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ],
            f"{column} >= {bounds[-1]}",
        ]


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a ``ROW_KEY`` surrogate key that stays unique even in databases that ignore trailing spaces.

    Without an ``id`` column, the key is a hash of the row's values and duplicate index, so re-exports are idempotent.
    """
    if "id" in df.columns:
        return df.withColumn(ROW_KEY, expr("concat(id, '|')"))
    hash_input = array([col(name).cast("string") for name in (*df.columns, "copy")])
    numbered_df = repeat_rows(df.groupBy(df.columns).count(), "count")
    return numbered_df.select(*df.columns, md5(to_json(hash_input)).alias(ROW_KEY))

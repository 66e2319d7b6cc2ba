"""Status reports and summary statistics for warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railcast.operators.rows import union_all
from railcast.warehouse.catalog import Warehouse
from railcast.warehouse.reader import WarehouseReader

_STOP_COLUMN_BY_TABLE = {
    "connection": "departurestop",
    "station": "id",
    "occupancy": "stationfrom",
    "distance": "stationfrom",
}


def get_table_status(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``n_rows`` and, for connections, the ``high_water_mark`` used by the next load."""

    def build_status(name: str, df: DataFrame) -> DataFrame:
        high_water_mark_expr = (
            "max(departuretime)"
            if "departuretime" in df.columns
            else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        stats_df = df.selectExpr(
            "count(*) AS n_rows", f"{high_water_mark_expr} AS high_water_mark"
        )
        return stats_df.select(lit(name).alias("table_name"), "*")

    return union_all([build_status(name, df) for name, df in tables.items()])


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Count each table's rows, distinct stops and quarantined invalid records.

    Unreadable pages and documents contain no records, and duplicate ids are not invalid, so neither is counted.
    """

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        stats_df = df.selectExpr(
            "count(*) AS n_rows",
            f"count(DISTINCT {_STOP_COLUMN_BY_TABLE[name]}) AS n_stops",
        )
        n_rejected = lit(0).cast("long")
        if (quarantine := warehouse.quarantine(name)).exists():
            is_invalid = (
                "true"
                if name == "occupancy"
                else "problems[0].rule NOT IN ('unreadable', 'repeated_key')"
            )
            n_rejected = (
                quarantine.read().filter(is_invalid).selectExpr("count(*)").scalar()
            )
        return stats_df.select(
            lit(name).alias("table_name"), "*", n_rejected.alias("n_rejected")
        )

    return union_all(
        [
            summarize_table(name, table.read())
            for name, table in warehouse.tables().items()
        ]
    )


def summarize_reader(reader: WarehouseReader) -> DataFrame:
    """Return the row count, stop count, last departure and traffic ahead for a reader's standard tables and views."""

    def build_summary_sql(name: str) -> str:
        columns = reader.spark.table(name).columns
        last_departure_expr = (
            "max(departuretime)"
            if "departuretime" in columns
            else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        traffic_ahead_expr = (
            "sum(absolute_freqs)"
            if "absolute_freqs" in columns
            else "CAST(NULL AS DOUBLE)"
        )
        return f"""
            SELECT '{name}' AS table_name, count(*) AS n_rows,
                count(DISTINCT {_STOP_COLUMN_BY_TABLE.get(name, "departurestop")}) AS n_stops,
                {last_departure_expr} AS last_departure, {traffic_ahead_expr} AS traffic_ahead
            FROM {name}"""

    reader.refresh()
    return reader.sql(" UNION ALL ".join(map(build_summary_sql, reader.names())))

"""Live boards: streaming aggregates per station and time window, updated after every micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from railcast.functions.delays import is_late
from railcast.operators.joins import bloom_prefilter
from railcast.operators.rows import last_per_key
from railcast.sources import records
from railcast.storage.table import Table
from railcast.storage.versions import VERSION
from railcast.streaming.runner import Batch, Schedule, start

STATION_HOUR_KEY = ["departurestop", "hour_start"]
REPORT_PERIOD_KEY = ["period_start", "stationfrom", "occupancy"]


class AggregateTable:
    """A merge-on-read aggregate table with one current row per ``key``.

    Each micro-batch appends only the rows that changed, and reads return the latest row per key. Periodic
    compaction removes superseded rows.
    """

    def __init__(self, table: Table, key: Sequence[str]):
        self.table, self.key = table, list(key)

    def follow(self, aggregate_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that keeps the table in sync with a streaming aggregate."""
        self.table.ensure(aggregate_df.schema)
        return start(aggregate_df, self._update, schedule)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.table.read_versioned()).drop(VERSION)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, using partition pruning. Requires a partitioned table."""
        pruned_df = self.table.read_versioned().filter(
            self.table.in_partitions_of(keys_df)
        )
        return (
            self._newest(bloom_prefilter(pruned_df, keys_df, self.key))
            .join(keys_df, self.key, "left_semi")
            .drop(VERSION)
        )

    def write(self, batch: Batch, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key, unless this batch has already been committed."""
        batch.append(self.table, updates_df, keep=self._newest)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return last_per_key(versioned_df, self.key, [VERSION])

    def _update(self, batch: Batch) -> None:
        if batch.is_in(self.table):
            # Spark commits the aggregation state only after the batch is fully consumed, even on a replay.
            batch.rows.write.format("noop").mode("append").save()
        self.write(batch, batch.rows)


def aggregate_hourly_station_delays(connections: DataFrame) -> DataFrame:
    """Aggregate departures, late departures and delays by ``STATION_HOUR_KEY``, for batch or streaming input."""
    return (
        connections.groupBy("departurestop", window("departuretime", "1 hour"))
        .agg(
            count("*").alias("n_departures"),
            count_if(is_late("departuredelay")).alias("n_late"),
            avg("departuredelay").alias("mean_delay"),
            F.max("departuredelay").alias("max_delay"),
        )
        .selectExpr(
            "departurestop",
            "window.start AS hour_start",
            "n_departures",
            "n_late",
            "mean_delay",
            "max_delay",
        )
    )


def aggregate_report_windows(
    reports: DataFrame, duration: str = "30 minutes", slide: str = "10 minutes"
) -> DataFrame:
    """Count batch or streaming reports by ``REPORT_PERIOD_KEY``. Windows overlap, so a report counts in several."""
    return (
        reports.groupBy(
            window("querytime", duration, slide), "stationfrom", "occupancy"
        )
        .agg(count("*").alias("n_reports"), F.max("querytime").alias("last_report"))
        .selectExpr(
            "window.start AS period_start",
            "stationfrom",
            "occupancy",
            "n_reports",
            "last_report",
        )
    )


def quarantine_log_lines(
    validated_df: DataFrame, quarantine: Table, schedule: Schedule
) -> StreamingQuery:
    """Append invalid log lines to ``quarantine``. The query runs alongside the aggregation that filters them out."""
    return start(
        records.filter_rejected(validated_df, "log_path"),
        lambda batch: batch.append(quarantine, batch.rows),
        schedule,
    )

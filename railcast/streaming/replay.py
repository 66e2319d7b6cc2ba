"""Replay historical data through streaming jobs in its original arrival order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from railcast.operators.ordered import add_row_numbers
from railcast.session import default_settings, run_concurrently
from railcast.storage.scratch import materialize
from railcast.streaming.runner import parquet_stream, run_to_end

NUM_DELIVERIES = 3

ARRIVAL_COLUMN = "arrival"

# The file stream source tracks every file name on the driver, so listing a mounted directory in parallel would only
# add the cost of collecting the names. The files are small and cheap to open, so one task can read many of them.
_MOUNTED_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.files.openCostInBytes": "64k",
}

# Without this, every scan of a micro-batch's cached data runs one task per shuffle partition, even for tiny batches.
_SMALL_BATCH_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass(frozen=True)
class ReplaySource:
    """Historical data to replay as a stream.

    ``rows`` holds the data and ``arrival`` is its integer arrival order. ``land`` writes a subset of the rows to
    the location that ``stream`` reads from.
    """

    rows: DataFrame
    arrival: Column
    land: Callable[[DataFrame], None]
    stream: DataFrame

    def least_deliveries(self) -> int:
        """Return the minimum number of deliveries that the rows must be split into."""
        return 1

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that tune this stream. They do not affect results."""
        return {}

    def deliveries(self, num_deliveries: int) -> list[DataFrame]:
        """Split the rows into consecutive chunks of similar size. Rows with the same arrival value stay together."""
        percentiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        quantiles = (
            self.rows.agg(percentile_approx(self.arrival, percentiles, 1_000)).first()[
                0
            ]
            or [0] * num_deliveries
        )
        lower_filters = [lit(True), *[self.arrival > bound for bound in quantiles[:-1]]]
        upper_filters = [
            *[self.arrival <= bound for bound in quantiles[:-1]],
            lit(True),
        ]
        return [
            self.rows.filter(lower & upper)
            for lower, upper in zip(lower_filters, upper_filters)
        ]


@dataclass(frozen=True)
class OrderedReplay(ReplaySource):
    """A replay of order-sensitive files, which are written in parallel and streamed in modification time order.

    If ``is_dated`` is set, ``land`` writes to a mounted directory and sets each file's modification time from its
    ``ARRIVAL_COLUMN``. A delivery can then span any number of micro-batches, which matters because every query
    start lists all files landed so far.

    Otherwise a delivery may hold at most ``files_per_batch`` files, and the job restores the order within a batch.
    """

    files_per_batch: int
    is_dated: bool = False

    @classmethod
    def of(
        cls,
        files: DataFrame,
        order_by: Sequence[str],
        land: Callable,
        stream: DataFrame,
        files_per_batch: int,
        is_dated: bool = False,
    ) -> "OrderedReplay":
        """Create a replay from a DataFrame with one row per file, sorted by ``order_by``."""
        numbered_files = materialize(add_row_numbers(files, order_by, ARRIVAL_COLUMN))
        return cls(
            numbered_files, col(ARRIVAL_COLUMN), land, stream, files_per_batch, is_dated
        )

    def least_deliveries(self) -> int:
        return 1 if self.is_dated else -(-self.rows.count() // self.files_per_batch)

    def settings(self) -> dict[str, str]:
        return _SMALL_BATCH_CONF | (_MOUNTED_FILES_CONF if self.is_dated else {})

    def deliveries(self, num_deliveries: int) -> list[DataFrame]:
        chunk_size = -(-self.rows.count() // num_deliveries)
        return [
            self.rows.filter(
                self.arrival.between(i * chunk_size, (i + 1) * chunk_size - 1)
            )
            for i in range(num_deliveries)
        ]


def replay_table(df: DataFrame, arrival: Column, landing_dir: str) -> ReplaySource:
    """Create a source that replays a table by appending Parquet files to ``landing_dir``."""
    stream = parquet_stream(df.sparkSession, landing_dir, df.schema)
    return ReplaySource(
        df,
        arrival,
        lambda chunk: chunk.write.mode("append").parquet(landing_dir),
        stream,
    )


def run_replays(
    sources: Sequence[ReplaySource],
    *jobs: Callable[[], StreamingQuery],
    min_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Land one delivery per source, run ``jobs`` until they have processed it, and repeat for all deliveries."""
    spark = sources[0].rows.sparkSession
    num_deliveries = max(
        min_deliveries, *[source.least_deliveries() for source in sources]
    )
    settings = {
        name: value for source in sources for name, value in source.settings().items()
    }
    for chunks in zip(*[source.deliveries(num_deliveries) for source in sources]):
        run_concurrently(
            spark,
            *[partial(source.land, chunk) for source, chunk in zip(sources, chunks)],
        )
        with default_settings(spark, settings):
            run_to_end(spark, *jobs)

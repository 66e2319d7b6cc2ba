"""Delay propagation along a train's run."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)

from railcast.features.runs import order_runs
from railcast.functions.delays import (
    DELAY_CLASSES,
    delay_class_index,
    delay_class_name,
    is_late,
)
from railcast.operators.rows import get_shuffle_partitions
from railcast.schemas import RUN_KEY, RUN_ORDER
from railcast.storage.scratch import materialize

# Maximum number of connections per block when computing a run's autocorrelation.
BLOCK_LENGTH = 1 << 15


def find_delay_episodes(connections: DataFrame) -> DataFrame:
    """Return each run's streaks of departures over five minutes late, and whether the train ``recovered``."""
    # Gaps and islands: a late streak and the on-time departure that ends it share the same count of prior on-time rows.
    with_episode_ids = order_runs(connections).look_back(
        connections.withColumn("is_late", is_late("departuredelay")),
        totals={"stretch": expr("IF(is_late, 0, 1)")},
        latest={"follows_late": col("is_late")},
    )
    return (
        with_episode_ids.where("is_late OR follows_late")
        .groupBy(*RUN_KEY, "stretch")
        .agg(
            F.min(struct(*RUN_ORDER, "departurestop")).alias("first"),
            count_if("is_late").alias("n_stops"),
            F.max("departuredelay").alias("peak_delay"),
            expr("bool_or(NOT is_late) AS recovered"),
        )
        .selectExpr(
            "first.id AS first_id",
            *RUN_KEY,
            "first.departurestop AS first_stop",
            "first.departuretime AS started_at",
            "n_stops",
            "peak_delay",
            "recovered",
        )
    )


def compute_delay_persistence(connections: DataFrame) -> DataFrame:
    """Compute the transition frequencies between delay classes for every lag ``stops_ahead`` within a run.

    Connection pairs are counted without being materialized. Each run is encoded as a string with one digit per
    connection, identical strings are grouped, and a single cross-correlation gives the counts for all lags.
    """
    numbered = order_runs(connections).number(connections, "number")
    sorted_classes = sort_array(
        collect_list(
            struct("number", delay_class_index("departuredelay").alias("digit"))
        )
    )
    blocks = materialize(
        numbered.groupBy(
            *RUN_KEY, expr(f"number - number % {BLOCK_LENGTH} AS start")
        ).agg(
            array_join(sorted_classes["digit"].cast("array<string>"), "").alias(
                "digits"
            )
        )
    )
    num_partitions = get_shuffle_partitions(blocks)
    within_blocks = blocks.groupBy("digits").count().repartition(num_partitions)
    within_blocks = within_blocks.selectExpr(
        "digits AS earlier", "digits AS later", "0L AS shift", "count"
    )
    # Repartition block pairs by offset before joining their digits, so no task holds all the pairs of a run.
    block_pairs = (
        blocks.where("start > 0")
        .select(*RUN_KEY, "start")
        .repartition(num_partitions, *RUN_KEY, "start")
    )
    block_pairs = block_pairs.selectExpr(
        "*", f"explode(sequence(0L, start - 1, {BLOCK_LENGTH}L)) AS earlier_start"
    )
    across_blocks = (
        block_pairs.join(
            blocks.withColumnRenamed("digits", "later"), [*RUN_KEY, "start"]
        )
        .repartition(num_partitions, *RUN_KEY, "earlier_start")
        .join(
            blocks.toDF(*RUN_KEY, "earlier_start", "earlier"),
            [*RUN_KEY, "earlier_start"],
        )
        .selectExpr("earlier", "later", "start - earlier_start AS shift", "1L AS count")
    )
    return (
        _correlate(within_blocks.union(across_blocks))
        .groupBy(
            expr("CAST(stops_ahead AS INT) AS stops_ahead"),
            delay_class_name(col("from_class")).alias("from_class"),
            delay_class_name(col("to_class")).alias("to_class"),
        )
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "share",
            col("n") / F.sum("n").over(Window.partitionBy("stops_ahead", "from_class")),
        )
    )


def _correlate(patterns: DataFrame) -> DataFrame:
    """Count digit pairs per lag between ``earlier`` and ``later`` (offset by ``shift``), weighted by ``count``."""
    digit_codes = ord("0") + np.arange(len(DELAY_CLASSES))
    values_per_fft = 8 * BLOCK_LENGTH

    def compute_spectra(strings: np.ndarray, fft_length: int) -> np.ndarray:
        padded = (
            strings.astype(f"S{fft_length}")
            .view(np.uint8)
            .reshape(len(strings), 1, fft_length)
        )
        return np.fft.rfft((padded == digit_codes[:, None]).astype(float))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.to_pandas()
            # Zero-pad to at least twice the length so positive and negative lags do not overlap.
            pdf["length"] = (
                2 << np.ceil(np.log2(pdf["earlier"].str.len())).astype(int).to_numpy()
            )
            for (shift, fft_length), group in pdf.groupby(["shift", "length"]):
                cross_spectrum, chunk_size = 0, values_per_fft // fft_length
                for chunk in (
                    group[start : start + chunk_size]
                    for start in range(0, len(group), chunk_size)
                ):
                    earlier, later = (
                        compute_spectra(chunk[col_name].to_numpy(), fft_length)
                        for col_name in ("earlier", "later")
                    )
                    cross_spectrum += np.einsum(
                        "r,rak,rbk->abk",
                        chunk["count"].to_numpy(),
                        earlier.conj(),
                        later,
                    )
                counts = np.rint(np.fft.irfft(cross_spectrum, fft_length)).astype(
                    np.int64
                )
                lags = shift + np.fft.ifftshift(np.arange(fft_length) - fft_length // 2)
                from_class, to_class, lag_index = np.nonzero(counts * (lags > 0))
                columns = [
                    lags[lag_index],
                    from_class.astype(np.int32),
                    to_class.astype(np.int32),
                    counts[from_class, to_class, lag_index],
                ]
                yield pa.record_batch(
                    columns, names=["stops_ahead", "from_class", "to_class", "n"]
                )

    return patterns.mapInArrow(
        count_pairs, "stops_ahead bigint, from_class int, to_class int, n bigint"
    )

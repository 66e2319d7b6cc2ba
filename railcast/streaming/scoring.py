"""Streaming feature extraction and delay prediction for incoming reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railcast.features.hops import match_reports
from railcast.features.tables import OCCUPANCY_FEATURES, build_departure_features
from railcast.ml.classifier import Classifier
from railcast.operators.joins import bloom_prefilter
from railcast.schemas import BOARDING_TO_STOP_CALL, STOP_CALL_KEY
from railcast.storage.files import Folder
from railcast.storage.scratch import cached
from railcast.storage.table import Table
from railcast.streaming.runner import Batch, Schedule, start

_MODEL_VERSION = "model_version"


def reportable_departures(connections: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the features of every departure that a report could match, clustered by date.

    The reported departures are not known in advance, so store them all once, partitioned by ``departuredate``.
    Each micro-batch then only needs a lookup in the partitions that its reports reference.
    """
    return build_departure_features(connections, stations, require_trip=True)


def join_stored_departures(reports: DataFrame, departures: Table) -> DataFrame:
    """Join stored or cached ``reports`` to their departures.

    A Bloom filter drops almost all unreported departures before the shuffle.
    """
    stop_calls = reports.withColumnsRenamed(BOARDING_TO_STOP_CALL)
    return match_reports(
        reports,
        bloom_prefilter(
            departures.read_partitions(stop_calls), stop_calls, STOP_CALL_KEY
        ),
    )


def append_feature_rows(
    reports: DataFrame, departures: Table, output_table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append the occupancy features for a stream of reports to ``output_table``."""
    return _start_report_stream(
        reports,
        departures,
        output_table,
        schedule,
        lambda matched_df: matched_df.selectExpr(*OCCUPANCY_FEATURES),
    )


def append_delay_predictions(
    reports: DataFrame,
    departures: Table,
    model_path: str,
    output_table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Append the predicted delay class of each reported departure to ``output_table``.

    The model version is pinned in the checkpoint, so a restarted query uses the same model even after retraining.
    """
    spark = output_table.spark
    checkpoint = Folder(output_table.spark, schedule.checkpoint)
    if not checkpoint.exists(_MODEL_VERSION):
        checkpoint.write_text(
            _MODEL_VERSION, str(Classifier.latest_version(spark, model_path))
        )
    model = Classifier.load(
        spark, model_path, int(checkpoint.read_text(_MODEL_VERSION))
    )

    def predict(matched_df: DataFrame) -> DataFrame:
        return model.predict(matched_df).select(
            "querytime", "id", "departuretime", "delay_category", "predicted"
        )

    return _start_report_stream(reports, departures, output_table, schedule, predict)


def _start_report_stream(
    reports: DataFrame,
    departures: Table,
    output_table: Table,
    schedule: Schedule,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    if not output_table.exists():
        output_table.ensure(transform(match_reports(reports, departures.read())).schema)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append(
                output_table, transform(join_stored_departures(batch_df, departures))
            )

    return start(reports, process_batch, schedule)

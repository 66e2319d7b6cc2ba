"""Streaming join of reports and connections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from railcast.features.hops import match_reports
from railcast.operators.joins import bloom_prefilter
from railcast.operators.rows import union_all
from railcast.schemas import BOARDING_KEY, STOP_CALL_KEY, REPORT_SCHEMA
from railcast.storage.scratch import cached
from railcast.storage.table import Table
from railcast.streaming.runner import Batch, Schedule, start

_DEPARTURE_COLUMNS = ["id", "departuretime", "departuredelay"]


def join_streams(
    connections: DataFrame, reports: DataFrame, output_table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append each matched report-connection pair to ``output_table`` exactly once, as soon as both have arrived.

    Either side can be arbitrarily late, so state can never be evicted. A native stream-stream join would keep both
    histories in the state store. This job keeps them in a table in the checkpoint directory instead, and each
    micro-batch reads only the partitions and joins only the stop calls that it references.
    """
    events = union_all(
        [
            connections.select(
                *_state_key_columns(STOP_CALL_KEY),
                lit(False).alias("is_report"),
                *STOP_CALL_KEY,
                *_DEPARTURE_COLUMNS,
            ),
            reports.select(
                *_state_key_columns(BOARDING_KEY),
                lit(True).alias("is_report"),
                *REPORT_SCHEMA.names,
            ),
        ]
    )
    state_table = Table(
        output_table.spark, f"{schedule.checkpoint}/arrivals", partition_by="day"
    )
    state_table.ensure(_with_batch_id(events, 0).schema)
    output_table.ensure(_build_matched_pairs(events, events).schema)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            state_df = bloom_prefilter(
                state_table.read_partitions(batch_df).filter(f"batch < {batch.number}"),
                batch_df,
                ["call"],
            )
            batch.append(
                output_table,
                _build_matched_pairs(batch_df, union_all([batch_df, state_df])).union(
                    _build_matched_pairs(state_df, batch_df)
                ),
            )
            batch.append(state_table, _with_batch_id(batch_df, batch.number))

    return start(events, process_batch, schedule)


def _state_key_columns(join_key: list[str]) -> list[Column]:
    """Return the join key hash ``call`` and the partition column ``day``, which is "other" for malformed date keys."""
    date_col = col(join_key[-1])
    return [
        xxhash64(*join_key).alias("call"),
        when(date_col.rlike(r"\A\d{8}\z"), date_col).otherwise("other").alias("day"),
    ]


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("long"))


def _build_matched_pairs(
    report_side: DataFrame, connection_side: DataFrame
) -> DataFrame:
    reports = report_side.filter("is_report").selectExpr(*REPORT_SCHEMA.names)
    connections = connection_side.filter("NOT is_report").selectExpr(
        *STOP_CALL_KEY, *_DEPARTURE_COLUMNS
    )
    return match_reports(reports, connections).selectExpr(
        *REPORT_SCHEMA.names, *_DEPARTURE_COLUMNS
    )

"""Track the progress of each train run from a stream of out-of-order connections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, expr, struct
from pyspark.sql.streaming import StreamingQuery

from railcast.operators.rows import top_n_per_key, union_all
from railcast.schemas import RUN_KEY, RUN_ORDER
from railcast.storage.scratch import cached
from railcast.streaming.boards import AggregateTable
from railcast.streaming.runner import Batch, Schedule, start

_OBSERVATION_COLUMNS = [*RUN_ORDER, "departurestop", "arrivalstop", "departuredelay"]


def track_runs(
    connections: DataFrame, run_state: AggregateTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain one row per run in ``run_state``, which is keyed by ``RUN_KEY`` and partitioned by ``departuredate``.

    Each row holds the run's connection count and its ``latest`` two connections, which is all the state needed to
    merge later records. A micro-batch writes only the runs that it changes.
    """
    observations = connections.select(*RUN_KEY, *_OBSERVATION_COLUMNS)
    run_state.table.ensure(
        _merge_partial_aggregates(_partial_aggregates(observations)).schema
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            state_df = run_state.look_up(batch_df.select(RUN_KEY).distinct())
            run_state.write(
                batch,
                _merge_partial_aggregates(
                    _partial_aggregates(batch_df).unionByName(state_df)
                ),
            )

    return start(observations, process_batch, schedule)


def get_run_progress(runs: DataFrame) -> DataFrame:
    """Return each tracked run's latest connection and the change in delay since the previous connection."""
    return runs.selectExpr(
        *RUN_KEY,
        "latest[0].departurestop AS last_stop",
        "latest[0].arrivalstop AS next_stop",
        "latest[0].departuretime AS last_departure",
        "latest[0].departuredelay AS current_delay",
        "latest[0].departuredelay - get(latest, 1).departuredelay AS delay_change",
        "n_connections",
    )


def _partial_aggregates(observations: DataFrame) -> DataFrame:
    """Return up to three rows per run: its count and its latest two connections. Both are reduced map-side."""
    counts = observations.groupBy(RUN_KEY).agg(count("*").alias("n_connections"))
    latest = top_n_per_key(observations, RUN_KEY, [desc(name) for name in RUN_ORDER], 2)
    return union_all(
        [
            counts,
            latest.select(
                *RUN_KEY, array(struct(_OBSERVATION_COLUMNS)).alias("latest")
            ),
        ]
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy(RUN_KEY).agg(
        F.sum("n_connections").alias("n_connections"),
        expr("slice(sort_array(flatten(collect_list(latest)), false), 1, 2) AS latest"),
    )

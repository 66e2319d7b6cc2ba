"""Attribute each occupancy report to every connection in the passenger's ride."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from railcast.features.runs import order_runs
from railcast.operators.ordered import OrderedGroups
from railcast.operators.rows import union_all
from railcast.schemas import BOARDING_TO_STOP_CALL, STOP_CALL_KEY, RUN_KEY
from railcast.storage.scratch import materialize

# Bin size, in run positions, for the range join between connections and coverage intervals.
BLOCK_LENGTH = 64


def compute_journey_leg_crowding(
    connections: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count, per connection and label, the reports that cover the connection and the subset that board there.

    A ride starts at the run's first departure from the boarding stop and ends at the next arrival at the
    destination. If there is no such arrival, it covers only the first connection.

    A sweep line avoids exploding rides into legs. Each ride adds its report count at its start and subtracts it after
    its end; a running sum then gives intervals of constant count, which are range-joined to the connections.
    """
    journeys = reports.withColumnsRenamed(BOARDING_TO_STOP_CALL).selectExpr(
        *STOP_CALL_KEY, "stationto AS arrivalstop", "occupancy"
    )
    runs = order_runs(connections)
    numbered = runs.number(
        runs.join(connections, journeys.select(RUN_KEY).distinct()), "number"
    )
    legs = materialize(numbered.select(*STOP_CALL_KEY, "number", "id", "arrivalstop"))
    intervals = _build_coverage_intervals(
        _resolve_ride_positions(legs, journeys)
    ).selectExpr(
        "*",
        f"explode(sequence(start div {BLOCK_LENGTH}, (next_start - 1) div {BLOCK_LENGTH})) AS block",
    )
    return (
        legs.withColumn("block", expr(f"number div {BLOCK_LENGTH}"))
        .join(intervals, [*RUN_KEY, "block"])
        .filter("number >= start AND number < next_start")
        .selectExpr(
            "id",
            "occupancy",
            "departurestop",
            "arrivalstop",
            "n_reports",
            "IF(number = start, n_boarding, 0) AS n_boarding",
        )
    )


def _resolve_ride_positions(legs: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return the start and end positions of each distinct journey within its run, and its report count ``n``."""
    first_departures = legs.groupBy(STOP_CALL_KEY).agg(F.min("number").alias("number"))
    boardings = (
        journeys.groupBy(journeys.columns)
        .agg(count("*").alias("n"))
        .join(first_departures, STOP_CALL_KEY)
    )
    arrivals = legs.filter("arrivalstop != ''").selectExpr(
        *RUN_KEY, "arrivalstop", "number", "number AS arrival"
    )
    # Forward as-of join: with a destination's events in reverse order, the last arrival seen is the first after boarding.
    reverse_sort_key = expr("-2 * number + IF(arrival IS NULL, 1, 0)")
    destination_groups = OrderedGroups(
        arrivals.withColumn("step", reverse_sort_key),
        [*RUN_KEY, "arrivalstop"],
        ["step"],
    )
    events = union_all([arrivals, boardings]).withColumn("step", reverse_sort_key)
    return (
        destination_groups.look_back(events, latest={"end": col("arrival")})
        .filter("arrival IS NULL")
        .selectExpr(
            *RUN_KEY,
            "occupancy",
            "number AS start",
            "coalesce(end, number) AS end",
            "n",
        )
    )


def _build_coverage_intervals(rides: DataFrame) -> DataFrame:
    """Return the intervals ``[start, next_start)`` per run and label, each covered by ``n_reports`` reports.

    A run has at most one ride per stop pair and label, so window partitions do not grow with the number of reports.
    """
    deltas = (
        rides.selectExpr(
            *RUN_KEY,
            "occupancy",
            "stack(2, start, n, end + 1, -n) AS (position, change)",
        )
        .groupBy(*RUN_KEY, "occupancy", expr("position AS start"))
        .agg(
            F.sum("change").alias("change"),
            expr("sum(greatest(change, 0)) AS n_boarding"),
        )
    )
    run_window = Window.partitionBy(*RUN_KEY, "occupancy").orderBy("start")
    interval_cols = {
        "n_reports": F.sum("change").over(run_window),
        "next_start": lead("start").over(run_window),
    }
    return deltas.withColumns(interval_cols).filter("n_reports > 0")

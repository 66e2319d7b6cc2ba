"""Compute the stop sequence of each train run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    expr,
    flatten,
    sort_array,
    struct,
)

from railcast.operators.ordered import SLICE, OrderedGroups
from railcast.schemas import (
    BOARDING_TO_STOP_CALL,
    STOP_CALL_KEY,
    CONNECTION_SCHEMA,
    RUN_KEY,
    RUN_ORDER,
)

# Connections without a trip are too unreliable to match a report to, but still count as stops of their run.
HAS_TRIP = "trip != ''"

_LEG_COLUMNS = [name for name in CONNECTION_SCHEMA.names if name not in STOP_CALL_KEY]


def order_runs(connections: DataFrame) -> OrderedGroups:
    """Group connections into runs, each ordered by departure time, then id."""
    return OrderedGroups(connections, RUN_KEY, RUN_ORDER)


def build_run_stops(
    connections: DataFrame,
    reports: DataFrame | None = None,
    runs: OrderedGroups | None = None,
    with_legs: bool = False,
) -> DataFrame:
    """Return one row per run and departure stop, with its ``position``, departure count ``calls`` and ``has_trip``.

    The position is the 0-based index of the stop's first departure in the run. Regardless of its number of
    connections, a run yields at most one row per stop in the network.

    If ``reports`` is given, only reported runs are kept, and ``is_seed`` flags the stops where a report matches
    a connection with a trip. Pass ``runs`` to avoid recomputing size statistics for the connections.

    ``with_legs`` also collects the connections from each reported stop into ``legs``, which is only safe if no run is
    oversized. Without reports, it collects them for every stop and the output is range-partitioned by date.
    """
    runs = runs or order_runs(connections)
    departures = connections.withColumn("has_trip", expr(HAS_TRIP))
    agg_exprs = [
        "min(number) AS position",
        "count(*) AS calls",
        "bool_or(has_trip) AS has_trip",
    ]
    leg_expr = f"struct({', '.join(_LEG_COLUMNS)})"
    if reports is None:
        departures = runs.gather(
            departures, along="departuredate" if with_legs else None
        )
    else:
        leg_expr = f"IF(is_boarded, {leg_expr}, NULL)"
        reports_by_run = reports.withColumnsRenamed(BOARDING_TO_STOP_CALL).groupBy(
            RUN_KEY
        )
        departures = (
            runs.join(
                departures,
                reports_by_run.agg(collect_set("departurestop").alias("boarded_at")),
            )
            .withColumn("is_boarded", expr("array_contains(boarded_at, departurestop)"))
            .drop("boarded_at")
        )
        agg_exprs.append("bool_or(has_trip AND is_boarded) AS is_seed")
    if with_legs:
        agg_exprs.append(f"collect_list({leg_expr}) AS legs")
    return (
        runs.number(departures, "number")
        .groupBy(STOP_CALL_KEY)
        .agg(*map(expr, agg_exprs))
    )


def build_run_itineraries(connections: DataFrame) -> DataFrame:
    """Return each run's ordered departure ``stops`` and their ``positions``. Repeated stops keep their first position.

    Each output row holds a whole run, so oversized runs are sorted in separate slices and then concatenated.
    :func:`build_run_stops` returns the same positions in rows of bounded size.
    """
    runs = order_runs(connections)
    sorted_stops = sort_array(collect_list(struct(*RUN_ORDER, "departurestop")))[
        "departurestop"
    ].alias("stops")
    first_departure = F.min("departuretime").alias("departuretime")
    if runs.is_split:
        slices = (
            runs.with_slice(connections)
            .groupBy(*RUN_KEY, SLICE)
            .agg(sorted_stops, first_departure)
        )
        concatenated_stops = flatten(
            sort_array(collect_list(struct(SLICE, "stops")))["stops"]
        ).alias("stops")
        itineraries = slices.groupBy(RUN_KEY).agg(concatenated_stops, first_departure)
    else:
        itineraries = connections.groupBy(RUN_KEY).agg(sorted_stops, first_departure)
    # Search the full array only once per distinct stop. The explode prevents Spark from inlining that search into
    # the per-element transform.
    first_positions = "transform(array_distinct(stops), stop -> (stop, CAST(array_position(stops, stop) - 1 AS INT)))"
    return itineraries.selectExpr(
        "*", f"explode(array(map_from_entries({first_positions}))) AS position_of"
    ).selectExpr(
        *RUN_KEY,
        "stops",
        "transform(stops, stop -> position_of[stop]) AS positions",
        "departuretime AS first_departure",
    )

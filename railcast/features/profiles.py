"""Compute run profiles, which summarize station traffic before and after a boarding stop.

Trains fill up on the way to busy stations and empty after them, and nearby stations matter more than distant
ones. A profile sums three weights over a boarding's hops between known stations and averages their distance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from railcast.features.runs import order_runs, build_run_stops
from railcast.operators.joins import skew_aware_join
from railcast.operators.ordered import OrderedGroups
from railcast.schemas import BOARDING_TO_STOP_CALL, STOP_CALL_KEY, RUN_KEY

# Weight expressions for a hop to a station that is ``distance`` stops ahead and has ``freq`` departures.
HOP_WEIGHTS = {
    "absolute_freq": "IF(distance > 0, CAST(freq AS DOUBLE), 0)",
    "weighted_freq": "IF(distance != 0, freq / distance, 0)",
    "weighted_positive_freq": "IF(distance > 0, freq / distance, 0)",
}
PROFILE_COLUMNS = [*(f"{weight}s" for weight in HOP_WEIGHTS), "distance"]

# Upstream and downstream traffic can cancel out; residuals within this tolerance are floating-point noise.
ZERO_TOLERANCE = 1e-6


def compute_reported_profiles(
    connections: DataFrame, reports: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Compute the profile of each stop call where a report matches a connection with a trip."""
    return _aggregate_profiles(
        _with_run_aggregates(build_run_stops(connections, reports), traffic).filter(
            "is_seed"
        )
    )


def join_reports_with_profiles(
    connections: DataFrame, reports: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Join each report to its matching connections and their profile, dropping boardings without a profile.

    Connection columns are carried through the single shuffle that orders the runs. If a run is too large to
    collect into arrays, the connections are joined to the profiles afterwards instead.
    """
    runs = order_runs(connections)
    boardings = reports.withColumnsRenamed(BOARDING_TO_STOP_CALL)
    stops = build_run_stops(connections, reports, runs, with_legs=not runs.is_split)
    reported_stops = _with_run_aggregates(stops, traffic).filter("is_seed")
    if runs.is_split:
        return skew_aware_join(
            boardings.join(connections, STOP_CALL_KEY),
            _aggregate_profiles(reported_stops),
            STOP_CALL_KEY,
        )
    return skew_aware_join(
        boardings, _aggregate_profiles(reported_stops, "legs"), STOP_CALL_KEY
    ).selectExpr("* EXCEPT (legs)", "inline(legs)")


def compute_all_profiles(
    connections: DataFrame,
    traffic: DataFrame,
    require_trip: bool = False,
    runs: OrderedGroups | None = None,
    with_legs: bool = False,
) -> DataFrame:
    """Compute the profile of every stop call at a known station, or with ``require_trip`` only those with a trip.

    See :func:`railcast.features.runs.build_run_stops` for ``runs`` and ``with_legs``.
    """
    stops = _with_run_aggregates(
        build_run_stops(connections, runs=runs, with_legs=with_legs), traffic
    )
    return _aggregate_profiles(
        stops.filter("has_trip") if require_trip else stops,
        *(["legs"] if with_legs else []),
    )


def attach_connection_profiles(
    connections: DataFrame, traffic: DataFrame, require_trip: bool = False
) -> DataFrame:
    """Inner join connections to :func:`compute_all_profiles` by stop call. Each output partition holds few dates.

    Like :func:`join_reports_with_profiles`, this needs one shuffle unless a run is too large to collect into arrays.
    """
    runs = order_runs(connections)
    if runs.is_split:
        profiles = compute_all_profiles(connections, traffic, require_trip, runs)
        return skew_aware_join(connections, profiles, STOP_CALL_KEY).hint(
            "rebalance", "departuredate"
        )
    profiles = compute_all_profiles(
        connections.dropna(subset=RUN_KEY), traffic, require_trip, runs, with_legs=True
    )
    return profiles.selectExpr("* EXCEPT (legs)", "inline(legs)")


def add_hop_weights(hops: DataFrame, traffic: DataFrame) -> DataFrame:
    """Filter to hops between known stations and add the destination's ``freq`` and the three hop weights."""
    origins = traffic.selectExpr("departurestop AS stationfrom")
    destinations = traffic.selectExpr("departurestop AS stationto", "freq")
    known_hops = hops.join(origins, "stationfrom", "left_semi").join(
        destinations, "stationto"
    )
    return known_hops.selectExpr(
        *hops.columns,
        "freq",
        *[f"{sql} AS {name}" for name, sql in HOP_WEIGHTS.items()],
    )


def compute_profiles_from_hops(hops: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute the same result as :func:`compute_reported_profiles` from a stored hop table."""
    weight_sums = [F.sum(weight).alias(f"{weight}s") for weight in HOP_WEIGHTS]
    by_stop_call = (
        add_hop_weights(hops, traffic)
        .withColumnsRenamed(BOARDING_TO_STOP_CALL)
        .groupBy(STOP_CALL_KEY)
    )
    return _snap_to_zero(
        by_stop_call.agg(*weight_sums, avg("distance").alias("distance"))
    )


def _with_run_aggregates(stops: DataFrame, traffic: DataFrame) -> DataFrame:
    """Filter to stops at known stations and add the window-based profile columns and a ``run`` array of those stops.

    The array length is bounded by the number of stations.
    """
    known_stops = stops.join(
        traffic, [name for name in traffic.columns if name != "freq"]
    )
    running_window = (
        Window.partitionBy(RUN_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = expr("sum(calls * CAST(freq AS DOUBLE))")
    position_sum = expr("sum(calls * CAST(position AS DOUBLE))").over(full_window)
    hop_count = F.sum("calls").over(full_window)
    return known_stops.withColumns(
        {
            "absolute_freqs": weight_sum.over(full_window)
            - weight_sum.over(running_window),
            "distance": (position_sum - hop_count * expr("CAST(position AS DOUBLE)"))
            / hop_count,
            "run": expr(
                "collect_list(struct(position, calls * CAST(freq AS DOUBLE) AS weight))"
            ).over(full_window),
        }
    )


def _aggregate_profiles(stops: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate each stop's ``run`` array without exploding it. The fixed order keeps the sums deterministic."""

    def weighted_sum_sql(comparison: str) -> str:
        merge_expr = "total + stop.weight / (stop.position - position)"
        return f"aggregate(run, 0D, (total, stop) -> IF(stop.position {comparison} position, {merge_expr}, total))"

    directional_sums = stops.selectExpr(
        "*", f"{weighted_sum_sql('>')} AS ahead", f"{weighted_sum_sql('<')} AS behind"
    )
    sum_exprs = ["ahead + behind AS weighted_freqs", "ahead AS weighted_positive_freqs"]
    return _snap_to_zero(
        directional_sums.selectExpr(
            *STOP_CALL_KEY, "absolute_freqs", *sum_exprs, "distance", *extra_cols
        )
    )


def _snap_to_zero(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn(
        "weighted_freqs",
        expr(f"IF(abs(weighted_freqs) <= {ZERO_TOLERANCE}, 0, weighted_freqs)"),
    )

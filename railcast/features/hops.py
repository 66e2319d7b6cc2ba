"""Match reports to the timetable and compute hop distances from each boarding to the stops of its run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, collect_list, count, expr, lit

from railcast.features.runs import HAS_TRIP, order_runs, build_run_stops
from railcast.operators.joins import bloom_prefilter, skew_aware_join
from railcast.operators.rows import repeat_rows
from railcast.schemas import (
    BOARDING_KEY,
    BOARDING_TO_STOP_CALL,
    STOP_CALL_KEY,
    STOP_CALL_TO_BOARDING,
    RUN_KEY,
)
from railcast.storage.scratch import materialize


def match_reports(reports: DataFrame, connections: DataFrame) -> DataFrame:
    """Join reports to connections on stop, train and date.

    The connection id sent by the app is unreliable, so it is not part of the join key.
    """
    return reports.join(
        connections,
        [
            expr(f"{report_col} = {connection_col}")
            for report_col, connection_col in BOARDING_TO_STOP_CALL.items()
        ],
    )


def count_reports_per_connection(
    connections: DataFrame, reports: DataFrame, *group_cols: str
) -> DataFrame:
    """Return each reported connection with its report count ``n``, grouped by the report columns ``group_cols``.

    The sum of ``n`` equals the row count of :func:`match_reports`, but avoids the many-to-many join.
    """
    report_counts = (
        reports.withColumnsRenamed(BOARDING_TO_STOP_CALL)
        .groupBy(*STOP_CALL_KEY, *group_cols)
        .agg(count("*").alias("n"))
    )
    return skew_aware_join(connections, report_counts, STOP_CALL_KEY)


def rank_reported_boardings(connections: DataFrame, reports: DataFrame) -> DataFrame:
    """Rank boardings by ascending ``freq``, their number of report matches with connections that have a trip."""
    matches = count_reports_per_connection(
        connections.filter(HAS_TRIP), reports
    ).withColumnsRenamed(STOP_CALL_TO_BOARDING)
    boarding_counts = materialize(
        matches.groupBy(BOARDING_KEY).agg(F.sum("n").alias("freq"))
    )
    # Rank over the histogram, which stays small: n matches yield at most sqrt(2n) distinct counts.
    preceding_window = Window.orderBy("freq").rowsBetween(Window.unboundedPreceding, -1)
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    ranks = (
        boarding_counts.groupBy("freq").count().select("freq", rank.alias("freq_rank"))
    )
    return boarding_counts.join(broadcast(ranks), "freq").select(
        *BOARDING_KEY, "freq", "freq_rank"
    )


def hop_distances(connections: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per reported boarding and connection of its run, with the signed ``distance`` in stops.

    The distance is negative for earlier stops and 0 for the boarding stop. A stop with two departures yields two
    identical rows, and the terminus yields none. Duplicate reports do not affect the result.
    """
    runs = order_runs(connections)
    if runs.is_large:
        # Unreported runs have no hops, so filter most of them out before the shuffle.
        connections = bloom_prefilter(
            connections, reports.withColumnsRenamed(BOARDING_TO_STOP_CALL), RUN_KEY
        )
    stops = _with_run_boardings(build_run_stops(connections, reports, runs))
    if runs.is_split:
        return _explode_hops(repeat_rows(stops, "calls"))
    return _explode_hops(stops.selectExpr("*", "explode(sequence(1, calls))"))


def compute_hop_counts(connections: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the distinct rows of :func:`hop_distances`, with each row's occurrence count in ``calls``."""
    return _explode_hops(
        _with_run_boardings(build_run_stops(connections, reports)), "calls"
    )


def get_distinct_runs(df: DataFrame) -> DataFrame:
    """Return the distinct ``(vehicle, traveldate)`` pairs in a DataFrame of connections or reports."""
    return (
        df.withColumnsRenamed(STOP_CALL_TO_BOARDING)
        .select("vehicle", "traveldate")
        .distinct()
    )


def _with_run_boardings(stops: DataFrame) -> DataFrame:
    """Add ``seeds``, an array of the run's reported boardings with at most one element per stop."""
    boarding = expr(
        "IF(is_seed, named_struct('stationfrom', departurestop, 'origin', position), NULL)"
    )
    return stops.withColumn(
        "seeds", collect_list(boarding).over(Window.partitionBy(RUN_KEY))
    )


def _explode_hops(stops: DataFrame, *extra_cols: str) -> DataFrame:
    return stops.selectExpr("*", "inline(seeds)").selectExpr(
        "stationfrom",
        "departurestop AS stationto",
        "route AS vehicle",
        "departuredate AS traveldate",
        "CAST(position - origin AS INT) AS distance",
        *extra_cols,
    )

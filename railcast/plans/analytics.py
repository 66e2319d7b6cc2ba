"""Analytics jobs for feed health, data quality, punctuality, crowding and the network."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railcast.analytics import (
    crowding,
    feeds,
    network,
    pagerank,
    paths,
    propagation,
    punctuality,
    quality,
    rides,
    service,
    sketches,
    transfers,
)
from railcast.features.events import connection_events
from railcast.operators.rows import ensure_min_parallelism
from railcast.plans.workspace import Workspace
from railcast.sources import records
from railcast.sources.dataset import Dataset


def fetch_plan(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    force: bool = False,
) -> DataFrame:
    """List the pages that each feed still has to fetch, by default for the month before the last file landed."""
    return feeds.build_fetch_plan(Dataset(spark, data_dir).pages, start, end, force)


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page in the default fetch window, including those already fetched."""
    return fetch_plan(spark, data_dir, force=True)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's ranges of consecutive time slots with no readable page."""
    return feeds.find_feed_gaps(Dataset(spark, data_dir).pages)


def delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections whose delay was later revised, which keep-first deduplication hides."""
    pages = ensure_min_parallelism(Dataset(spark, data_dir).pages)
    return feeds.find_delay_revisions(
        records.filter_valid(records.validate_pages(pages))
    )


def unmatched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports that produce no training row, with the reason for each."""
    data = Dataset(spark, data_dir)
    return quality.find_unmatched_reports(data.connections, data.stations, data.reports)


def unknown_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops that appear in the timetable but are missing from the stations table."""
    data = Dataset(spark, data_dir)
    return quality.find_unknown_stops(data.connections, data.stations, data.reports)


def run_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in runs, which silently distort hop counts."""
    return quality.find_run_discontinuities(Dataset(spark, data_dir).connections)


def station_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by delay class per station, per country and for the network."""
    data = Dataset(spark, data_dir)
    return punctuality.compute_station_punctuality(data.connections, data.stations)


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by train type, weekday and hour for the dashboard heatmap."""
    data = Dataset(spark, data_dir)
    return punctuality.build_delay_heatmap(
        connection_events(data.connections, data.stations)
    )


def segment_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay that trains accumulate on each segment between consecutive stations."""
    data = Dataset(spark, data_dir)
    return punctuality.compute_segment_delays(data.connections, data.stations)


def route_rolling_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's daily delay with its rolling statistics for the preceding week."""
    return punctuality.compute_route_rolling_punctuality(
        Dataset(spark, data_dir).connections
    )


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten routes with the most late departures per week and train type."""
    return punctuality.rank_worst_routes(Dataset(spark, data_dir).connections)


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each train became late, for how many stops, and whether it recovered."""
    return propagation.find_delay_episodes(Dataset(spark, data_dir).connections)


def delay_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a delay class propagates to each later stop of the run."""
    return propagation.compute_delay_persistence(Dataset(spark, data_dir).connections)


def stitch_overnight_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge runs that the date key splits at midnight into complete journeys."""
    return service.stitch_overnight_runs(Dataset(spark, data_dir).connections)


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways (intervals between departures) per stop and day."""
    return service.compute_station_headways(Dataset(spark, data_dir).connections)


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains that are absent on a weekday when they usually run, indicating cancellations or missing data."""
    return service.find_missing_runs(Dataset(spark, data_dir).connections)


def missed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled transfers missed because of delays, per stop."""
    return transfers.missed_transfers(Dataset(spark, data_dir).connections)


def report_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each boarding's reports into a consensus label and measure passenger agreement."""
    return crowding.compute_report_consensus(Dataset(spark, data_dir).reports)


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the timetable passenger reports cover, per day and train type."""
    data = Dataset(spark, data_dir)
    return crowding.compute_report_coverage(data.connections, data.reports)


def crowding_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of reported crowding per station, for peak and off-peak hours."""
    data = Dataset(spark, data_dir)
    return crowding.compute_crowding_by_station(
        data.connections, data.stations, data.reports
    )


def crowding_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between reported crowding and delay."""
    data = Dataset(spark, data_dir)
    return crowding.compute_crowding_vs_delay(data.connections, data.reports)


def frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the origin-destination pairs that account for at least 0.1% of reports."""
    return crowding.find_frequent_journeys(Dataset(spark, data_dir).reports)


def journey_leg_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each report to every connection on the passenger's journey."""
    data = Dataset(spark, data_dir)
    return rides.compute_journey_leg_crowding(data.connections, data.reports)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate departure delay quantiles per stop."""
    return sketches.estimate_delay_quantiles(Dataset(spark, data_dir).connections)


def approx_station_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write route sketches per stop and day, and use them to estimate weekly and overall distinct route counts."""
    workspace = Workspace(spark, data_dir, output_dir)
    daily_sketches = workspace.store(
        "route_sketches",
        sketches.build_daily_route_sketches(workspace.data.connections),
    )
    return sketches.estimate_distinct_routes(daily_sketches)


def network_min_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest path lengths between stops, measured in hops."""
    return paths.compute_min_hops(Dataset(spark, data_dir).connections)


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stops by PageRank on the connection graph."""
    return pagerank.station_importance(Dataset(spark, data_dir).connections)


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each day's network."""
    return network.find_connected_components(Dataset(spark, data_dir).connections)


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's earliest arrival at every other stop, starting from the busiest stop at 07:00."""
    return network.earliest_arrivals(Dataset(spark, data_dir).connections)

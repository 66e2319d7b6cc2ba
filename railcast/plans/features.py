"""Jobs that derive hop counts, views and feature tables from the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_keys, map_values

from railcast.features import events, export, hops, profiles, runs, tables, traffic
from railcast.features.matrix import HopMatrix, attach_cells
from railcast.plans.workspace import Workspace
from railcast.schemas import STOP_CALL_TO_BOARDING, REPORT_SCHEMA
from railcast.sources.dataset import Dataset
from railcast.warehouse import views


def occupancy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with its connection, calendar features, and upstream and downstream station traffic."""
    data = Dataset(spark, data_dir)
    return tables.occupancy_features(data.connections, data.stations, data.reports)


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delay model's training data as a view and return its contents."""
    data = Dataset(spark, data_dir)
    features_df = tables.delay_features(data.connections, data.stations, data.reports)
    views.publish_view(views.DELAY_FEATURES_VIEW, features_df, data_dir)
    return views.read_view(spark, views.DELAY_FEATURES_VIEW)


def connection_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard view of connections joined to their departure and arrival stations."""
    data = Dataset(spark, data_dir)
    views.publish_view(
        views.CONNECTION_EVENTS_VIEW,
        events.connection_events(data.connections, data.stations),
        data_dir,
    )
    return views.read_view(spark, views.CONNECTION_EVENTS_VIEW)


def all_departure_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write delay features for every departure in the timetable, including those without reports."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.store(
        "departure_features",
        tables.build_departure_features(
            workspace.data.connections, workspace.data.stations
        ),
    )


def export_sorted_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the crowding features sorted by label, trip and time, and return the exported rows with their position."""
    export_dir = Workspace(spark, data_dir, output_dir).path("export")
    export.export_sorted(
        occupancy_features(spark, data_dir), export.FEATURE_EXPORT_ORDER, export_dir
    )
    return export.read_export(spark, export_dir).select(
        "position", *export.FEATURE_EXPORT_ORDER, "id", "useragent"
    )


def match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to its matching connections."""
    data = Dataset(spark, data_dir)
    matched_df = hops.match_reports(data.reports, data.connections)
    return matched_df.selectExpr(
        *REPORT_SCHEMA.names, "id", "departuretime", "departuredelay"
    )


def report_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable reports per boarding and rank the boardings."""
    data = Dataset(spark, data_dir)
    return hops.rank_reported_boardings(data.connections, data.reports)


def run_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run's departure stops in order."""
    return runs.build_run_itineraries(Dataset(spark, data_dir).connections)


def stop_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position and departure count of each stop within each run."""
    return runs.build_run_stops(Dataset(spark, data_dir).connections)


def hop_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the signed hop distance from each reported boarding to every stop of its run."""
    workspace = Workspace(spark, data_dir, output_dir)
    workspace.warehouse.distance.replace(
        hops.hop_distances(workspace.data.connections, workspace.data.reports)
    )
    return workspace.warehouse.hops()


def station_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures over all stored history."""
    data = Dataset(spark, data_dir)
    return traffic.compute_station_frequency(data.connections, data.stations)


def hop_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hop's contribution to its boarding's run profile."""
    data = Dataset(spark, data_dir)
    station_traffic = traffic.compute_total_traffic(data.connections, data.stations)
    return profiles.add_hop_weights(
        hops.hop_distances(data.connections, data.reports), station_traffic
    )


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted upstream and downstream station traffic for each reported boarding."""
    data = Dataset(spark, data_dir)
    return _build_boarding_profiles(
        data, traffic.compute_total_traffic(data.connections, data.stations)
    )


def point_in_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run profiles using only traffic from before the travel date, to avoid data leakage."""
    data = Dataset(spark, data_dir)
    return _build_boarding_profiles(
        data, traffic.compute_prior_traffic(data.connections, data.stations)
    )


def station_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and indices of the hop matrix."""
    return build_hop_matrix(Dataset(spark, data_dir)).vocabulary


def distance_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide hop matrix and its vocabulary, and return the populated cells."""
    workspace = Workspace(spark, data_dir, output_dir)
    matrix = build_hop_matrix(workspace.data)
    workspace.store("distance_matrix", matrix.wide())
    workspace.store("distance_matrix_vocabulary", matrix.vocabulary)
    return matrix.cells


def attach_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crowding feature row to its boarding's hop matrix row, in sparse form."""
    matrix = build_hop_matrix(Dataset(spark, data_dir))
    return attach_cells(
        occupancy_features(spark, data_dir), matrix.cells, "column_index"
    ).select(
        "id",
        "useragent",
        "occupancy",
        map_keys("cells").alias("cell_columns"),
        map_values("cells").alias("cell_values"),
        lit(matrix.vocabulary.count()).alias("width"),
    )


def build_hop_matrix(data: Dataset) -> HopMatrix:
    """Build the hop matrix for a dataset."""
    return HopMatrix.build(
        hops.compute_hop_counts(data.connections, data.reports), data.stations
    )


def _build_boarding_profiles(data: Dataset, station_traffic: DataFrame) -> DataFrame:
    stop_call_profiles = profiles.compute_reported_profiles(
        data.connections, data.reports, station_traffic
    )
    return stop_call_profiles.withColumnsRenamed(STOP_CALL_TO_BOARDING)

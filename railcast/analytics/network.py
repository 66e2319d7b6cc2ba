"""Daily network reachability. Connections are first deduplicated into each day's static or time-dependent edges."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from railcast.functions.clock import (
    MORNING_COMMUTE,
    calendar_day,
    epoch_micros,
    from_epoch_micros,
)
from railcast.operators.ordered import add_row_numbers
from railcast.operators.relaxation import UNREACHED, propagate_min_labels
from railcast.storage.scratch import materialize


def find_connected_components(connections: DataFrame) -> DataFrame:
    """Return each stop's connected component per day, identified by its smallest stop id, and the component's size."""
    undirected_edges_sql = "stack(2, departurestop, arrivalstop, arrivalstop, departurestop) AS (source, target)"
    edges = materialize(
        connections.selectExpr("departuredate", undirected_edges_sql).distinct()
    )
    nodes = edges.selectExpr("departuredate", "source AS node").distinct()
    ranks = materialize(
        add_row_numbers(nodes.select("node").distinct(), ["node"], "label")
    )
    components = propagate_min_labels(
        edges,
        nodes.join(ranks, "node"),
        "departuredate",
        ["source", "target"],
        lambda _, label: label,
    )
    component_size = count("*").over(Window.partitionBy("departuredate", "label"))
    return components.join(ranks.withColumnRenamed("node", "island"), "label").select(
        "departuredate",
        expr("node AS stop"),
        "island",
        component_size.alias("island_size"),
    )


def earliest_arrivals(
    connections: DataFrame,
    origin: str | None = None,
    start_time: timedelta = timedelta(hours=MORNING_COMMUTE[0]),
) -> DataFrame:
    """Return the earliest scheduled arrival per day and reachable stop, starting from ``origin`` at ``start_time``.

    The origin defaults to the stop with the most departures. Transfer time is assumed to be zero.
    """
    if origin is None:
        busiest_stop = (
            connections.groupBy("departurestop")
            .count()
            .orderBy(desc("count"), "departurestop")
            .first()
        )
        origin = busiest_stop.departurestop if busiest_stop else ""
    eligible_connections = (
        connections.withColumn("travel_day", calendar_day("departuretime"))
        .withColumn(
            "morning", col("travel_day").cast("timestamp_ntz") + lit(start_time)
        )
        .filter("departuretime >= morning AND arrivaltime >= departuretime")
    )
    # Only the earliest arrival matters among trains with the same edge and departure time.
    edges = materialize(
        eligible_connections.groupBy(
            "travel_day",
            expr("departurestop AS source"),
            expr("arrivalstop AS target"),
            epoch_micros("departuretime").alias("leaves"),
        ).agg(F.min(epoch_micros("arrivaltime")).alias("arrives"))
    )
    origin_edges = edges.filter(col("source") == origin).groupBy(
        "travel_day", expr("source AS node")
    )
    arrivals = propagate_min_labels(
        edges,
        origin_edges.agg(F.min("leaves").alias("label")),
        "travel_day",
        ["leaves", "source", "target"],
        lambda edge, source_arrival: np.where(
            source_arrival <= edge["leaves"].to_numpy(),
            edge["arrives"].to_numpy(),
            UNREACHED,
        ),
    )
    return arrivals.filter(col("node") != origin).select(
        "travel_day",
        expr("node AS stop"),
        lit(origin).alias("origin"),
        from_epoch_micros("label").alias("earliest_arrival"),
    )

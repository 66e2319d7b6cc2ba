"""Approximate quantiles and distinct counts per stop, using sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from railcast.functions.clock import calendar_day, week_start

QUANTILES = {"p50": 0.50, "p90": 0.90, "p99": 0.99}

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 registers: a standard error of 0.8% in at most 16 KiB.
ROUTE_SKETCH_BITS = 14


def estimate_delay_quantiles(connections: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay per stop. Every estimate is an observed value."""
    estimates = percentile_approx(
        "departuredelay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return connections.groupBy("departurestop").agg(
        count("*").alias("n_departures"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def build_daily_route_sketches(connections: DataFrame) -> DataFrame:
    """Return the departure count and a persistable HyperLogLog sketch of ``routes`` per stop and day."""
    # Hash the route first: sketches ignore empty strings, but an empty route must be counted like any other.
    return connections.groupBy(
        "departurestop", calendar_day("departuretime").alias("travel_day")
    ).agg(
        count("*").alias("n_departures"),
        hll_sketch_agg(xxhash64("route"), ROUTE_SKETCH_BITS).alias("routes"),
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate each stop's distinct route count per week and overall by merging its daily sketches."""
    weekly_sketches = sketches.groupBy(
        "departurestop", week_start("travel_day").alias("week_start")
    ).agg(
        F.sum("n_departures").alias("n_departures"),
        hll_union_agg("routes").alias("routes"),
    )
    overall_sketch = hll_union_agg("routes").over(Window.partitionBy("departurestop"))
    estimates = {
        "week_routes": hll_sketch_estimate("routes"),
        "all_routes": hll_sketch_estimate(overall_sketch),
    }
    return weekly_sketches.withColumns(estimates).drop("routes")

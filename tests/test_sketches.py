"""Tests that sketch-based estimates stay within their error bounds."""

import pandas as pd
import pytest

from railcast.analytics import sketches
from railcast.plans import analytics


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_stop = pd.read_parquet(f"{data_dir}/rail_connections.parquet").groupby(
        "departurestop"
    )["departuredelay"]
    estimates = analytics.approx_delay_quantiles(spark, data_dir).collect()
    assert {
        row.departurestop: row.n_departures for row in estimates
    } == delays_by_stop.size().to_dict()
    for row in estimates:
        values = delays_by_stop.get_group(row.departurestop).to_numpy()
        tolerance = 0.001 * row.n_departures + 1
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                (values < row[name]).sum() - tolerance
                <= quantile * len(values)
                <= (values <= row[name]).sum() + tolerance
            )


def test_daily_sketches_merge_into_weekly_and_all_time_route_counts(spark, data_dir):
    connections_pdf = pd.read_parquet(f"{data_dir}/rail_connections.parquet")
    connections_pdf["week_start"] = (
        connections_pdf["departuretime"].dt.to_period("W").dt.start_time.dt.date
    )
    connections_pdf["all_routes"] = connections_pdf.groupby("departurestop")[
        "route"
    ].transform("nunique")
    exact_pdf = connections_pdf.groupby(["departurestop", "week_start"]).agg(
        n_departures=("id", "size"),
        week_routes=("route", "nunique"),
        all_routes=("all_routes", "max"),
    )
    estimated_pdf = (
        analytics.approx_station_routes(spark, data_dir)
        .toPandas()
        .set_index(exact_pdf.index.names)
        .sort_index()
    )
    pd.testing.assert_series_equal(
        estimated_pdf["n_departures"], exact_pdf["n_departures"]
    )
    assert ((estimated_pdf - exact_pdf).abs() <= 0.03 * exact_pdf).all(axis=None)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    high_cardinality_df = spark.range(200_000).selectExpr(
        "'A' AS departurestop",
        "TIMESTAMP_NTZ '2024-10-07 08:00:00' AS departuretime",
        "string(id) AS route",
    )
    daily_sketches_df = sketches.build_daily_route_sketches(high_cardinality_df)
    assert len(daily_sketches_df.first().routes) < 17_000
    assert sketches.estimate_distinct_routes(
        daily_sketches_df
    ).first().all_routes == pytest.approx(200_000, rel=0.03)

"""Edge-case tests for the analytics reports, with hand-computed expected results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from railcast.analytics import crowding, propagation, rides, service, transfers
from tests.comparison import collect_sorted
from tests.railway import (
    make_timestamp,
    connection,
    create_connections_df,
    report,
    create_reports_df,
    make_train_run,
)


def _make_delayed_run(stops: str, *delays: float) -> list[dict]:
    return [
        leg | {"departuredelay": delay}
        for leg, delay in zip(
            make_train_run(stops, make_timestamp("08:00")), delays, strict=True
        )
    ]


def test_transfer_requires_three_to_fifteen_minutes_and_different_route(spark):
    feeder = connection(
        "A",
        "H",
        make_timestamp("23:50"),
        "IN1",
        arrivaltime=make_timestamp("23:55"),
        arrivaldelay=60,
    )
    onward = [
        connection("H", "B", make_timestamp("23:57"), "too soon"),
        connection("H", "B", make_timestamp("23:58"), "missed"),
        connection("H", "B", make_timestamp("23:59"), "just caught"),
        connection("H", "B", make_timestamp("00:00", 1), "IN1"),
        connection("H", "B", make_timestamp("00:10", 1), "left early", delay=-700),
        connection("H", "B", make_timestamp("00:11", 1), "too late"),
    ]
    assert collect_sorted(
        transfers.missed_transfers(create_connections_df(spark, [feeder, *onward]))
    ) == [("H", 3, 2, 2 / 3)]


@pytest.mark.parametrize("tick", transfers.TICK_LENGTHS_MICROS[::2])
def test_transfer_counts_match_brute_force_at_any_time_resolution(spark, tick):
    rng = random.Random(tick)

    def random_timestamp():
        return make_timestamp("08:00") + timedelta(
            minutes=rng.randrange(30), microseconds=tick * rng.randrange(-2, 3)
        )

    trains = [
        connection(
            "H",
            "H",
            random_timestamp(),
            rng.choice("XYZ"),
            rng.choice([0, 60, 420]),
            arrivaltime=random_timestamp(),
        )
        for _ in range(120)
    ]
    actual_waits = [
        scheduled_wait + onward["departuredelay"] - feeder["arrivaldelay"]
        for feeder in trains
        for onward in trains
        if feeder["route"] != onward["route"]
        and 180
        <= (
            scheduled_wait := (
                onward["departuretime"] - feeder["arrivaltime"]
            ).total_seconds()
        )
        <= 900
    ]
    counts_df = transfers.missed_transfers(create_connections_df(spark, trains))
    assert collect_sorted(counts_df, "n_transfers", "n_missed") == [
        (len(actual_waits), sum(wait < 180 for wait in actual_waits))
    ]


def test_delay_episode_ends_at_five_minute_threshold_or_end_of_run(spark):
    episodes_df = propagation.find_delay_episodes(
        create_connections_df(spark, _make_delayed_run("ABCDEF", 301, 600, 300, 0, 400))
    )
    assert collect_sorted(
        episodes_df, "first_stop", "n_stops", "peak_delay", "recovered"
    ) == [
        ("A", 2, 600, True),
        ("E", 1, 400, False),
    ]


def test_delay_persistence_counts_each_downstream_stop(spark):
    persistence_df = propagation.compute_delay_persistence(
        create_connections_df(spark, _make_delayed_run("ABAC", 0, 0, 600))
    )
    assert collect_sorted(persistence_df) == [
        (1, "no_delay", "more_than_5min_delay", 1, 0.5),
        (1, "no_delay", "no_delay", 1, 0.5),
        (2, "no_delay", "more_than_5min_delay", 1, 1),
    ]


def test_block_pairs_of_skewed_run_are_distributed_across_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_correlate = propagation._correlate
    pairs_per_task = []

    def spy_correlate(patterns):
        cross_block_df = patterns.select(
            "shift", spark_partition_id().alias("task")
        ).filter("shift > 0")
        pairs_per_task.extend(
            n for _, n in cross_block_df.groupBy("task").count().collect()
        )
        return original_correlate(patterns)

    monkeypatch.setattr(propagation, "BLOCK_LENGTH", 8)
    monkeypatch.setattr(propagation, "_correlate", spy_correlate)
    persistence_df = propagation.compute_delay_persistence(
        create_connections_df(
            spark, make_train_run("AB" * 48 + "A", make_timestamp("00:00")) * 4
        )
    )
    assert persistence_df.agg(F.sum("n")).first()[0] == 384 * 383 // 2
    assert sum(pairs_per_task) == 48 * 47 // 2
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_missing_runs_are_reported_only_for_usually_served_weekdays(spark):
    days = [0, 0, 14, 28, 1, 22]
    timetable_df = create_connections_df(
        spark, [connection("A", "B", make_timestamp("23:59", day)) for day in days]
    )
    expected = [
        ("XP1", make_timestamp("00:00", day).date(), 5, 3, 4 / 3) for day in (7, 21)
    ]
    assert collect_sorted(service.find_missing_runs(timetable_df)) == expected


def test_journey_continues_across_midnight_and_gap_of_exactly_three_hours(spark):
    legs = [
        connection("A", "B", make_timestamp("23:00")),
        connection("B", "C", make_timestamp("02:00", 1)),
    ]
    journeys_df = service.stitch_overnight_runs(
        create_connections_df(
            spark, [*legs, connection("C", "D", make_timestamp("05:00:01", 1))]
        )
    )
    assert collect_sorted(journeys_df, "origin", "destination", "n_dates") == [
        ("A", "C", 2),
        ("C", "D", 1),
    ]


def test_simultaneous_departures_reduce_mean_headway_but_not_expected_wait(spark):
    departures = [
        ("A", "08:00"),
        ("A", "08:00"),
        ("A", "08:10"),
        ("B", "08:00"),
        ("B", "08:00"),
        ("C", "08:00"),
    ]
    timetable_df = create_connections_df(
        spark,
        [connection(stop, "Z", make_timestamp(time)) for stop, time in departures],
    )
    assert collect_sorted(
        service.compute_station_headways(timetable_df).drop("departuredate")
    ) == [
        ("A", 3, 300, 600, 300),
        ("B", 2, 0, 0, None),
        ("C", 1, None, None, None),
    ]


def test_ride_ends_at_next_arrival_at_destination(spark):
    legs = make_train_run("ABCDBE", make_timestamp("08:00"))
    reports = [
        report(legs[2], stationto="B"),
        report(legs[3], stationto="C"),
        report(legs[0], stationto=""),
    ]
    leg_crowding_df = rides.compute_journey_leg_crowding(
        create_connections_df(spark, legs), create_reports_df(spark, reports)
    )
    assert collect_sorted(
        leg_crowding_df, "departurestop", "n_reports", "n_boarding"
    ) == [("A", 1, 1), ("C", 1, 1), ("D", 2, 1)]


def test_duplicate_reports_do_not_outvote_later_report(spark):
    (leg,) = make_train_run("AB", make_timestamp("08:00"))
    reports = [
        *[report(leg, "high")] * 3,
        report(leg, "low", querytime=make_timestamp("09:00")),
    ]
    assert collect_sorted(
        crowding.compute_report_consensus(create_reports_df(spark, reports)),
        "consensus",
        "agreement",
    ) == [("low", 0.5)]

"""Count planned transfers between trains and those missed because of delays.

The number of transfers at a hub is quadratic in its traffic, so they are counted without a self-join. Departures are
grouped into time buckets (*ticks*). For each tick in an arrival's transfer window, window sums give the number of
scheduled departures and how many of them actually leave before the passenger is ready.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, expr

from railcast.functions.clock import MICROS_PER_SECOND, epoch_micros, duration_to_micros
from railcast.operators.ordered import OrderedGroups

# A transfer is planned if its scheduled gap is in this range. The minimum is also the time needed to change trains.
MIN_TRANSFER_TIME = timedelta(minutes=3)
MAX_TRANSFER_TIME = timedelta(minutes=15)

# Tick lengths in microseconds, each a divisor of the previous one. A window is covered by whole minutes, plus
# progressively shorter ticks at both ends if the timetable has sub-minute precision.
TICK_LENGTHS_MICROS = (60_000_000, 10_000_000, 1_000_000, 40_000, 1_000, 40, 1)

# Event rows are narrow, and duplicates are aggregated into one row before sorting.
EVENTS_PER_TASK = 500_000

_BLOCK_KEYS = ["stop", "scope", "tick_length", "block"]


def missed_transfers(
    connections: DataFrame,
    min_transfer_time: timedelta = MIN_TRANSFER_TIME,
    max_transfer_time: timedelta = MAX_TRANSFER_TIME,
) -> DataFrame:
    """Count the planned transfers between different routes at each stop, and those missed because of delays."""
    min_micros = duration_to_micros(min_transfer_time)
    max_micros = duration_to_micros(max_transfer_time)
    tick_lengths = _select_tick_lengths(connections, min_micros, max_micros)
    top_block_length = 4 * (max_micros // tick_lengths[0] + 1) * tick_lengths[0]

    def to_blocks(df: DataFrame) -> DataFrame:
        return _explode_to_blocks(
            _build_stop_events(df, min_micros, max_micros, tick_lengths[-1]),
            [top_block_length, *tick_lengths],
        )

    # Count each train in both the null ``scope`` (all routes) and its own route's scope, so that same-route transfers
    # can be subtracted. The per-route counts need only one shuffle of the connections, before they are exploded.
    scoped = connections.withColumn("scope", expr("explode(array(NULL, route))"))
    all_route_blocks = to_blocks(scoped.filter("scope IS NULL"))
    route_connections = scoped.filter("scope IS NOT NULL")
    all_route_blocks = OrderedGroups(all_route_blocks, _BLOCK_KEYS, ["opens"]).gather(
        all_route_blocks, rows_per_task=EVENTS_PER_TASK
    )
    same_route_blocks = to_blocks(
        OrderedGroups(route_connections, ["scope"], ["departuretime"]).gather(
            route_connections
        )
    )
    return (
        _count_transfer_options(_aggregate_by_tick(all_route_blocks))
        .union(_count_transfer_options(_aggregate_by_tick(same_route_blocks)))
        .groupBy("stop")
        .agg(
            expr("sum(weight * offered) AS n_transfers"),
            expr("sum(weight * gone) AS n_missed"),
        )
        .filter("n_transfers > 0")
        .withColumn("missed_share", expr("n_missed / n_transfers"))
    )


def _count_transfer_options(tick_events: DataFrame) -> DataFrame:
    """Count scheduled (``offered``) and missed (``gone``) departures per tick, with a signed arrival ``weight``."""
    # Arrivals sort before departures with the same timestamp, so a tie is not a missed transfer.
    tick_window = Window.partitionBy(*_BLOCK_KEYS, "tick").orderBy("moment", "leaving")
    running_window = tick_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = tick_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = tick_events.withColumns(
        {
            "gone": F.sum("leaving").over(running_window),
            "offered": F.sum("leaving").over(full_window),
        }
    )
    return totals.selectExpr(
        "stop", "offered", "gone", "IF(scope IS NULL, arriving, -arriving) AS weight"
    )


def _select_tick_lengths(connections: DataFrame, *durations: int) -> tuple[int, ...]:
    """Return the tick lengths down to the first one that divides all scheduled times and ``durations``."""
    times = connections.select(
        explode(array(epoch_micros("departuretime"), epoch_micros("arrivaltime")))
    )
    has_remainder = times.selectExpr(
        [f"bool_or(col % {tick} != 0)" for tick in TICK_LENGTHS_MICROS]
    ).first()
    too_coarse = [
        remainder or any(d % tick for d in durations)
        for tick, remainder in zip(TICK_LENGTHS_MICROS, has_remainder)
    ]
    return TICK_LENGTHS_MICROS[: too_coarse.index(False) + 1]


def _build_stop_events(
    connections: DataFrame, min_micros: int, max_micros: int, resolution: int
) -> DataFrame:
    """Unpivot each connection into a departure event and an arrival event, distinguished by ``departs``.

    Each event has a ``scope``, a stop and a scheduled interval ``[opens, closes)``: a departure's own tick or an
    arrival's transfer window. ``moment`` is the actual departure time, or when arriving passengers are ready to board.
    """
    stack_expr = f"""stack(2,
        departurestop, leaves, leaves + {resolution}, leaves + departuredelay * {MICROS_PER_SECOND}, 1,
        arrivalstop, arrives + {min_micros}, arrives + {max_micros + resolution},
            arrives + {min_micros} + arrivaldelay * {MICROS_PER_SECOND}, 0
    ) AS (stop, opens, closes, moment, departs)"""
    with_micros = connections.withColumns(
        {
            "leaves": epoch_micros("departuretime"),
            "arrives": epoch_micros("arrivaltime"),
        }
    )
    return with_micros.selectExpr("scope", stack_expr)


def _explode_to_blocks(events: DataFrame, lengths: list[int]) -> DataFrame:
    """For each ``tick_length``, explode events into the blocks that contain the start and end of their interval.

    Ticks are grouped into a ``block`` of the next longer length. The first length must exceed any transfer window.
    """
    levels = ", ".join(f"({block}L, {tick}L)" for block, tick in pairwise(lengths))
    boundary_blocks = "array(opens - pmod(opens, block_length), closes - 1 - pmod(closes - 1, block_length))"
    return (
        events.selectExpr(
            "*", f"inline(array({levels})) AS (block_length, tick_length)"
        ).selectExpr("*", f"explode(array_distinct({boundary_blocks})) AS block")
        # A block that lies entirely inside the window is already covered by a longer tick.
        .filter("block < opens OR block + block_length > closes")
    )


def _aggregate_by_tick(blocks: DataFrame) -> DataFrame:
    """Count departures (``leaving``) in their own ``tick`` and arrivals (``arriving``) in each tick of their window.

    Ticks without departures are skipped.
    """
    occupied_ticks = collect_set("own_tick").over(Window.partitionBy(_BLOCK_KEYS))
    covered_ticks = (
        "filter(occupied, start -> start >= opens AND start + tick_length <= closes)"
    )
    return (
        blocks.groupBy(*_BLOCK_KEYS, "opens", "closes", "moment", "departs")
        .agg(F.sum("departs").alias("leaving"), expr("sum(1 - departs) AS arriving"))
        .withColumn(
            "own_tick", expr("IF(leaving > 0, opens - pmod(opens, tick_length), NULL)")
        )
        .withColumn("occupied", occupied_ticks)
        .selectExpr(
            "*", f"explode(IF(leaving > 0, array(own_tick), {covered_ticks})) AS tick"
        )
    )

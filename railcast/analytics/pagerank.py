"""Weighted PageRank centrality of the stops in the rail network.

A random walk follows one of the current stop's departures or teleports, at random or from a dangling node.
Teleportation is uniform over all stops, so the stationary distribution is proportional to the solution of
``visits = 1 + damping * inflow(visits)``, which needs no global sum per iteration. Both terms are rows of a transition
table: ``chance`` is the probability of moving from ``source`` to ``stop``, and the constant 1 has a null source.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from railcast.operators.joins import fits_broadcast
from railcast.operators.rows import compute_task_count
from railcast.storage.scratch import cached, materialize

DAMPING = 0.85

# The transition matrix is squared only while the self-join produces at most this many rows per original edge.
MAX_PATHS_PER_EDGE = 2_000

MIN_TRANSITIONS_PER_TASK = 25_000

# Iterations planned as a single query before the result is materialized to truncate the lineage.
ITERATIONS_PER_QUERY = 7


def station_importance(
    connections: DataFrame, damping: float = DAMPING, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each stop's PageRank to a relative ``tolerance``, weighting edges by their connection count."""
    edges = materialize(
        connections.groupBy(
            expr("departurestop AS source"), expr("arrivalstop AS stop")
        ).count()
    )
    endpoints = edges.selectExpr("stack(2, source, count, stop, 0L) AS (end, n)")
    stops = materialize(
        endpoints.groupBy(expr("end AS source")).agg(F.sum("n").alias("n_departures"))
    )
    weighted_edges = edges.join(stops, "source").selectExpr(
        "source", "stop", f"{damping!r}D * count / n_departures AS chance"
    )
    transitions = materialize(
        weighted_edges.union(stops.selectExpr("NULL", "source", "1D"))
    )

    # After k steps the total error is at most n * damping^k / (1 - damping), and every stop's score is at least 1.
    n_stops = stops.count()
    n_steps = math.ceil(math.log(tolerance * (1 - damping) / max(n_stops, 1), damping))
    scores = _run_power_iteration(
        stops.selectExpr("source", "1D AS visits"),
        *_square_transition_matrix(transitions, n_steps),
        n_stops,
    )
    importance = col("visits") / scores.agg(F.sum("visits")).scalar()
    return scores.join(stops, "source").select(
        expr("source AS stop"), importance.alias("importance"), "n_departures"
    )


def _square_transition_matrix(
    transitions: DataFrame, n_steps: int
) -> tuple[DataFrame, int]:
    """Square the matrix repeatedly while it stays sparse; return it and the iteration count that covers ``n_steps``."""
    max_paths = MAX_PATHS_PER_EDGE * transitions.count()
    power = 1
    while (2 * power) ** 2 < n_steps:
        degrees = transitions.selectExpr(
            "stack(2, stop, 1, source, 0) AS (via, enters)"
        ).groupBy("via")
        n_paths = (
            degrees.agg(expr("sum(enters) * sum(1 - enters) AS n"))
            .agg(F.sum("n"))
            .first()[0]
        )
        if not n_paths or n_paths > max_paths:
            break
        second_hops = transitions.repartition(
            compute_task_count(transitions, n_paths, MIN_TRANSITIONS_PER_TASK), "stop"
        ).toDF("via", "stop", "next")
        paths = second_hops.join(transitions.withColumnRenamed("stop", "via"), "via")
        product_terms = paths.selectExpr(
            "source", "stop", "chance * next AS chance"
        ).union(transitions.filter("source IS NULL"))
        transitions = materialize(
            product_terms.groupBy("source", "stop").agg(F.sum("chance").alias("chance"))
        )
        power *= 2
    return transitions, math.ceil(n_steps / power)


def _run_power_iteration(
    scores: DataFrame, transitions: DataFrame, n_iterations: int, n_stops: int
) -> DataFrame:
    """Apply the cached transitions ``n_iterations`` times. Scores are broadcast if small enough, to avoid a shuffle."""
    with cached(
        transitions.repartition(
            compute_task_count(
                transitions, transitions.count(), MIN_TRANSITIONS_PER_TASK
            ),
            "stop",
        )
    ) as cached_transitions:
        for iterations_left in reversed(range(n_iterations)):
            current_scores = broadcast(scores) if fits_broadcast(n_stops) else scores
            inflow = cached_transitions.join(current_scores, "source", "left").groupBy(
                expr("stop AS source")
            )
            scores = inflow.agg(expr("sum(chance * coalesce(visits, 1)) AS visits"))
            if iterations_left % ITERATIONS_PER_QUERY == 0:
                scores = materialize(scores)
    return scores

"""All-pairs shortest paths between stops, measured in hops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from railcast.operators.rows import union_all
from railcast.storage.scratch import materialize

# Discovered pairs are reused as shortcut edges while there are at most this many per original edge.
MAX_SHORTCUTS_PER_EDGE = 20


def compute_min_hops(connections: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for each ordered pair of distinct stops connected by a path.

    Runs a breadth-first search from all stops at once over the deduplicated edges. The closest pairs are reused as
    shortcut edges, so each join can advance several hops.
    """
    edges = connections.selectExpr(
        "departurestop AS stationfrom", "arrivalstop AS stationto", "1 AS hops"
    )
    edges = materialize(edges.filter("stationfrom != stationto").distinct())
    layers = [edges]
    depth = 1
    shortcut_budget = MAX_SHORTCUTS_PER_EDGE * edges.count()
    while not (frontier := layers[-1].filter(f"hops = {depth}")).isEmpty():
        shortcut_budget -= layers[-1].count()
        if shortcut_budget >= 0:
            shortcuts = union_all(layers).withColumnRenamed("stationfrom", "via")
            max_shortcut_hops = depth
        candidates = (
            frontier.selectExpr("stationfrom", "stationto AS via")
            .join(shortcuts, "via")
            .filter("stationfrom != stationto")
            .groupBy("stationfrom", "stationto")
            .agg(expr(f"{depth} + min(hops) AS hops"))
        )
        layers.append(
            materialize(
                candidates.join(
                    union_all(layers), ["stationfrom", "stationto"], "left_anti"
                )
            )
        )
        depth += max_shortcut_hops
    return union_all(layers)

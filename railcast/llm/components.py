"""Join-based connected components.

Based on Liu and Tarjan, "Simple concurrent connected components algorithms" (2022).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from railcast.operators.joins import skew_aware_join
from railcast.storage.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest ID in its component.

    Edges point to the smaller ID. In each iteration, a node's edge to its smallest neighbour advances one hop
    (pointer jumping), and its other edges are reattached to that neighbour. The edge count never grows, even long
    chains converge in few iterations, and no step collects the members of a component.
    """
    pairs = edges.toDF("one", "other").filter("one != other")
    edges = materialize(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("own"))
        edges_with_parents = skew_aware_join(
            skew_aware_join(edges, parents, ["node"]),
            parents.toDF("root", "next"),
            ["root"],
            "left",
        ).withColumn("next", coalesce("next", "root"))
        updated_edges = edges_with_parents.selectExpr(
            "IF(root = own, node, greatest(own, next)) AS node",
            "least(own, next) AS root",
            "root != own OR root != next AS moved",
        )
        state = materialize(
            updated_edges.filter("node != root")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges = state.drop("moved")
        if not state.filter("moved").count():
            return edges

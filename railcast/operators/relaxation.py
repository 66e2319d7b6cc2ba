"""Minimum-label propagation over many graphs, such as one per day, by relaxing edges until convergence.

One join per step would need as many Spark stages as the longest path has edges. Instead, each task relaxes one slice
of a graph's edges to a local fixed point, and only the resulting labels are exchanged. A typical graph fits in one
slice and converges in the first pass; an oversized graph is split and needs a few more.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from railcast.operators.ordered import SLICE, OrderedGroups
from railcast.storage.scratch import materialize

RelaxFn = Callable[[pd.DataFrame, np.ndarray], np.ndarray]

UNREACHED = np.iinfo(np.int64).max

# Each slice boundary can cost another pass over all edges, so slices are larger than for window operations.
MIN_EDGES_PER_SLICE = 100_000


def propagate_min_labels(
    edges: DataFrame,
    labels: DataFrame,
    graph_col: str,
    order: Sequence[str],
    relax_fn: RelaxFn,
) -> DataFrame:
    """Return the minimum ``label`` that reaches each ``node`` of each graph identified by ``graph_col``.

    ``edges`` should be materialized and have ``source`` and ``target`` columns; ``labels`` holds the initial integer
    labels. ``relax_fn(edges, source_labels)`` returns each edge's candidate label for its target, or ``UNREACHED``.
    It runs on executors and must be non-decreasing in the source label. Graphs are sliced by ``order``, so choose
    an ordering that paths tend to follow.
    """
    graphs = OrderedGroups(edges, [graph_col], order, MIN_EDGES_PER_SLICE)
    sliced_edges = graphs.with_slice(edges)

    def relax_slice(
        key: tuple, edges_pdf: pd.DataFrame, labels_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        codes, nodes = pd.factorize(
            pd.concat([edges_pdf["source"], edges_pdf["target"], labels_pdf["node"]])
        )
        source_idx, target_idx, labelled_idx = np.split(
            codes, [len(edges_pdf), 2 * len(edges_pdf)]
        )
        min_labels = np.full(len(nodes), UNREACHED)
        min_labels[labelled_idx] = labels_pdf["label"]
        while (
            (candidates := relax_fn(edges_pdf, min_labels[source_idx]))
            < min_labels[target_idx]
        ).any():
            np.minimum.at(min_labels, target_idx, candidates)
        return pd.DataFrame({graph_col: key[0], "node": nodes, "label": min_labels})[
            min_labels < UNREACHED
        ]

    def run_pass(labels_by_slice: DataFrame) -> DataFrame:
        current_labels = labels_by_slice.selectExpr(
            f"{graph_col} AS _graph", SLICE, "node", "label"
        )
        cogrouped = sliced_edges.groupBy(graph_col, SLICE).cogroup(
            current_labels.groupBy("_graph", SLICE)
        )
        return cogrouped.applyInPandas(
            relax_slice, labels.select(graph_col, "node", "label").schema
        )

    if not graphs.is_split:
        return run_pass(graphs.with_slice(labels))

    slice_nodes = materialize(
        sliced_edges.selectExpr(
            graph_col, SLICE, "explode(array(source, target)) AS node"
        ).distinct()
    )
    while True:
        candidate_labels = run_pass(
            labels.join(slice_nodes, [graph_col, "node"])
        ).withColumn("before", lit(UNREACHED))
        state = materialize(
            candidate_labels.unionByName(labels.withColumn("before", col("label")))
            .groupBy(graph_col, "node")
            .agg(
                F.min("label").alias("label"),
                expr("min(label) < min(before) AS improved"),
            )
        )
        labels = state.drop("improved")
        if state.where("improved").isEmpty():
            return labels

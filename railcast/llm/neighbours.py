"""Approximate nearest neighbour search by inner product, using a kd-tree whose top levels partition the table.

The top levels split the projected space into *cells*, and each task builds a local tree over its own rows. A query
first searches its own cell. Its k-th best score there determines, through the stopping criterion in
``projected_search``, which other cells it must probe. Skewed cells and their queries are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    sqrt,
    transform,
    xxhash64,
)

from railcast.llm.columns import array_sum
from railcast.llm.projected_search import (
    QUERY_BATCH_SIZE,
    KdTree,
    PointIndex,
    Projection,
)
from railcast.llm.tasks import map_batches
from railcast.operators.rows import first_per_key, get_shuffle_partitions, top_n_per_key
from railcast.storage.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MIN_SAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index layout and search parameters.

    ``confidence`` is the minimum probability of finding each true neighbour; 1 makes the search exact. Each task holds
    about ``block_values`` vector components for indexed points and as many for queries. The cells are fitted on a
    sample of at most ``sample_rows`` rows, which also bounds the number of cells; all rows are still indexed.
    """

    projections: int = 8
    confidence: float = 0.95
    block_values: int = 1 << 20
    sample_rows: int = 100_000
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Both inputs need ``vec_id`` and ``embedding``
    columns; other columns are ignored. The score is the double-precision inner product, with ties broken by the
    smaller id. A query never matches its own id, and matches all other rows if there are fewer than ``k``.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or contains a null, infinite or NaN
    component. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded. If
    either input is empty, so is the result.
    """
    points = materialize(_clean_vectors(vectors))
    query_df = _clean_vectors(queries)
    norm = sqrt(array_sum(transform("vector", lambda value: value.cast("double") ** 2)))
    n_points, dimensions, max_norm = points.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    if not n_points:
        return _select_top_k(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    projection = Projection.draw(
        dimensions, settings.projections, max_norm, settings.confidence, settings.seed
    )
    index = _VectorIndex(points, n_points, projection, settings)
    query_df = index.placed(query_df, are_queries=True)
    local_top_k = materialize(
        _select_top_k(index.search(query_df.withColumn("floor", lit(-np.inf)), k), k)
    )
    lower_bounds = local_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    with_bounds = query_df.join(lower_bounds, "vec_id", "left").fillna(
        -np.inf, ["floor"]
    )
    return _select_top_k(
        index.search(index.further_visits(with_bounds), k).unionByName(
            local_top_k.drop("rank")
        ),
        k,
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours (found with a confidence of 1) that are also in ``approximate``."""
    total = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


class _VectorIndex:
    """Materialized points with their kd-tree cell assignments."""

    def __init__(
        self,
        points: DataFrame,
        n_points: int,
        projection: Projection,
        settings: IndexSettings,
    ):
        self._projection = projection
        self._block_rows = max(1, settings.block_values // (len(projection.matrix) - 1))
        n_cells = min(
            -(-n_points // self._block_rows),
            max(1, settings.sample_rows // _MIN_SAMPLES_PER_CELL),
        )
        cell_tree = KdTree(
            _sample_projected_points(points, n_points, projection, settings),
            (n_cells - 1).bit_length(),
            False,
        )
        self._cells = points.sparkSession.sparkContext.broadcast(cell_tree)
        self._points = self.placed(points, are_queries=False)

    def placed(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Assign each row of ``df`` to a ``cell`` and materialize the result."""
        assign_cells = partial(
            _assign_cells, self._projection, self._cells, are_queries
        )
        return materialize(
            map_batches(df, assign_cells, f"{df.schema.toDDL()}, cell long")
        )

    def further_visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and additional ``cell`` that could contain a point scoring above its ``floor``."""
        route_queries = partial(_route_queries, self._projection, self._cells)
        routed = materialize(
            map_batches(
                queries, route_queries, f"{queries.schema.toDDL()}, cells array<long>"
            )
        )
        return routed.withColumn("cell", explode("cells")).drop("cells")

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` matches per probe (a query and cell pair) and block of points in that cell.

        Within a cell, every block of queries is cogrouped with every block of points.
        """
        # There is one row per cell, so the sample size bounds this broadcast.
        block_counts = broadcast(
            self._blocks(self._points, "n_parts").join(
                self._blocks(probes, "n_groups"), "cell"
            )
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            replicated = df.join(block_counts, "cell").selectExpr(
                *df.columns,
                f"pmod(xxhash64(vec_id), n_{salt_col}s) AS {salt_col}",
                f"explode(sequence(0L, n_{replica_col}s - 1)) AS {replica_col}",
            )
            return replicated.repartition(
                get_shuffle_partitions(df), "cell", "part", "group"
            )

        points = salt_and_replicate(self._points, "part", "group")
        queries = salt_and_replicate(probes, "group", "part")
        cogrouped = points.groupBy("cell", "part", "group").cogroup(
            queries.groupBy("cell", "part", "group")
        )
        projection = self._projection
        return cogrouped.applyInArrow(
            lambda left, right: _search_block(projection, k, left, right), _MATCH_SCHEMA
        )

    def _blocks(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / self._block_rows).alias(output_col)
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < np.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return first_per_key(valid_df, ["vec_id"], ["vector"])


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _sample_projected_points(
    points: DataFrame, n_points: int, projection: Projection, settings: IndexSettings
) -> np.ndarray:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = list(
                projection.of_points(_to_matrix(batch["vector"], projection))
            )
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "place": pa.array(coordinates, pa.list_(pa.float64())),
                }
            )

    sample_key = pmod(xxhash64(lit(settings.seed), "vec_id"), lit(n_points))
    oversampled = points.withColumn("lot", sample_key).filter(
        col("lot") < 2 * settings.sample_rows + 100
    )
    projected = map_batches(
        oversampled, project_batches, "lot long, place array<double>"
    )
    sample = projected.orderBy("lot", "place").limit(settings.sample_rows).toArrow()
    return pc.list_flatten(sample["place"]).to_numpy().reshape(len(sample), -1)


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, projection: Projection
) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to the length of the longest indexed vector.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    width = len(projection.matrix) - 1
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _assign_cells(
    projection: Projection, cells: Broadcast, are_queries: bool, batches: Iterator
) -> Iterator:
    project = projection.of_queries if are_queries else projection.of_points
    for batch in batches:
        yield batch.append_column(
            "cell",
            pa.array(
                cells.value.locate(project(_to_matrix(batch["vector"], projection)))
            ),
        )


def _route_queries(
    projection: Projection, cells: Broadcast, batches: Iterator
) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), QUERY_BATCH_SIZE // 4):
            query_batch = batch.slice(start, QUERY_BATCH_SIZE // 4)
            vectors = _to_matrix(query_batch["vector"], projection)
            search_bound = projection.reach(vectors, query_batch["floor"].to_numpy())
            should_probe = (
                cells.value.gaps(projection.of_queries(vectors))
                <= search_bound[:, None]
            )
            should_probe[
                np.arange(len(query_batch)), query_batch["cell"].to_numpy()
            ] = False
            yield query_batch.append_column(
                "cells",
                pa.array(map(np.flatnonzero, should_probe), pa.list_(pa.int64())),
            )


def _search_block(
    projection: Projection, k: int, points: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if len(points) and len(queries):
        points = points.sort_by("vec_id")
        index = PointIndex(
            projection,
            points["vec_id"].to_numpy(),
            _to_matrix(points["vector"], projection),
        )
        for batch in queries.combine_chunks().to_batches(QUERY_BATCH_SIZE):
            query_ids = batch["vec_id"].to_numpy()
            top_k = index.search(
                query_ids,
                _to_matrix(batch["vector"], projection),
                batch["floor"].to_numpy(),
                k,
            )
            results.append(
                pa.table(
                    {
                        "query_id": query_ids[top_k.query],
                        "vec_id": top_k.vec_id,
                        "score": top_k.score,
                    }
                )
            )
    return pa.concat_tables(results)

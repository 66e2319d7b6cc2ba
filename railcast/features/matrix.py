"""Build the hop matrix of mean distances in stops, with one row per boarding and one column per station name.

A run visits only a few stations, so the matrix is stored in sparse form and densified only for output.
Missing cells are null rather than 0, because 0 denotes the boarding stop itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from railcast.functions.literals import array_literal
from railcast.operators.joins import skew_aware_join
from railcast.operators.ordered import add_row_numbers
from railcast.operators.rows import get_shuffle_partitions
from railcast.schemas import BOARDING_KEY, BOARDING_TO_STOP_CALL, STOP_CALL_KEY
from railcast.storage.scratch import materialize


def compute_hop_cells(hops: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the ``mean_distance`` per boarding and ``stationname``. Stations with the same name share a cell.

    ``hops`` is either a hop table or its distinct rows with a ``calls`` count.
    """
    weight = "calls" if "calls" in hops.columns else "1"
    named_hops = hops.join(
        stations.selectExpr("id AS stationto", "stationname"), "stationto"
    )
    mean_distance = expr(
        f"sum(CAST(distance AS DOUBLE) * {weight}) / sum({weight}) AS mean_distance"
    )
    return named_hops.groupBy(*BOARDING_KEY, "stationname").agg(mean_distance)


def build_matrix_rows(cells: DataFrame, key_col: str) -> DataFrame:
    """Return one row per boarding with a ``cells`` map from ``key_col`` to mean distance, sorted by key."""
    entries = sort_array(collect_list(struct(key_col, "mean_distance")))
    return cells.groupBy(BOARDING_KEY).agg(map_from_entries(entries).alias("cells"))


def attach_cells(
    features: DataFrame, cells: DataFrame, key_col: str = "stationname"
) -> DataFrame:
    """Left join each feature row to its boarding's ``cells`` map, preserving the row count."""
    return skew_aware_join(
        features,
        build_matrix_rows(cells, key_col).withColumnsRenamed(BOARDING_TO_STOP_CALL),
        STOP_CALL_KEY,
        "left",
    )


@dataclass(frozen=True)
class HopMatrix:
    """A sparse matrix of non-empty ``cells``, with a ``vocabulary`` mapping ``column_index`` to station name."""

    cells: DataFrame
    vocabulary: DataFrame

    @classmethod
    def build(cls, hops: DataFrame, stations: DataFrame) -> HopMatrix:
        """Build the matrix, indexing the destination station names from 0 in code point order."""
        cells = materialize(compute_hop_cells(hops, stations))
        indexed_names = add_row_numbers(
            cells.select("stationname").distinct(), ["stationname"], "number"
        )
        vocabulary = materialize(
            indexed_names.selectExpr(
                "CAST(number AS INT) AS column_index", "stationname"
            )
        )
        cells = cells.join(vocabulary, "stationname")
        return cls(
            cells.select(*BOARDING_KEY, "stationname", "column_index", "mean_distance"),
            vocabulary,
        )

    def wide(self) -> DataFrame:
        """Return one row per boarding with a dense ``distances`` array, one element per station name."""
        return densify_rows(
            build_matrix_rows(self.cells, "column_index"), self.vocabulary
        )


def densify_rows(sparse_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the ``cells`` map with a dense ``distances`` array, ordered by the vocabulary's ``column_index``.

    Missing cells use the vocabulary's ``fill_value`` if it has one. Unlike separate table columns, an array scales
    to any width. The vocabulary is safe to collect because it is no larger than one output row.
    """
    vocabulary_rows = (
        vocabulary.drop("stationname").toArrow().sort_by("column_index").to_pylist()
    )
    columns = array_literal(
        vocabulary_rows, "struct<column_index: int, fill_value: double>"
    )
    distances = transform(
        columns,
        lambda entry: coalesce(
            col("cells")[entry["column_index"]], entry["fill_value"]
        ),
    )
    # Repartition explicitly: each row grows about 100x here, which Spark cannot infer from the input size.
    return (
        sparse_rows.repartition(get_shuffle_partitions(sparse_rows))
        .withColumn("distances", distances)
        .drop("cells")
    )

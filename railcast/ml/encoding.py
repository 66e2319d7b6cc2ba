"""Categorical encoding. Route cardinality grows with the timetable, so the vocabulary is a DataFrame, not a list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from railcast.operators.joins import fits_broadcast
from railcast.operators.ordered import add_row_numbers
from railcast.storage.scratch import materialize

# Label encoding maps both null and the string "None", which some apps send, to this placeholder.
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Vocabulary:
    """Maps the distinct values of categorical columns to a ``code``: the zero-based rank within the column."""

    codes: DataFrame
    sizes: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Build a vocabulary by indexing each column's distinct non-null values in code point order."""
        values_df = (
            df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
        )
        codes_df = materialize(
            add_row_numbers(
                materialize(values_df), ["value"], "code", keys=["column_name"]
            )
        )
        cardinalities = dict(codes_df.groupBy("column_name").count().collect())
        return cls(
            codes_df, {column: cardinalities.get(column, 0) for column in columns}
        )

    @property
    def width(self) -> int:
        """The total number of categories across all columns."""
        return sum(self.sizes.values())

    @property
    def offsets(self) -> dict[str, int]:
        """The start index of each column in the one-hot vector."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    def indicators(self) -> DataFrame:
        """Return each one-hot index (``indicator``) with its ``column_name`` and ``value``."""
        offsets = ", ".join(
            f"'{column}', {offset}" for column, offset in self.offsets.items()
        )
        return self.codes.selectExpr(
            f"CAST(map({offsets})[column_name] + code AS INT) AS indicator",
            "column_name",
            "value",
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``COLUMN_code`` for each column. Null and out-of-vocabulary values get a null code."""
        for column, size in self.sizes.items():
            lookup_df = self.codes.filter(f"column_name = '{column}'").selectExpr(
                f"value AS {column}", f"CAST(code AS INT) AS {column}_code"
            )
            df = df.join(
                broadcast(lookup_df) if fits_broadcast(size) else lookup_df,
                column,
                "left",
            )
        return df


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a sparse one-hot vector, with the active indices in ``hot`` and the vector size in ``width``."""
    index_exprs = ", ".join(
        f"{offset} + {column}_code" for column, offset in vocabulary.offsets.items()
    )
    return vocabulary.with_codes(df).selectExpr(
        *df.columns,
        f"array_compact(array({index_exprs})) AS hot",
        f"{vocabulary.width} AS width",
    )


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``COLUMN_code`` for each column: the value's zero-based rank among that column's sorted distinct values."""
    fill_exprs = {
        f"known_{column}": expr(f"coalesce(nullif({column}, 'None'), '{UNKNOWN}')")
        for column in columns
    }
    filled_df = df.withColumns(fill_exprs)
    encoded_df = Vocabulary.of(filled_df, list(fill_exprs)).with_codes(filled_df)
    return encoded_df.selectExpr(
        *df.columns, *[f"known_{column}_code AS {column}_code" for column in columns]
    )

"""Helpers for comparing Spark results with DuckDB reference results."""

from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railcast.plans.sql import load_query
from railcast.sources.dataset import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_query(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch = next(
                pair
                for pair in zip(actual.to_pylist(), expected.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{field.name} differs, first in {mismatch[0]} against {mismatch[1]}"
            )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, for comparison with a hand-written list."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().rpartition("== Initial Plan ==")[0] or output.getvalue()


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return list(zip(table.column_names, map(str, duckdb.from_arrow(table).types)))


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    rounded_keys = [
        f'round("{field.name}", 4)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    return (
        duckdb.from_arrow(table)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )

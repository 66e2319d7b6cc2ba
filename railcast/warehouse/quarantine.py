"""Quarantine rejected records with their origin and rule violations, so that the upstream feed can be fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, sha2, struct, to_json, when

from railcast.operators.joins import skew_aware_join
from railcast.operators.rows import union_all
from railcast.sources import records
from railcast.storage.table import Table


class InvalidInputError(ValueError):
    """Raised when a strict load encounters invalid input."""


def require_valid(validated_df: DataFrame, origin_column: str) -> None:
    """Raise :class:`InvalidInputError`, identifying one invalid row, if any row failed validation."""
    invalid_row = (
        records.filter_rejected(validated_df, origin_column).drop("raw").first()
    )
    if invalid_row:
        violations = ", ".join(
            f"{violation.column_name}: {violation.rule}"
            for violation in invalid_row.problems
        )
        raise InvalidInputError(
            f"{invalid_row.origin} at position {invalid_row.position} ({violations})"
        )


def overwrite_quarantine(quarantine: Table, rejected_df: DataFrame) -> None:
    """Overwrite the quarantine table. Rejected records are sparse, so they are rebalanced to avoid small files."""
    quarantine.replace(rejected_df.hint("rebalance"))


def append_to_quarantine(quarantine: Table, rejected_df: DataFrame) -> None:
    """Append the rejected records that are not already quarantined, so that reprocessing a file is idempotent."""
    if quarantine.exists():
        record_hash = sha2(to_json(struct("origin", "position", "raw")), 256)
        existing_hashes = (
            quarantine.read().select(record_hash.alias("identity")).distinct()
        )
        rejected_df = skew_aware_join(
            rejected_df.withColumn("identity", record_hash),
            existing_hashes,
            ["identity"],
            "left_anti",
        )
    quarantine.append(rejected_df.hint("rebalance"))


def count_violations(
    connections: DataFrame, stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count the warehouse constraint violations in the three validated inputs by table, column and rule."""
    return union_all(
        [
            _count_table_violations("connection", connections, key="id"),
            _count_table_violations("station", stations, key="id"),
            _count_table_violations("occupancy", reports),
        ]
    )


def _count_table_violations(
    table_name: str, validated_df: DataFrame, key: str | None = None
) -> DataFrame:
    if key:
        # Count every valid entry as a duplicate of its key, then subtract one per key for the first occurrence.
        is_valid = expr("size(problems) = 0")
        violations_col = when(
            is_valid, records.single_violation(key, "repeated_key")
        ).otherwise(col("problems"))
        violations_df = validated_df.select(
            inline(violations_col), when(is_valid, col(key)).alias("key")
        )
        counts = violations_df.groupBy(violations_df.columns).agg(
            expr("count(*) - IF(key IS NULL, 0, 1) AS n")
        )
    else:
        counts = validated_df.selectExpr("inline(problems)", "1 AS n")
    totals = counts.groupBy("column_name", "rule").agg(F.sum("n").alias("n"))
    return totals.filter("n > 0").select(lit(table_name).alias("table_name"), "*")

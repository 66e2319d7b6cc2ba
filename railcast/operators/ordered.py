"""Skew-resistant window operations: row numbers, running totals and last non-null values.

A window function processes each group in a single task, which becomes a bottleneck when one group holds much of the
table. Skewed groups are therefore range-partitioned into *slices*. Each slice is windowed separately and then combined
with the aggregates of the preceding slices. Slice boundaries are sampled; they affect load balance, never results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    inline,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from railcast.operators.joins import skew_aware_join
from railcast.operators.rows import get_shuffle_partitions, compute_task_count

SLICE = "_slice"

# Slice size is a fraction of an average shuffle partition, within these bounds. Groups over two slices are split.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 20_000
MAX_SLICES = 20_000

# Together with MAX_SLICES, this bounds the sample size regardless of table size.
SAMPLED_ROWS_PER_SLICE = 16

# Adaptive query execution sizes tasks by compressed bytes and never increases their number. Tasks that sort and group
# repeatedly need many times that much memory, so they are sized by row count instead.
ROWS_PER_TASK = 250_000

# Joins that fit in this many tasks are not explicitly repartitioned, since Spark may be able to avoid the shuffle.
MAX_UNSIZED_TASKS = 4


class OrderedGroups:
    """Window operations on a table grouped by ``keys`` and sorted by ``order``. Empty ``keys`` means a single group.

    The constructor counts ``table`` and scans its keys once. The methods accept any DataFrame with the same key and
    order columns, so build an instance from a materialized table and reuse it for DataFrames derived from that table.
    ``order`` should be unique within a group: ties are never split across slices and their order is nondeterministic.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_slice_rows: int | None = None,
    ):
        self.keys, self.order = list(keys), list(order)
        self._n_rows = table.count()
        self._cuts, self._cut_count = self._find_cuts(
            table, min_slice_rows or MIN_SLICE_ROWS
        )

    @property
    def is_split(self) -> bool:
        """Whether any group is too large for one task."""
        return self._cut_count > 0

    @property
    def is_large(self) -> bool:
        """Whether the table is large enough to need explicit repartitioning for joins."""
        return self._n_rows > MAX_UNSIZED_TASKS * ROWS_PER_TASK

    def gather(
        self, df: DataFrame, along: str | None = None, rows_per_task: int | None = None
    ) -> DataFrame:
        """Repartition by the group keys, sized by the table's row count, so later per-group steps need no shuffle.

        If ``along`` names a key, range-partition on that key first. Return ``df`` unchanged if any group is skewed.
        """
        if self.is_split:
            return df
        num_partitions = compute_task_count(
            df, self._n_rows, MIN_SLICE_ROWS, rows_per_task or ROWS_PER_TASK
        )
        if along:
            return df.repartitionByRange(
                num_partitions, along, *[key for key in self.keys if key != along]
            )
        return df.repartition(num_partitions, *self.keys)

    def join(self, df: DataFrame, per_group_df: DataFrame) -> DataFrame:
        """Inner-join ``df`` with ``per_group_df`` on the group keys.

        Unless a group is skewed, subsequent windows reuse this join's shuffle.
        """
        if self.is_split:
            return skew_aware_join(df, per_group_df, self.keys)
        if not self.is_large:
            return df.join(per_group_df, self.keys)
        # Each partition is known to fit in memory, so use a shuffle hash join to avoid sorting either side.
        return (
            self.gather(df)
            .hint("shuffle_hash")
            .join(self.gather(per_group_df), self.keys)
        )

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a zero-based row number within each group."""
        return self.look_back(df, totals={name: lit(1)})

    def look_back(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group, excluding the current row.

        ``totals`` defines running sums, which are 0 for the first row. ``latest`` defines last non-null values.
        """
        totals, latest = totals or {}, latest or {}
        if not self.is_split:
            return df.withColumns(
                _running_aggregates(totals, latest, self.keys, self.order)
            )

        sliced_df = self.with_slice(df).withColumn("_group", self._group())
        windowed_df = sliced_df.withColumns(
            _running_aggregates(totals, latest, [*self.keys, SLICE], self.order)
        )
        # There are at most two slices per boundary, so MAX_SLICES bounds the size of this broadcast.
        prefix_df = broadcast(self._carried_into_slices(sliced_df, totals, latest))
        return windowed_df.join(prefix_df, ["_group", SLICE], "left").selectExpr(
            *df.columns,
            *[f"{name} + coalesce(_carried.{name}, 0) AS {name}" for name in totals],
            *[f"coalesce({name}, _carried.{name}) AS {name}" for name in latest],
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` index, which increases with the sort order in skewed groups and is constant in others."""
        if not self.is_split:
            return df.withColumn(SLICE, lit(0))
        sort_key = struct(*self.keys, *self.order)
        strides = lit(
            [1 << bit for bit in reversed(range(self._cut_count.bit_length()))]
        )

        def binary_search_step(index: Column, stride: Column) -> Column:
            return when(
                get(self._cuts, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        return df.withColumn(SLICE, aggregate(strides, lit(0), binary_search_step))

    def _find_cuts(
        self, table: DataFrame, min_slice_rows: int
    ) -> tuple[Column | None, int]:
        """Return a constant, sorted array of slice boundaries and its length, or ``(None, 0)`` if there is no skew."""
        sort_keys_df = table.select(*self.keys, *self.order)
        n_rows = self._n_rows
        stride = SAMPLED_ROWS_PER_SLICE
        rows_per_slice = max(
            min_slice_rows,
            n_rows
            // min(SLICES_PER_PARTITION * get_shuffle_partitions(table), MAX_SLICES),
        )
        if n_rows <= 2 * rows_per_slice:
            return None, 0
        sample_df = sort_keys_df.sample(min(1.0, stride / rows_per_slice), seed=0)
        largest_group = (
            sample_df.groupBy(self.keys).count().orderBy(desc("count")).first()
        )
        if largest_group is None or largest_group["count"] <= 2 * stride:
            return None, 0

        group_window = Window.partitionBy(self.keys)
        ranked_df = sample_df.withColumns(
            {
                "_rank": row_number().over(group_window.orderBy(self.order)),
                "_size": count("*").over(group_window),
            }
        )
        boundaries_df = ranked_df.filter(
            f"_size > {2 * stride} AND _rank % {stride} = 0"
        )
        boundaries_json, num_boundaries = boundaries_df.agg(
            to_json(collect_list(struct(sort_keys_df.columns))), count("*")
        ).first()
        return (
            sort_array(
                from_json(
                    lit(boundaries_json), f"array<{sort_keys_df.schema.simpleString()}>"
                )
            ),
            num_boundaries,
        )

    def _group(self) -> Column:
        """Pack the group keys into a struct, giving a null-safe join key that also works when there are no keys."""
        return struct(lit(0).alias("_all"), *self.keys)

    def _carried_into_slices(
        self,
        sliced_df: DataFrame,
        totals: Mapping[str, Column],
        latest: Mapping[str, Column],
    ) -> DataFrame:
        """For each slice of a skewed group, return the sums and last non-null values of all preceding slices."""
        skewed_groups_df = (
            sliced_df.sparkSession.range(1)
            .select(inline(self._cuts))
            .select(self._group().alias("_group"))
        )
        sort_key = struct(self.order)
        per_slice_df = (
            sliced_df.join(broadcast(skewed_groups_df), "_group", "left_semi")
            .groupBy("_group", SLICE)
            .agg(
                *[F.sum(value).alias(name) for name, value in totals.items()],
                *[
                    max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                    for name, value in latest.items()
                ],
            )
        )
        prefix_aggs = _running_aggregates(
            {name: col(name) for name in totals},
            {name: col(name) for name in latest},
            ["_group"],
            [SLICE],
        )
        fields = [value.alias(name) for name, value in prefix_aggs.items()]
        return per_slice_df.select("_group", SLICE, struct(fields).alias("_carried"))


def _running_aggregates(
    totals: Mapping[str, Column],
    latest: Mapping[str, Column],
    keys: list[str],
    order: list[str],
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: coalesce(F.sum(value).over(preceding_window), lit(0))
            for name, value in totals.items()
        },
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in latest.items()
        },
    }


def add_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based row numbers by ``order``, globally or per key. ``df`` should be materialized or cached."""
    return OrderedGroups(df, keys, order).number(df, name)

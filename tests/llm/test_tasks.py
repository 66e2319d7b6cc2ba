"""Test that map_groups keeps groups intact and distributes them evenly across tasks in a single shuffle."""

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from railcast.llm.tasks import map_groups
from railcast.operators.rows import get_shuffle_partitions
from tests.comparison import get_final_plan, collect_sorted


def test_consecutive_groups_are_partitioned_round_robin(spark):
    n_partitions = get_shuffle_partitions(spark.range(0))
    df = spark.range(20 * n_partitions, numPartitions=3).selectExpr(
        f"id % {2 * n_partitions} - 5 AS key"
    )
    sizes_df = map_groups(
        df, "key", lambda group: pa.table({"size": [len(group)]}), "size long"
    )
    assignments_df = sizes_df.select(spark_partition_id(), "size")
    assert collect_sorted(assignments_df) == sorted(
        [(partition_id, 10) for partition_id in range(n_partitions)] * 2
    )
    assert get_final_plan(assignments_df).count("Exchange") == 1

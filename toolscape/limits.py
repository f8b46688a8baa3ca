"""Two size thresholds that determine whether an operator uses its direct or distributed plan.

Both are session settings. They affect only data movement, never how results are calculated.
"""

import math

from pyspark.sql import DataFrame, SparkSession

SMALL_TABLE_BYTES_KEY = "spark.toolscape.smallTableBytes"
MAX_TASK_ROWS_KEY = "spark.toolscape.maxTaskRows"

_SORTED_ROWS_PER_TASK = 1_000_000


def small_table_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in uncompressed bytes, including per-row overhead."""
    return int(spark.conf.get(SMALL_TABLE_BYTES_KEY, str(64 * 1024**2)))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task may process after a reduction step."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, "1000000"))


def single_partition_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a materialized DataFrame to one partition if it is small, so grouping or sorting needs no shuffle."""
    return df.coalesce(1) if row_count <= max_task_rows(df.sparkSession) else df


def num_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for sorting narrow rows in memory. Use when Spark cannot see post-shuffle fan-out."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _SORTED_ROWS_PER_TASK),
    )

"""Deterministic stratified sampling and frequent value (heavy hitter) detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from toolscape.operators.columns import drop_null_rows
from toolscape.operators.grouping import summarise
from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import top_per_group
from toolscape.sources.scratch import materialize

_NUM_SALTS = 256


def sample_per_group(
    df: DataFrame, group_column: str, id_column: str, size: int
) -> DataFrame:
    """Sample up to ``size`` rows per group, adding ``weight``, the number of rows each sampled row represents.

    The rows with the lowest id hashes are selected, so the sample is independent of order and partitioning.
    A salted top-k runs first, which bounds the number of rows that reach a group's final task.
    """
    non_null_df = drop_null_rows(df, group_column)
    hash_order = [xxhash64(id_column), id_column]
    salted_df = non_null_df.withColumn("_heat", spark_partition_id() % _NUM_SALTS)
    candidates_df = top_per_group(
        salted_df, [group_column, "_heat"], hash_order, size
    ).select(*df.columns)
    weights_df = summarise(
        non_null_df, [group_column], weight=greatest(count("*") / size, lit(1.0))
    )
    return lookup_join(
        top_per_group(candidates_df, [group_column], hash_order, size).drop("sort_no"),
        weights_df,
        [group_column],
    )


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values whose share of non-null rows exceeds ``support``, with exact ``row_count`` and ``total_rows``.

    A Misra-Gries sketch yields at most 1 / support candidates, with no false negatives. A second scan counts
    the candidates and puts all other values in one bucket, so neither scan shuffles the distinct values.
    """
    value = col(column)
    non_null_df = drop_null_rows(df, column).select(column)
    candidates = non_null_df.freqItems([column], support).first()[0]
    grouped = non_null_df.groupBy(when(value.isin(candidates), value).alias(column))
    counts_df = materialize(grouped.agg(count("*").alias("row_count")))
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("row_count")).scalar()
    )
    return drop_null_rows(with_total_df, column).filter(
        col("row_count") > col("total_rows") * support
    )

"""Helpers for running Python functions in Spark tasks on size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_computed(
    df: DataFrame, input_col: Column, func: Callable[[object], tuple], schema: str
) -> DataFrame:
    """Apply ``func`` to each value of ``input_col`` and add the returned tuple as the columns in ``schema``."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def compute_batch(values: pa.Array) -> pa.StructArray:
        return pa.array([func(value) for value in values.to_pylist()], row_type)

    return with_computed_batches(df, input_col, compute_batch, schema)


def with_computed_batches(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Batch version of ``with_computed``. Only ``input_col`` is sent to Python; same-named columns are replaced."""
    _limit_batch_size(df)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        return func(values)

    temp_col = "_" * (1 + max(map(len, df.columns)))
    # Wrap the UDF in explode() so it is evaluated only once, even if a downstream filter uses its result.
    result_df = df.withColumn(temp_col, explode(array(compute_udf(input_col))))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def sum_counts(
    df: DataFrame,
    size: int,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum ``size`` counters that ``update_counts`` increments for each batch. Only per-task totals are shuffled."""
    _limit_batch_size(df)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            update_counts(counts, batch)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts[nonzero_indices]}
        )

    sparse_totals = (
        df.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_totals.column(0).to_numpy()] = sparse_totals.column(1).to_numpy()
    return totals


def _limit_batch_size(df: DataFrame) -> None:
    """Set a small Arrow batch size if none is configured, as texts are several times larger as Python objects."""
    if df.sparkSession.conf.get(BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_KEY, str(2 * 1024**2))

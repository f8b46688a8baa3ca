"""Load input tables, each stored as ``<name>.parquet`` in a data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from toolscape.operators.columns import nan_as_null
from toolscape.sources.parquet import read_table


def load_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table exactly as it is stored."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name, converting NaN values to null."""
    return read_input(spark, f"{data_dir}/{name}.parquet")


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, converting NaN values to null."""
    return nan_as_null(read_table(spark, path))


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as run metrics. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

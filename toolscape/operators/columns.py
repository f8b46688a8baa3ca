"""Column and reshaping operators, none of which triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from toolscape.functions.numeric import nan_to_null


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``ValueError`` if a required column is missing. Column order, types and extra columns are ignored."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it, and sort it above every number."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(col(f"`{name}`")) for name in float_cols})


def cast_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, skipping missing columns. A count such as ``"3.7"`` is truncated."""
    casts = {}
    for name, source_type in df.dtypes:
        target_type = types.get(name, source_type)
        if (source_type, target_type) == ("string", "bigint"):
            casts[name] = col(name).cast("decimal(38,18)").cast(target_type)
        elif source_type != target_type:
            casts[name] = col(name).cast(target_type)
    return df.withColumns(casts)


def fill_constants(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column defaults, skipping missing columns."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, using filters that support predicate pushdown."""
    return reduce(lambda acc, name: acc.filter(isnotnull(name)), columns, df)


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_cols``, ``column_name`` and ``value`` as a double."""
    cast_df = df.select(*id_cols, *(col(name).cast("double") for name in value_cols))
    return cast_df.unpivot(list(id_cols), list(value_cols), "column_name", "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

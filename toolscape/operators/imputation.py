"""Impute missing values with exact medians. Fitting and filling are separate, so fitted medians can be reused."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from toolscape.operators.joins import lookup_join
from toolscape.operators.quantiles import exact_quantiles
from toolscape.sources.scratch import Stored, store


@dataclass(frozen=True)
class MedianFill:
    """Fill ``column`` with its ``by`` group's median, falling back to the overall median, then ``default``."""

    column: str
    by: str | None = None
    default: float | None = None


@dataclass(frozen=True)
class Medians:
    """Fitted medians: the overall median of each column and a table of per-group medians."""

    overall: Mapping[str, float]
    per_group: Stored | None = None

    @classmethod
    def from_table(cls, table: Stored) -> "Medians":
        """Load from a table of ``group_key``, ``column_name`` and ``median``. A null key marks an overall median."""
        return cls(_collect_global_medians(table.rows), table)


def fit_medians(df: DataFrame, fills: Sequence[MedianFill]) -> Medians:
    """Fit all medians required by ``fills`` in one computation, ignoring missing values."""
    if not fills:
        return Medians({})
    table = median_table(df, fills)
    if any(fill.by for fill in fills):
        return Medians.from_table(store(table))
    return Medians(_collect_global_medians(table))


def median_table(df: DataFrame, fills: Sequence[MedianFill]) -> DataFrame:
    """Compute the medians for ``fills`` in the schema ``Medians.from_table`` expects, sharing one scan per pass."""
    columns = [fill.column for fill in fills]
    null_key = lit(None).cast("string").alias("group_key")
    if not any(fill.by for fill in fills):
        return exact_quantiles(df, [], columns, {"median": 0.5}).select(
            null_key, "column_name", "median"
        )

    def build_group_struct(fill: MedianFill) -> Column:
        values = (
            when(isnotnull(fill.by) & (name == fill.column), col(name)).alias(name)
            for name in columns
        )
        return struct(col(fill.by).cast("string").alias("group_key"), *values)

    exploded = df.select(
        inline(
            array(
                struct(null_key, *columns),
                *(build_group_struct(fill) for fill in fills if fill.by),
            )
        )
    )
    return exact_quantiles(exploded, ["group_key"], columns, {"median": 0.5}).drop(
        "value_count"
    )


def fill_medians(
    df: DataFrame,
    fills: Sequence[MedianFill],
    medians: Medians,
    with_sources: bool = False,
) -> DataFrame:
    """Fill nulls with fitted medians.

    ``with_sources`` adds ``<column>_source``, which records each value's origin: given, group, overall, default or none.
    """
    for fill in fills:
        candidates = {"given": col(fill.column)}
        if fill.by:
            df = _with_group_median(df, fill, medians.per_group)
            candidates["group"] = col("_group_median")
        candidates["overall"] = lit(medians.overall.get(fill.column))
        candidates["default"] = lit(fill.default)
        if with_sources:
            source_labels = (
                when(value.isNotNull(), source) for source, value in candidates.items()
            )
            df = df.withColumn(
                f"{fill.column}_source", coalesce(*source_labels, lit("none"))
            )
        df = df.withColumn(fill.column, coalesce(*candidates.values())).drop(
            "_group_median"
        )
    return df


def impute(
    df: DataFrame, fills: Sequence[MedianFill], with_sources: bool = False
) -> DataFrame:
    """Fit medians on ``df`` and use them to fill its nulls. All medians are computed before any column is filled."""
    return fill_medians(df, fills, fit_medians(df, fills), with_sources)


def _collect_global_medians(table: DataFrame) -> dict[str, float]:
    global_rows = table.filter(isnull("group_key")).collect()
    return {row.column_name: row.median for row in global_rows}


def _with_group_median(df: DataFrame, fill: MedianFill, table: Stored) -> DataFrame:
    lookup = table.rows.filter(col("column_name") == fill.column).selectExpr(
        "group_key AS _group_key", "median AS _group_median"
    )
    # Rows that need no imputation get a null join key, so they avoid the shuffle as long as they are the majority.
    keyed = df.withColumn(
        "_group_key", when(isnull(fill.column), col(fill.by).cast("string"))
    )
    return lookup_join(keyed, table.narrowed(lookup), ["_group_key"]).drop("_group_key")

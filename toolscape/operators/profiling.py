"""Column profiling and table-driven data-quality rules. Both operate on value counts instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from toolscape.operators.columns import nan_as_null, union_all
from toolscape.operators.expectations import within_tolerance
from toolscape.operators.joins import lookup_join
from toolscape.sources.tables import create_small_table


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its missing count, exact distinct count, top frequency, range and max length."""
    zero_counts = create_small_table(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, rows bigint",
    )
    is_text = col("column_name").isin(_columns_of_type(df, StringType))
    is_missing = _is_missing()
    return (
        union_all([_value_counts(df, columns), zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("element_count"),
            _count_rows_where(is_missing).alias("missing_count"),
            count_if(~is_missing).alias("distinct_count"),
            F.max(when(is_missing, 0).otherwise(col("rows"))).alias("top_count"),
            F.min(_numeric_value()).alias("min_value"),
            F.max(_numeric_value()).alias("max_value"),
            F.max(when(is_text, length("text"))).cast("bigint").alias("max_length"),
        )
    )


def check_rule_table(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate rules defined in a table, and report success per rule and per suite.

    ``rules`` has ``rule_id``, ``suite``, ``expectation``, ``column_name``, ``min_value``,
    ``max_value``, ``value_set`` and ``mostly``. The rules are joined to the value counts of the
    columns they reference, so the number of rules does not affect the query plan. A rule that
    cannot be applied fails with null counts.
    """
    rules = nan_as_null(rules)
    expectation = col("expectation")
    column = col("column_name")
    is_value_rule = (
        ((expectation == "unique") & column.isin(df.columns))
        | ((expectation == "between") & column.isin(_columns_of_type(df, NumericType)))
        | (
            (expectation == "in_set")
            & column.isin(_columns_of_type(df, StringType, BooleanType))
        )
    )
    is_unexpected = (
        when(expectation == "unique", col("rows") > 1)
        .when(
            expectation == "between",
            (_numeric_value() < col("min_value"))
            | (_numeric_value() > col("max_value")),
        )
        .otherwise(~coalesce(array_contains("value_set", col("text")), lit(False)))
    )
    value_rules = rules.filter(is_value_rule)
    # Safe to collect: the list is bounded by the number of columns in df.
    rule_columns = value_rules.agg(collect_set(column)).first()[0]
    counts = (
        _value_counts(df, sorted(rule_columns))
        if rule_columns
        else _value_counts(df.limit(0), df.columns)
    )
    rule_counts = (
        lookup_join(counts, value_rules, ["column_name"], "inner")
        .groupBy("rule_id")
        .agg(
            _count_rows_where(_is_missing()).alias("missing_count"),
            _count_rows_where(~_is_missing()).alias("known_count"),
            _count_rows_where(~_is_missing() & is_unexpected).alias("unexpected_count"),
        )
    )
    missing_count, non_null_count, unexpected_count = (
        when(is_value_rule, zeroifnull(name))
        for name in ("missing_count", "known_count", "unexpected_count")
    )
    is_within_tolerance = within_tolerance(
        non_null_count, unexpected_count, coalesce("mostly", lit(1.0))
    )
    results = rules.join(rule_counts, "rule_id", "left").select(
        "rule_id",
        "suite",
        coalesce(
            is_within_tolerance, (expectation == "exists") & column.isin(df.columns)
        ).alias("success"),
        missing_count.alias("missing_count"),
        unexpected_count.alias("unexpected_count"),
    )
    return results.withColumn(
        "suite_success", bool_and("success").over(Window.partitionBy("suite"))
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``column_name`` and value, including nulls, in a single scan.

    Each value is stored in ``whole``, ``fraction`` or ``text`` according to its type, to preserve precision.
    """
    schema = df.schema
    value_types = {"whole": "bigint", "fraction": "double", "text": "string"}
    null_fields = {
        field: lit(None).cast(dtype).alias(field)
        for field, dtype in value_types.items()
    }

    def build_value_struct(name: str) -> Column:
        dtype = schema[name].dataType
        field = (
            "whole"
            if isinstance(dtype, IntegralType)
            else "fraction" if isinstance(dtype, FractionalType) else "text"
        )
        fields = null_fields | {
            field: col(f"`{name}`").cast(value_types[field]).alias(field)
        }
        return struct(lit(name).alias("column_name"), *fields.values())

    unpivoted = nan_as_null(df).select(inline(array(*map(build_value_struct, columns))))
    return unpivoted.groupBy("column_name", *value_types).agg(count("*").alias("rows"))


def _columns_of_type(df: DataFrame, *dtypes: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]


def _numeric_value() -> Column:
    return expr("coalesce(fraction, CAST(whole AS DOUBLE))")


def _is_missing() -> Column:
    return expr("whole IS NULL AND fraction IS NULL AND text IS NULL")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))

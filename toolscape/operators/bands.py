"""Range join that assigns values to bands defined in a lookup table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lit, sequence

from toolscape.functions.numeric import clamp, magnitude
from toolscape.operators.joins import lookup_join

_RESOLUTION = 4
_MAX_BUCKET = 100


def join_bands(
    df: DataFrame,
    value_col: str,
    bands: DataFrame,
    scheme_col: str,
    upper_col: str,
    tie_break_col: str,
) -> DataFrame:
    """Join each row to its band in every scheme: the one with the lowest upper bound at or above its value.

    A null ``upper_col`` is unbounded, and ties are broken by the lowest ``tie_break_col``. Each band is
    exploded into the logarithmic buckets it overlaps, which turns the range join into an equi-join
    that compares each value only with the bands in its bucket.
    """

    def to_bucket(column: str):
        return clamp(
            magnitude(col(column), _RESOLUTION), -_MAX_BUCKET, _MAX_BUCKET
        ).cast("int")

    window = Window.partitionBy(scheme_col).orderBy("_up_to", tie_break_col)
    ranges = (
        bands.withColumn("_up_to", coalesce(upper_col, lit(float("inf"))))
        .withColumn("_above", lag("_up_to", 1, float("-inf")).over(window))
        .withColumn(
            "_cell", explode(sequence(to_bucket("_above"), to_bucket("_up_to")))
        )
    )
    candidates = lookup_join(
        df.withColumn("_cell", to_bucket(value_col)), ranges, ["_cell"], "inner"
    )
    in_range = (col(value_col) > col("_above")) & (col(value_col) <= col("_up_to"))
    return candidates.filter(in_range).drop("_cell", "_above", "_up_to")

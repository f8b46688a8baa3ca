"""Build slowly changing dimension (SCD Type 2) histories from timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, struct

from toolscape.operators.columns import union_all
from toolscape.operators.ranking import max_before, sum_before, with_running


def build_version_history(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into one row per version.

    Adds ``version_no``, ``valid_from``, ``valid_to`` and ``sightings`` (the number of observations).

    ``df`` must have one row per key and non-null timestamp. A key's history may be too large to sort in
    one task, so each row depends only on preceding rows: the first row of a version closes the previous
    version, and a sentinel row after each key's last row closes the final one.
    """
    order_by = [asc_nulls_last(time_col)]
    with_sentinels = union_all(
        [
            df.select(key, time_col, struct(*tracked_cols).alias("state")),
            df.select(key).distinct(),
        ]
    )
    with_previous = with_running(
        with_sentinels,
        [key],
        order_by,
        previous=max_before(struct(time_col, "state")),
        place=sum_before(lit(1)),
    )
    changes = with_previous.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    ).drop("previous")
    versions = with_running(
        changes,
        [key],
        order_by,
        run=max_before(struct(time_col, "state", "place")),
        version_no=sum_before(lit(1)),
    )
    return versions.filter(col("version_no") > 0).select(
        key,
        "version_no",
        "run.state.*",
        col("run")[time_col].alias("valid_from"),
        col(time_col).alias("valid_to"),
        (col("place") - col("run.place")).alias("sightings"),
    )

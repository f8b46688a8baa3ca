"""Roll back bad deliveries from the published catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct, when

from toolscape.operators.joins import lookup_join
from toolscape.plans.deliveries import read_deliveries, without_files
from toolscape.plans.refresh import (
    sibling_table_path,
    refresh_from_validated,
    withdrawn_files,
)
from toolscape.sources.lines import PER_FILE_HEADROOM
from toolscape.sources.parquet import publish
from toolscape.sources.scratch import Stored, scratch_scope, store


def withdraw_files(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    files: DataFrame,
    line_ids: DataFrame | None = None,
) -> DataFrame:
    """Republish the ``refresh_from_deliveries`` tables, excluding every ``file_name`` in ``files``.

    The names are added to the ``withdrawn_files`` table, which all later refreshes and withdrawals apply, so files
    can be withdrawn together, individually or repeatedly. It is written last, so an interrupted run can be retried.

    Publishes and returns a report with one row per tool sourced from a withdrawn file. The ``outcome`` is
    ``replaced``, with the line, file and imputed rating of the tool's next listing, or ``removed`` if it has none.
    """
    with scratch_scope(spark):
        previously_withdrawn = withdrawn_files(spark, output_dir)
        withdrawn = store(
            previously_withdrawn.rows.union(files.select("file_name")).distinct()
        )
        deliveries = without_files(
            read_deliveries(spark, folder, line_ids), previously_withdrawn
        )
        cleaned = refresh_from_validated(
            without_files(deliveries, withdrawn), output_dir
        ).clean.rows
        ratings = cleaned.selectExpr(
            "listing_id AS standing_id", "rating AS new_rating"
        )
        report = (
            _find_affected_tools(deliveries.records, withdrawn)
            .join(ratings, "standing_id", "left")
            .drop("standing_id")
        )
        published = publish(
            report, sibling_table_path(spark, output_dir, "withdrawal_report")
        )
        publish(
            withdrawn.rows, sibling_table_path(spark, output_dir, "withdrawn_files")
        )
        return published.rows


def _find_affected_tools(records: DataFrame, withdrawn: Stored) -> DataFrame:
    """Find tools whose first listing differs from their first non-withdrawn listing, in a single aggregation."""
    withdrawn_flags = withdrawn.narrowed(
        withdrawn.rows.withColumn("withdrawn", lit(True))
    )
    flagged = lookup_join(
        records, withdrawn_flags, ["file_name"], headroom=PER_FILE_HEADROOM
    )
    source = struct("line_id", "file_name")
    first_listings = flagged.groupBy("tool_name").agg(
        F.min(source).alias("old"),
        F.min(when(isnull("withdrawn"), source)).alias("new"),
    )
    # Removed tools use their old id as the join key: it matches nothing and avoids skew from null keys.
    return first_listings.filter("old IS DISTINCT FROM new").selectExpr(
        "old.*",
        "tool_name",
        "IF(new IS NULL, 'removed', 'replaced') AS outcome",
        "new.line_id AS new_line_id",
        "new.file_name AS new_file_name",
        "coalesce(new, old).line_id AS standing_id",
    )

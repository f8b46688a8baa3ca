"""Batch job that reads, validates and cleans the catalogue, then publishes it with its three marts.

The marts are written to the output directory and the clean table to its parent. Each table is only
replaced by a complete new version, so an interrupted run is safe to retry.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp, lit

from toolscape.catalog import COLUMN_TYPES, COLUMNS
from toolscape.operators.columns import require_columns, union_all
from toolscape.operators.expectations import SuiteResult
from toolscape.plans.cleaning import (
    FEATURES,
    CleaningCounts,
    clean_and_count,
    clean_catalog,
)
from toolscape.plans.deliveries import read_deliveries, without_files
from toolscape.plans.marts import build_all_marts
from toolscape.plans.quality import validate
from toolscape.plans.reports import headline_figures, largest_categories, tier_totals
from toolscape.session import run_concurrently
from toolscape.sources.csv import FileValidationResult, read_csv
from toolscape.sources.files import Folder
from toolscape.sources.parquet import (
    Published,
    publish,
    read_table_with_size,
    read_table,
)
from toolscape.sources.scratch import Stored, materialize, scratch_path, scratch_scope
from toolscape.sources.tables import create_small_table

log = logging.getLogger(__name__)

Writer = Callable[[DataFrame, str], Published]


@dataclass(frozen=True)
class RefreshResult:
    """Metrics and published tables from a refresh run. ``verdict`` is ``None`` if validation was skipped."""

    counts: CleaningCounts
    verdict: SuiteResult | None
    clean: Published
    marts: Mapping[str, Published]
    headline: Row
    top_categories: list[Row]
    tier_totals: list[Row]

    def log(self) -> None:
        log.info("Summary: %s", self.headline.asDict())
        for row in self.top_categories:
            log.info(
                "Category %d: %s, %d tools, rated %s",
                row.sort_no,
                row.category,
                row.tool_count,
                row.avg_rating,
            )
        for row in self.tier_totals:
            log.info(
                "Pricing tier %s: %d tools, %s%%",
                row.pricing_tier,
                row.tool_count,
                row.share_pct,
            )

    def to_table(self) -> DataFrame:
        """Return the run metrics as a single-row DataFrame for the run history table."""
        metrics = {
            "raw_rows bigint": self.counts.raw_rows,
            "rules_passed bigint": self.verdict and self.verdict.passed,
            "rules_failed bigint": self.verdict and self.verdict.failed,
            "overall_success boolean": self.verdict and self.verdict.success,
            "clean_rows bigint": self.clean.row_count,
            "category_rows bigint": self.marts["mart_category"].row_count,
            "pricing_rows bigint": self.marts["mart_pricing"].row_count,
            "feature_rows bigint": self.marts["mart_features"].row_count,
            "free_plan_pct double": self.headline.free_plan_pct,
            "avg_rating double": self.headline.avg_rating,
            "avg_features double": self.headline.avg_features,
            "top_category string": (
                self.top_categories[0].category if self.top_categories else None
            ),
        }
        return create_small_table(
            self.clean.rows.sparkSession, [list(metrics.values())], ", ".join(metrics)
        )

    def record(self, history_path: str) -> None:
        """Append the metrics, cleaning counts and a timestamp to a Parquet history table to help spot anomalies."""
        counts = {
            name: lit(count).cast("bigint")
            for name, count in asdict(self.counts).items()
        }
        run_metrics = self.to_table().withColumns(
            counts | {"finished_at": current_timestamp()}
        )
        run_metrics.write.parquet(history_path, mode="append")


def sibling_table_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of a non-mart table, stored in the parent of ``output_dir``."""
    return (Folder(spark, output_dir).parent / f"{name}.parquet").path


def clean_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the clean table for the marts in ``output_dir``."""
    return sibling_table_path(spark, output_dir, "catalog_clean")


def mart_path(output_dir: str, name: str) -> str:
    """Return the path of the named mart."""
    return f"{output_dir}/{name}.parquet"


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = COLUMNS,
    extra_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all columns of a catalogue CSV, adding each row's input position as ``listing_id``.

    Raises if a part file is missing any of ``required_columns``. Types of non-catalogue columns are
    inferred unless specified in ``extra_types``, e.g. ``{"zip code": "string"}``.
    """
    column_types = COLUMN_TYPES | {
        name: dtype
        for name, dtype in (extra_types or {}).items()
        if name not in COLUMNS
    }
    return read_csv(
        spark,
        path,
        column_types,
        required_columns,
        order_column="listing_id",
        reserved=FEATURES,
    )


def refresh_catalog(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    skip_validation: bool = False,
    write: Writer = publish,
    extra_types: Mapping[str, str] | None = None,
) -> RefreshResult:
    """Run a full refresh from a catalogue CSV.

    A missing, undecodable or unparsable input, or a missing column, raises before anything is written;
    failed rules only log warnings. ``skip_validation`` skips both the column check and the rules.
    Extra columns pass through to the clean table; ``extra_types`` overrides their inferred types.
    """
    with scratch_scope(spark):
        listings = read_catalog_csv(
            spark, input_path, () if skip_validation else COLUMNS, extra_types
        )
        return refresh_listings(listings, output_dir, skip_validation, write)


def refresh_from_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    line_ids: DataFrame | None = None,
) -> RefreshResult:
    """Run a full refresh from the files in ``input_dir``, excluding rejected and withdrawn files."""
    with scratch_scope(spark):
        deliveries = without_files(
            read_deliveries(spark, input_dir, line_ids),
            withdrawn_files(spark, output_dir),
        )
        return refresh_from_validated(deliveries, output_dir)


def refresh_from_validated(
    deliveries: FileValidationResult, output_dir: str
) -> RefreshResult:
    """Publish the ledger of all delivered files, then refresh from the records of the loaded files."""
    publish(
        deliveries.ledger,
        sibling_table_path(
            deliveries.ledger.sparkSession, output_dir, "delivery_ledger"
        ),
    )
    with scratch_scope(deliveries.ledger.sparkSession):
        listings = materialize(
            deliveries.records.selectExpr("line_id AS listing_id", *COLUMNS), dense=True
        )
        return refresh_listings(listings, output_dir)


def withdrawn_files(spark: SparkSession, output_dir: str) -> Stored:
    """Return the ``file_name`` of every delivery withdrawn from the marts in ``output_dir``."""
    try:
        return read_table_with_size(
            spark, sibling_table_path(spark, output_dir, "withdrawn_files")
        )
    except FileNotFoundError:
        return Stored(
            create_small_table(spark, [], "file_name string"), row_count=0, byte_count=0
        )


def refresh_listings(
    listings: DataFrame,
    output_dir: str,
    skip_validation: bool = False,
    write: Writer = publish,
) -> RefreshResult:
    """Run the refresh on typed listings, keeping the lowest ``listing_id`` for each duplicated name.

    ``listings`` is read several times, so it should be cheap to scan.
    """
    start_time = time.monotonic()
    spark = listings.sparkSession
    if not skip_validation:
        require_columns(listings, COLUMNS)

    def publish_clean() -> dict:
        with scratch_scope(spark):
            clean, counts = clean_and_count(listings)
            return {
                "clean": write(clean, clean_path(spark, output_dir)),
                "counts": counts,
            }

    # Failed rules only warn, so validation need not block cleaning. Each stage's jobs read one table concurrently.
    log.info("Cleaning the listings")
    validation_task = (
        partial(validate, listings.select(*COLUMNS))
        if not skip_validation
        else lambda: None
    )
    outputs = run_concurrently(
        spark, {"verdict": validation_task, "cleaning": publish_clean}
    )
    outputs |= outputs.pop("cleaning")
    log.info("Building the marts")
    clean = outputs["clean"].rows
    clean_table_tasks = {
        "marts": partial(_publish_marts, clean, output_dir, write),
        "headline": headline_figures(clean).first,
    }
    outputs |= run_concurrently(spark, clean_table_tasks)
    mart_report_tasks = {
        "top_categories": largest_categories(outputs["marts"]["mart_category"].rows)
        .filter("in_summary")
        .collect,
        "tier_totals": tier_totals(outputs["marts"]["mart_pricing"].rows).collect,
    }
    result = RefreshResult(**outputs, **run_concurrently(spark, mart_report_tasks))
    result.log()
    log.info("Refreshed in %.1f s", time.monotonic() - start_time)
    return result


def rebuild_marts(spark: SparkSession, output_dir: str) -> dict[str, Published]:
    """Rebuild and publish the three marts from the stored clean table, without reading the source."""
    return _publish_marts(
        read_table(spark, clean_path(spark, output_dir)), output_dir, publish
    )


def _publish_marts(
    clean: DataFrame, output_dir: str, write: Writer
) -> dict[str, Published]:
    with scratch_scope(clean.sparkSession):
        marts = build_all_marts(clean)
        return {
            name: write(mart.orderBy("sort_no"), mart_path(output_dir, name))
            for name, mart in marts.items()
        }


def build_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table, build the marts from it alone, and return the union of the published marts."""
    root_dir = output_dir or scratch_path(spark)
    clean_catalog(spark, data_dir, root_dir)
    all_marts = union_all(
        mart.rows.withColumn("mart", lit(name))
        for name, mart in rebuild_marts(spark, f"{root_dir}/marts").items()
    )
    group_name = coalesce("category", "vertical").alias("group_name")
    return all_marts.select(
        "mart",
        "sort_no",
        group_name,
        "pricing_tier",
        "tool_count",
        "avg_rating",
        "avg_features",
    )

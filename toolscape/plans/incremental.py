"""Maintain marts incrementally from the update feed, with results identical to a full rebuild.

A mart is derived from its aggregate state (``tally``): additive counts and sums over the current listings.
Each batch retracts the contributions of the rows it replaces and adds those of its new rows, so the full
catalogue is never re-aggregated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, zeroifnull

from toolscape.catalog import HIGHEST_PRICE, STARTING_PRICE
from toolscape.functions.numeric import (
    percent_of,
    round_half_even,
    round_statistic,
    to_wide_count,
)
from toolscape.operators.columns import fill_constants, union_all, drop_null_rows
from toolscape.operators.grouping import summarise
from toolscape.operators.quantiles import exact_quantiles, get_column_stat
from toolscape.operators.ranking import with_row_number
from toolscape.plans.cleaning import CONSTANT_FILLS, with_price_features
from toolscape.plans.marts import category_sort_order
from toolscape.plans.merging import CurrentCatalog
from toolscape.plans.updates import split_by_arrival
from toolscape.sources.batches import SEED_BATCH, BatchTable
from toolscape.sources.parquet import publish, read_table
from toolscape.sources.scratch import materialize, scratch_path, scratch_scope
from toolscape.sources.tables import load_raw_table


@dataclass(frozen=True)
class IncrementalMartSpec:
    """Definition of an incrementally maintained mart.

    ``parts`` converts listings with a ``sign`` column into deltas: ``keys``, a signed count ``rows`` and any
    other signed measures. ``finish`` builds the mart from the summed deltas.
    """

    name: str
    keys: Sequence[str]
    parts: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


class IncrementalMartUpdater:
    """Maintains the current catalogue, the aggregate state and a published mart in one directory.

    A batch's aggregate state is committed last and marks the batch as applied. After an interruption at
    any point, reapplying the batch completes the remaining steps.
    """

    def __init__(self, spark: SparkSession, folder: str, mart: IncrementalMartSpec):
        self._spark = spark
        self._mart = mart
        self._mart_path = f"{folder}/{mart.name}.parquet"
        self._catalog = CurrentCatalog(spark, f"{folder}/catalog")
        self._tallies = BatchTable(spark, f"{folder}/tallies")

    def start(self, listings: DataFrame) -> None:
        """Seed the catalogue and publish the initial mart, unless already initialised."""
        if not self._tallies.batch_ids():
            self._catalog.seed(listings)
            self._advance(
                SEED_BATCH,
                [self._mart.parts(self._catalog.read().withColumn("sign", lit(1)))],
            )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Merge a batch and republish the mart, skipping batches that were already applied."""
        if batch_id <= max(self._tallies.batch_ids(), default=SEED_BATCH):
            return
        if not self._tallies.has(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id} cannot be applied before its predecessor"
            )
        with scratch_scope(self._spark):
            self._catalog.merge(batch_id, updates)
        self._advance(
            batch_id,
            [
                self._tallies.read([batch_id - 1]),
                self._mart.parts(self._catalog.changes(batch_id)),
            ],
        )
        self._tallies.discard(batch_id - 1)

    def read(self) -> DataFrame:
        """Read the latest published mart."""
        return read_table(self._spark, self._mart_path)

    def _advance(self, batch_id: int, contributions: list[DataFrame]) -> None:
        unioned = union_all(contributions)
        sums = (
            F.sum(name).alias(name)
            for name in unioned.columns
            if name not in self._mart.keys
        )
        state = unioned.groupBy(*self._mart.keys).agg(*sums).filter(col("rows") != 0)
        self._tallies.append(batch_id, state, before_commit=self._publish)

    def _publish(self, tally: DataFrame) -> None:
        with scratch_scope(self._spark):
            publish(self._mart.finish(tally), self._mart_path)


_MEDIAN_COLUMNS = (STARTING_PRICE, HIGHEST_PRICE, "rating")


def _build_category_deltas(signed: DataFrame) -> DataFrame:
    """Build per-category deltas for totals by vertical and for frequencies of non-null prices and ratings.

    Median imputation is deferred until the mart is finalised, since any batch may change the medians.
    """
    tools = with_price_features(
        fill_constants(signed, CONSTANT_FILLS), "is_freemium"
    ).withColumnRenamed("sign", "rows")
    widened = tools.withColumns(
        {name: to_wide_count(col(name)) for name in ("features_count", "plan_count")}
    )
    total_deltas = widened.selectExpr(
        "category",
        "vertical",
        "rows",
        "rows AS tools",
        "IF(tool_name IS NULL, 0, rows) AS named",
        "IF(free_plan, rows, 0) AS free",
        "IF(is_freemium, rows, 0) AS freemium",
        "IF(rating IS NULL, rows, 0) AS unrated",
        "rows * features_count AS features",
        "rows * plan_count AS plans",
    )
    frequency_deltas = (
        drop_null_rows(tools, name).select("category", name, "rows")
        for name in _MEDIAN_COLUMNS
    )
    return union_all([total_deltas, *frequency_deltas])


def _finalise_category_mart(tally: DataFrame) -> DataFrame:
    overall_state = tally.withColumn("category", lit(None))
    median_input = union_all([drop_null_rows(tally, "category"), overall_state])
    medians = materialize(
        exact_quantiles(
            median_input, ["category"], _MEDIAN_COLUMNS, {"median": 0.5}, "rows"
        )
    )
    overall_medians = {
        row.column_name: row.median
        for row in medians.filter(isnull("category")).collect()
    }

    total_tools = F.sum("tools")
    rating_sum = zeroifnull(expr("sum(rating * rows)")) + F.sum("unrated") * lit(
        overall_medians.get("rating")
    )
    # Imputing with a category's own median does not change that median, so there is no need to recompute it.
    median_highest = coalesce(
        get_column_stat(HIGHEST_PRICE, "median"),
        lit(overall_medians.get(HIGHEST_PRICE, 0.0)),
    )
    mart = summarise(
        union_all([tally, medians]),
        ["category"],
        tool_count=F.sum("named"),
        free_plan_pct=round_half_even(percent_of(F.sum("free"), total_tools), 1),
        avg_rating=round_statistic(rating_sum / total_tools, 3),
        median_starting_price=get_column_stat(STARTING_PRICE, "median"),
        median_highest_price=median_highest,
        avg_features=round_half_even(F.sum("features").cast("double") / total_tools, 1),
        avg_plan_count=round_half_even(F.sum("plans").cast("double") / total_tools, 1),
        freemium_pct=round_half_even(percent_of(F.sum("freemium"), total_tools), 1),
        dominant_vertical=expr(
            "min_by(vertical, struct(-tools, vertical)) FILTER (WHERE vertical IS NOT NULL)"
        ),
    )
    return with_row_number(mart, category_sort_order()).orderBy("sort_no")


CATEGORY_MART = IncrementalMartSpec(
    "mart_category",
    ("category", "vertical", *_MEDIAN_COLUMNS),
    _build_category_deltas,
    _finalise_category_mart,
)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply the stored update feed to the category mart in batches and return the latest published mart.

    Rerunning with the same ``output_dir`` after an interruption resumes from the first unapplied batch.
    """
    updater = IncrementalMartUpdater(
        spark, output_dir or scratch_path(spark), CATEGORY_MART
    )
    updater.start(load_raw_table(spark, data_dir, "listings"))
    for batch_id, batch in enumerate(
        split_by_arrival(load_raw_table(spark, data_dir, "listing_updates"), batches)
    ):
        updater.apply(batch_id, batch)
    return updater.read()

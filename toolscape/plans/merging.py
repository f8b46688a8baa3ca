"""Merge batches from the update feed into the stored catalogue, either insert-only or as an upsert.

Merges are atomic and idempotent: replaying a batch, under the same batch ID or a new one, has no
effect.
"""

from pyspark.sql import DataFrame, SparkSession

from toolscape.catalog import COLUMNS
from toolscape.operators.columns import nan_as_null
from toolscape.operators.dedup import first_per_key, deduplicate_wide_rows
from toolscape.operators.joins import join_one_to_one
from toolscape.plans.updates import ARRIVAL_ORDER, filter_valid_updates
from toolscape.sources.keyed import BucketedKeyedTable
from toolscape.sources.scratch import scratch_scope, store

_CATALOG_SOURCE_EXPRS = ("'catalog' AS source", "listing_id AS source_id")
_FEED_SOURCE_EXPRS = ("'update' AS source", "update_id AS source_id")


class FirstSeenCatalog:
    """Insert-only catalogue that keeps the first listing seen for each tool name."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BucketedKeyedTable(spark, path, ["tool_name"])

    def seed(self, listings: DataFrame) -> None:
        """Seed the table with the deduplicated listings if it does not exist yet."""
        _seed_if_missing(self._table, listings)

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Insert the first update for each new name. The lookup of existing names is pruned by the batch's keys."""
        keys = ["tool_name"]
        incoming = store(
            first_per_key(nan_as_null(updates), keys, ARRIVAL_ORDER).selectExpr(
                *_FEED_SOURCE_EXPRS, *COLUMNS
            )
        )
        existing_names = self._table.lookup(incoming).select(keys)
        self._table.put(
            batch_id, join_one_to_one(incoming.rows, existing_names, keys, "anti")
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CurrentCatalog:
    """Catalogue that keeps the most recently observed listing for each tool name, regardless of batch order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BucketedKeyedTable(spark, path, ["tool_name"])

    def seed(self, listings: DataFrame) -> None:
        """Seed the table with the deduplicated listings if it does not exist yet."""
        _seed_if_missing(
            self._table, listings, "CAST(NULL AS TIMESTAMP) AS observed_at"
        )

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert the latest update for each name if it is newer than the stored row. Nulls sort as oldest."""
        incoming = filter_valid_updates(updates).selectExpr(
            *_FEED_SOURCE_EXPRS, "observed_at", *COLUMNS
        )
        self._table.merge(batch_id, incoming, ["observed_at", "source_id"])

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog, with ``sign`` 1 for rows it wrote and -1 for rows it replaced."""
        return self._table.changes(batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def _seed_if_missing(
    table: BucketedKeyedTable, listings: DataFrame, *extra_exprs: str
) -> None:
    if not table.exists():
        with scratch_scope(listings.sparkSession):
            tools = deduplicate_wide_rows(
                nan_as_null(listings), ["tool_name"], ["listing_id"]
            )
            table.seed(tools.selectExpr(*_CATALOG_SOURCE_EXPRS, *extra_exprs, *COLUMNS))

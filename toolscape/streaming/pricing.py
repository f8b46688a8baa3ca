"""Streaming jobs that track products across pricing tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from toolscape.catalog import STARTING_PRICE
from toolscape.functions.numeric import magnitude, to_wide_count
from toolscape.operators.columns import fill_constants, union_all, drop_null_rows
from toolscape.operators.dedup import last_per_key
from toolscape.operators.grouping import share_of_group, summarise
from toolscape.operators.ranking import max_before, with_running
from toolscape.plans.cleaning import CONSTANT_FILLS
from toolscape.plans.incremental import IncrementalMartUpdater, IncrementalMartSpec
from toolscape.plans.marts import pricing_tier, with_pricing_tier
from toolscape.plans.updates import ARRIVAL_ORDER, filter_valid_updates
from toolscape.sources.batches import BatchTable
from toolscape.sources.keyed import BucketedKeyedTable
from toolscape.sources.scratch import materialize, scratch_path, store
from toolscape.sources.tables import load_raw_table
from toolscape.streaming.feed import StreamJob, replay_feed


def _build_pricing_contributions(signed: DataFrame) -> DataFrame:
    """Build each listing's signed contribution to the pricing totals.

    Prices are summed per order of magnitude, so retracting a very large one leaves no floating-point error behind.
    """
    tools_df = with_pricing_tier(
        drop_null_rows(fill_constants(signed, CONSTANT_FILLS), "tool_name", "vertical")
    )
    sign = col("sign")
    return tools_df.select(
        "vertical",
        "pricing_tier",
        magnitude(col(STARTING_PRICE)).alias("magnitude"),
        sign.alias("rows"),
        (sign * to_wide_count(col("features_count"))).alias("features"),
        (sign * col(STARTING_PRICE)).alias("prices"),
    )


def _build_pricing_mart(tally: DataFrame) -> DataFrame:
    keys = ["vertical", "pricing_tier"]
    tool_count = F.sum("rows")
    avg_exprs = {
        "avg_features": F.sum("features").cast("double") / tool_count,
        "avg_starting_price": F.sum("prices") / tool_count,
    }
    share = share_of_group("tool_count", ["vertical"]).alias("share_pct")
    return summarise(tally, keys, tool_count=tool_count, **avg_exprs).select(
        *keys, "tool_count", share, *avg_exprs
    )


LIVE_PRICING_MART = IncrementalMartSpec(
    "live_pricing",
    ("vertical", "pricing_tier", "magnitude"),
    _build_pricing_contributions,
    _build_pricing_mart,
)


class LivePricingMartJob(StreamJob):
    """Republishes each vertical's pricing tiers after every batch, starting from the given listings."""

    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        self._keeper = IncrementalMartUpdater(spark, folder, LIVE_PRICING_MART)
        self._keeper.start(listings)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._keeper.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._keeper.read()


class TierAlertsJob(StreamJob):
    """Appends an alert whenever a product's latest listing changes its pricing tier.

    An update is stale if one received earlier has a later ``observed_at``. Each update is therefore compared
    with the latest, by ``NEWNESS``, of those received before it. This running maximum can be computed
    across many tasks, whereas per-key state would send all of a hot key's rows in a batch to one task.
    """

    NEWNESS = ("observed_at", *ARRIVAL_ORDER)
    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._alerts = BatchTable(spark, f"{folder}/tier_alerts")
        self._newest = BucketedKeyedTable(
            spark, f"{folder}/newest_prices", ["tool_name"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_updates(stream_df).select(
            "tool_name", *self.NEWNESS, zeroifnull(STARTING_PRICE).alias("price")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._newest.has(batch_id):
            return
        batch_latest = store(last_per_key(batch_df, ["tool_name"], self.NEWNESS))
        state_df = (
            materialize(self._newest.lookup(batch_latest))
            if self._newest.exists()
            else batch_df.limit(0)
        )
        # Write the alerts first: a retry can recompute them only while the state is unchanged.
        self._alerts.append(batch_id, self._tier_changes(state_df, batch_df))
        self._newest.put(
            batch_id,
            last_per_key(
                union_all([state_df, batch_latest.rows]), ["tool_name"], self.NEWNESS
            ),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _tier_changes(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        current = struct(*self.NEWNESS, "price")
        previous = col("previous")
        # Deduplicate first: duplicates of an update tie on the sort key, so they cannot be split across slices.
        deduped_df = batch_df.distinct()
        timeline_df = union_all(
            [
                state_df.withColumn("is_new", lit(False)),
                deduped_df.withColumn("is_new", lit(True)),
            ]
        )
        with_previous_df = with_running(
            timeline_df,
            ["tool_name"],
            ["is_new", *ARRIVAL_ORDER],
            previous=max_before(current),
        )
        # A row redelivered in a later batch equals the original, so the strict comparison drops it like a stale row.
        accepted_df = with_previous_df.filter(current > previous)
        return accepted_df.select(
            "update_id",
            "tool_name",
            "observed_at",
            pricing_tier(previous["price"]).alias("old_tier"),
            pricing_tier(col("price")).alias("new_tier"),
            previous["price"].alias("old_price"),
            col("price").alias("new_price"),
        ).filter("old_tier != new_tier")


def stream_pricing_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed and return the resulting live pricing mart."""
    listings_df = load_raw_table(spark, data_dir, "listings")
    return replay_feed(
        LivePricingMartJob(spark, output_dir or scratch_path(spark), listings_df),
        data_dir,
    )


def stream_tier_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed and return the pricing tier change alerts."""
    return replay_feed(
        TierAlertsJob(spark, output_dir or scratch_path(spark)), data_dir
    )

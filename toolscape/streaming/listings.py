"""Streaming jobs that emit listings: the first per tool name, or every update after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from toolscape.catalog import COLUMNS, HIGHEST_PRICE
from toolscape.operators.dedup import first_per_key
from toolscape.plans.cleaning import FrozenCleaning, load_tools
from toolscape.plans.updates import ARRIVAL_ORDER
from toolscape.sources.batches import BatchTable
from toolscape.sources.scratch import scratch_path
from toolscape.streaming.feed import DeduplicatedStreamJob, StreamJob, replay_feed


class FirstListingsJob(StreamJob):
    """Appends only the first update received for each tool name.

    ``dropDuplicates`` would keep an arbitrary row of a batch and send all rows of a hot key to one task. An
    aggregation avoids both problems. It emits every name in the batch; a name is new if its
    minimum and maximum batch times are equal.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._output = BatchTable(spark, f"{folder}/first_listings")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        updates_df = stream_df.select(
            "update_id",
            "received_at",
            *COLUMNS,
            current_timestamp().alias("batch_time"),
        )
        earliest_df = first_per_key(
            updates_df,
            ["tool_name"],
            ARRIVAL_ORDER,
            is_new=F.min("batch_time") == F.max("batch_time"),
        )
        return earliest_df.filter("is_new").drop("is_new", "batch_time")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._output.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._output.read()


class CleanUpdatesJob(DeduplicatedStreamJob):
    """Appends every update once, cleaned with the statistics that ``FrozenCleaning.save`` wrote to ``model_path``."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self._cleaning = FrozenCleaning.load(spark, model_path)
        self._output = BatchTable(spark, f"{folder}/clean_updates")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("update_id", "received_at", *COLUMNS)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._output.append(batch_id, self._cleaning.clean(batch_df))

    def result(self) -> DataFrame:
        return self._output.read()


def stream_first_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed and return the first listing received for each tool name."""
    return replay_feed(
        FirstListingsJob(spark, output_dir or scratch_path(spark)), data_dir
    )


def stream_clean_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed and clean it with medians and tier boundaries precomputed from the catalogue."""
    folder = output_dir or scratch_path(spark)
    model_path = f"{folder}/frozen_cleaning.parquet"
    FrozenCleaning.save(
        load_tools(
            spark, data_dir, ["category", HIGHEST_PRICE, "rating", "features_count"]
        ),
        model_path,
    )
    return replay_feed(CleanUpdatesJob(spark, folder, model_path), data_dir)

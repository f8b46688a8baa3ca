"""Read the update feed as a stream and run streaming jobs on it."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from toolscape.catalog import COLUMN_TYPES
from toolscape.functions.dates import utc_day
from toolscape.operators.columns import nan_as_null
from toolscape.plans.updates import MAX_DELAY_HOURS, delay_hours, split_by_arrival
from toolscape.sources.batches import BatchTable, DatePartitionedTable
from toolscape.sources.scratch import materialize, scratch_path, scratch_scope
from toolscape.sources.tables import load_raw_table

FEED_TYPES = {
    "update_id": "bigint",
    "observed_at": "timestamp",
    "received_at": "timestamp",
    **COLUMN_TYPES,
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one folder.

    On restart, Spark replays the last uncommitted micro-batch with the same batch ID. ``write``
    is idempotent per batch ID, so no row is lost or duplicated.
    """

    output_mode = "append"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, where Spark manages the state."""
        return stream_df

    def land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Make a micro-batch safe to read repeatedly, materializing it if the query is stateful.

        Evaluating it commits the query's state, so that must happen exactly once, even on replay. It is read
        back in the job's own session, because adaptive execution is disabled in a stateful query's session.
        """
        if not self.keeps_state:
            return batch_df
        path = scratch_path(self.spark)
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` goes to ``DataStreamWriter.trigger`` (default: ``availableNow``)."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger or {"availableNow": True})
            .foreachBatch(self._take_batch)
            .start()
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write(self.land(batch_df, batch_id), batch_id)


class DeduplicatedStreamJob(StreamJob):
    """A job that passes each update to ``write`` once, however late or out of order it or its duplicates arrive.

    Duplicates share the same ``received_at``, so seen IDs are partitioned by received date and each batch is
    deduplicated against its own dates only. Spark keeps no state, and no watermark can drop a row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = DatePartitionedTable(spark, f"{folder}/seen_updates")

    def land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        updates_df = materialize(batch_df.dropDuplicates(["update_id"]))
        received_day = unix_date(utc_day("received_at")).alias("day")
        batch_days = self._seen.append(
            batch_id, updates_df.select("update_id", received_day)
        )
        if batch_days:
            seen_df = self._seen.read(batch_days).filter(col("batch") < batch_id)
            updates_df = updates_df.join(seen_df, "update_id", "anti")
        return updates_df.drop("received_at")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream updates from the Parquet files that arrive in a folder or its subfolders."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in FEED_TYPES.items())
    return nan_as_null(
        spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)
    )


def filter_on_time_updates(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop late updates based on each row's own delay, and select the ID, both timestamps and ``columns``."""
    return feed_df.filter(delay_hours() <= MAX_DELAY_HOURS).select(
        "update_id", "received_at", "observed_at", *columns
    )


def replay_feed(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Backfill a job from a data folder's stored feed, and return its result.

    The feed is written to the job's inbox one batch at a time. As in a scheduled run, the job processes
    each batch, stops, and resumes from its checkpoint for the next.
    """
    inbox_path = f"{job.folder}/inbox"
    updates_df = load_raw_table(job.spark, data_dir, "listing_updates")
    for batch_id, batch_df in enumerate(split_by_arrival(updates_df, num_batches)):
        BatchTable(job.spark, inbox_path).append(batch_id, batch_df)
        job.start(read_feed(job.spark, inbox_path)).awaitTermination()
    return job.result()

"""Append-only tables with idempotent writes by batch id, so a failed batch can be retried safely."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from toolscape.sources.files import Folder

# Batch id reserved for a table's initial rows; regular batch ids start at 0.
SEED_BATCH = -1


class BatchTable:
    """An append-only Parquet table with one ``batch=N`` partition per batch, each committed by a single rename."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._schema: StructType | None = None
        self._written_here: set[int] = set()

    def batch_ids(self) -> list[int]:
        return list_partition_values(self._folder, "batch")

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write a batch unless one with this id already exists.

        ``before_commit`` is called with the staged rows. If it raises, the batch is not committed.
        """
        if self.has(batch_id):
            return
        with self._batch(batch_id).staged() as staged:
            df.write.parquet(staged.path, compression="snappy")
            if before_commit:
                before_commit(
                    self._folder.spark.read.schema(df.schema).parquet(staged.path)
                )
        self._schema = df.schema
        self._written_here.add(batch_id)

    def discard(self, batch_id: int) -> None:
        """Delete a superseded batch, but only if this instance wrote it."""
        if batch_id in self._written_here:
            self._written_here.remove(batch_id)
            self._batch(batch_id).remove()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(batch_ids).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like ``read``, but include each row's batch id in the ``batch`` column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            raise FileNotFoundError(f"No batches at {self._folder.path}")
        reader = self._folder.spark.read.option("basePath", self._folder.path)
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.parquet(
            *(self._batch(batch_id).path for batch_id in selected_ids)
        )

    def _batch(self, batch_id: int) -> Folder:
        return self._folder / f"batch={batch_id}"


class DatePartitionedTable:
    """An append-only Parquet table partitioned as ``day=D/batch=N``, so reads scan only the requested days.

    Days are stored as epoch days because a sender's clock may report a date at the limit of Python's date range.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def append(self, batch_id: int, df: DataFrame) -> list[int]:
        """Write a batch, skipping day partitions committed by an earlier attempt, and return all its days."""
        with self._folder.temporary_child("_staging") as staging:
            staged = staging / "rows"
            df.hint("rebalance", "day").write.partitionBy("day").parquet(
                staged.path, compression="snappy"
            )
            days = list_partition_values(staged, "day")
            for day in days:
                if not (
                    target := self._folder / f"day={day}/batch={batch_id}"
                ).exists():
                    (staged / f"day={day}").move_to(target)
        return days

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the given days, including the ``day`` and ``batch`` columns. At least one day must have data."""
        folders = (self._folder / f"day={day}" for day in days)
        reader = self._folder.spark.read.option("basePath", self._folder.path)
        return reader.parquet(*(folder.path for folder in folders if folder.exists()))


def list_partition_values(folder: Folder, column: str) -> list[int]:
    """Return the sorted integer values of a folder's ``<column>=<value>`` partitions."""
    return sorted(
        int(entry.split("=")[1])
        for entry in folder.entries()
        if entry.startswith(f"{column}=")
    )

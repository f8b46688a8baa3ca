"""Ingest CSV deliveries as they arrive in a watched folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from toolscape.catalog import COLUMN_TYPES
from toolscape.operators.grouping import summarise
from toolscape.plans.deliveries import log_refusals, unread_files
from toolscape.sources.batches import BatchTable
from toolscape.sources.csv import validate_scanned_files
from toolscape.sources.lines import scan_lines, with_serial_number
from toolscape.sources.tables import create_small_table
from toolscape.streaming.feed import StreamJob


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files arriving in a folder, regardless of file age. Files must be moved in atomically."""
    return scan_lines(spark.readStream.option("maxFileAge", "36500d"), folder)


class FileIngest(StreamJob):
    """Appends the records of each valid file to ``landing``, and every file's status to ``ledger``.

    ``line_id`` orders records within a batch. Empty and hidden files produce no lines in the stream, so
    each batch also lists the watched folder ``source`` and records any that are not yet in the ledger.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str, source: str):
        super().__init__(spark, folder)
        self._source = source
        self.landing = BatchTable(spark, f"{folder}/landing")
        self.ledger = BatchTable(spark, f"{folder}/ledger")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_scanned_files(with_serial_number(batch_df), COLUMN_TYPES)
        skipped_df = unread_files(self.spark, self._source)
        if self.ledger.batch_ids():
            skipped_df = skipped_df.join(self.ledger.read(), "file_name", "anti")
        self.landing.append(batch_id, validated.records.drop("line_no"))
        self.ledger.append(
            batch_id,
            validated.ledger.unionByName(skipped_df),
            before_commit=log_refusals,
        )

    def result(self) -> DataFrame:
        """Return each file's status, with its row count and distinct tool name count from the landing table."""
        if not self.ledger.batch_ids():
            return create_small_table(
                self.spark,
                [],
                "file_name string, status string, rows_landed bigint, name_count bigint",
            )
        counts_df = summarise(
            self.landing.read(),
            ["file_name"],
            rows_landed=count("*"),
            name_count=count_distinct("tool_name"),
        )
        return (
            self.ledger.read()
            .select("file_name", "status")
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )

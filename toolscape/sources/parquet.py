"""Read and publish Parquet tables, replacing a table only once its new version is fully written.

A table is a plain folder of Snappy-compressed Parquet files that any reader can open. A new version is
staged next to it and renamed into place. The replaced version is archived under ``_previous`` in the
same parent folder, where cleanup is left to the storage's retention policy. The swap is skipped
if the data is unchanged, so a rerun or restart does not create a duplicate backup.
"""

import logging
import math
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from toolscape.sources.files import Folder
from toolscape.sources.scratch import Stored, measure_table_size

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Published:
    """A table read back after a successful write, with its row count and size on disk."""

    rows: DataFrame
    row_count: int
    byte_count: int


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, or raise ``FileNotFoundError``."""
    return spark.read.parquet(_resolve_table_folder(Folder(spark, path)).path)


def read_table_with_size(spark: SparkSession, path: str) -> Stored:
    """Read a table and measure its size, for use as a lookup table."""
    return measure_table_size(read_table(spark, path))


def publish(df: DataFrame, path: str) -> Published:
    """Create or overwrite a table. On failure, keep the old version, remove the staged files and raise."""
    spark = df.sparkSession
    observation = Observation()
    target = Folder(spark, path)
    with target.parent.temporary_child("_staging") as staging_dir:
        staged = staging_dir / "table"
        df.observe(observation, count("*").alias("rows")).write.parquet(
            staged.path, compression="snappy"
        )
        _replace_with_staged(staged, target)
    published = Published(
        spark.read.schema(df.schema).parquet(target.path),
        observation.get["rows"],
        target.byte_count(),
    )
    log.info(
        "Published %s: %d rows, %d bytes",
        target.path,
        published.row_count,
        published.byte_count,
    )
    return published


def publish_partitions(
    df: DataFrame, path: str, partition_column: str, partition_values: list[str]
) -> None:
    """Overwrite the listed partitions of a table, leaving all other partitions untouched.

    A listed value with no rows is written as an empty partition, so that its stale rows are removed.
    """
    table = Folder(df.sparkSession, path)
    with table.temporary_child("_staging") as staging_dir:
        staged = staging_dir / "table"
        df.write.partitionBy(partition_column).parquet(
            staged.path, compression="snappy"
        )
        for value in partition_values:
            partition = staged / f"{partition_column}={value}"
            if not partition.exists():
                df.drop(partition_column).limit(0).write.parquet(partition.path)
            _replace_with_staged(partition, table / partition.name)


def _replace_with_staged(staged: Folder, target: Folder) -> None:
    backup = _get_backup_folder(target)
    _archive_backup(backup, target)
    if target.exists():
        if _tables_equal(staged, target):
            return
        target.move_to(backup)
    try:
        staged.move_to(target)
    except Exception:
        if backup.exists():
            backup.move_to(target)
        raise
    _archive_backup(backup, target)


def _tables_equal(staged: Folder, target: Folder) -> bool:
    """Check whether two versions have the same schema and rows. Data is read only if their sizes are within 1%."""
    if not math.isclose(staged.byte_count(), target.byte_count(), rel_tol=0.01):
        return False
    try:
        return _digest(staged) == _digest(target)
    except (Py4JJavaError, PySparkException):
        log.warning("Could not compare %s with its new version", target.path)
        return False


def _digest(folder: Folder) -> tuple:
    """Return the schema and the sum of row hashes. ``xxhash64`` skips nulls, so each row's JSON is hashed too."""
    df = folder.spark.read.parquet(folder.path)
    row = struct("*")
    return (
        df.schema,
        df.agg(F.sum(xxhash64(row, to_json(row)).cast("decimal(38,0)"))).first(),
    )


def _get_backup_folder(target: Folder) -> Folder:
    """Return the folder that holds the old version between the two renames of a swap."""
    return target.parent / f"_previous/{target.name}/outgoing"


def _archive_backup(backup: Folder, target: Folder) -> None:
    """Move the backup to a timestamped folder once the new version is in place."""
    if backup.exists() and target.exists():
        backup.move_to(backup.parent / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")


def _resolve_table_folder(target: Folder) -> Folder:
    """Return the table's folder, falling back to its backup if a swap is in progress or was interrupted."""
    if target.exists():
        return target
    backup = _get_backup_folder(target)
    if backup.exists():
        return backup
    raise FileNotFoundError(f"No table at {target.path}")

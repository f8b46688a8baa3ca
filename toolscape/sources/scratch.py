"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives the loss of any executor, lets each reader prune columns,
and has a size that can be checked before a broadcast.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from toolscape.limits import small_table_bytes
from toolscape.sources.files import Folder

log = logging.getLogger(__name__)

# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)
_process_folders: dict[str, Folder] = {}
_process_exit_stack = ExitStack()


@dataclass(frozen=True)
class Stored:
    """A DataFrame stored on disk, with upper bounds on its row count and in-memory size in bytes."""

    rows: DataFrame
    row_count: int
    byte_count: int

    @property
    def is_small(self) -> bool:
        return self.byte_count <= small_table_bytes(self.rows.sparkSession)

    def narrowed(self, subset_df: DataFrame) -> "Stored":
        """Wrap a subset of this table, reusing the same size bounds."""
        return replace(self, rows=subset_df)


def store(df: DataFrame) -> Stored:
    """Materialize a DataFrame and measure its size in the same pass."""
    observation = Observation()
    stored = Stored(
        materialize(df.observe(observation, *_build_size_aggregates(df))),
        **observation.get,
    )
    log.debug(
        "Stored %d rows and %d bytes of %s",
        stored.row_count,
        stored.byte_count,
        df.columns,
    )
    return stored


def measure_table_size(df: DataFrame) -> Stored:
    """Measure the row count and in-memory size of a table that is already on disk."""
    return Stored(df, *df.agg(*_build_size_aggregates(df)).first())


def materialize(df: DataFrame, dense: bool = False) -> DataFrame:
    """Write a DataFrame to scratch and read it back for reuse. ``dense`` uses zstd, which suits text-heavy data."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd" if dense else None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the process, exits."""
    folder = _scope.get() or _get_process_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate results on exit. DataFrames that depend on them become unusable."""
    with Folder(spark, _get_shared_root(spark)).temporary_child("toolscape") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _build_size_aggregates(df: DataFrame) -> list[Column]:
    field_sizes = (
        _build_byte_size_sql(_quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    row_bytes = " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_sizes])
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS byte_count"),
    ]


def _build_byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's uncompressed size: an eight-byte slot plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _build_byte_size_sql(
                        f"{expr}.{_quote_identifier(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _build_byte_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        return f"16 + coalesce(aggregate({expr}, 0L, (n, item) -> n + {_build_byte_size_sql('item', data_type.elementType)}), 0)"
    return "8"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@atexit.register
def _cleanup_process_folders() -> None:
    """Delete the scratch folders at exit. If the JVM has already stopped, they remain like any other checkpoint."""
    with suppress(Py4JError, OSError):
        _process_exit_stack.close()


def _get_process_folder(spark: SparkSession) -> Folder:
    root = _get_shared_root(spark)
    if root not in _process_folders:
        _process_folders[root] = _process_exit_stack.enter_context(
            Folder(spark, root).temporary_child("toolscape")
        )
    return _process_folders[root]


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_mode_root()


@cache
def _get_local_mode_root() -> str:
    return "file:" + _process_exit_stack.enter_context(
        tempfile.TemporaryDirectory(prefix="toolscape-")
    )

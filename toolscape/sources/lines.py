"""Read text files as a DataFrame of lines. Files of any size are split and read in parallel.

A line's position consists of its ``_file``, the ``_block`` (input split) that one task read, and a
``_serial`` that increases within the block. Positions are comparable only within a single scan, since
another scan may split the files differently.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from toolscape.functions.text import natural_sort_key
from toolscape.operators.joins import lookup_join
from toolscape.sources.files import Folder
from toolscape.sources.scratch import materialize

POSITION_COLUMNS = ("_file", "_block", "_serial")
# A table with one row per file or block is no larger than the split list Spark already holds. It is safe to sort
# in a single task, and to broadcast at this multiple of the usual size limit to avoid shuffling the lines.
PER_FILE_HEADROOM = 8


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files in a folder, as numbered lines."""
    return number_lines(scan_input(spark, path)).drop("after_header")


def scan_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as lines with position columns. Raise ``FileNotFoundError`` if the path is missing."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"No input at {path}")
    return with_serial_number(scan_lines(spark.read, path))


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, separator: str | None = None
) -> DataFrame:
    """Read lines with their file and block, as a batch or a stream. By default LF, CRLF and CR each end a line."""
    return reader.text(str(path), lineSep=separator).selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "value AS line_text",
    )


def with_serial_number(lines_df: DataFrame) -> DataFrame:
    """Add the ``_serial`` position column. Must be applied before any shuffle."""
    return lines_df.withColumn("_serial", monotonically_increasing_id())


def number_lines(lines_df: DataFrame, keep_text: bool = True) -> DataFrame:
    """Materialize one row per scanned line, replacing the position columns with split-independent line numbers.

    ``line_no`` starts at 1 in each ``file_name``, and ``line_id`` is consecutive across files in natural sort
    order (9 before 10). ``after_header`` flags every non-empty line of a file except the first. The lines
    are not shuffled; only the per-block counts are sorted.
    """
    block_keys = ["_file", "_block"]
    flagged_df = lines_df.withColumn("_filled", col("line_text") != "")
    materialized_df = materialize(
        flagged_df if keep_text else flagged_df.drop("line_text"), dense=True
    )
    block_stats_df = materialized_df.groupBy(*block_keys).agg(
        F.min("_serial").alias("_first"),
        expr("min(_serial) FILTER (WHERE _filled) AS _first_filled"),
        count("*").alias("_lines"),
    )
    lines_before = F.sum("_lines").over(
        Window.orderBy(natural_sort_key(_decode_file_path()), *block_keys)
    ) - col("_lines")
    offsets_df = (
        block_stats_df.coalesce(1)
        .withColumn("_earlier", lines_before)
        .withColumn("_shift", expr("_earlier + 1 - _first"))
    )
    block_lookup_df = offsets_df.select(
        *block_keys,
        file_name(),
        "_shift",
        expr("min(_earlier) OVER (PARTITION BY _file) AS _other_files"),
        expr("min(_first_filled + _shift) OVER (PARTITION BY _file) AS _header_id"),
    )
    return lookup_join(
        materialized_df, block_lookup_df, block_keys, headroom=PER_FILE_HEADROOM
    ).selectExpr(
        "_serial + _shift AS line_id",
        "file_name",
        "_serial + _shift - _other_files AS line_no",
        *materialized_df.drop(*POSITION_COLUMNS, "_filled").columns,
        "_filled AND _serial + _shift > _header_id AS after_header",
    )


def file_name() -> Column:
    """Return each file's base name, or its full path if the name is not unique. For per-file or per-block tables."""
    base_name = substring_index(_decode_file_path(), "/", -1)
    name_window = Window.partitionBy(base_name)
    is_unique = F.min("_file").over(name_window) == F.max("_file").over(name_window)
    return when(is_unique, base_name).otherwise(_decode_file_path()).alias("file_name")


def list_skipped_entries(folder: Folder) -> Iterator[tuple[str, str]]:
    """Yield each folder entry that produces no lines, with the reason: ``hidden``, ``subfolder`` or ``empty``."""
    for name, size in folder.sizes().items():
        if name.startswith(".") or (name.startswith("_") and "=" not in name):
            if name != "_SUCCESS":
                yield name, "hidden"
        elif size is None and "=" in name:
            yield from (
                (f"{name}/{child}", reason)
                for child, reason in list_skipped_entries(folder / name)
            )
        elif not size:
            yield name, "subfolder" if size is None else "empty"


def _decode_file_path() -> Column:
    return expr("url_decode(replace(_file, '+', '%2B'))")

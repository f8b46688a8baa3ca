"""Write web pages as WARC files (ISO 28500), and index the byte ranges of WARC records."""

import re
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    monotonically_increasing_id,
    negative,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import max_before, with_running
from toolscape.sources.files import Folder
from toolscape.sources.scratch import materialize, store
from toolscape.sources.tables import create_small_table

VERSION_LINE = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
# Common prefix of the WARC 1.0 and 1.1 version lines.
_VERSION_MARKER = "WARC/1."


def page_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Return ``page_id`` and a WARC resource ``record`` for each row of ``page_id``, ``url`` and ``html``.

    Null HTML becomes an empty block and a null URL becomes ``about:blank``; line breaks in URLs are percent-encoded.
    Record ids are derived from the row, so duplicate rows produce identical records. Other columns are ignored.
    """
    html = coalesce("html", lit(""))
    uri = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    row_hash = md5(to_json(struct("page_id", "url", xxhash64(html))))
    uuid = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid, lit(">")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(uri, lit("about:blank")),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(html).cast("string"),
    }
    header = (
        part
        for field, value in fields.items()
        for part in (lit(f"{field}: "), value, lit("\r\n"))
    )
    return pages.select(
        "page_id", concat(lit(VERSION_LINE), *header, lit("\r\n"), html).alias("record")
    )


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the ``record`` column to a new folder, one file per partition, named ``crawl-00000.warc.gz`` and so on.

    Each compressed file is a single gzip stream. Output is staged, so the folder appears only once it is complete.
    """
    target_dir = Folder(records.sparkSession, path)
    with target_dir.parent.temporary_child("_staging") as staging_dir:
        parts_dir = staging_dir / "written"
        renamed_dir = staging_dir / "named"
        writer = records.select("record").write.options(
            **{"zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": 0}
        )
        writer.text(
            parts_dir.path,
            compression="gzip" if compress else "none",
            lineSep=RECORD_END,
        )
        for name in parts_dir.entries():
            if part_match := re.match(r"part-(\d+)", name):
                (parts_dir / name).move_to(
                    renamed_dir / f"crawl-{part_match[1]}.warc{'.gz' * compress}"
                )
        renamed_dir.move_to(target_dir)


def record_digests(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``offset``, ``length``, ``sha256`` and ``target_uri`` for each WARC record in a folder.

    WARC 1.0 and 1.1 files are split at every ``WARC/1.`` marker, so the reader can recover from corruption and
    uncompressed files are splittable. A record whose content block contains the marker is reassembled using its
    declared length, and its digest is the hash of its fragments' digests. A declared length that does not end on
    a fragment boundary is treated as corrupt and ignored. A record with a corrupt marker is merged into the
    previous record. File names omit ``.gz``, and offsets count uncompressed bytes. Raises if the folder is missing.

    A partially readable file, such as a truncated gzip stream, yields the records before the read error,
    followed by one row with a null length and digest, whose offset is the first byte those records do not cover.
    """
    folder = Folder(spark, path)
    try:
        return _assemble_records(_parse_fragments(_read_chunks(folder), folder))
    except (Py4JJavaError, PySparkException) as error:
        if not _is_read_error(error):
            raise
    files_df = (
        spark.read.format("binaryFile")
        .load(folder.path, recursiveFileLookup=True)
        .select("_metadata.file_path")
    )
    corrupt_paths = _find_unreadable_files(
        folder, sorted(file for (file,) in files_df.collect())
    )
    is_corrupt = col("path").isin(corrupt_paths)
    chunks = (
        _read_chunks(folder)
        .filter(~is_corrupt)
        .union(_read_chunks(folder, salvage=True).filter(is_corrupt))
    )
    records = materialize(_assemble_records(_parse_fragments(chunks, folder)))
    corrupt_files = create_small_table(
        spark, [(file,) for file in corrupt_paths], "path string"
    ).select(_relative_file_name(folder).alias("file"))
    end_offsets = records.groupBy("file").agg(expr("max(offset + length) AS end"))
    error_rows = lookup_join(corrupt_files, end_offsets, ["file"]).selectExpr(
        "file", "coalesce(end, 0) AS offset"
    )
    return records.unionByName(error_rows, allowMissingColumns=True)


def _read_chunks(folder: Folder, salvage: bool = False) -> DataFrame:
    """Read the text between version markers. Corrupt files raise, unless ``salvage`` keeps their readable prefix."""
    options = {
        "lineSep": _VERSION_MARKER,
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": salvage,
    }
    chunks = folder.spark.read.options(**options).format("text").load(folder.path)
    return chunks.selectExpr(
        "value", "_metadata.file_path AS path", "_metadata.file_block_start AS block"
    )


def _is_read_error(error: Exception) -> bool:
    return "FAILED_READ_FILE" in str(error)


def _find_unreadable_files(folder: Folder, paths: list[str]) -> list[str]:
    """Find unreadable files by bisection, since Spark either fails on the first one or silently ignores them all."""
    try:
        _read_chunks(folder).filter(col("path").isin(paths)).count()
        return []
    except (Py4JJavaError, PySparkException) as error:
        if not _is_read_error(error):
            raise
    mid = len(paths) // 2
    return (
        _find_unreadable_files(folder, paths[:mid])
        + _find_unreadable_files(folder, paths[mid:])
        if mid
        else paths
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    fragments = materialize(fragments)
    incomplete = store(
        fragments.filter("stated > length").selectExpr(
            "file", "offset", "offset + stated AS end"
        )
    )
    if not incomplete.row_count:
        return fragments.drop("stated")
    valid_spans = lookup_join(
        fragments.selectExpr("file", "offset + length AS end"),
        incomplete,
        ["file", "end"],
        "inner",
    )
    return _merge_fragments(lookup_join(fragments, valid_spans, ["file", "offset"]))


def _parse_fragments(chunks: DataFrame, folder: Folder) -> DataFrame:
    """Return each marker-delimited fragment's byte range, digest, URI and declared record length (``stated``)."""
    header = substring_index("value", RECORD_END, 1)
    content_length = _extract_header_field(header, "Content-Length", r"\d{1,18}").cast(
        "bigint"
    )
    fragments = materialize(
        chunks.select(
            "path",
            "block",
            monotonically_increasing_id().alias("place"),
            (octet_length("value").cast("bigint") + len(_VERSION_MARKER)).alias(
                "length"
            ),
            sha2(concat(lit(_VERSION_MARKER), "value").cast("binary"), 256).alias(
                "sha256"
            ),
            _extract_header_field(header, "WARC-Target-URI").alias("target_uri"),
            (
                content_length
                + octet_length(header)
                + len(_VERSION_MARKER + 2 * RECORD_END)
            ).alias("stated"),
        )
    )
    block_sizes = fragments.groupBy("path", "block").agg(
        F.sum("length").alias("length")
    )
    block_starts = block_sizes.select(
        "path", "block", _byte_offset(["path"], "block").alias("block_start")
    )
    # The bytes before a file's first marker (usually none) are read as a fragment, but have no marker of their own.
    start = (
        col("block_start")
        + _byte_offset(["path", "block"], "place")
        - len(_VERSION_MARKER)
    )
    with_offsets = lookup_join(fragments, block_starts, ["path", "block"]).withColumn(
        "start", start
    )
    return with_offsets.select(
        _relative_file_name(folder).alias("file"),
        expr("greatest(start, 0) AS offset"),
        expr("length + least(start, 0) AS length"),
        "sha256",
        "target_uri",
        "stated",
    ).filter("length > 0")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each fragment into the outermost preceding record whose ``end`` is past the fragment's offset."""
    span = when(isnotnull("end"), struct("end", negative("offset").alias("earliness")))
    with_spans = with_running(fragments, ["file"], ["offset"], around=max_before(span))
    records = with_spans.groupBy(
        "file", expr("IF(offset < around.end, -around.earliness, offset) AS start")
    )
    digests = sort_array(collect_list(struct("offset", "sha256")))["sha256"]
    return records.agg(
        F.sum("length").alias("length"),
        when(count("*") == 1, digests[0])
        .otherwise(sha2(concat_ws(" ", digests), 256))
        .alias("sha256"),
        min_by("target_uri", "offset").alias("target_uri"),
    ).withColumnRenamed("start", "offset")


def _byte_offset(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("length").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("length")


def _extract_header_field(
    header: Column, name: str, value_pattern: str = "[^\r\n]*"
) -> Column:
    return get(
        regexp_extract_all(
            make_valid_utf8(header), lit(f"(?im)^{name}: *({value_pattern})")
        ),
        0,
    )


def _relative_file_name(folder: Folder) -> Column:
    depth = len(re.split("/+", folder.path))
    return regexp_replace("path", rf"^([^/]+/+){{{depth}}}|\.gz$", "")

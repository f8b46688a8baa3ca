"""Parse CSV files into typed records, resolving columns from each file's own header.

Lines come from a file scan or from an archive table with ``line_id``, ``file_name`` and ``line_text``.
A scan is read twice, for headers and then for records, and only the typed records are materialized.
``types`` maps the expected columns to their Spark types.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    format_string,
    greatest,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullifzero,
    regexp_replace,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from toolscape.functions.csv_fields import (
    ends_inside_quotes,
    null_if_token,
    read_number,
    read_value,
    split_fields,
)
from toolscape.operators.columns import drop_null_rows
from toolscape.operators.joins import lookup_join
from toolscape.sources.files import Folder
from toolscape.sources.lines import (
    PER_FILE_HEADROOM,
    file_name,
    number_lines,
    scan_input,
    list_skipped_entries,
)
from toolscape.sources.quoted_breaks import scan_records
from toolscape.sources.scratch import Stored, materialize, store

log = logging.getLogger(__name__)

# As in pandas, unnamed columns are named by position and duplicate names get a numeric suffix.
_DEDUPLICATE_HEADER_SQL = """transform(names, (name, place) -> CASE
    WHEN name = '' THEN 'Unnamed: ' || place
    WHEN array_position(names, name) > place THEN name
    ELSE name || '.' || size(filter(slice(names, 1, place), earlier -> earlier = name)) END)"""


@dataclass(frozen=True)
class FileValidationResult:
    """The records of the accepted files, and a ledger with every file's ``status`` and ``detail``."""

    records: DataFrame
    ledger: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    required: Sequence[str] = (),
    order_column: str = "line_id",
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file or a folder of part files, returning ``order_column`` and then all columns in header order.

    Columns missing from a part file are null-filled unless ``required``. Columns not in ``types`` are inferred
    as numeric if all values are numbers, otherwise as strings. Names that are ``reserved`` or collide
    case-insensitively get a suffix such as ``.1``. Quoted fields may span lines. Raises ``FileNotFoundError``
    for a missing path and ``ValueError`` for a malformed record or invalid UTF-8.
    """
    scanned = scan_input(spark, path)
    for name, reason in list_skipped_entries(Folder(spark, path)):
        log.warning("Did not read %s: %s", name, reason)
    headers = _inspect_files(scanned)
    layouts = _collect_header_layouts(headers, path)
    if any("open_quote" in layout.flaws for layout in layouts):
        scanned = scan_records(
            path, headers.rows.where(array_contains("flaws", "open_quote"))
        )
        if not all(layout.names for layout in layouts):
            layouts = _collect_header_layouts(headers := _inspect_files(scanned), path)
    if not layouts or not all(layout.names for layout in layouts):
        raise ValueError(f"Cannot parse {path}: no readable header")
    for layout in layouts:
        if missing := [name for name in required if name not in layout.names]:
            raise ValueError(
                f"Missing columns: {', '.join(missing)} in {layout.file_name}"
            )

    # Headers can contain arbitrary text, so use positional column names until the final rename.
    header_names = {
        f"_{i}": name
        for i, name in enumerate(
            dict.fromkeys(name for layout in layouts for name in layout.names)
        )
    }
    deduped_headers = headers.narrowed(
        headers.rows.withColumn("names", expr(_DEDUPLICATE_HEADER_SQL))
    )
    dtypes = {
        column: types.get(name, "string") for column, name in header_names.items()
    }
    records = _parse_scan(scanned, deduped_headers, dtypes, header_names)
    error = (
        drop_null_rows(records, "reason")
        .agg(F.min(struct("line_id", "line_no", "file_name", "reason")))
        .first()[0]
    )
    if error:
        raise ValueError(
            f"Cannot parse {path}: {error.reason} in {error.file_name}, input line {error.line_no}"
        )
    typed = _infer_numeric_types(
        records, [column for column, name in header_names.items() if name not in types]
    )
    unique_names = _deduplicate_column_names(
        [*types, *header_names.values()], [order_column, *reserved]
    )
    return typed.select("line_id", *header_names).toDF(
        order_column, *(unique_names[name] for name in header_names.values())
    )


def validate_scanned_files(
    scanned: DataFrame, types: Mapping[str, str]
) -> FileValidationResult:
    """Accept or reject each scanned file as a whole, with status loaded, missing_columns or unparsable."""
    headers = _inspect_files(scanned)
    return _validate_files(headers.rows, _parse_scan(scanned, headers, types), types)


def validate_archived_files(
    lines: DataFrame, types: Mapping[str, str]
) -> FileValidationResult:
    """Validate the files in an archive table using the same rules as ``validate_scanned_files``."""
    headers = store(read_headers(lines))
    records = parse_records(
        lines.select("line_id", "file_name", "line_text"), headers, types
    )
    return _validate_files(headers.rows, materialize(records.drop("line_text")), types)


def read_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header_id``, column ``names`` and ``record_count`` of each file in an archive table.

    The header is the file's first non-empty line. If it is missing or badly quoted, ``names`` is empty.
    """
    non_empty_id = when(col("line_text") != "", col("line_id"))
    files = store(
        lines.groupBy("file_name").agg(
            F.min(non_empty_id).alias("header_id"), _record_count()
        )
    )
    line_texts = lines.selectExpr("line_id AS header_id", "line_text")
    header_lines = lookup_join(
        line_texts, files, ["header_id"], "inner", headroom=PER_FILE_HEADROOM
    )
    all_files = header_lines.unionByName(
        files.rows.where("header_id IS NULL"), allowMissingColumns=True
    )
    return all_files.select(
        "file_name", "header_id", _names(col("line_text")), "record_count"
    )


def missing_header_columns(types: Mapping[str, str]) -> Column:
    """Return the expected columns missing from a header's ``names`` as a comma-separated string."""
    return concat_ws(
        ",", *(when(~array_contains("names", name), name) for name in types)
    )


def parse_records(
    lines: DataFrame, headers: Stored, types: Mapping[str, str]
) -> DataFrame:
    """Parse each non-empty data line of an archive table into typed values and a rejection ``reason``.

    The reason is null for valid lines, otherwise the first match among missing_columns, undecodable, quoting,
    surplus_fields, bad_flag and bad_number. Short lines are padded with nulls.
    """
    is_incomplete = (missing_header_columns(types) != "").alias("_incomplete")
    with_layout = _with_header_layout(
        lines,
        headers,
        "file_name",
        {name: name for name in types},
        "header_id",
        is_incomplete,
    )
    parsed = _parse_records(
        with_layout.where("line_id > header_id AND line_text != ''"), types
    )
    return parsed.selectExpr(
        *lines.columns, "IF(_incomplete, 'missing_columns', reason) AS reason", *types
    )


def _inspect_files(scanned: DataFrame) -> Stored:
    """Compute each scanned file's header ``names``, line and record counts, and encoding or quoting ``flaws``."""
    text = col("line_text")
    header = min_by(text, when(text != "", struct("_block", "_serial")))
    line_issue = when(~is_valid_utf8(text), "undecodable").when(
        ends_inside_quotes(text), "open_quote"
    )
    files = scanned.groupBy("_file").agg(
        _names(header),
        header.isNull().alias("blank"),
        F.count("*").alias("line_count"),
        _record_count(),
        sort_array(collect_set(line_issue)).alias("flaws"),
    )
    return store(files.coalesce(1).select("*", file_name()))


def _collect_header_layouts(headers: Stored, path: str) -> list[Row]:
    """Collect each distinct ``(names, flaws)`` pair with its first file. Raises ``ValueError`` on invalid UTF-8."""
    files = (
        headers.rows.coalesce(1)
        .where("NOT blank")
        .withColumn("names", expr(_DEDUPLICATE_HEADER_SQL))
    )
    layouts = (
        files.groupBy("names", "flaws")
        .agg(F.min("file_name").alias("file_name"))
        .orderBy("file_name")
        .collect()
    )
    for layout in layouts:
        if "undecodable" in layout.flaws:
            raise ValueError(
                f"Cannot decode {path}: {layout.file_name} holds bytes that are not UTF-8"
            )
    return layouts


def _names(header: Column) -> Column:
    parsed_names = when(
        is_valid_utf8(header), split_fields(regexp_replace(header, r"\A\x{FEFF}", ""))
    )
    return coalesce(parsed_names, array()).alias("names")


def _record_count() -> Column:
    return greatest(count_if(col("line_text") != "") - 1, lit(0)).alias("record_count")


def _parse_scan(
    scanned: DataFrame,
    headers: Stored,
    types: Mapping[str, str],
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and number records. Headers are only identifiable by line number, so they are parsed and stored too."""
    with_layout = _with_header_layout(
        scanned, headers, "_file", header_names or {name: name for name in types}
    )
    parsed = _parse_records(with_layout, types).select(
        *scanned.columns, "reason", *types
    )
    numbered = number_lines(parsed, keep_text=False)
    return numbered.where("after_header").drop("after_header")


def _with_header_layout(
    lines: DataFrame,
    headers: Stored,
    join_key: str,
    header_names: Mapping[str, str],
    *extra_cols: Column | str,
) -> DataFrame:
    """Join each line to its header's field count and the position of each column in that header."""
    positions = (
        nullifzero(array_position("names", name)).cast("int")
        for name in header_names.values()
    )
    position_cols = (
        position.alias(f"_at_{column}")
        for column, position in zip(header_names, positions)
    )
    layouts = headers.narrowed(
        headers.rows.select(
            join_key, size("names").alias("_width"), *position_cols, *extra_cols
        )
    )
    return lookup_join(lines, layouts, [join_key], "inner", headroom=PER_FILE_HEADROOM)


def _parse_records(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    text_cols = {name: col(f"_text_{name}") for name in types}
    typed = (
        lines.withColumn("_fields", split_fields(col("line_text")))
        .withColumns(
            {
                f"_text_{name}": try_element_at("_fields", f"_at_{name}")
                for name in types
            }
        )
        .withColumns(
            {f"_text_{name}": null_if_token(text) for name, text in text_cols.items()}
        )
        .withColumns(
            {f"_number_{name}": read_number(text) for name, text in text_cols.items()}
        )
        .withColumns(
            {
                name: read_value(text_cols[name], dtype, col(f"_number_{name}"))
                for name, dtype in types.items()
            }
        )
    )

    def has_cast_failure(*dtypes: str) -> Column:
        failures = (
            isnotnull(f"_text_{name}") & isnull(name)
            for name, dtype in types.items()
            if dtype in dtypes
        )
        return reduce(or_, failures, lit(False))

    reason = (
        when(~is_valid_utf8("line_text"), "undecodable")
        .when(isnull("_fields"), "quoting")
        .when(size("_fields") > col("_width"), "surplus_fields")
        .when(has_cast_failure("boolean"), "bad_flag")
        .when(has_cast_failure("double", "bigint"), "bad_number")
    )
    return typed.withColumn("reason", reason)


def _infer_numeric_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each string column to the narrowest type that fits its values. Integers beyond 64 bits remain strings."""
    if not columns:
        return records
    dtypes = ("bigint", "double", "string")

    def infer_type_rank(text: Column) -> Column:
        integer_rank = when(text.try_cast("bigint").isNotNull(), 0).otherwise(2)
        is_numeric = read_value(text, "double").isNotNull()
        return (
            when(text.rlike(r"\A[+-]?[0-9]+\z"), integer_rank)
            .when(is_numeric, 1)
            .when(text.isNotNull(), 2)
        )

    max_ranks = records.agg(
        *(coalesce(F.max(infer_type_rank(col(name))), lit(2)) for name in columns)
    ).first()
    return records.withColumns(
        {
            name: col(name).try_cast(dtypes[rank])
            for name, rank in zip(columns, max_ranks)
        }
    )


def _deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Resolve name collisions with the lowest unused suffix, ignoring case as Spark and Parquet do."""
    used_names = {name.lower() for name in reserved}
    unique_names = {}
    for name in dict.fromkeys(names):
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_names[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_names[name].lower())
    return unique_names


def _validate_files(
    headers: DataFrame, parsed: DataFrame, types: Mapping[str, str]
) -> FileValidationResult:
    file_errors = (
        drop_null_rows(parsed, "reason")
        .groupBy("file_name")
        .agg(
            format_string(
                "%d unusable lines, first: %s",
                F.count("*"),
                min_by("reason", "line_id"),
            ).alias("_damage")
        )
    )
    missing = col("_missing")
    status = (
        when(missing != "", "missing_columns")
        .when(isnotnull("_damage"), "unparsable")
        .otherwise("loaded")
    )
    detail = when(missing != "", missing).otherwise(col("_damage"))
    ledger = store(
        headers.join(file_errors, "file_name", "left")
        .withColumn("_missing", missing_header_columns(types))
        .select(
            "file_name", status.alias("status"), detail.alias("detail"), "record_count"
        )
    )
    rejected_files = ledger.narrowed(
        ledger.rows.where(col("status") != "loaded").select("file_name")
    )
    accepted = lookup_join(
        parsed.drop("reason"),
        rejected_files,
        ["file_name"],
        "anti",
        headroom=PER_FILE_HEADROOM,
    )
    return FileValidationResult(accepted, ledger.rows)

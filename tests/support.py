"""Helpers that build small tables and compare results."""

import io
import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, spark_partition_id

from toolscape.catalog import COLUMN_TYPES, COLUMNS
from toolscape.definitions import load_sql

HEADER = ",".join(COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "bigint": pa.int64(),
}
_CATALOGUE = [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMN_TYPES.items()]
_INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "listings": pa.schema([("listing_id", pa.int64()), *_CATALOGUE]),
    "listing_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("observed_at", _INSTANT),
            ("received_at", _INSTANT),
            *_CATALOGUE,
        ]
    ),
    "feed_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
    "quality_rules": pa.schema(
        {
            "rule_id": pa.int64(),
            "suite": pa.string(),
            "expectation": pa.string(),
            "column_name": pa.string(),
            "min_value": pa.float64(),
            "max_value": pa.float64(),
            "value_set": pa.list_(pa.string()),
            "mostly": pa.float64(),
        }
    ),
    "price_bands": pa.schema(
        {
            "band_id": pa.int64(),
            "scheme": pa.string(),
            "band_name": pa.string(),
            "upper_usd": pa.float64(),
        }
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_totalprice": pa.float64(),
            "o_orderpriority": pa.string(),
        }
    ),
}

_COLUMN_ALIASES = {
    "free": "free_plan",
    "starting": "starting_price_usd",
    "highest": "highest_plan_price_usd",
    "plans": "plan_count",
    "features": "features_count",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_listing(listing_id: int, name: str | None, **overrides) -> dict:
    """Build a listing row from default values and the given overrides."""
    defaults = dict(
        zip(COLUMNS, (name, "crm", "Business", True, 10.0, 50.0, 3, 4.5, 20, None))
    )
    return (
        {"listing_id": listing_id}
        | defaults
        | {_COLUMN_ALIASES.get(key, key): value for key, value in overrides.items()}
    )


def update(
    update_id: int,
    name: str | None,
    observed: str | None,
    received: str | None = None,
    **overrides,
) -> dict:
    """Build an update row. Timestamps are ``MM-DD HH:MM`` in 2025; ``received`` defaults to ``observed``."""
    row = make_listing(
        update_id,
        name,
        observed_at=at(observed),
        received_at=at(received or observed),
        **overrides,
    )
    return {"update_id": row.pop("listing_id")} | row


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(f"2025-{timestamp}").replace(tzinfo=UTC)


def feed_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build ``feed_lines`` rows from lines keyed by file name, interleaving line IDs to simulate concurrent arrival."""
    return [
        {
            "line_id": line_index * len(files) + file_index,
            "file_name": name,
            "line_text": text,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def with_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises a "broken task" error when any row is evaluated."""
    return df.filter(
        raise_error(concat(lit("broken task "), spark_partition_id())).isNull()
    )


def write_files(
    folder: Path, files: Mapping[str, Iterable[str]], line_ending: str = "\n"
) -> str:
    """Write text files to a folder from a mapping of file name to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to a folder as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of rows output by its file scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith(
            "QueryStage"
        ):
            return sum_scan_rows(
                node.executedPlan()
                if node.nodeName() == "AdaptiveSparkPlan"
                else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB assumes there are no NaN values.
            connection.sql(
                f"FROM read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point noise does not affect the order."""
    data = result.toArrow() if isinstance(result, DataFrame) else result
    float_mask = [pa.types.is_floating(field.type) for field in data.schema]

    def sort_key(row: tuple) -> list:
        exact = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        rounded = [
            (value is not None, round(value or 0, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact + rounded

    return sorted(zip(*(column.to_pylist() for column in data.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    assert_same_rows(query(spark, data_dir), run_sql(load_sql(query), data_dir))


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other and type(value) is type(other)

"""Test that queries without a SQL definition handle values at the limits of their data types."""

import pytest

from tests import odd_tables
from tests.support import write_tables
from toolscape.definitions import get_sql_path
from toolscape.queries import discover_queries


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("extremes"), **odd_tables.extremes())


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if not get_sql_path(query).exists()
    ],
)
def test_double_columns_do_not_overflow(spark, extreme_dir, query):
    result_df = query(spark, extreme_dir)
    double_columns = [name for name, dtype in result_df.dtypes if dtype == "double"]
    assert all(
        abs(row[name] or 0) < float("inf")
        for row in result_df.collect()
        for name in double_columns
    )

"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import is_approx_quantile
from tests.support import assert_same_rows, sample_dir, write_tables
from toolscape.catalog import HIGHEST_PRICE, NUMERIC_COLUMNS, STARTING_PRICE
from toolscape.plans import estimates
from toolscape.sources.tables import load


def test_category_medians(spark, data_dir):
    actual = {
        row.category: row
        for row in estimates.approx_category_medians(spark, data_dir).collect()
    }
    tools_by_category = brute_force.tools(data_dir).groupby("category")
    assert set(actual) == set(tools_by_category.groups)
    for category, tools in tools_by_category:
        _, tool_count, *medians = actual[category]
        assert tool_count == tools.tool_name.count()
        for column, median in zip((STARTING_PRICE, HIGHEST_PRICE, "rating"), medians):
            assert (
                is_approx_quantile(tools[column], median, 0.5, 0.001)
                if tools[column].count()
                else median is None
            )


def test_quantile_tiers(spark, data_dir):
    tools = brute_force.tools(data_dir)
    actual = estimates.approx_quantile_tiers(spark, data_dir).collect()
    assert len(actual) == 3
    for column, count, low, high, *tier_counts in actual:
        values = tools[column].dropna()
        assert is_approx_quantile(values, low, 0.33, 0.001) and is_approx_quantile(
            values, high, 0.67, 0.001
        )
        exact_counts = [
            (values <= low).sum(),
            values.between(low, high, "right").sum(),
            (values > high).sum(),
        ]
        assert tier_counts == (
            exact_counts if values.min() < low < high < values.max() else [0, count, 0]
        )
        assert count == len(values)


def test_monthly_quartiles(distributed, data_dir):
    updates = brute_force.updates(data_dir)
    updates_by_month = updates.groupby(
        updates.received_at.map(lambda ts: ts.date().replace(day=1))
    )
    expected = {
        (month, column): rows[column]
        for month, rows in updates_by_month
        for column in NUMERIC_COLUMNS
        if rows[column].count()
    }
    actual = {
        row[:2]: row
        for row in estimates.approx_monthly_quartiles(distributed, data_dir).collect()
    }
    assert set(actual) == set(expected)
    for key, values in expected.items():
        row = actual[key]
        assert (row.value_count, row.min_value, row.max_value) == (
            values.count(),
            values.min(),
            values.max(),
        )
        assert all(
            is_approx_quantile(values, row[f"q{n}"], n / 4, 0.02) for n in (1, 2, 3)
        )
        assert row.q1 <= row.q2 <= row.q3


def test_distinct_tools(distributed, data_dir):
    updates = brute_force.updates(data_dir).dropna(subset="tool_name")
    expected = {
        (vertical, period, grain): pytest.approx(rows.tool_name.nunique(), rel=0.05)
        for grain, date_format in {
            "day": "%Y-%m-%d",
            "month": "%Y-%m",
            "all": "all",
        }.items()
        for (vertical, period), rows in updates.groupby(
            ["vertical", updates.received_at.dt.strftime(date_format)]
        )
    }
    assert {
        row[:3]: row[3]
        for row in estimates.approx_distinct_tools(distributed, data_dir).collect()
    } == expected


def test_sample_has_exact_size_and_is_representative(spark, data_dir):
    sample = estimates.scatter_sample(spark, data_dir).toPandas()
    for vertical, tools in brute_force.tools(data_dir).groupby("vertical"):
        vertical_sample = sample[sample.vertical == vertical]
        assert (
            len(vertical_sample)
            == vertical_sample.listing_id.nunique()
            == min(500, len(tools))
        )
        assert vertical_sample.weight.sum() == pytest.approx(len(tools))
        for column in ("listing_id", "features_count", "rating"):
            population, sampled = (
                np.sort(rows[column].fillna(0))
                for rows in (tools, tools.loc[vertical_sample.listing_id])
            )
            ecdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (population, sampled)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12


def test_sample_is_independent_of_row_order_and_partitioning(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    load(spark, data_dir, "listings").repartition(7, "website").write.parquet(
        str(tmp_path / "listings.parquet")
    )
    assert_same_rows(
        estimates.scatter_sample(spark, tmp_path),
        estimates.scatter_sample(spark, data_dir),
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_category_medians,
        estimates.approx_quantile_tiers,
        estimates.approx_monthly_quartiles,
        estimates.approx_distinct_tools,
        estimates.scatter_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []

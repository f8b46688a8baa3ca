"""Test merging update batches into stored tables, including replays, failures and restarts."""

from datetime import date

import pytest

from tests.support import (
    with_task_failure,
    make_listing,
    sorted_rows,
    table,
    update,
    write_tables,
)
from toolscape.plans import incremental
from toolscape.plans.incremental import CATEGORY_MART, IncrementalMartUpdater
from toolscape.plans.merging import CurrentCatalog, FirstSeenCatalog
from toolscape.plans.updates import monthly_pricing_snapshots


def batch(spark, *rows):
    return table(spark, "listing_updates", rows)


def read_lineage(catalog) -> list[tuple]:
    return sorted_rows(catalog.read().select("tool_name", "source", "source_id"))


def test_only_unseen_names_are_appended(either, tmp_path):
    catalog = FirstSeenCatalog(either, tmp_path)
    catalog.seed(
        table(either, "listings", [make_listing(2, "A"), make_listing(1, "A")])
    )
    first_batch = batch(
        either,
        update(1, "A", "01-01"),
        update(2, "B", "01-03"),
        update(3, "B", None, "01-02"),
    )
    catalog.merge(0, first_batch)
    catalog.merge(1, batch(either, update(4, None, "01-04"), update(5, "B", "01-04")))
    catalog.merge(2, first_batch.union(batch(either, update(6, None, "01-05"))))
    assert read_lineage(catalog) == [
        (None, "update", 4),
        ("A", "catalog", 1),
        ("B", "update", 3),
    ]


def test_upsert_keeps_latest_observation_and_is_atomic(spark, tmp_path):
    catalog = CurrentCatalog(spark, tmp_path)
    catalog.seed(
        table(spark, "listings", [make_listing(900, "A"), make_listing(901, None)])
    )
    catalog.merge(
        0,
        batch(
            spark,
            update(5, "A", "02-01"),
            update(6, None, "02-01"),
            update(7, "B", None, "02-01"),
        ),
    )
    late_batch = batch(spark, update(8, "A", "01-01", "03-01"), update(9, "B", "03-01"))
    with pytest.raises(Exception, match="broken task"):
        catalog.merge(1, with_task_failure(late_batch))
    assert read_lineage(catalog) == [(None, "catalog", 901), ("A", "update", 5)]
    catalog.merge(1, late_batch)
    catalog.merge(2, late_batch)
    assert read_lineage(catalog) == [
        (None, "catalog", 901),
        ("A", "update", 5),
        ("B", "update", 9),
    ]
    assert catalog.changes(2).isEmpty()


def test_incremental_mart_resumes_after_failure_and_imputes_from_current_values(
    spark, tmp_path, monkeypatch
):
    listings_df = table(
        spark,
        "listings",
        [
            make_listing(1, "A", category="old", rating=2.0),
            make_listing(2, "B", rating=None),
        ],
    )
    update_batch = batch(spark, update(1, "A", "01-01", category="new", rating=5.0))

    def start_updater() -> IncrementalMartUpdater:
        updater = IncrementalMartUpdater(spark, tmp_path, CATEGORY_MART)
        updater.start(listings_df)
        return updater

    def read_ratings() -> list[tuple]:
        return sorted_rows(
            start_updater().read().select("category", "tool_count", "avg_rating")
        )

    updater = start_updater()
    original_publish = incremental.publish
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken task"):
        patch.setattr(
            incremental,
            "publish",
            lambda df, path: original_publish(with_task_failure(df), path),
        )
        updater.apply(0, update_batch)
    assert read_ratings() == [("crm", 1, 2.0), ("old", 1, 2.0)]
    with pytest.raises(ValueError, match="predecessor"):
        start_updater().apply(1, update_batch)
    start_updater().apply(0, update_batch)
    start_updater().apply(0, with_task_failure(update_batch))
    assert read_ratings() == [("crm", 1, 5.0), ("new", 1, 5.0)]


def test_updater_retains_only_latest_state_and_skips_applied_batches(spark, tmp_path):
    updater = IncrementalMartUpdater(spark, tmp_path, CATEGORY_MART)
    updater.start(table(spark, "listings", []))
    for batch_id in (0, 1, 0):
        updater.apply(batch_id, batch(spark, update(batch_id, str(batch_id), "01-01")))
    assert [state_dir.name for state_dir in (tmp_path / "tallies").iterdir()] == [
        "batch=1"
    ]
    assert updater.read().first().tool_count == 2


def test_rebuilding_one_month_preserves_other_partitions(spark, tmp_path):
    def write_updates(dir_name: str, price: float) -> str:
        updates = [
            update(1, "A", "01-31 23:59", starting=price),
            update(2, "B", "02-01 00:00", vertical=None),
        ]
        return write_tables(tmp_path / dir_name, listing_updates=updates)

    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    monthly_pricing_snapshots(spark, write_updates("before", 5.0), tmp_path)
    rebuilt_df = monthly_pricing_snapshots(
        spark, write_updates("after", 500.0), tmp_path, months=[february]
    )
    assert sorted_rows(rebuilt_df.select("month_start", "pricing_tier")) == [
        (january, "Budget"),
        (february, "Premium"),
    ]
    assert (tmp_path / "pricing_snapshots.parquet" / "month_start=2025-01-01").is_dir()

"""Test streaming jobs under redelivery, crashes and restarts. Their metrics are compared with SQL elsewhere."""

import re

import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    make_listing,
    sorted_rows,
    run_sql,
    table,
    update,
    write_files,
    write_tables,
)
from toolscape.definitions import load_sql
from toolscape.sources.batches import BatchTable, DatePartitionedTable
from toolscape.streaming.deliveries import FileIngest, watch_folder
from toolscape.streaming.feed import read_feed
from toolscape.streaming.listings import stream_first_listing
from toolscape.streaming.monitors import (
    DailyQualityJob,
    RollingCategoryMetricsJob,
    stream_daily_quality,
    stream_rolling_category,
)
from toolscape.streaming.pricing import stream_pricing_mart, stream_tier_changes

LISTINGS = [make_listing(1, "A", vertical="Crypto", starting=1e30)]
EARLY = [
    update(2, "A", "01-01 10:00", starting=0.0),
    update(3, "A", "01-01 11:00", starting=50.0, rating=9.0),
]
LATE = [
    *EARLY,
    update(1, "A", "01-01 09:00", "01-03 09:00", starting=500.0),
    update(4, "A", "01-01 11:00", "01-03 11:01", starting=150.0),
    update(5, "B", "01-03 12:00"),
]


def test_stream_warns_on_failed_rules_and_stays_active(spark, tmp_path, caplog):
    input_dir = str(tmp_path / "inbox")
    BatchTable(spark, input_dir).append(0, table(spark, "listing_updates", EARLY))
    query = DailyQualityJob(spark, str(tmp_path / "job")).start(
        read_feed(spark, input_dir), processingTime="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert "Rule on rating fails" in caplog.text


def test_each_delivered_file_is_ingested_exactly_once(spark, tmp_path):
    # The corruption in two of these files is synthetic.
    file_batches = [
        {
            "one.csv": [HEADER, "A", "A", "B", ",crm"],
            "narrow.csv": ["tool_name", "C"],
            "_b.csv": [],
            "empty.csv": [],
        },
        {
            "again.csv": [HEADER, "A", "A", "B", ",crm"],
            "bare.csv": [HEADER],
            "cut.csv": [HEADER, "D", '"E'],
        },
        {},
    ]
    for files in file_batches:
        job = FileIngest(spark, str(tmp_path / "job"), str(tmp_path / "in"))
        job.start(
            watch_folder(spark, write_files(tmp_path / "in", files))
        ).awaitTermination()
    assert sorted_rows(job.result()) == [
        ("_b.csv", "skipped", 0, 0),
        ("again.csv", "loaded", 4, 2),
        ("bare.csv", "loaded", 0, 0),
        ("cut.csv", "unparsable", 0, 0),
        ("empty.csv", "missing_columns", 0, 0),
        ("narrow.csv", "missing_columns", 0, 0),
        ("one.csv", "loaded", 4, 2),
    ]


def feed_in_batches(job, input_dir: str, batches: list[list[dict]]) -> None:
    for batch_id, rows in enumerate(batches):
        BatchTable(job.spark, input_dir).append(
            batch_id, table(job.spark, "listing_updates", rows)
        )
        query = job.start(read_feed(job.spark, input_dir))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators


@pytest.mark.parametrize(
    ("make_job", "query"),
    [
        (DailyQualityJob, stream_daily_quality),
        (RollingCategoryMetricsJob, stream_rolling_category),
    ],
)
def test_late_updates_are_counted_and_redeliveries_are_deduplicated(
    spark, tmp_path, make_job, query
):
    late_update = update(3, "C", "01-10")
    batches = [
        [update(1, "A", "01-20")],
        [update(2, "B", "01-21")],
        [late_update] * 500,
        [late_update],
    ]
    job = make_job(spark, str(tmp_path / "job"))
    feed_in_batches(job, str(tmp_path / "inbox"), batches)
    data_dir = write_tables(tmp_path / "data", listing_updates=sum(batches, []))
    assert_same_rows(job.result(), run_sql(load_sql(query), data_dir))


def test_rolling_windows_read_only_required_date_partitions(
    spark, tmp_path, monkeypatch
):
    def read_and_record_batch_ids(days):
        totals = DatePartitionedTable.read(job._daily, days)
        scanned_batch_ids.append(
            sorted(
                int(re.search(r"batch=(\d+)", file)[1]) for file in totals.inputFiles()
            )
        )
        return totals

    batches = [
        [update(1, "A", "01-01")],
        [update(2, "A", "02-01")],
        [],
        [update(3, "A", "02-07")],
    ]
    job = RollingCategoryMetricsJob(spark, str(tmp_path / "job"))
    scanned_batch_ids = []
    monkeypatch.setattr(job._daily, "read", read_and_record_batch_ids)
    feed_in_batches(job, str(tmp_path / "inbox"), batches)
    assert scanned_batch_ids == [[0], [1], [1, 3]]
    data_dir = write_tables(tmp_path / "data", listing_updates=sum(batches, []))
    assert_same_rows(job.result(), run_sql(load_sql(stream_rolling_category), data_dir))

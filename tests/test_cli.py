"""Test each job through the command-line interface."""

import pandas as pd
import pytest

from tests.support import (
    HEADER,
    make_listing,
    sorted_rows,
    table,
    update,
    write_files,
    write_tables,
)
from toolscape.cli import EXIT_CHECKS_FAILED, main, parse_arguments
from toolscape.queries import discover_queries, get_doc_summary
from toolscape.sources.parquet import publish, read_table
from toolscape.streaming.pricing import TierAlertsJob

RECORDS = [
    "A,crm,Business,true,0,18,4,4.7,32,a.example",
    "B,chat,AI,false,10,25,4,4.4,31,b.example",
]
UPDATES = [
    update(1, "A", "01-01", starting=0.0, rating=None),
    update(2, "A", "01-02", category="chat", starting=500.0),
]

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main(["--log-level", "WARNING", *map(str, args)])


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        listings=[make_listing(1, "A"), make_listing(2, "B")],
        listing_updates=UPDATES,
    )


@pytest.fixture
def feed(spark, tmp_path) -> str:
    table(spark, "listing_updates", UPDATES).write.parquet(str(tmp_path / "feed"))
    return str(tmp_path / "feed")


@pytest.mark.parametrize(
    ("records", "status"), [(RECORDS, 0), (RECORDS * 2, EXIT_CHECKS_FAILED)]
)
def test_validation_sets_the_exit_status(tmp_path, records, status):
    assert (
        run("validate", write_files(tmp_path, {"catalog.csv": [HEADER, *records]}))
        == status
    )


def test_refresh_preserves_extra_columns_and_audit_detects_stale_marts(spark, tmp_path):
    lines = [f"{HEADER},seats,currency", *(f"{record},3,EUR" for record in RECORDS)]
    source = write_files(tmp_path / "in", {"catalog.csv": lines})
    marts = tmp_path / "marts"
    report = tmp_path / "audit"
    assert run("refresh", source, marts, "--types", "seats=string") == 0
    clean_df = read_table(spark, tmp_path / "catalog_clean.parquet")
    assert sorted_rows(clean_df.select("seats", "currency")) == [("3", "EUR")] * 2
    assert run("audit", marts, report) == 0

    publish(clean_df.where("tool_name = 'A'"), tmp_path / "catalog_clean.parquet")
    assert run("audit", marts, report) == EXIT_CHECKS_FAILED
    assert sorted_rows(read_table(spark, report).where("mart = 'mart_category'")) == [
        ("mart_category", '{"category":"chat"}', "removed", None),
        ("mart_category", '{"category":"crm"}', "changed", "sort_no"),
    ]


def test_each_run_appends_a_history_row(spark, tmp_path):
    source = write_files(tmp_path / "in", {"catalog.csv": [HEADER, *RECORDS * 2]})
    history = tmp_path / "runs"
    for flags in ([], ["--skip-validation"]):
        run("refresh", source, tmp_path / "marts", "--history", history, *flags)
    runs = (
        read_table(spark, history)
        .orderBy("finished_at")
        .select("raw_rows", "clean_rows", "rules_failed")
    )
    assert runs.collect() == [(4, 2, 1), (4, 2, None)]


def test_salvage_loads_valid_rows_and_quarantines_malformed_rows(tmp_path):
    # The unclosed quote is synthetic test data.
    run(
        "salvage",
        write_files(tmp_path / "in", {"cut.csv": [HEADER, RECORDS[0], '"B']}),
        tmp_path,
    )
    assert list(pd.read_parquet(tmp_path / "landing.parquet").tool_name) == ["A"]
    assert list(pd.read_parquet(tmp_path / "quarantine.parquet").reason) == ["quoting"]


def test_batch_merge_is_idempotent(tables, tmp_path):
    for _ in range(2):
        run(
            "merge",
            f"{tables}/listings.parquet",
            f"{tables}/listing_updates.parquet",
            tmp_path / "job",
            0,
        )
    mart = pd.read_parquet(tmp_path / "job" / "mart_category.parquet")
    assert dict(zip(mart.category, mart.tool_count)) == {"chat": 1, "crm": 1}


def test_stream_processes_available_data_and_stops(spark, feed, tmp_path):
    run("stream", "tier-alerts", feed, tmp_path / "job")
    assert sorted_rows(
        TierAlertsJob(spark, tmp_path / "job").result().select("old_tier", "new_tier")
    ) == [("Free", "Premium")]


def test_file_stream_ingests_directory_into_landing_table(tmp_path):
    run(
        "stream",
        "files",
        write_files(tmp_path / "in", {"a.csv": [HEADER, *RECORDS]}),
        tmp_path / "job",
    )
    assert list(pd.read_parquet(tmp_path / "job" / "landing").tool_name) == ["A", "B"]


def test_streams_bootstrap_from_catalog(tables, feed, tmp_path):
    run("freeze", f"{tables}/listings.parquet", tmp_path / "frozen")
    run("stream", "clean-updates", feed, tmp_path / "cleaning", tmp_path / "frozen")
    assert list(pd.read_parquet(tmp_path / "cleaning" / "clean_updates").rating) == [
        4.5,
        4.5,
    ]
    run(
        "stream",
        "pricing-mart",
        feed,
        tmp_path / "pricing",
        f"{tables}/listings.parquet",
    )
    assert sorted(
        pd.read_parquet(tmp_path / "pricing" / "live_pricing.parquet").pricing_tier
    ) == ["Budget", "Premium"]


def test_query_publishes_result_and_auxiliary_tables(tables, tmp_path):
    run("query", "price_history", tables, tmp_path / "out")
    assert sorted(
        pd.read_parquet(tmp_path / "out" / "price_history.parquet").starting_price_usd
    ) == [0, 500]
    assert (tmp_path / "out" / "price_history" / "price_history.parquet").is_dir()


def test_help_lists_every_query_with_its_summary(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and get_doc_summary(query) in help_text
        for name, query in discover_queries().items()
    )


@pytest.mark.parametrize(
    "call",
    [
        "",
        "query load_tools in out",
        "refresh in out --types day=date",
        "stream files in",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(call):
    with pytest.raises(SystemExit) as exc_info:
        parse_arguments(call.split())
    assert exc_info.value.code == 2

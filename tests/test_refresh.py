"""End-to-end tests for the batch jobs."""

import logging
import os

import pandas as pd
import pytest

from tests.support import HEADER, with_task_failure, sorted_rows, write_files
from toolscape.catalog import COLUMNS
from toolscape.cli import main
from toolscape.plans.cleaning import FEATURES, CleaningCounts
from toolscape.plans.exploration import explore
from toolscape.plans.marts import MARTS
from toolscape.plans.refresh import (
    rebuild_marts,
    refresh_catalog,
    refresh_from_deliveries,
)
from toolscape.sources.parquet import publish, read_table
from toolscape.sources.tables import create_small_table

RECORDS = [
    "A,crm,Business,true,0,18,4,4.7,32,a.example",
    '"B, Inc.",crm,Business,TRUE,5,,3,N/A,20,b.example',
    "A,chat,AI,false,99,99,1,1,1,a.example",
    "C,chat,AI,,10,25,4.0,4.4,31,c.example",
]
MART_FOLDERS = sorted(f"{name}.parquet" for name in MARTS)


@pytest.fixture
def catalog_csv(tmp_path):
    return (
        write_files(tmp_path / "in", {"catalog.csv": [HEADER, *RECORDS]})
        + "/catalog.csv"
    )


def test_refresh_publishes_four_tables_and_reports_metrics(
    spark, catalog_csv, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "toolscape")
    result = refresh_catalog(spark, catalog_csv, tmp_path / "out" / "marts")
    assert sorted_rows(result.to_table()) == [
        (4, 16, 1, False, 3, 2, 3, 2, 66.7, 4.55, 27.7, "crm")
    ]
    assert sorted(os.listdir(tmp_path / "out")) == ["catalog_clean.parquet", "marts"]
    assert sorted(os.listdir(tmp_path / "out" / "marts")) == MART_FOLDERS
    assert list(
        pd.read_parquet(tmp_path / "out" / "marts" / "mart_category.parquet").category
    ) == ["crm", "chat"]
    assert result.counts == CleaningCounts(
        4, 1, null_starting_price=0, null_highest_price=1, null_rating=1
    )
    for message in (
        "unique failed on tool_name",
        "dropped 1 duplicates",
        "Category 1: crm",
        "tier Premium: 0 tools",
    ):
        assert message in caplog.text


def test_missing_column_fails_before_any_write_unless_validation_is_skipped(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in",
        {"catalog.csv": [line.rsplit(",", 1)[0] for line in [HEADER, *RECORDS]]},
    )
    with pytest.raises(ValueError, match="Missing columns: website"):
        refresh_catalog(spark, input_dir, tmp_path / "out" / "marts")
    assert not (tmp_path / "out").exists()
    result = refresh_catalog(
        spark, input_dir, tmp_path / "out" / "marts", skip_validation=True
    )
    assert result.verdict is None
    assert "website" not in result.clean.rows.columns


def test_extra_columns_are_preserved_and_renamed_on_collision(spark, tmp_path):
    extra_columns = [
        "listing_id",
        "Rating",
        "is_freemium",
        "reason",
        "a.`b`",
        "reason",
        "",
    ]
    lines = [
        ",".join(["Billing currency", HEADER, *extra_columns]),
        ",".join(["EUR", RECORDS[0], *"abcdefg"]),
    ]
    refresh_catalog(
        spark, write_files(tmp_path / "in", {"catalog.csv": lines}), tmp_path / "marts"
    )
    clean = pd.read_parquet(tmp_path / "catalog_clean.parquet")
    expected_extras = [
        "listing_id.1",
        "Rating.1",
        "is_freemium.1",
        "reason",
        "a.`b`",
        "reason.1",
        "Unnamed: 17",
    ]
    assert list(clean.columns) == [
        "listing_id",
        "Billing currency",
        *COLUMNS,
        *expected_extras,
        *FEATURES,
    ]
    assert list(clean.loc[0, ["Billing currency", "rating", *expected_extras]]) == [
        "EUR",
        4.7,
        *"abcdefg",
    ]


def test_failed_refresh_can_be_rerun(spark, catalog_csv, tmp_path):
    def fail_on_pricing_mart(df, path):
        return publish(with_task_failure(df) if "mart_pricing" in path else df, path)

    marts_dir = tmp_path / "marts"
    with pytest.raises(Exception, match="broken task"):
        refresh_catalog(spark, catalog_csv, marts_dir, write=fail_on_pricing_mart)
    assert os.listdir(marts_dir) == ["mart_category.parquet"]
    first_run_mart = pd.read_parquet(marts_dir / "mart_category.parquet")
    assert refresh_catalog(spark, catalog_csv, marts_dir).clean.row_count == 3
    assert pd.read_parquet(marts_dir / "mart_category.parquet").equals(first_run_mart)
    assert sorted(os.listdir(marts_dir)) == MART_FOLDERS
    assert sorted(os.listdir(tmp_path)) == ["catalog_clean.parquet", "in", "marts"]


@pytest.mark.parametrize(
    ("arrival", "winner"), [(None, "crm"), (["b.csv", "c.csv", "a.csv"], "chat")]
)
def test_deduplication_keeps_row_from_earliest_accepted_delivery(
    spark, tmp_path, arrival, winner
):
    files = {
        "a.csv": [HEADER, RECORDS[0]],
        "b.csv": ["tool_name", "A"],
        "c.csv": [HEADER, RECORDS[2]],
    }
    id_rows = [
        (name, line_no, 10 * index + line_no)
        for index, name in enumerate(arrival or [])
        for line_no in (1, 2)
    ]
    line_ids = arrival and create_small_table(
        spark, id_rows, "file_name string, line_no bigint, line_id bigint"
    )
    result = refresh_from_deliveries(
        spark, write_files(tmp_path / "in", files), tmp_path / "marts", line_ids
    )
    assert sorted_rows(result.clean.rows.select("tool_name", "category")) == [
        ("A", winner)
    ]
    ledger = pd.read_parquet(tmp_path / "delivery_ledger.parquet")
    assert sorted(ledger.status) == ["loaded", "loaded", "missing_columns"]


def test_withdrawals_accumulate_and_persist_after_refresh(spark, tmp_path):
    def withdraw(*file_names: str) -> list[tuple]:
        main(
            [
                "--log-level",
                "WARNING",
                "withdraw",
                input_dir,
                str(tmp_path / "marts"),
                *file_names,
            ]
        )
        return sorted_rows(read_table(spark, tmp_path / "withdrawal_report.parquet"))

    files = {
        "a.csv": [HEADER, *RECORDS[:2]],
        "b.csv": [HEADER, RECORDS[2]],
        "c.csv": [HEADER, "A", RECORDS[3]],
    }
    input_dir = write_files(tmp_path / "in", files)
    assert withdraw("a.csv") == [
        (2, "a.csv", "A", "replaced", 5, "b.csv", 1.0),
        (3, "a.csv", "B, Inc.", "removed", None, None, None),
    ]
    assert withdraw("b.csv", "b.csv", "never delivered.csv") == [
        (5, "b.csv", "A", "replaced", 7, "c.csv", 4.4)
    ]
    clean = refresh_from_deliveries(spark, input_dir, tmp_path / "marts").clean.rows
    assert sorted_rows(clean.select("listing_id", "tool_name")) == [(7, "A"), (8, "C")]
    assert sorted(pd.read_parquet(tmp_path / "delivery_ledger.parquet").status) == [
        "loaded",
        "withdrawn",
        "withdrawn",
    ]


def test_downstream_jobs_require_published_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        rebuild_marts(spark, tmp_path / "marts")
    with pytest.raises(FileNotFoundError):
        explore(spark, tmp_path / "marts", tmp_path / "reports")


def test_cli_explores_refreshed_tables_without_modifying_them(
    spark, catalog_csv, tmp_path
):
    output_dir = tmp_path / "out"
    main(
        [
            "--log-level",
            "WARNING",
            "refresh",
            catalog_csv,
            str(output_dir / "marts"),
            "--skip-validation",
        ]
    )
    original_mtimes = {path: path.stat().st_mtime_ns for path in output_dir.rglob("*")}
    main(
        [
            "--log-level",
            "WARNING",
            "explore",
            str(output_dir / "marts"),
            str(tmp_path / "reports"),
        ]
    )
    assert len(os.listdir(tmp_path / "reports")) == 12
    assert list(
        pd.read_parquet(tmp_path / "reports" / "preview.parquet").tool_name
    ) == ["A", "B, Inc.", "C"]
    assert (
        pd.read_parquet(tmp_path / "reports" / "run_summary.parquet").verticals[0]
        == "Business, AI"
    )
    assert {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("*")
    } == original_mtimes

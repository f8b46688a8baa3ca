"""Run jobs on a software product catalogue. Exits with status 3 if validation or audit checks fail."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from toolscape.functions.csv_fields import FIELD_TYPES
from toolscape.plans.audit import audit_marts
from toolscape.plans.cleaning import FrozenCleaning, deduplicate
from toolscape.plans.deliveries import salvage_lines
from toolscape.plans.exploration import explore
from toolscape.plans.incremental import CATEGORY_MART, IncrementalMartUpdater
from toolscape.plans.quality import validate
from toolscape.plans.refresh import (
    read_catalog_csv,
    rebuild_marts,
    refresh_catalog,
    refresh_from_deliveries,
)
from toolscape.plans.withdrawal import withdraw_files
from toolscape.queries import discover_queries, get_doc_summary, run_query
from toolscape.session import build_session
from toolscape.sources.lines import read_lines
from toolscape.sources.scratch import scratch_scope
from toolscape.sources.tables import read_input, create_small_table
from toolscape.streaming.deliveries import FileIngest, watch_folder
from toolscape.streaming.feed import read_feed
from toolscape.streaming.listings import CleanUpdatesJob, FirstListingsJob
from toolscape.streaming.monitors import DailyQualityJob, RollingCategoryMetricsJob
from toolscape.streaming.pricing import LivePricingMartJob, TierAlertsJob

# Python exits with 1 on an uncaught exception, and argparse with 2 on a usage error.
EXIT_CHECKS_FAILED = 3

_CSV_HELP = "CSV file, or folder of CSV parts"
_DELIVERIES_HELP = "folder of delivered CSV files"
_LISTINGS_HELP = "Parquet table of raw listings"
_MARTS_HELP = "folder of the marts; the clean table lies in its parent"


def main(argv: Sequence[str] | None = None) -> int:
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("toolscape").setLevel(options.log_level)
    spark = build_session(options.master)
    with scratch_scope(spark):
        return options.run(spark, options) or 0


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="toolscape", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    _add_batch_jobs(subparsers)
    _add_streams(
        subparsers.add_parser("stream", help="Run a streaming job.").add_subparsers(
            required=True, metavar="name"
        )
    )
    _add_queries(subparsers)
    return parser.parse_args(argv)


def _add_job(
    subparsers,
    name: str,
    run: Callable,
    summary: str | None = None,
    /,
    **path_args: str,
) -> argparse.ArgumentParser:
    summary = summary or get_doc_summary(run)
    parser = subparsers.add_parser(
        name,
        help=summary,
        description=summary,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for arg_name, help_text in path_args.items():
        parser.add_argument(arg_name, help=help_text)
    parser.set_defaults(run=run)
    return parser


def _add_batch_jobs(subparsers) -> None:
    refresh = _add_job(
        subparsers,
        "refresh",
        _run_refresh,
        input_path=_CSV_HELP,
        output_dir=_MARTS_HELP,
    )
    refresh.add_argument(
        "--skip-validation", action="store_true", help="check neither columns nor rules"
    )
    refresh.add_argument(
        "--history",
        metavar="TABLE",
        help="Parquet table to which the run's figures are appended",
    )
    refresh.add_argument(
        "--types",
        nargs="+",
        default=[],
        type=_parse_typed_column,
        metavar="COLUMN=TYPE",
        help="types of extra columns",
    )
    _add_job(
        subparsers,
        "deliveries",
        _run_deliveries,
        folder=_DELIVERIES_HELP,
        output_dir=_MARTS_HELP,
    )
    withdraw = _add_job(
        subparsers,
        "withdraw",
        _run_withdraw,
        folder=_DELIVERIES_HELP,
        output_dir=_MARTS_HELP,
    )
    withdraw.add_argument(
        "files", nargs="+", metavar="file", help="a delivery, named as in the ledger"
    )
    _add_job(
        subparsers,
        "salvage",
        _run_salvage,
        folder=_DELIVERIES_HELP,
        output_dir="folder for the landing and quarantine tables",
    )
    _add_job(subparsers, "validate", _run_validate, input_path=_CSV_HELP)
    _add_job(subparsers, "marts", _run_marts, output_dir=_MARTS_HELP)
    _add_job(
        subparsers,
        "audit",
        _run_audit,
        marts_dir=_MARTS_HELP,
        report_path="Parquet table for the findings",
    )
    _add_job(
        subparsers,
        "explore",
        _run_explore,
        marts_dir=_MARTS_HELP,
        report_dir="folder for the report tables",
    )
    _add_job(
        subparsers,
        "freeze",
        _run_freeze,
        listings=_LISTINGS_HELP,
        model_path="Parquet table for the frozen figures",
    )
    merge = _add_job(
        subparsers,
        "merge",
        _run_merge,
        listings=_LISTINGS_HELP,
        updates="Parquet table of one batch",
        folder="the job's own folder",
    )
    merge.add_argument(
        "batch_id",
        type=int,
        help="the batch's number, counting from 0; a repeat changes nothing",
    )


def _add_streams(subparsers) -> None:
    def add_stream(
        name: str, job_type: type, read: Callable = read_feed, **path_args: str
    ) -> None:
        path_args = {
            "source": "the watched folder",
            "folder": "where the job keeps its progress and tables",
            **path_args,
        }
        parser = _add_job(
            subparsers, name, _run_stream, get_doc_summary(job_type), **path_args
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, as in '5 minutes'; else catch up and stop",
        )
        parser.set_defaults(job_type=job_type, read=read)

    add_stream("files", FileIngest, watch_folder)
    add_stream("first-listings", FirstListingsJob)
    add_stream(
        "clean-updates",
        CleanUpdatesJob,
        model_path="the table that the job 'freeze' wrote",
    )
    add_stream("daily-quality", DailyQualityJob)
    add_stream("rolling-categories", RollingCategoryMetricsJob)
    add_stream("pricing-mart", LivePricingMartJob, listings=_LISTINGS_HELP)
    add_stream("tier-alerts", TierAlertsJob)


def _add_queries(subparsers) -> None:
    queries = discover_queries()
    parser = _add_job(subparsers, "query", _run_query)
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:<32}{get_doc_summary(query)}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output_dir", help="folder for the result")


def _parse_typed_column(text: str) -> tuple[str, str]:
    name, _, type_name = text.rpartition("=")
    if not name or type_name not in FIELD_TYPES:
        raise argparse.ArgumentTypeError(
            f"the type in {text} must be one of {', '.join(FIELD_TYPES)}"
        )
    return name, type_name


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate and clean a catalogue CSV, and publish the clean table and the three marts."""
    result = refresh_catalog(
        spark,
        options.input_path,
        options.output_dir,
        options.skip_validation,
        extra_types=dict(options.types),
    )
    if options.history:
        result.record(options.history)


def _run_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh from a directory of delivered files, rejecting corrupt ones."""
    refresh_from_deliveries(spark, options.folder, options.output_dir)


def _run_withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish the clean table and marts without the given files, and exclude them from future runs."""
    files_df = create_small_table(
        spark, [(name,) for name in options.files], "file_name string"
    )
    withdraw_files(spark, options.folder, options.output_dir, files_df)


def _run_salvage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load parseable records from corrupt files and quarantine the remaining lines."""
    salvage_lines(read_lines(spark, options.folder), options.output_dir)


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate a catalogue CSV against the standard rules without writing output."""
    return (
        0
        if validate(read_catalog_csv(spark, options.input_path)).success
        else EXIT_CHECKS_FAILED
    )


def _run_marts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the marts from the published clean table."""
    rebuild_marts(spark, options.output_dir)


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reconcile the published marts against the published clean table."""
    return (
        EXIT_CHECKS_FAILED
        if audit_marts(spark, options.marts_dir, options.report_path).row_count
        else 0
    )


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the source table for each chart."""
    explore(spark, options.marts_dir, options.report_dir)


def _run_freeze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a catalogue's medians and tier edges for the clean-updates stream."""
    FrozenCleaning.save(
        deduplicate(read_input(spark, options.listings)), options.model_path
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of updates into the stored catalogue, and republish the category mart."""
    updater = IncrementalMartUpdater(spark, options.folder, CATEGORY_MART)
    updater.start(read_input(spark, options.listings))
    updater.apply(options.batch_id, read_input(spark, options.updates))


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {"source": options.source} if options.job_type is FileIngest else {}
    if "model_path" in options:
        job_kwargs["model_path"] = options.model_path
    if "listings" in options:
        job_kwargs["listings"] = read_input(spark, options.listings)
    trigger = {"processingTime": options.every} if options.every else {}
    job = options.job_type(spark, options.folder, **job_kwargs)
    job.start(options.read(spark, options.source), **trigger).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a directory of input tables and publish the result."""
    run_query(spark, options.name, options.data_dir, options.output_dir)

"""Run a corpus query on a directory of tables, or audit web archive replicas, and publish the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from toolscape.llm import queries
from toolscape.llm.fixity import audit_replicas
from toolscape.llm.warc import record_digests
from toolscape.queries import get_doc_summary, get_module_queries
from toolscape.session import build_session
from toolscape.sources.parquet import publish
from toolscape.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="toolscape.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, query in get_module_queries(queries).items():
        job_parser = subparsers.add_parser(name, help=get_doc_summary(query))
        job_parser.add_argument("source", help="folder of the input tables")
        job_parser.set_defaults(run=query)
    audit_parser = subparsers.add_parser("audit", help=get_doc_summary(_run_audit))
    audit_parser.add_argument(
        "source", nargs="+", help="folders of WARC files, the most trusted first"
    )
    audit_parser.set_defaults(run=_run_audit)
    for job_parser in subparsers.choices.values():
        job_parser.add_argument("output", help="Parquet table for the result")
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    with scratch_scope(spark):
        publish(options.run(spark, options.source), options.output)


def _run_audit(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Report each file's Merkle root per replica and the records that differ between replicas."""
    return audit_replicas({folder: record_digests(spark, folder) for folder in folders})


if __name__ == "__main__":
    main()

"""Command-line entry point for the batch job: ``python -m blotter --help``."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from blotter import preset
from blotter.operators.validation import ValidationThresholds
from blotter.plans.etl.job import REJECTIONS, JobConfig, run_job
from blotter.sinks.catalog_table import CatalogStore
from blotter.sinks.file_table import FileStore
from blotter.sinks.jdbc_table import JdbcStore
from blotter.sinks.loading import MISMATCH_POLICIES, LoadRefusedError
from blotter.sinks.tables import Store

_CREDENTIAL_ENV_VARS = {"user": "BLOTTER_DB_USER", "password": "BLOTTER_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code: 1 if the export or the load was rejected."""
    args = _build_parser().parse_args(argv)
    config = JobConfig(
        input_path=args.input,
        target_name=args.target,
        limits=ValidationThresholds(as_of=args.as_of, max_null_rate=args.null_limit),
        on_mismatch=args.on_mismatch,
        partial_export=args.partial_export,
        lenient=args.lenient,
        multiline=args.multiline,
        ignore_meridiem=args.ignore_meridiem,
        dry_run=args.dry_run,
    )
    spark = SparkSession.builder.appName("blotter").getOrCreate()
    try:
        result = run_job(spark, config, _create_store(spark, args))
    except (*REJECTIONS, LoadRefusedError) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    print(f"all {len(result.report.findings)} checks passed")
    for name, outcome in result.tables.items():
        print(f"{name}: {outcome}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter",
        description="Validate, clean, load and summarise a CSV incident export.",
    )
    add = parser.add_argument
    add("input", help="a CSV file, a folder of them, or a glob")
    add_destination = parser.add_mutually_exclusive_group().add_argument
    add_destination(
        "--folder", help="keep the tables as Parquet here, not in Spark's catalog"
    )
    add_destination(
        "--jdbc-url",
        help=f"load a database, as ${' with $'.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    add("--schema", help="the catalog database (default) or database schema (public)")
    add("--target", default=preset.TARGET_TABLE, help="the target table (%(default)s)")
    add(
        "--null-limit",
        type=float,
        default=preset.MAX_NULL_RATE,
        help="the null rate at which a column fails (%(default)s)",
    )
    add(
        "--as-of",
        type=datetime.fromisoformat,
        default=ValidationThresholds().as_of,
        help="the latest acceptable date (today)",
    )
    add(
        "--on-mismatch",
        choices=MISMATCH_POLICIES,
        default="error",
        help="what to do if the target has another shape (%(default)s)",
    )
    add(
        "--partial-export",
        action="store_true",
        help="refuse unknown types, not absent ones",
    )
    add(
        "--lenient",
        action="store_true",
        help="read bad values as nulls instead of stopping",
    )
    add("--multiline", action="store_true", help="let quoted fields hold line breaks")
    add(
        "--ignore-meridiem",
        action="store_true",
        help="take hours as written, without AM/PM",
    )
    add("--dry-run", action="store_true", help="read and validate, but write no table")
    return parser


def _create_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.folder:
        return FileStore(spark, args.folder)
    if args.jdbc_url:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return JdbcStore(spark, args.jdbc_url, args.schema or "public", credentials)
    return CatalogStore(spark, args.schema or "default")


if __name__ == "__main__":
    logging.basicConfig(format="%(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    sys.exit(main())

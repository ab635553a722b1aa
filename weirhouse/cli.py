"""Command-line interface to load and validate control tables and run the streams they define."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from weirhouse.plans.control import (
    DEFAULT_ENVIRONMENT,
    ENVIRONMENTS,
    LAYERS,
    SILVER_LAYER,
    DuplicateKeyError,
    refresh_control_table,
)
from weirhouse.plans.validation import find_validation_errors, read_referenced_files
from weirhouse.session import build_session
from weirhouse.streaming.groups import LOG_LEVELS, MODULES, run_module
from weirhouse.tables.lakehouse import TABLE_FORMATS, Lakehouse

logger = logging.getLogger(__name__)

_SPARK_CONF = {
    # Each command runs as a separate Spark application, so tables need a persistent metastore.
    "spark.sql.catalogImplementation": "hive",
    # An invalid cast in a spec should return null rather than fail the stream on the same message at every restart.
    "spark.sql.ansi.enabled": "false",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="weirhouse", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="folder for new tables and for relative paths"
    )
    parser.add_argument(
        "--table_format",
        choices=TABLE_FORMATS,
        default="parquet",
        help="format of new tables",
    )
    parser.add_argument(
        "--prefix", default="", help="text put before every database and stream name"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    refresh = commands.add_parser(
        "refresh", help="replace a control table by a CSV sheet"
    )
    refresh.add_argument("layer", choices=LAYERS)
    refresh.add_argument("--file_location", required=True, help="the sheet")
    refresh.add_argument(
        "--env",
        choices=ENVIRONMENTS,
        default=DEFAULT_ENVIRONMENT,
        help="what {env} stands for",
    )
    refresh.add_argument("--table_name", help="default: <layer>.metadata_table")
    refresh.set_defaults(action=_refresh)

    check = commands.add_parser(
        "check", help="list what is wrong with the files that the silver rows name"
    )
    check.add_argument(
        "--config_root", default="", help="where the spec, schema and merge files lie"
    )
    check.add_argument(
        "--table_name", default=SILVER_LAYER.control_table, help="default: %(default)s"
    )
    check.set_defaults(action=_check)

    run = commands.add_parser("run", help="run a module for a group of control rows")
    run.add_argument("--module_name", choices=MODULES, required=True)
    run.add_argument(
        "--module_parameters", required=True, help='JSON such as {"group_id": "1"}'
    )
    run.add_argument("--log_level", choices=LOG_LEVELS, default="WARN")
    run.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a control CSV is rejected or a control row is invalid or skipped."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(f"weirhouse-{arguments.command}", _SPARK_CONF)
    lakehouse = Lakehouse(
        spark,
        arguments.root,
        prefix=arguments.prefix,
        table_format=arguments.table_format,
    )
    return arguments.action(lakehouse, arguments)


def _refresh(lakehouse: Lakehouse, arguments: argparse.Namespace) -> int:
    layer = LAYERS[arguments.layer]
    try:
        refresh_control_table(
            lakehouse,
            layer,
            arguments.file_location,
            arguments.env,
            arguments.table_name,
        )
    except DuplicateKeyError as error:
        logger.error("%s", error)
        return 1
    return 0


def _check(lakehouse: Lakehouse, arguments: argparse.Namespace) -> int:
    control_df = lakehouse.spark.table(lakehouse.catalog_name(arguments.table_name))
    files = read_referenced_files(control_df, lakehouse.path(arguments.config_root))
    errors = (
        find_validation_errors(control_df, files)
        .orderBy("pipeline_id", "problem")
        .collect()
    )
    for pipeline_id, error in errors:
        print(f"{pipeline_id}: {error}")
    return int(bool(errors))


def _run(lakehouse: Lakehouse, arguments: argparse.Namespace) -> int:
    results = run_module(
        lakehouse,
        arguments.module_name,
        arguments.module_parameters,
        arguments.log_level,
    )
    active_queries = [result.query for result in results if result.query]
    # Fail the application if any stream fails, so the scheduler restarts it.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]
    return int(any(result.skipped for result in results))

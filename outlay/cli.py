"""Command-line interface. Run `python -m outlay <command>`, or `--help` to list the commands."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.ordered import sort_order
from outlay.plans.batch import BatchReport, run_batch
from outlay.plans.incremental import FeedReport, apply_feed
from outlay.plans.inventory import build_table_inventory
from outlay.plans.names import publish_names, update_names
from outlay.plans.retention import superseded_folders
from outlay.plans.warehouse import (
    REUSE_SETTING,
    WAREHOUSE_SETTING,
    Warehouse,
    Workspace,
)
from outlay.quality.report import quality_report
from outlay.registry import get_all_jobs
from outlay.semantic.model import EXPLORES
from outlay.semantic.requests import Between, Request, answer
from outlay.session import build_session, tune_shuffle_partitions
from outlay.sources.parquet import read_source
from outlay.streaming.sources import LIVE_TABLES, start_live_table


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:32}{job.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("outlay").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.command != "stream":
        args = vars(options)
        tune_shuffle_partitions(
            spark, args.get("csv") or args.get("data") or options.warehouse
        )
    result_df = options.action(spark, options)
    # Sort so that the printed rows are deterministic. SQL queries define their own ordering.
    if options.sort or not (options.output or options.command == "sql"):
        result_df = result_df.orderBy(*sort_order(options.sort, result_df.columns))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)
    return 0


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    if options.namespace:
        publish_names(warehouse, options.namespace)
    report = run_batch(
        warehouse,
        options.csv,
        run_id=options.run_id,
        stop_after=options.stop_after,
        leave_out=options.leave_out,
    )
    _print_publish_status(report)
    return build_table_inventory(warehouse, [step.table for step in report.steps])


def _print_publish_status(report: BatchReport | FeedReport) -> None:
    for check in report.validation:
        print(f"{check.status:5}{check.check_name}: {check.value}")
    if report.validation:
        print(f"run_ok: {report.validation[0].run_ok}")
    if report.published:
        print(f"published: {', '.join(report.published)}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.warehouse:
        spark.conf.set(WAREHOUSE_SETTING, options.warehouse)
    if options.reuse:
        spark.conf.set(REUSE_SETTING, "true")
    result_df = get_all_jobs()[options.name](spark, options.data)
    if options.warehouse:
        update_names(Warehouse(spark, options.warehouse))
    return result_df


def _run_quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return quality_report(Warehouse(spark, options.warehouse))


def _run_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    feed_df = read_source(spark, options.data, "facturas_erp")
    report = apply_feed(Warehouse(spark, options.warehouse), feed_df)
    _print_publish_status(report)
    return report.alert_changes


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = Workspace(spark, options.data, options.warehouse)
    return start_live_table(tables, options.name, options.every).final_rows()


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    request = Request(
        options.name, options.dimensions, options.measures, dict(options.filter)
    )
    return answer(Warehouse(spark, options.warehouse), request)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Warehouse(spark, options.warehouse).register_views()
    return spark.sql(options.query)


def _run_superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = superseded_folders(Warehouse(spark, options.warehouse))
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _parse_filter(text: str) -> tuple[str, object]:
    field, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            "expected FIELD=VALUE, FIELD=A|B or FIELD=LOW..HIGH"
        )
    low, range_separator, high = value.partition("..")
    return field, (
        Between(low or None, high or None) if range_separator else value.split("|")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "outlay", description="Procurement-spend analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    def add_command(
        name, action, description, *, needs_data=False, needs_warehouse=True
    ):
        sub = commands.add_parser(name, help=description, description=description)
        sub.set_defaults(action=action)
        sub.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of stored tables"
        )
        if needs_data:
            sub.add_argument(
                "--data", required=True, help="folder of the <table>.parquet sources"
            )
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--show", type=int, default=30, help="else print this many rows"
        )
        sub.add_argument(
            "--sort", nargs="*", default=[], help="columns, each with :desc if wanted"
        )
        return sub

    batch = add_command(
        "batch", _run_batch, "build the warehouse from the five CSV files"
    )
    batch.add_argument("--csv", required=True, help="folder of the <table>.csv sources")
    batch.add_argument(
        "--run-id", help="name the run; repeat a stopped run's id to resume it"
    )
    batch.add_argument(
        "--namespace", help="publish the tables as NAMESPACE_<layer>.<table>"
    )
    batch.add_argument("--stop-after", help="the last layer or table to build")
    batch.add_argument("--leave-out", nargs="*", default=[], help="tables not to build")
    batch.add_argument(
        "--raw-only",
        dest="stop_after",
        action="store_const",
        const="raw",
        help="stop after raw",
    )

    job = add_command(
        "job",
        _run_job,
        "run one job on Parquet sources",
        needs_data=True,
        needs_warehouse=False,
    )
    job.add_argument(
        "name", choices=get_all_jobs(), metavar="NAME", help="see the list command"
    )
    job.add_argument(
        "--reuse", action="store_true", help="start from the warehouse's tables"
    )

    add_command(
        "quality", _run_quality, "run the twenty data-quality checks on the warehouse"
    )
    add_command(
        "feed", _run_feed, "apply the change feed to the warehouse", needs_data=True
    )
    add_command(
        "superseded",
        _run_superseded,
        "list the folders that a retention job may remove",
    )

    sql = add_command(
        "sql", _run_sql, "query the warehouse's tables by name in Spark SQL"
    )
    sql.add_argument("query")

    stream = add_command(
        "stream", _stream, "keep a live table current from the feed", needs_data=True
    )
    stream.add_argument("name", choices=LIVE_TABLES)
    stream.add_argument(
        "--every", help="interval such as '1 minute'; else stop when caught up"
    )

    explore = add_command(
        "explore", _run_explore, "answer a dashboard request from the warehouse"
    )
    explore.add_argument("name", choices=EXPLORES)
    explore.add_argument("--dimensions", nargs="*", default=[])
    explore.add_argument("--measures", nargs="*", default=[])
    explore.add_argument(
        "--filter",
        action="append",
        type=_parse_filter,
        default=[],
        help="FIELD=VALUE, FIELD=A|B or FIELD=LOW..HIGH; may be repeated",
    )
    return parser

"""Run the daily sales job, or one of its stages: ``python -m tallylake --help``."""

import argparse
import json
import logging
import sys
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import SparkSession

from tallylake.errors import DeliveryRefused, FaultyBaskets, InputMissing
from tallylake.plans import bronze, gold, publish, silver, views
from tallylake.plans.lake import Lake, Outlet
from tallylake.plans.refresh import refresh
from tallylake.session import get_session
from tallylake.sinks.databases import JdbcDatabase
from tallylake.sources.csv_records import CsvOptions
from tallylake.sources.snapshots import Snapshots

ID_COLUMNS = ("CustomerID", "EmployeeID", "ShipperID", "ProductID")


def _build_csv_options(args: argparse.Namespace) -> CsvOptions:
    return CsvOptions(not args.single_line, args.date_format, args.text_ids)


def _build_publish_target(args: argparse.Namespace) -> Outlet:
    root = args.output or args.lake.output
    return (
        Outlet(root, JdbcDatabase(args.jdbc_url))
        if args.jdbc_url
        else Outlet.in_catalog(root)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """run every stage on one delivery"""
    return refresh(
        spark,
        args.orders,
        args.products,
        args.lake,
        _build_publish_target(args),
        publish=not args.no_publish,
        run_ts=args.run_time,
        options=_build_csv_options(args),
        require_products=args.require_products,
    )


def _bronze(spark: SparkSession, args: argparse.Namespace) -> dict:
    """validate a delivery and store it as the day's snapshots"""
    settings = args.run_time, _build_csv_options(args), args.require_products
    return asdict(
        bronze.build_bronze(spark, args.orders, args.products, args.lake, *settings)
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> dict:
    """rebuild the order lines from the latest or the named snapshots"""
    lake = args.lake
    snapshots = Snapshots(spark, lake.bronze_orders), Snapshots(
        spark, lake.bronze_products
    )
    snapshot_dates = args.orders_day, args.products_day
    id_type = "string" if "ProductID" in args.text_ids else None
    return asdict(
        silver.build_silver(*snapshots, lake.silver, *snapshot_dates, id_type)
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> dict:
    """rebuild the five sales tables from the order lines"""
    return gold.build_gold(spark, args.lake.silver, args.lake.gold)


def _publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    """copy the sales tables to Parquet, CSV and SQL tables"""
    return {
        "skipped": publish.publish_gold(
            spark, args.lake.gold, _build_publish_target(args)
        )
    }


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """show the result of SQL over order_lines and the sales tables"""
    views.query_lake(spark, args.lake, args.statement).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    add_arg = input_parser.add_argument
    add_arg(
        "--orders",
        required=True,
        help="the order CSV files: a file, folder or glob pattern",
    )
    add_arg("--products", help="the catalogue CSV files; without them all revenue is 0")
    add_arg(
        "--require-products",
        action="store_true",
        help="fail if the catalogue is absent",
    )
    add_arg(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time of the run (default: now)",
    )
    add_arg(
        "--date-format",
        help="a Spark datetime pattern, if OrderDate is not in ISO notation",
    )
    add_arg(
        "--text-ids",
        nargs="+",
        default=(),
        choices=ID_COLUMNS,
        help="ids that are not integers",
    )
    add_arg("--single-line", action="store_true", help="take every line as a record")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="where to publish (default: output/ in the lake)"
    )
    output_parser.add_argument(
        "--jdbc-url", help="publish SQL tables here, not in Spark's catalog"
    )

    parser = argparse.ArgumentParser(
        prog="tallylake", description="The daily sales job."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.add_argument(
            "--lake", required=True, type=Lake, help="the lake's root folder"
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_arg = add_command("run", _run, input_parser, output_parser)
    add_arg("--no-publish", action="store_true", help="stop after Gold")
    add_command("bronze", _bronze, input_parser)
    add_arg = add_command("silver", _silver)
    add_arg(
        "--orders-day",
        type=date.fromisoformat,
        help="the orders snapshot (default: latest)",
    )
    add_arg(
        "--products-day",
        type=date.fromisoformat,
        help="the catalogue snapshot (default: latest)",
    )
    add_arg(
        "--text-ids",
        nargs="+",
        default=(),
        choices=ID_COLUMNS,
        help="(default: as ingested)",
    )
    add_command("gold", _gold)
    add_command("publish", _publish, output_parser)
    add_arg = add_command("sql", _sql)
    add_arg("statement")
    add_arg("--rows", type=int, default=50, help="how many rows to show")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run a command, print its row counts as JSON and return 0, or print the error and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        report = args.action(get_session(), args)
    except (InputMissing, DeliveryRefused, FaultyBaskets) as exc:
        print(f"tallylake: {exc}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(report, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())

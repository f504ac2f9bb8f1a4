"""Gold: the five sales tables, rebuilt from Silver."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.money import cast_decimals_to_double
from tallylake.operators import sales
from tallylake.operators.frames import union_all
from tallylake.plans.lake import parquet_path
from tallylake.session import Result, run_concurrently
from tallylake.sinks.files import replace_table
from tallylake.storage import has_table, read_table, workspace

log = logging.getLogger(__name__)

# Maps each Gold table to the SQL that formats its grouping key as a string.
GROUP_KEYS = {
    "sales_per_order": "string(OrderID)",
    "sales_by_day": "string(date)",
    "sales_by_month": "format_string('%04d-%02d', year, month)",
    "sales_by_year": "format_string('%04d', year)",
    "sales_by_product": "concat(coalesce(string(ProductID), ''), '|', ProductName)",
}
GOLD_TABLES = tuple(GROUP_KEYS)


def compute_gold_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Compute the five tables with exact decimals. Months and years are rolled up from days."""
    line_sales = sales.lines_to_sales(lines)
    # One row per day fits in one partition, so the monthly and yearly rollups need no shuffle.
    daily = sales.aggregate_by_day(line_sales).repartition(1)
    return {
        "sales_per_order": sales.aggregate_by_order(line_sales),
        "sales_by_day": daily,
        "sales_by_month": sales.aggregate_by_month(daily, "date"),
        "sales_by_year": sales.aggregate_by_year(daily, "date"),
        "sales_by_product": sales.aggregate_by_product(line_sales),
    }


def _for_each_table(
    spark: SparkSession, action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action`` on the tables concurrently, but on daily, monthly and yearly in that order."""

    def run_sequentially(*names: str) -> dict[str, Result]:
        return {name: action(name) for name in names}

    per_order, by_period, by_product = run_concurrently(
        spark,
        partial(run_sequentially, "sales_per_order"),
        partial(run_sequentially, "sales_by_day", "sales_by_month", "sales_by_year"),
        partial(run_sequentially, "sales_by_product"),
    )
    return per_order | by_period | by_product


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    on_stored: Callable[[str, int], None] | None = None,
) -> dict[str, int]:
    """Replace the five tables under ``gold_path`` and return their row counts.

    No existing table is modified until all five are computed. ``on_stored`` is called with each
    table's name and row count once it is written. Raises ``InputMissing`` if Silver is missing.
    """
    decimal_tables = compute_gold_tables(read_table(spark, silver_path))
    tables = {name: cast_decimals_to_double(df) for name, df in decimal_tables.items()}

    def write_table(name: str) -> int:
        row_count = replace_table(tables[name], parquet_path(gold_path, name))
        log.info("stored %d rows of %s in %s", row_count, name, gold_path)
        if on_stored:
            on_stored(name, row_count)
        return row_count

    with ExitStack() as stack:
        # Cache the daily totals so that the five tables need only three scans of Silver.
        stack.callback(decimal_tables["sales_by_day"].persist().unpersist)
        if has_table(spark, gold_path):
            work = stack.enter_context(workspace(spark, "gold"))
            tables = _for_each_table(spark, lambda name: work.store(tables[name], name))
        return _for_each_table(spark, write_table)


def read_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five tables from a Gold folder or from the published Parquet copies."""
    reads = [
        partial(read_table, spark, parquet_path(folder, name)) for name in GOLD_TABLES
    ]
    return dict(zip(GOLD_TABLES, run_concurrently(spark, *reads)))


def union_gold_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union Gold tables into rows of ``table_name``, ``group_key``, ``revenue`` and ``quantity``."""
    return union_all(
        sales.lines_to_sales(df).selectExpr(
            f"'{name}' AS table_name",
            f"{GROUP_KEYS[name]} AS group_key",
            "revenue",
            "quantity",
        )
        for name, df in tables.items()
    )

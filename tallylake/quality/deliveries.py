"""Validate CSV deliveries before ingestion, and quarantine invalid records."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.baskets import FAULTY, MALFORMED, parse_baskets
from tallylake.operators.frames import union_all
from tallylake.schemas import ORDER_COLUMN_TYPES, PRODUCT_COLUMN_TYPES
from tallylake.session import run_concurrently
from tallylake.sinks.files import replace_table
from tallylake.sources.csv_lines import CsvLines
from tallylake.sources.csv_records import CsvOptions, parse_orders, parse_products
from tallylake.storage import materialize

ACCEPTED = "accepted"

# The first matching rule sets the verdict. A single invalid record rejects the whole delivery.
REJECTION_RULES = {
    "orders_missing": "order_rows IS NULL",
    "orders_empty": "order_rows = 0",
    "invalid_date": "bad_dates > 0",
    "products_empty": "product_rows = 0",
    "missing_columns": "missing_columns != ''",
    "bad_cells": "bad_rows > 0",
}
MISSING_COLUMNS_SQL = "concat_ws(', ', {})".format(
    ", ".join(f"if(any(lacks_{name}), '{name}', NULL)" for name in PRODUCT_COLUMN_TYPES)
)


def _flag_order_errors(lines: CsvLines, options: CsvOptions) -> DataFrame:
    return parse_orders(lines, options).selectExpr(
        *lines.by,
        "int(is_record) AS order_row",
        "is_record AND OrderDate IS NULL AS bad_date",
        "is_record AND bad_cells AS bad_row",
    )


def parse_and_check_products(lines: CsvLines, options: CsvOptions) -> DataFrame:
    """Parse products and add the missing-column flags that ``MISSING_COLUMNS_SQL`` aggregates."""
    missing_flags = {
        f"lacks_{name}": ~F.array_contains("names", name)
        for name in PRODUCT_COLUMN_TYPES
    }
    return parse_products(
        replace(lines, rows=lines.with_header_facts(missing_flags)), options
    )


def _flag_product_errors(lines: CsvLines, options: CsvOptions) -> DataFrame:
    return parse_and_check_products(lines, options).selectExpr(
        *lines.by,
        "int(is_record) AS product_row",
        "is_record AND bad_cells AS bad_row",
        *(f"lacks_{name}" for name in PRODUCT_COLUMN_TYPES),
    )


def build_delivery_report(
    deliveries: DataFrame,
    orders: CsvLines | None,
    products: CsvLines | None,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Count the records and validation errors for each row of ``deliveries`` in a single pass.

    ``deliveries`` holds the ``by`` key columns of the CSV lines; lines from other deliveries are
    ignored. ``order_rows`` and ``product_rows`` are null when that dataset has no lines at all.
    """
    group_cols = deliveries.columns
    flag_cols = [
        "bad_date",
        "bad_row",
        *(f"lacks_{column}" for column in PRODUCT_COLUMN_TYPES),
    ]
    flagged_dfs = [
        deliveries.selectExpr(
            *group_cols,
            "true AS expected",
            "int(NULL) AS order_row",
            "int(NULL) AS product_row",
            *(f"false AS {flag}" for flag in flag_cols),
        )
    ]
    if orders:
        flagged_dfs.append(_flag_order_errors(orders, options))
    if products:
        flagged_dfs.append(_flag_product_errors(products, options))
    return (
        union_all(flagged_dfs)
        .groupBy(*group_cols)
        .agg(
            F.expr("any(expected) AS expected"),
            F.expr("sum(order_row) AS order_rows"),
            F.expr("sum(product_row) AS product_rows"),
            F.expr("count_if(bad_date) AS bad_dates"),
            F.expr("count_if(bad_row) AS bad_rows"),
            F.expr(f"{MISSING_COLUMNS_SQL} AS missing_columns"),
        )
        .filter("expected")
        .drop("expected")
    )


def with_validation_status(report: DataFrame, waived: Sequence[str] = ()) -> DataFrame:
    """Add ``verdict``: the first non-waived match in ``REJECTION_RULES``, or ``accepted``."""
    when_clauses = (
        f"WHEN {rule} THEN '{name}'"
        for name, rule in REJECTION_RULES.items()
        if name not in waived
    )
    return report.withColumn(
        "verdict", F.expr(f"CASE {' '.join(when_clauses)} ELSE '{ACCEPTED}' END")
    )


def quarantine_orders(
    lines: CsvLines,
    quarantine_path: str,
    valid_path: str,
    options: CsvOptions = CsvOptions(),
) -> tuple[int, int]:
    """Split order records into quarantine and valid tables, and return the row count of each.

    A record is quarantined with its source location, raw text and ``reason`` if it would reject a
    delivery (``invalid_date``, ``bad_cells``), abort a run (``faulty_basket``) or be silently
    dropped (``malformed_basket``). Records in both tables keep their ``OrderID``.
    """
    reason = F.expr(f"""
        CASE
            WHEN OrderDate IS NULL THEN 'invalid_date'
            WHEN bad_cells THEN 'bad_cells'
            WHEN state IN ('{FAULTY}', '{MALFORMED}') THEN concat(state, '_basket')
        END""")
    lineage_cols = [*lines.by, "file_name", "line_no", "OrderID"]
    records = parse_orders(lines.numbered_records(), options)
    # observe() forces a whole-stage codegen boundary. Without it, field and basket parsing would
    # be fused into one method too large for the JVM to compile.
    orders = records.observe("order_records", F.count("*"))
    classified_df = materialize(
        parse_baskets(
            orders.withColumn("cells", F.struct(*ORDER_COLUMN_TYPES)),
            options.product_id_type,
        )
        .withColumn("reason", reason)
        .selectExpr(
            *lineage_cols,
            "cells.*",
            "reason",
            "nvl2(reason, line_text, NULL) AS line_text",
        ),
        "judged-orders",
    )
    invalid_df = classified_df.filter("reason IS NOT NULL").select(
        *lineage_cols, "reason", "line_text"
    )
    valid_df = classified_df.filter("reason IS NULL").select(
        *lineage_cols, *ORDER_COLUMN_TYPES
    )
    write_tasks = [
        partial(replace_table, invalid_df, quarantine_path),
        partial(replace_table, valid_df, valid_path),
    ]
    return tuple(run_concurrently(classified_df.sparkSession, *write_tasks))

"""Diffs and validity periods (SCD Type 2) over a series of full snapshots.

Only stored snapshots count as points in time, so a day without one does not end a period. Every
window is partitioned by entity key, with at most one row per key and snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.frames import create_local_df
from tallylake.schemas import ORDER_CONTENT_COLUMNS
from tallylake.sinks.files import replace_table
from tallylake.sources.snapshots import Snapshots, drop_extra_columns


def _with_adjacent_snapshot_dates(df: DataFrame, snapshots: Snapshots) -> DataFrame:
    dates = snapshots.dates
    adjacent_dates = create_local_df(
        snapshots.spark,
        zip([None, *dates], dates, [*dates[1:], None], strict=False),
        "previous_date date, ingestion_date date, next_date date",
    )
    # Safe to broadcast: there is at most one snapshot per calendar day.
    return df.join(F.broadcast(adjacent_dates), "ingestion_date")


def build_validity_periods(
    df: DataFrame,
    snapshots: Snapshots,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse ``df`` (one row per key and snapshot) into periods with unchanged ``value_cols``.

    ``valid_from`` is the period's first snapshot date. ``valid_to`` is the first snapshot date
    after the period, or null. A key missing from a snapshot starts a new period when it reappears.
    """
    window = Window.partitionBy(*key_cols).orderBy("ingestion_date")
    state = F.struct(*value_cols)

    def matches_adjacent(offset: int, date_col: str):
        is_adjacent = F.lead("ingestion_date", offset).over(window) == F.col(date_col)
        return F.coalesce(
            is_adjacent & (F.lead(state, offset).over(window) == state), F.lit(False)
        )

    boundaries = (
        _with_adjacent_snapshot_dates(df, snapshots)
        .withColumns(
            {
                "starts": ~matches_adjacent(-1, "previous_date"),
                "ends": ~matches_adjacent(1, "next_date"),
            }
        )
        .filter("starts OR ends")
    )
    date_after_next_boundary = F.lead("next_date").over(window)
    valid_to = F.when(F.col("ends"), F.col("next_date")).otherwise(
        date_after_next_boundary
    )
    return (
        boundaries.withColumns(
            {"valid_from": F.col("ingestion_date"), "valid_to": valid_to}
        )
        .filter("starts")
        .select(*key_cols, *value_cols, "valid_from", "valid_to")
    )


def _count_order_copies(orders: Snapshots) -> DataFrame:
    by_content = orders.read_all().groupBy(*ORDER_CONTENT_COLUMNS, "ingestion_date")
    return by_content.agg(F.expr("count(*) AS copies"))


def build_order_history(orders: Snapshots) -> DataFrame:
    """Return order contents with ``copies`` and validity periods, enough to rebuild any snapshot."""
    return build_validity_periods(
        _count_order_copies(orders), orders, ORDER_CONTENT_COLUMNS, ["copies"]
    )


def compact_orders(orders: Snapshots, history_path: str) -> int:
    """Write the order history and return its row count. The snapshots are not modified."""
    return replace_table(build_order_history(orders), history_path)


def diff_order_snapshots(orders: Snapshots) -> DataFrame:
    """Return the order contents whose row count changed between consecutive snapshots.

    ``OrderID`` is only a row position and is ignored, so a corrected order appears as one removal
    and one addition. Each row is emitted for the comparisons with both the previous and the next
    snapshot, so that a single aggregation computes all diffs.
    """
    comparisons = """inline(array(
        struct(ingestion_date, previous_date, 0 AS before, 1 AS after),
        struct(next_date AS ingestion_date, ingestion_date AS previous_date,
               1 AS before, 0 AS after)
    ))"""
    return (
        _with_adjacent_snapshot_dates(drop_extra_columns(orders.read_all()), orders)
        .selectExpr(comparisons, *ORDER_CONTENT_COLUMNS)
        .filter("ingestion_date IS NOT NULL AND previous_date IS NOT NULL")
        .groupBy("ingestion_date", "previous_date", *ORDER_CONTENT_COLUMNS)
        .agg(
            F.expr("sum(before) AS copies_before"), F.expr("sum(after) AS copies_after")
        )
        .filter("copies_before != copies_after")
    )

"""Tests that the history jobs are idempotent and modify only the affected rows."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallylake import Lake, Snapshots
from tallylake.history import daily_sales, erasure, identity, products, restatement
from tallylake.operators.frames import create_local_df
from tallylake.schemas import ORDER_COLUMN_TYPES, PRODUCT_COLUMN_TYPES, to_ddl
from tallylake.sinks.files import replace_folders, replace_table
from tallylake.sinks.revised_table import DoubleBufferedTable
from tallylake.storage import read_table
from tests.support import make_basket_json, rows


def day(day_of_month):
    return date(2024, 1, day_of_month)


def catalogue(spark, *entries):
    return create_local_df(spark, entries, to_ddl(PRODUCT_COLUMN_TYPES))


def orders(spark, *entries):
    """Build orders for product 1 from (day, quantity) pairs. A None quantity is an empty basket."""
    records = [
        (
            order_id,
            datetime(2024, 1, order_day),
            "[]" if quantity is None else make_basket_json((1, quantity)),
        )
        for order_id, (order_day, quantity) in enumerate(entries, 1)
    ]
    return create_local_df(
        spark, records, "OrderID bigint, OrderDate timestamp_ntz, products string"
    )


def test_daily_sales_merge_handles_new_corrected_and_cancelled_orders(spark, tmp_path):
    table = DoubleBufferedTable(spark, str(tmp_path), daily_sales.DAILY_SALES_SCHEMA)

    def merge(snapshot_day, entries, price=2):
        catalogue_df = catalogue(spark, (1, "Tea", Decimal(price)))
        daily_sales.merge_snapshot(
            table,
            orders(spark, *entries),
            day(snapshot_day),
            catalogue_df,
            f"at {price}",
        )
        return {
            row.date.day: (row.revenue, row.changed_on.day)
            for row in table.read().collect()
        }

    initial_sales = merge(10, [(1, 2), (2, 1), (3, 1), (4, 1)])
    assert initial_sales == {1: (4, 10), 2: (2, 10), 3: (2, 10), 4: (2, 10)}
    entries = [(5, 1), (4, None), (2, 7), (1, 1), (1, 1)]
    expected = {1: (4, 10), 2: (14, 11), 5: (2, 11)}
    assert merge(11, entries) == expected
    assert merge(11, entries) == expected
    assert merge(10, [(1, 2), (2, 1), (3, 1), (4, 1)]) == expected
    assert merge(12, [(3, 1), *reversed(entries)]) == expected | {3: (2, 12)}
    assert merge(13, entries, price=3) == {1: (6, 13), 2: (21, 13), 5: (3, 13)}


def test_master_catalogue_merge_is_order_independent(spark, tmp_path):
    snapshots = {
        1: catalogue(
            spark, (1, "old", Decimal(1)), (2, "gone", Decimal(2)), (None, "x", None)
        ),
        2: catalogue(spark, (1, None, None), (3, "z", None), (3, "a", Decimal(3))),
    }
    master = DoubleBufferedTable(spark, str(tmp_path), products.MASTER_SCHEMA)
    for snapshot_day in (2, 1, 2, 1):
        products.merge_catalogue(master, snapshots[snapshot_day], day(snapshot_day))
    assert rows(master.read()) == [
        (1, None, None, day(1), day(2), True),
        (2, "gone", 2, day(1), day(1), False),
        (3, "a", 3, day(2), day(2), True),
    ]


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path):
    def backfill(order_by_snapshot_day, days):
        for snapshot_day, order in order_by_snapshot_day.items():
            snapshot_df = orders(spark, order).selectExpr(
                "*", f"DATE '{day(snapshot_day)}' AS ingestion_date"
            )
            replace_folders(snapshot_df, f"{tmp_path}/orders", "ingestion_date")
        inputs = Snapshots(spark, f"{tmp_path}/orders"), Snapshots(
            spark, f"{tmp_path}/no-products"
        )
        restatement.backfill(*inputs, f"{tmp_path}/months", days)
        return rows(
            read_table(spark, f"{tmp_path}/months"), "ingestion_date", "quantity"
        )

    original = {5: (1, 1), 6: (1, 1), 7: (1, 1)}
    assert backfill(original, None) == [(day(5), 1), (day(6), 1), (day(7), 1)]
    corrected = {5: (1, 9), 6: (1, 9), 7: (1, None)}
    assert backfill(corrected, [day(6), day(7)]) == [(day(5), 1), (day(6), 9)]


def compute_expected_changes(previous_orders, current_orders, snapshot_date):
    """Return each order's identity and change type, given the previous (content, identity) pairs."""
    changes = {}
    unmatched_previous = list(previous_orders)
    for order_id, content in enumerate(current_orders, 1):
        if exact_match := next(
            (row for row in unmatched_previous if row[0] == content), None
        ):
            unmatched_previous.remove(exact_match)
            changes[order_id] = (*exact_match[1], "same")
    unmatched_current = [
        (order_id, content)
        for order_id, content in enumerate(current_orders, 1)
        if order_id not in changes
    ]

    def is_correction(old, new):
        return [i for i in range(5) if old[i] != new[i]] in ([2], [4])

    for order_id, content in unmatched_current:
        candidates = [
            row for row in unmatched_previous if is_correction(row[0], content)
        ]
        is_unique = (
            len(candidates) == 1
            and sum(
                is_correction(candidates[0][0], other) for _, other in unmatched_current
            )
            == 1
        )
        changes[order_id] = (
            (*candidates[0][1], "corrected")
            if is_unique
            else (snapshot_date, order_id, "new")
        )
    return changes


def test_order_identity_is_stable_across_renumbering_and_corrections(spark, tmp_path):
    rng, previous_orders, expected = random.Random(7), [], []
    for snapshot_date in (day(1), day(2), day(5)):
        timestamps = [datetime(2024, 1, 1, microsecond=n) for n in range(3)]
        current_orders = [
            (
                rng.choice([None, *range(25)]),
                None,
                rng.choice(timestamps),
                1,
                rng.choice([None, *"ab"]),
            )
            for _ in range(90)
        ]
        records = [(700 * n, *content) for n, content in enumerate(current_orders, 1)]
        snapshot_df = create_local_df(
            spark, records, f"OrderID bigint, {to_ddl(ORDER_COLUMN_TYPES)}"
        )
        identity.add_snapshot(snapshot_df, snapshot_date, str(tmp_path))
        changes = compute_expected_changes(
            previous_orders, current_orders, snapshot_date
        )
        previous_orders = [
            (content, changes[n][:2]) for n, content in enumerate(current_orders, 1)
        ]
        expected += [
            (snapshot_date, 700 * n, first_date, 700 * first_id, change)
            for n, (first_date, first_id, change) in changes.items()
        ]
    identity.add_snapshot(snapshot_df, snapshot_date, str(tmp_path))
    columns = "ingestion_date", "OrderID", "first_date", "first_order_id", "change"
    assert rows(read_table(spark, str(tmp_path)), *columns) == sorted(expected)
    assert {row[-1] for row in expected} == {"new", "same", "corrected"}


def test_interrupted_erasure_completes_on_next_run(spark, tmp_path, monkeypatch):
    lake = Lake(str(tmp_path))
    lapsed_ts = datetime(2023, 1, 1, 23)
    retained_ts = datetime(2023, 1, 2)
    records = [(1, 7, lapsed_ts, "x", day(2)), (2, 8, retained_ts, "y", day(2))]
    schema = "OrderID int, CustomerID int, OrderDate timestamp_ntz, row string, ingestion_date date"
    original_df = create_local_df(spark, [*records, (*records[0][:4], day(1))], schema)
    replace_folders(original_df, lake.bronze_orders, "ingestion_date")
    replace_table(create_local_df(spark, records, schema), lake.silver)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "replace_folders", lambda *_: 1 / 0)
        erasure.erase_lapsed_customers(spark, lake)
    assert erasure.erase_lapsed_customers(spark, lake) == erasure.ErasureResult(1, 2, 0)
    assert erasure.erase_lapsed_customers(spark, lake) == erasure.ErasureResult()
    assert rows(read_table(spark, lake.silver), "CustomerID", "row") == [
        (None, "x"),
        (8, "y"),
    ]
    bronze_df = read_table(spark, lake.bronze_orders)
    assert rows(bronze_df, "CustomerID") == [(None,), (None,), (8,)]
    assert rows(bronze_df.drop("CustomerID")) == rows(original_df.drop("CustomerID"))

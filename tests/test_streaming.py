"""Tests that the streaming jobs handle late-arriving data and are idempotent on batch replay."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallylake.operators.frames import create_local_df
from tallylake.plans.bronze import ingest_orders
from tallylake.schemas import PRODUCT_COLUMN_TYPES, to_ddl
from tallylake.session import settings
from tallylake.streaming.jobs import LandingZone
from tallylake.streaming.orders import (
    DistinctOrders,
    OrderIngest,
    OrderLines,
    PricingJob,
)
from tallylake.streaming.sales import (
    CustomerSessions,
    DailySales,
    RollingSales,
    TopProducts,
)
from tallylake.streaming.snapshots import PriceAlerts, SnapshotSales
from tests.made_up_data import format_csv_line
from tests.support import make_basket_json, rows

EARLY = date(2024, 1, 1)
LATE = date(2024, 1, 31)
LAST = date(2024, 3, 1)
FIRST_FILE_ROWS = [
    ("a", 1, 7, None, f"{EARLY}", None, make_basket_json((1, 2), (9, 1))),
    ("a", 2, 7, None, f"{LAST}T23:30:00-05:00", None, make_basket_json((2, 1))),
    ("a", 3, 8, None, "some day", None, "NA"),
]
SECOND_FILE_ROWS = [
    ("b", 1, 7, None, f"{LATE}", None, make_basket_json((2, -1))),
    ("b", 2, *FIRST_FILE_ROWS[0][2:]),
]


@pytest.fixture
def catalogue(spark):
    products = [(1, "Tea", Decimal(2)), (2, "Figs", Decimal(10))]
    return create_local_df(spark, products, to_ddl(PRODUCT_COLUMN_TYPES))


@pytest.fixture
def run(spark, catalogue, tmp_path):
    """Return a function that runs a job on each batch in order, then replays the last batch."""

    def run_job(job_class, batches=(FIRST_FILE_ROWS, SECOND_FILE_ROWS)):
        extra_args = [catalogue] if issubclass(job_class, PricingJob) else []
        job = job_class(
            spark, LandingZone(f"{tmp_path}/landing"), f"{tmp_path}/job", *extra_args
        )
        assert rows(job.read()) == []
        for batch in batches:
            batch_df = create_local_df(spark, batch, job.input_schema).coalesce(1)
            batch_df.write.mode("append").parquet(job.landing.path)
            job.catch_up()
        rows_before_replay = rows(job.read())

        # Simulate a crash after the batch's output is written but before it is committed.
        for commit_file in (tmp_path / "job/checkpoint/commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        job.catch_up()
        assert rows(job.read()) == rows_before_replay
        return job.read()

    return run_job


def test_ingest_flags_invalid_dates_and_keeps_all_rows(run):
    ingested_df = run(OrderIngest)
    assert ingested_df.count() == 5
    assert rows(ingested_df.filter("rejected"), "line_no", "OrderDate", "products") == [
        (3, None, None)
    ]


def test_order_lines_are_appended(run):
    lines = rows(run(OrderLines), "file_name", "line_no", "Revenue")
    assert lines[:3] == [("a", 1, 0), ("a", 1, 4), ("a", 2, 10)]
    assert lines[3:] == [("b", 1, -10), ("b", 2, 0), ("b", 2, 4)]


def test_redelivered_order_is_deduplicated(run):
    assert rows(run(DistinctOrders)) == sorted(
        {order[2:] for order in FIRST_FILE_ROWS + SECOND_FILE_ROWS}
    )


def test_late_orders_update_past_daily_sales(run):
    assert rows(run(DailySales)) == [(EARLY, 8, 6), (LATE, -10, -1), (LAST, 10, 1)]


def test_each_order_falls_in_seven_sliding_windows(run):
    windows = rows(run(RollingSales))
    assert len(windows) == 21
    assert windows[0] == (date(2023, 12, 26), date(2024, 1, 2), 2, 8, 6)


def test_returned_item_lowers_product_rank(run):
    assert rows(run(TopProducts)) == [(1, 1, 8, 4), (2, 2, 0, 0), (3, 9, 0, 2)]


def test_late_order_merges_two_sessions(run):
    assert rows(run(CustomerSessions)) == [(7, EARLY, LAST, 4, 8)]


def test_only_latest_snapshot_is_counted_even_when_split_across_batches(run):
    def make_order(month, snapshot_date, basket_json=make_basket_json((1, 1))):
        return (
            1,
            datetime(2023, month, 1),
            basket_json,
            snapshot_date,
            f"{snapshot_date}T00:00:00+00:00",
        )

    batches = [
        [make_order(1, EARLY)],
        [make_order(2, LAST, "[]")],
        [make_order(3, LATE)],
        [make_order(4, LAST), make_order(5, LATE)],
        [make_order(4, LAST)],
    ]
    assert rows(run(SnapshotSales, batches)) == [(LAST, 2023, 4, 4, 2)]


def test_reingesting_bronze_partition_replaces_its_sales(spark, catalogue, tmp_path):
    bronze_path = f"{tmp_path}/bronze"
    job = SnapshotSales(spark, LandingZone(bronze_path), f"{tmp_path}/job", catalogue)
    (tmp_path / "orders.csv").write_text(
        f"OrderDate,products\n{format_csv_line([EARLY, make_basket_json((1, 3))])}"
    )
    for minute in (0, 5):
        ingest_orders(
            spark,
            f"{tmp_path}/orders.csv",
            bronze_path,
            datetime(2024, 3, 1, 0, minute),
        )
        job.catch_up()
        assert rows(job.read()) == [(LAST, 2024, 1, 6, 3)]


@pytest.mark.parametrize("job_class", [TopProducts, CustomerSessions])
def test_single_order_batch_rewrites_one_bucket(run, tmp_path, job_class):
    orders = [
        ("a", n, n, None, f"{EARLY}", None, make_basket_json((n, 1)))
        for n in range(200)
    ]
    assert run(job_class, [orders, orders[:1]]).count() == (
        20 if job_class is TopProducts else 200
    )
    slots = sorted(slot_dir.name for slot_dir in tmp_path.glob("job/buckets/*/slot=*"))
    assert slots == ["slot=0"] * 8 + ["slot=1"]


def test_running_stream_distributes_new_hot_product_key(spark, catalogue, tmp_path):
    orders_df = spark.range(20_000).selectExpr(
        "'a' AS file_name",
        "id AS line_no",
        f"'{EARLY}' AS OrderDate",
        "to_json(array(named_struct('ProductID', if(id % 2 = 0, 1, id)))) AS products",
    )
    (tmp_path / "landing").mkdir()
    job = OrderLines(
        spark, LandingZone(f"{tmp_path}/landing"), f"{tmp_path}/job", catalogue
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        stream = job.start("1 second")
        try:
            stream.processAllAvailable()
            orders_df.coalesce(1).write.mode("append").parquet(job.landing.path)
            stream.processAllAvailable()
        finally:
            stream.stop()
    rows_per_file = [
        count
        for (count,) in rows(job.read().groupBy("_metadata.file_name").count(), "count")
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 7_000


def test_price_alerts_compare_against_last_known_price(run):
    zero, two, three = map(Decimal, (0, 2, 3))
    batches = [
        [
            (1, two, EARLY),
            (2, zero, EARLY),
            (1, None, LATE),
            (2, two, LATE),
            (None, two, LATE),
        ],
        [(1, two, LAST), (1, three, LAST), (2, two, LAST), (3, two, LAST)],
    ]
    alerts = rows(run(PriceAlerts, batches))
    assert alerts == [(1, LAST, EARLY, 2, 3, 0.5), (2, LATE, EARLY, 0, 2, None)]

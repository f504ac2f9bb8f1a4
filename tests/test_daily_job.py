"""End-to-end daily job tests, from CSV to published tables, with hand-computed expected results."""

import json
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake import (
    CsvOptions,
    DeliveryRefused,
    FaultyBaskets,
    InputMissing,
    Lake,
    Outlet,
    Snapshots,
    refresh,
)
from tallylake.__main__ import main
from tallylake.plans import bronze, gold, inventory, publish, silver, views
from tallylake.plans.lake import parquet_path
from tallylake.plans.refresh import Run, ingest_backlog, refresh_backlog
from tallylake.sinks.files import replace_table
from tallylake.storage import list_names, read_table, create_scratch_dir
from tests.support import sort_rows, rows

ORDERS_CSV = """\
CustomerID,EmployeeID,OrderDate,ShipperID,products
7,1,2023-12-31,1,"[{""ProductID"": 1, ""Quantity"": 2}, {""ProductID"": 2, ""Quantity"": 3}]"
8,2,2024-01-01 09:00:00,2,"[{'ProductID': 1, 'Quantity': 4}, {'ProductID': 1, 'Quantity': -1}]"
7,1,2024-01-01,1,"[{""ProductID"": 99, ""Quantity"": 5}, {""ProductID"": 3, ""Quantity"": 6}]"
9,3,2024-01-15,3,not json
9,3,2024-02-29,3,"[{""ProductID"": 2}, {""Quantity"": 7}, {""ProductID"": 4, ""Quantity"": ""3""}]"
8,2,2024-03-01,2,[]
6,1,2024-12-31,1,"[{""ProductID"": 2, ""Quantity"": 2.9}]"
"""
PRODUCTS_CSV = """\
ProductID,ProductName,SuppliersID,CategoryID,Unit,Price
1,Green Tea,1,1,box,10.5
2,Crème Brûlée,1,2,cup,4.25
3,Unpriced Jam,2,2,jar,NA
4,,2,3,bag,2.0
5,Never Sold,3,3,tin,99.0
"""
EXPECTED_GOLD = {
    "sales_per_order": [
        (1, date(2023, 12, 31), 33.75, 5),
        (2, date(2024, 1, 1), 31.5, 3),
        (3, date(2024, 1, 1), 0.0, 11),
        (5, date(2024, 2, 29), 6.0, 10),
        (7, date(2024, 12, 31), 8.5, 2),
    ],
    "sales_by_day": [
        (date(2023, 12, 31), 33.75, 5),
        (date(2024, 1, 1), 31.5, 14),
        (date(2024, 2, 29), 6.0, 10),
        (date(2024, 12, 31), 8.5, 2),
    ],
    "sales_by_month": [
        (2023, 12, 33.75, 5),
        (2024, 1, 31.5, 14),
        (2024, 2, 6.0, 10),
        (2024, 12, 8.5, 2),
    ],
    "sales_by_year": [(2023, 33.75, 5), (2024, 46.0, 26)],
    "sales_by_product": [
        (None, "", 0.0, 7),
        (1, "Green Tea", 52.5, 5),
        (2, "Crème Brûlée", 21.25, 5),
        (3, "Unpriced Jam", 0.0, 6),
        (4, "", 6.0, 3),
        (99, "", 0.0, 5),
    ],
}
MONDAY = datetime(2025, 1, 6, tzinfo=UTC)
TUESDAY = MONDAY + timedelta(days=1)


def write_input_files(input_dir, orders=ORDERS_CSV, products=PRODUCTS_CSV):
    """Write the orders and products CSV files, skipping any set to None, and return both paths."""
    input_dir.mkdir(exist_ok=True)
    for name, text in (("orders.csv", orders), ("products.csv", products)):
        if text is not None:
            (input_dir / name).write_text(text, encoding="utf-8")
    return f"{input_dir}/orders.csv", f"{input_dir}/products.csv"


def read_silver_totals(spark, lake):
    return tuple(inventory.compute_sales_totals(read_table(spark, lake.silver)).first())


@pytest.fixture
def lake(tmp_path):
    return Lake(f"{tmp_path}/lake")


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("finished")
    lake = Lake(f"{base_dir}/lake")
    outlet = Outlet.in_catalog(f"{base_dir}/output", "finished")
    return (
        lake,
        outlet,
        refresh(spark, *write_input_files(base_dir), lake, outlet, run_ts=MONDAY),
    )


def test_publishes_all_gold_tables_to_every_sink(spark, finished):
    _, outlet, _ = finished
    for sink_tables in publish.read_published(spark, outlet).values():
        assert {name: rows(df) for name, df in sink_tables.items()} == EXPECTED_GOLD


def test_refresh_reports_row_counts_per_stage(finished):
    counts = {
        "orders": 7,
        "products": 5,
        "malformed_baskets": 1,
        "items": 10,
        "order_lines": 10,
    }
    assert finished[2] == counts | {
        name: len(table) for name, table in EXPECTED_GOLD.items()
    }


def test_lake_tables_are_queryable_by_name(spark, finished):
    query = """SELECT count(*), max(whole.Revenue)
                FROM order_lines JOIN sales_per_order AS whole USING (OrderID)"""
    assert rows(views.query_lake(spark, finished[0], query)) == [(10, 33.75)]


def test_publish_skips_missing_gold_tables_and_keeps_previous_output(
    spark, finished, tmp_path
):
    outlet = Outlet.in_catalog(f"{tmp_path}/output", "skipping")
    assert publish.publish_gold(spark, finished[0].gold, outlet) == []
    sales_2023_df = gold.read_gold(spark, finished[0].gold)["sales_by_year"].filter(
        "year = 2023"
    )
    replace_table(sales_2023_df, parquet_path(f"{tmp_path}/gold", "sales_by_year"))

    skipped = publish.publish_gold(spark, f"{tmp_path}/gold", outlet)

    assert set(skipped) == set(EXPECTED_GOLD) - {"sales_by_year"}
    row_counts = {name: len(table) for name, table in EXPECTED_GOLD.items()} | {
        "sales_by_year": 1
    }
    published_df = inventory.published_inventory(spark, outlet)
    assert rows(published_df, "table_name", "row_count") == sort_rows(
        [*row_counts.items()] * 3
    )


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"orders": ""}, "orders_empty"),
        ({"orders": "CustomerID,OrderDate\n"}, "orders_empty"),
        (
            {"orders": ORDERS_CSV + "1,1,2024-02-30,1,[]\n1,1,,1,[]\n"},
            "invalid_date: 2 of 9",
        ),
        ({"orders": ORDERS_CSV + "walk in,1,2024-01-01,1,[]\n"}, "bad_cells"),
        ({"products": ""}, "products_empty"),
        (
            {"products": "ProductID,UnitPrice\n1,2\n"},
            "missing_columns.*ProductName, Price",
        ),
        ({"products": PRODUCTS_CSV + "6,Figs,1,1,box,abc\n"}, "bad_cells"),
    ],
)
def test_validation_failure_writes_neither_dataset(
    spark, tmp_path, lake, files, message
):
    with pytest.raises(DeliveryRefused, match=message):
        refresh(spark, *write_input_files(tmp_path, **files), lake)
    assert not (tmp_path / "lake").exists()


def test_each_stage_raises_on_missing_required_input(spark, tmp_path, lake):
    orders, missing_path = write_input_files(tmp_path, products=None)
    empty_snapshots = Snapshots(spark, lake.bronze_orders)
    for stage in (
        lambda: refresh(spark, missing_path, None, lake),
        lambda: refresh(spark, orders, missing_path, lake, require_products=True),
        lambda: bronze.ingest_orders(spark, missing_path, lake.bronze_orders),
        lambda: silver.build_silver(empty_snapshots, empty_snapshots, lake.silver),
        lambda: gold.build_gold(spark, lake.silver, lake.gold),
    ):
        with pytest.raises(InputMissing):
            stage()
    assert bronze.ingest_products(spark, missing_path, lake.bronze_products) is None


def test_bronze_keeps_extra_order_columns_and_adds_utc_ingestion_time(
    spark, tmp_path, lake
):
    orders, products = write_input_files(
        tmp_path, "OrderID,Sales Channel.x,OrderDate\n55,web,2024-01-01\n"
    )
    local_run_ts = datetime(2025, 1, 5, 19, 30, tzinfo=timezone(timedelta(hours=-5)))
    assert bronze.ingest_orders(spark, orders, lake.bronze_orders, local_run_ts) == 1
    assert (
        bronze.ingest_products(spark, products, lake.bronze_products, local_run_ts) == 5
    )

    metadata = {
        "ingestion_ts": "2025-01-06T00:30:00+00:00",
        "ingestion_date": MONDAY.date(),
    }
    order = Snapshots(spark, lake.bronze_orders).read().first().asDict()
    assert order.items() >= {"OrderID": 1, "Sales Channel.x": "web", **metadata}.items()
    products_df = Snapshots(spark, lake.bronze_products).read()
    assert products_df.columns == ["ProductID", "ProductName", "Price", *metadata]


def test_bronze_keeps_extra_columns_with_duplicate_names(spark, tmp_path, lake):
    header = "OrderDate,Note,note,customerid,price,Note,,OrderDate"
    orders, _ = write_input_files(tmp_path, f"{header}\n2024-01-01,a,b,c,d,NA,f,g\n")
    bronze.ingest_orders(spark, orders, lake.bronze_orders, MONDAY)
    bronze.ingest_orders(
        spark, write_input_files(tmp_path)[0], lake.bronze_orders, TUESDAY
    )

    snapshot_df = Snapshots(spark, lake.bronze_orders).read(MONDAY.date())
    assert snapshot_df.columns[5:9] == ["Note", "note_2", "customerid_2", "price"]
    extra_columns_df = inventory.extra_column_inventory(spark, lake)
    assert rows(extra_columns_df, "value", "column_name", "occurrence") == [
        (None, "Note", 2),
        *zip("abcd", ["Note", "note", "customerid", "price"], [1] * 4),
        ("f", "", 1),
        ("g", "OrderDate", 2),
    ]


def test_silver_ignores_extra_order_columns_regardless_of_name(spark, tmp_path, lake):
    orders = ORDERS_CSV.replace(
        "products\n", "products,State,Price,Quantity,position\n", 1
    )
    refresh(spark, *write_input_files(tmp_path, orders), lake, publish=False)
    assert read_silver_totals(spark, lake) == (10, 79.75, 31)


def test_rerun_overwrites_daily_snapshot_and_silver_reads_any_snapshot(
    spark, tmp_path, lake
):
    duplicate_product_csv = PRODUCTS_CSV + "1,Green Tea,1,1,box,10.5\n"
    runs = [
        Run(
            1,
            TUESDAY + timedelta(hours=1),
            *write_input_files(tmp_path / "rerun", products=duplicate_product_csv),
        ),
        Run(2, TUESDAY, *write_input_files(tmp_path / "usual")),
        Run(3, MONDAY, *write_input_files(tmp_path / "usual")),
        Run(
            4,
            TUESDAY + timedelta(hours=2),
            *write_input_files(tmp_path / "absent", orders=None),
        ),
    ]
    assert ingest_backlog(spark, runs, lake) == runs[-1:]
    inventory_df = inventory.snapshot_inventory(spark, lake)
    assert rows(inventory_df, "dataset", "ingestion_ts", "row_count") == [
        ("orders", "2025-01-06T00:00:00+00:00", 7),
        ("orders", "2025-01-07T01:00:00+00:00", 7),
        ("products", "2025-01-06T00:00:00+00:00", 5),
        ("products", "2025-01-07T01:00:00+00:00", 6),
    ]

    inputs = Snapshots(spark, lake.bronze_orders), Snapshots(
        spark, lake.bronze_products
    )
    assert all("2025-01-07" in path for path in inputs[0].read().inputFiles())
    assert silver.build_silver(*inputs, lake.silver) == silver.SilverCounts(1, 10, 13)
    assert read_silver_totals(spark, lake) == (13, 132.25, 36)
    silver.build_silver(*inputs, lake.silver, products_day=MONDAY.date())
    assert read_silver_totals(spark, lake) == (10, 79.75, 31)
    silver.build_silver(
        *inputs, lake.silver, MONDAY.date(), products_day=date(2020, 1, 1)
    )
    assert read_silver_totals(spark, lake) == (10, 0.0, 31)


def test_published_tables_reflect_last_successful_run(spark, tmp_path, lake):
    batches = [
        {"orders": ""},
        {},
        {"orders": ORDERS_CSV + "1,1,2024-01-01,1,[5]\n"},
        {"orders": ORDERS_CSV + f"1,1,2024-01-01,1,[{{'Quantity': {2**63 - 1}}}]\n"},
        {"products": None},
    ]
    runs = [
        Run(run_id, MONDAY, *write_input_files(tmp_path / str(run_id), **files))
        for run_id, files in enumerate(batches)
    ]
    assert rows(
        refresh_backlog(spark, runs, lake, Outlet.in_catalog(lake.output, "backlog"))
    ) == [
        (0, "refused", None, None, None, None),
        (1, "published", 1, 4, 79.75, 31),
        (2, "stopped", 1, 4, 79.75, 31),
        (3, "failed", 1, 4, 79.75, 31),
        (4, "published", 4, 4, 0.0, 31),
    ]


def test_failed_write_preserves_published_tables_and_leaks_no_scratch_data(
    spark, tmp_path, lake
):
    outlet = Outlet.in_catalog(lake.output, "failing")
    refresh(spark, *write_input_files(tmp_path), lake, outlet)
    inputs_without_products = write_input_files(tmp_path / "next", products=None)
    scratch_glob = f"{create_scratch_dir(spark, 'probe').rpartition('/')[0]}/*"
    scratch_before = list_names(spark, scratch_glob)

    def assert_published(expected):
        for sink_tables in publish.read_published(spark, outlet).values():
            assert {name: rows(sink_tables[name]) for name in expected} == expected

    writers = {silver: "replace_table", gold: "replace_table", publish: "replace_csv"}
    for stage, name in writers.items():
        write = getattr(stage, name)
        failing_filter = F.expr(
            "if(spark_partition_id() >= 0, raise_error('made-up failure'), true)"
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(PySparkException):
            patch.setattr(
                stage, name, lambda df, path: write(df.filter(failing_filter), path)
            )
            refresh(spark, *inputs_without_products, lake, outlet)
        assert_published(EXPECTED_GOLD)
        assert read_silver_totals(spark, lake)[0] == 10 and gold.read_gold(
            spark, lake.gold
        )

    refresh(spark, *inputs_without_products, lake, outlet)
    assert_published({"sales_by_year": [(2023, 0.0, 5), (2024, 0.0, 26)]})
    assert not [
        name
        for name in set(list_names(spark, scratch_glob)) - set(scratch_before)
        if list_names(spark, f"{scratch_glob[:-1]}{name}/*/*.parquet")
    ]


def test_invalid_basket_leaves_silver_unchanged(spark, finished, tmp_path, lake):
    replace_table(read_table(spark, finished[0].silver), lake.silver)
    with pytest.raises(FaultyBaskets) as exc_info:
        refresh(
            spark,
            *write_input_files(tmp_path, ORDERS_CSV + "1,1,2024-01-01,1,\n"),
            lake,
        )
    assert (exc_info.value.orders, exc_info.value.first_order_id) == (1, 8)
    assert read_silver_totals(spark, lake) == (10, 79.75, 31)


def test_retry_completes_run_interrupted_during_gold(spark, tmp_path, lake):
    def interrupt_run(table, _):
        raise InterruptedError(table)

    with pytest.raises(InterruptedError):
        refresh(
            spark,
            *write_input_files(tmp_path),
            lake,
            run_ts=MONDAY,
            on_stored=interrupt_run,
        )
    with pytest.raises(InputMissing):
        gold.read_gold(spark, lake.gold)

    refresh(
        spark,
        *write_input_files(tmp_path),
        lake,
        publish=False,
        run_ts=MONDAY + timedelta(minutes=5),
    )

    ingestion_ts = "2025-01-06T00:05:00+00:00"
    assert rows(inventory.lake_inventory(spark, lake)) == sort_rows(
        [
            ("bronze_orders", 7, ingestion_ts, None, None),
            ("bronze_products", 5, ingestion_ts, None, None),
            ("order_lines", 10, None, 79.75, 31),
            *(
                (name, len(table), None, 79.75, 31)
                for name, table in EXPECTED_GOLD.items()
            ),
        ]
    )
    assert not (tmp_path / "lake" / "output").exists()


def test_orders_without_items_produce_empty_gold_tables(
    spark, finished, tmp_path, lake
):
    refresh(
        spark,
        *write_input_files(tmp_path, "OrderDate,products\n2024-01-01,[]\n"),
        lake,
        publish=False,
    )
    baseline_tables = gold.read_gold(spark, finished[0].gold)
    for name, df in gold.read_gold(spark, lake.gold).items():
        assert df.isEmpty() and df.dtypes == baseline_tables[name].dtypes


def test_supports_string_ids_and_custom_date_format(spark, tmp_path, lake):
    order = "K-9,03/04/2021,\"[{'ProductID': 'T1', 'Quantity': 2}]\""
    orders = f"CustomerID,OrderDate,products\n{order}"
    files = write_input_files(
        tmp_path, orders, "Price,ProductName,ProductID\n1.5,Tea,T1\n"
    )
    options = CsvOptions(date_format="MM/dd/yyyy", text_ids={"CustomerID", "ProductID"})
    refresh(spark, *files, lake, publish=False, options=options)
    expected_row = (1, datetime(2021, 3, 4), "K-9", "T1", "Tea", 2, 1.5, 3)
    assert rows(read_table(spark, lake.silver)) == [expected_row]

    missing_products = Snapshots(spark, f"{tmp_path}/absent")
    silver.build_silver(
        Snapshots(spark, lake.bronze_orders), missing_products, lake.silver
    )
    assert rows(read_table(spark, lake.silver)) == [(*expected_row[:4], "", 2, 0, 0)]


def test_overwrites_single_month_partition(spark, finished, tmp_path):
    order_lines_df = read_table(spark, finished[0].silver)
    path = str(tmp_path)

    def get_partition_row_counts():
        return rows(inventory.month_inventory(spark, path), "year", "month", "lines")

    silver.write_by_month(order_lines_df, path)
    assert inventory.get_latest_month(spark, path) == (2024, 12)
    silver.overwrite_month_partition(
        order_lines_df.filter("OrderID != 2"), path, 2024, 1
    )
    silver.overwrite_month_partition(
        order_lines_df.filter("OrderID != 5"), path, 2024, 2
    )
    assert get_partition_row_counts() == [(2023, 12, 2), (2024, 1, 2), (2024, 12, 1)]
    silver.write_by_month(order_lines_df.filter("OrderID = 1"), path)
    assert get_partition_row_counts() == [(2023, 12, 2)]


def test_cli_runs_stages_individually(spark, tmp_path, lake, capsys):
    orders, products = write_input_files(tmp_path)

    def run_cli(*args):
        return main([*args, "--lake", lake.root]), *capsys.readouterr()

    exit_code, _, stderr = run_cli("run", "--orders", orders, "--require-products")
    assert exit_code == 1 and "no product files" in stderr
    input_args = ["--orders", orders, "--products", products]
    _, stdout, _ = run_cli("bronze", *input_args, "--run-time", "2025-01-06")
    assert json.loads(stdout) == {"day": "2025-01-06", "orders": 7, "products": 5}
    assert [run_cli(stage)[0] for stage in ("silver", "gold", "publish")] == [0, 0, 0]
    assert "79.75" in run_cli("sql", "SELECT sum(revenue) FROM sales_by_year")[1]

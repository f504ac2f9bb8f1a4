"""Tests that sinks round-trip data unchanged and overwrite it on subsequent writes."""

import csv
import os
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallylake import CatalogDatabase, JdbcDatabase
from tallylake.operators.frames import create_local_df
from tallylake.plans import bronze
from tallylake.sinks.files import read_csv, replace_csv, replace_table
from tallylake.sinks.revised_table import DoubleBufferedTable
from tests.made_up_data import MULTILINE_NAMES, PRODUCT_NAMES
from tests.support import rows, stages_run


@pytest.fixture
def products(spark):
    names = [name for name in PRODUCT_NAMES + MULTILINE_NAMES if name is not None]
    day = date(2024, 2, 29)
    records = [
        (2**40 * n or None, name, day, n * 1e7 / 3) for n, name in enumerate(names)
    ]
    schema = "ProductID bigint, ProductName string, date date, revenue double"
    return create_local_df(spark, records, schema)


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, products, tmp_path):
    for _ in range(2):
        replace_csv(products, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), products.schema)) == rows(products)

    names = []
    for part_path in tmp_path.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            names += [(record["ProductName"],) for record in csv.DictReader(csv_file)]
    assert sorted(names) == rows(products, "ProductName")


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_sql_table_replace_overwrites_previous_load(spark, products, tmp_path, kind):
    # Derby runs embedded in the test JVM, so no server is needed.
    database = {
        "catalog": CatalogDatabase("sinks", f"{tmp_path}/it's here"),
        "jdbc": JdbcDatabase("jdbc:derby:memory:sinks;create=true", connections=2),
    }[kind]
    database.replace("top-products", products.union(products))
    database.replace("top-products", products)
    stored_df = database.read(spark, "top_products")
    assert stored_df.dtypes == products.dtypes
    assert rows(stored_df) == rows(products)


@pytest.mark.parametrize("name", ["numbers", "table=numbers"])
def test_replace_table_preserves_data_on_failure_and_allows_self_overwrite(
    spark, tmp_path, name
):
    path = f"{tmp_path}/{name}"
    replace_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"), path
        )
    assert replace_table(spark.read.parquet(path).selectExpr("id + 5 AS id"), path) == 2
    assert rows(spark.read.parquet(path)) == [(5,), (6,)]
    assert (
        replace_table(spark.range(0), path) == 0
        and rows(spark.read.parquet(path)) == []
    )


def test_jdbc_read_is_partitioned(spark):
    database = JdbcDatabase("jdbc:derby:memory:ranges;create=true", connections=4)
    database.replace("orders", spark.range(100).toDF("OrderID"))
    partition_sizes_df = (
        database.read(spark, "orders").groupBy(F.spark_partition_id()).count()
    )
    assert [size < 30 for (size,) in rows(partition_sizes_df, "count")] == [True] * 4


def test_relative_database_location_resolves_against_working_directory(
    products, tmp_path
):
    CatalogDatabase("relative", os.path.relpath(tmp_path)).replace("products", products)
    assert list(tmp_path.glob("products/*.parquet"))


def test_jdbc_load_is_retried_when_rows_are_duplicated(spark, products, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database = JdbcDatabase("jdbc:derby:memory:doubled;create=true")
    database.replace("products", products)
    assert rows(database.read(spark, "products")) == rows(products)


def test_double_buffered_table_upserts_by_key(spark, tmp_path):
    table = DoubleBufferedTable(spark, str(tmp_path), "key bigint, value string")
    assert rows(table.read()) == []
    for changes in ([(1, "a"), (2, "b")], [(2, "c"), (3, "d")], [(2, "c"), (3, "d")]):
        table.upsert(create_local_df(spark, changes, table.schema), ["key"])
    assert rows(table.read()) == [(1, "a"), (2, "c"), (3, "d")]


def test_double_buffered_table_keeps_previous_version_after_failed_write(
    spark, tmp_path
):
    table = DoubleBufferedTable(spark, str(tmp_path), "id bigint")
    for step in (1, 2):
        table.replace(spark.range(step), step=step)
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("if(id = 1, raise_error('lost'), id) AS id"), step=3
        )
    assert (rows(table.read()), table.progress()) == ([(0,), (1,)], {"step": 2})
    table.replace(table.read().selectExpr("id + 5 AS id"), step=3)
    assert (rows(table.read()), table.progress()) == ([(5,), (6,)], {"step": 3})


def test_single_partition_overwrite_uses_no_execution_memory(spark, tmp_path):
    silver_path = f"{tmp_path}/silver/table=order_lines"
    snapshots_path = f"{tmp_path}/orders"
    replace_table(spark.range(5), silver_path)
    with stages_run(spark) as stages:
        assert replace_table(spark.range(100), silver_path) == 100
        bronze._write_snapshot(
            spark.range(100), snapshots_path, datetime(2025, 1, 2, tzinfo=UTC)
        )
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    for path in silver_path, f"{snapshots_path}/ingestion_date=2025-01-02":
        assert rows(spark.read.parquet(path), "id") == [
            (number,) for number in range(100)
        ]

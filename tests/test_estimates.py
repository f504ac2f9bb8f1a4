"""Test that approximate results stay within their documented error bounds."""

import math
from datetime import date

import pytest

from tallylake.estimates import queries
from tallylake.estimates.sampling import sample_by_month
from tallylake.estimates.sketches import find_frequent_products
from tallylake.operators.frames import create_local_df
from tests.support import query_duckdb, rows


def parametrize_datasets(query):
    datasets = ["sample_data", "awkward_data", "empty_data"]
    return pytest.mark.parametrize(
        ("query", "folder"), [(query, dataset) for dataset in datasets]
    )


@parametrize_datasets(queries.approx_buyers)
def test_approx_buyers_within_error_bounds(result, data_dir, query, folder):
    customers_by_period = query_duckdb(
        data_dir,
        """SELECT unnest([strftime(OrderDate, '%Y-%m-%d'), strftime(OrderDate, '%Y-%m'),
                          strftime(OrderDate, '%Y'), 'all']) AS period, CustomerID
           FROM {{exported_items}} WHERE CustomerID IS NOT NULL""",
    ).groupby("period")["CustomerID"]
    estimates = result.collect()
    assert {
        row.period: row["items"] for row in estimates
    } == customers_by_period.size().to_dict()
    buyers = {row.period: row.buyers for row in estimates}
    assert buyers == pytest.approx(
        customers_by_period.nunique().to_dict(), rel=0.03, abs=1
    )


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        product for product in exact_counts if exact_counts[product] >= 0.002 * total
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert (
            exact_counts[product]
            >= 0.001 * total
            >= abs(estimate - exact_counts[product])
        )


@parametrize_datasets(queries.approx_frequent_products)
def test_approx_frequent_products_within_error_bounds(result, data_dir, query, folder):
    items_pdf = query_duckdb(
        data_dir, "SELECT ProductID FROM {{exported_items}} WHERE ProductID IS NOT NULL"
    )
    estimates = dict(result.collect())
    assert_frequency_estimates(
        estimates, items_pdf["ProductID"].value_counts().to_dict()
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(spark):
    product_expr = "if(id % 3 = 0, -1, if(id % 300 = 1, -2, if(id < 1200, -3, id)))"
    items_df = spark.range(1_000_000).selectExpr(f"{product_expr} AS ProductID")
    estimates = dict(find_frequent_products(items_df).collect())
    assert estimates == pytest.approx({-1: 333_334, -2: 3_334}, abs=1000)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    order_rows = [
        (order_id, date(2024, 1 + order_id % 3, 1)) for order_id in range(900)
    ]
    orders_df = create_local_df(spark, order_rows, "OrderID bigint, order_date date")
    sampled_rows = rows(sample_by_month(orders_df))
    assert sampled_rows == rows(sample_by_month(orders_df.repartition(5, "OrderID")))
    assert sampled_rows != rows(sample_by_month(orders_df, seed=1))

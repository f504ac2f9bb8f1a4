"""Tests for the physical plan properties that determine whether the queries scale."""

import os
import re

import pytest

from tallylake.history import queries as history
from tallylake.operators import sizing
from tallylake.plans import queries as core
from tallylake.quality import queries as quality
from tallylake.reports import queries as reports
from tests.support import get_executed_plan

SINGLE_PASS_QUERIES = [
    core.priced_order_lines,
    core.sales_by_day,
    core.sales_by_product,
    quality.stage_row_counts,
    reports.sales_rollup,
    reports.sales_by_customer,
    reports.top_products_by_month,
    reports.cohort_retention,
]


@pytest.mark.parametrize("query", SINGLE_PASS_QUERIES)
def test_baskets_are_parsed_once_in_whole_stage_codegen(spark, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    (parse_node,) = [node for node in plan.splitlines() if "parseJson" in node]
    assert (
        re.search(r"\*\(\d+\) Project", parse_node)
        and parse_node.count("parseJson") == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_daily_sales_scans_prune_unused_columns(spark, small_data):
    plan = get_executed_plan(core.sales_by_day(spark, small_data))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(read_schemas) == [
        "orderdate:string,products:string",
        "productid:bigint,price:string",
    ]


def test_catalogue_above_broadcast_threshold_uses_salted_join(
    spark, small_data, no_broadcast
):
    plan = get_executed_plan(core.sales_by_day(spark, small_data))
    assert re.search(r"SortMergeJoin \[ProductID\S+, _salt", plan)
    assert "BroadcastHashJoin [ProductID" not in plan


def get_shuffled_columns(df):
    """Return the input columns of each shuffle in a DataFrame's physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [re.findall(r"(\w+)#", columns.lower()) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "query", [core.sales_by_day, core.sales_by_month, core.sales_by_year]
)
def test_salting_reads_at_most_one_extra_column(
    spark, awkward_data, no_broadcast, query
):
    plan = get_executed_plan(query(spark, awkward_data))
    (orders_schema,) = re.findall(r"ReadSchema: struct<(.*orderdate:.*)", plan)
    assert (
        orders_schema.removeprefix("line_no:bigint,")
        == "orderdate:string,products:string>"
    )


@pytest.mark.parametrize(
    "query",
    [
        core.sales_by_month,
        core.sales_by_year,
        quality.overstated_sales,
        history.sales_at_last_known_prices,
    ],
)
def test_long_periods_are_aggregated_before_join(
    spark, awkward_data, no_broadcast, query
):
    shuffles = get_shuffled_columns(query(spark, awkward_data))
    assert any("productid" in columns and "sum" in columns for columns in shuffles)
    assert not any("_salt" in columns or "position" in columns for columns in shuffles)


def test_order_numbering_does_not_shuffle_baskets(spark, awkward_data, no_broadcast):
    shuffles = get_shuffled_columns(core.sales_per_order(spark, awkward_data))
    assert shuffles and not any("products" in columns for columns in shuffles)


@pytest.fixture
def orders_for_fifty_tasks(small_data, monkeypatch):
    """Return ``small_data`` with the per-task byte limit set to 1/50 of its orders file size."""
    bytes_per_task = os.path.getsize(f"{small_data}/order_export.parquet") // 50
    monkeypatch.setattr(sizing, "HELD_BY_A_TASK_BYTES", bytes_per_task, raising=False)
    return small_data


def test_rollup_counts_customers_with_bounded_partition_size(
    spark, orders_for_fifty_tasks
):
    plan = get_executed_plan(reports.sales_rollup(spark, orders_for_fifty_tasks))
    post_expand_plan, _, pre_expand_plan = plan.partition("Expand")
    assert not re.search(r"keys=\[[^\]]*CustomerID", post_expand_plan)
    assert (
        int(re.search(r"hashpartitioning\(CustomerID\S+, (\d+)\)", pre_expand_plan)[1])
        >= 50
    )


def test_sales_by_customer_aggregates_with_bounded_partition_size(
    spark, orders_for_fifty_tasks
):
    plan = get_executed_plan(reports.sales_by_customer(spark, orders_for_fifty_tasks))
    pre_expand_plan = plan.partition("Expand")[2]
    partitioning = re.search(
        r"hashpartitioning\(CustomerID.*line_no\S+, (\d+)\)", pre_expand_plan
    )
    assert partitioning and int(partitioning[1]) >= 50

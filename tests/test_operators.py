"""Tests that skew-resistant joins and windows match Spark's built-ins and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallylake.operators import running
from tallylake.operators.hot_keys import skew_join, skew_join_many
from tallylake.session import settings
from tests.support import get_executed_plan, rows


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have key 1 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "decode(id % 3, 0, 1, 1, NULL, id % 500) AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(600).selectExpr("nullif(id % 400, 0) AS key", "id AS value")


@pytest.fixture
def lines(spark):
    """Skewed lines: a third are in one file. Line numbers have gaps and start below zero."""
    return spark.range(9_000).selectExpr(
        "id % 2 AS run",
        "if(id % 3 = 0, 'hot', string(id % 11)) AS file_name",
        "id * 37 - 20000 AS line_no",
        "nullif(xxhash64(id) % 5, 0) * id AS value",
    )


def max_partition_share(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(facts, table, no_broadcast, how):
    assert rows(skew_join(facts, table, ["key"], how)) == rows(
        facts.join(table, "key", how)
    )


def test_skew_join_distributes_hot_and_null_keys(facts, table, no_broadcast):
    assert max_partition_share(facts.join(table, "key", "left")) > 1 / 3
    assert max_partition_share(skew_join(facts, table, ["key"])) < 1 / 4


@pytest.mark.parametrize("value", ["id", "0"])
def test_skew_join_many_distributes_hot_key_in_lookup_table(spark, no_broadcast, value):
    lookup_df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", f"{value} AS value"
    )
    facts_df = spark.range(9_000).selectExpr(
        "id", "decode(id % 3, 0, 1, 1, id, NULL) AS key"
    )
    joined_df = skew_join_many(facts_df, lookup_df, "key")
    assert rows(joined_df, "id", "key", "value") == rows(
        facts_df.join(lookup_df, "key", "left"), "id", "key", "value"
    )
    assert max_partition_share(joined_df) < 1 / 3


def test_skew_join_broadcasts_small_table(facts, table):
    assert "ShuffleQueryStage" not in get_executed_plan(
        skew_join(facts, table, ["key"])
    )


def test_row_numbering_matches_row_number_window(lines):
    expected = F.row_number().over(
        Window.partitionBy("run").orderBy("file_name", "line_no")
    )
    numbered_df = running.with_row_numbers_in_file_order(lines, "n", groups=["run"])
    assert rows(numbered_df, "line_no", "n") == rows(lines, "line_no", expected)


def test_row_numbering_distributes_skewed_file(lines, no_broadcast):
    assert (
        max_partition_share(
            running.with_row_numbers_in_file_order(lines).filter("OrderID > 0")
        )
        < 1 / 4
    )


@pytest.mark.parametrize(
    ("fold", "aggregate"), [(running.SUM, F.sum), (running.MAX, F.max)]
)
def test_running_aggregate_matches_per_file_window(lines, fold, aggregate):
    expected = aggregate("value").over(
        Window.partitionBy("file_name").orderBy("line_no")
    )
    aggregated_df = running.with_running_aggregates_per_file(
        lines, {"so_far": "value"}, fold
    )
    assert rows(aggregated_df, "line_no", "so_far") == rows(lines, "line_no", expected)


def test_global_running_sums_support_custom_sort_order(spark, lines):
    order_by = [F.desc("file_name"), "line_no"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summed_df = running.with_global_running_sums(
            lines, {"so_far": "value"}, order_by
        )
    expected = F.sum("value").over(Window.orderBy(*order_by))
    assert rows(summed_df, "line_no", "so_far") == rows(lines, "line_no", expected)

"""Test packing relational orders and line items into baskets."""

from tallylake.operators.baskets import basket_items, order_count
from tallylake.schemas import ORDER_COLUMN_TYPES
from tallylake.sources import flat_orders
from tests.support import rows


def test_oversized_order_is_split_across_rows_without_losing_items(spark, awkward_data):
    orders_df = spark.read.parquet(f"{awkward_data}/orders.parquet")
    items_df = flat_orders.read_line_items(spark, f"{awkward_data}/lineitem.parquet")
    unsplit_df = flat_orders.pack_orders(orders_df, items_df)
    split_df = flat_orders.pack_orders(orders_df, items_df, items_per_basket=20)

    assert dict(unsplit_df.dtypes) == {
        "OrderID": "bigint",
        "sheet": "bigint",
        **ORDER_COLUMN_TYPES,
    }
    assert rows(unsplit_df, "OrderID") == rows(orders_df.dropna(), "o_orderkey")
    assert rows(split_df.groupBy("OrderID").count().filter("count > 1"), "OrderID") == [
        (3,)
    ]
    assert rows(split_df.filter("sheet = 0"), "OrderID") == rows(unsplit_df, "OrderID")
    split_items_df = basket_items(split_df)
    unsplit_items_df = basket_items(unsplit_df)
    assert rows(split_items_df.drop("position", "sheet")) == rows(
        unsplit_items_df.drop("position", "sheet")
    )
    assert rows(split_items_df.agg(order_count())) == rows(
        unsplit_items_df.agg(order_count())
    )

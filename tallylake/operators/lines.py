"""Join basket items to the product catalogue to compute revenue.

Orders contain no prices. An item produces one order line per matching catalogue row, so a
duplicated id counts twice; an unmatched item produces one line with zero revenue. When only
totals are needed, the catalogue is pre-aggregated to one row per id, which gives the same results
without join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import compute_revenue
from tallylake.operators.baskets import Inspector, basket_items
from tallylake.operators.frames import create_empty_df
from tallylake.operators.hot_keys import Sampler, sample_keys, skew_join, skew_join_many
from tallylake.operators.sizing import can_broadcast
from tallylake.schemas import PRICE_TYPE, PRODUCT_COLUMN_TYPES


def empty_catalogue(spark: SparkSession, id_type: str = "bigint") -> DataFrame:
    """Create an empty fallback catalogue, which leaves every item unmatched."""
    return create_empty_df(
        spark, f"ProductID {id_type}, ProductName string, Price {PRICE_TYPE}"
    )


def _prepare_items_for_join(
    orders: DataFrame, products: DataFrame, sample: Sampler, inspect: Inspector = None
) -> tuple[DataFrame, dict]:
    """Return the ``basket_items`` of ``orders`` and the salting arguments for a skew join.

    Hot products are detected from a sample of the orders, so only the sampled baskets are parsed.
    Their items are salted on a narrow key, so that unused columns can still be pruned.
    """
    id_type = dict(products.dtypes)["ProductID"]
    row_key = [name for name in ("OrderID", "line_no") if name in orders.columns][:1]
    return basket_items(orders, id_type, inspect), {
        "sample": lambda: basket_items(
            sample() if sample else sample_keys(orders), id_type
        ),
        "spread_by": row_key and [*row_key, "OrderDate", "position"],
    }


def build_order_lines(
    orders: DataFrame, catalogue: DataFrame, inspect: Inspector = None
) -> DataFrame:
    """Build order lines: ``basket_items`` with ``ProductName``, ``Price`` and ``Revenue``.

    A missing name defaults to ``''`` and a missing price to 0.
    """
    items, salt_kwargs = _prepare_items_for_join(orders, catalogue, None, inspect)
    joined = skew_join_many(
        items, catalogue.select(*PRODUCT_COLUMN_TYPES), "ProductID", **salt_kwargs
    )
    return joined.withColumns(
        {
            "ProductName": F.expr("coalesce(ProductName, '')"),
            "Price": F.expr(f"cast(coalesce(Price, 0) AS {PRICE_TYPE})"),
            "Revenue": compute_revenue("Quantity", "Price"),
        }
    )


def build_price_list(catalogue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``listings`` and sum prices as ``unit_revenue`` per non-null product id (and ``by``)."""
    grouped = catalogue.filter("ProductID IS NOT NULL").groupBy(*by, "ProductID")
    return grouped.agg(
        F.expr("count(*) AS listings"), F.expr("sum(Price) AS unit_revenue")
    )


def with_sales(quantities: DataFrame) -> DataFrame:
    """Replace ``Quantity`` and the joined price list columns with ``revenue`` and ``quantity``."""
    measures = {
        "revenue": compute_revenue("_units", "unit_revenue"),
        "quantity": F.expr("_units * coalesce(listings, 1)"),
    }
    sales = quantities.withColumnRenamed("Quantity", "_units").withColumns(measures)
    return sales.drop("_units", "listings", "unit_revenue")


def compute_item_sales(
    orders: DataFrame, catalogue: DataFrame, sample: Sampler = None
) -> DataFrame:
    """Return one row per item, with the total ``revenue`` and ``quantity`` of its order lines.

    ``sample`` supplies a subset of the orders, for when sampling them would repeat expensive work.
    """
    items, salt_kwargs = _prepare_items_for_join(orders, catalogue, sample)
    return with_sales(
        skew_join(items, build_price_list(catalogue), ["ProductID"], **salt_kwargs)
    )


def get_period_sales(orders: DataFrame, catalogue: DataFrame, period: str) -> DataFrame:
    """Return rows whose ``revenue`` and ``quantity`` sum to the sales of each "month" or "year".

    If the catalogue is too large to broadcast, items are pre-aggregated before the shuffle join.
    """
    if can_broadcast(build_price_list(catalogue)):
        return compute_item_sales(orders, catalogue)
    items = basket_items(orders, dict(catalogue.dtypes)["ProductID"])
    period_start = F.trunc(F.to_date("OrderDate"), period).alias("OrderDate")
    return price_product_quantities(
        sum_quantities_by_product(items, period_start), catalogue
    )


def price_product_quantities(
    quantities: DataFrame, catalogue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute sales from a ``Quantity`` already summed by product, or by product and period.

    A hot product has only one row per period at this point, so a plain join is not skewed. ``by``
    names catalogue columns to break the sales down by.
    """
    return with_sales(
        quantities.join(build_price_list(catalogue, by), "ProductID", "left")
    )


def sum_quantities_by_product(items: DataFrame, *periods) -> DataFrame:
    """Sum ``Quantity`` by period and product."""
    return items.groupBy(*periods, "ProductID").agg(F.expr("sum(Quantity) AS Quantity"))

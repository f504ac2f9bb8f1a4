"""Monthly sales as of different snapshots, to show how and why past figures are restated.

Quantities are aggregated by product and month before pricing to avoid skewed joins. The broadcast
tables have at most one row per calendar day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import year_and_month_of
from tallylake.functions.money import compute_revenue, sales_aggregates
from tallylake.operators.baskets import basket_items
from tallylake.operators.frames import create_local_df, union_all
from tallylake.operators.lines import (
    empty_catalogue,
    build_price_list,
    sum_quantities_by_product,
    with_sales,
)
from tallylake.plans.silver import get_catalogue_snapshot
from tallylake.sinks.files import replace_folders, replace_table
from tallylake.sources.snapshots import Snapshots, drop_extra_columns
from tallylake.storage import materialize_with_metrics


def _build_dated_price_lists(
    products: Snapshots, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build a price list for each of the given snapshots, keyed by ``catalogue_date``."""
    if snapshot_dates:
        catalogues = products.read_all().filter(
            F.col("ingestion_date").isin(*snapshot_dates)
        )
    else:
        catalogues = empty_catalogue(products.spark).selectExpr(
            "*", "date(NULL) AS ingestion_date"
        )
    dated_catalogues = catalogues.withColumnRenamed("ingestion_date", "catalogue_date")
    return build_price_list(dated_catalogues, by=["catalogue_date"])


def _get_unit_revenue(
    products: Snapshots, snapshot_date: date | None, alias: str
) -> DataFrame:
    prices = build_price_list(get_catalogue_snapshot(products, snapshot_date))
    return prices.selectExpr("ProductID", f"unit_revenue AS {alias}")


def monthly_sales_as_of(
    orders: Snapshots, products: Snapshots, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return monthly sales for each given orders snapshot, using the catalogue as of its date."""
    catalogue_dates = {
        day: products.latest_date(not_after=day) for day in snapshot_dates
    }
    date_lookup = create_local_df(
        orders.spark,
        catalogue_dates.items(),
        "ingestion_date date, catalogue_date date",
    )
    selected_orders = orders.read_all().filter(
        F.col("ingestion_date").isin(list(snapshot_dates))
    )
    items = basket_items(drop_extra_columns(selected_orders))
    prices = _build_dated_price_lists(
        products, sorted(filter(None, set(catalogue_dates.values())))
    )
    priced = (
        sum_quantities_by_product(items, "ingestion_date", *year_and_month_of())
        .join(F.broadcast(date_lookup), "ingestion_date")
        .join(prices, ["catalogue_date", "ProductID"], "left")
    )
    by_month = with_sales(priced).groupBy(
        "ingestion_date", "catalogue_date", "year", "month"
    )
    return by_month.agg(*sales_aggregates())


def backfill(
    orders: Snapshots,
    products: Snapshots,
    path: str,
    snapshot_dates: Sequence[date] | None = None,
) -> None:
    """Write ``monthly_sales_as_of`` partitioned by snapshot date, by default for every snapshot.

    Partitions for other dates are not modified.
    """
    snapshot_dates = orders.dates if snapshot_dates is None else snapshot_dates
    monthly_sales, metrics = materialize_with_metrics(
        monthly_sales_as_of(orders, products, snapshot_dates),
        "backfill",
        days="collect_set(ingestion_date)",
    )
    replace_folders(monthly_sales, path, "ingestion_date")
    for day in sorted(set(snapshot_dates) - set(metrics["days"])):
        replace_table(
            monthly_sales.drop("ingestion_date").limit(0),
            f"{path}/ingestion_date={day}",
        )


def compute_restatement(
    orders: Snapshots, products: Snapshots, old_date: date, new_date: date
) -> DataFrame:
    """Split the change in monthly revenue between two snapshots into order and catalogue effects.

    ``order_effect`` is the value of the order changes at the old catalogue's prices.
    ``catalogue_effect`` is the impact of repricing the new orders with the new catalogue.
    """
    items = union_all(
        basket_items(drop_extra_columns(orders.read(day))).select(
            *year_and_month_of(), "ProductID", F.col("Quantity").alias(name)
        )
        for name, day in (("old_quantity", old_date), ("new_quantity", new_date))
    )
    quantities = items.groupBy("year", "month", "ProductID").agg(
        F.expr("coalesce(sum(old_quantity), 0) AS old_quantity"),
        F.expr("coalesce(sum(new_quantity), 0) AS new_quantity"),
    )
    old_prices = _get_unit_revenue(
        products, products.latest_date(not_after=old_date), "old_price"
    )
    new_prices = _get_unit_revenue(
        products, products.latest_date(not_after=new_date), "new_price"
    )
    return (
        quantities.join(old_prices, "ProductID", "left")
        .join(new_prices, "ProductID", "left")
        .groupBy("year", "month")
        .agg(
            F.sum(compute_revenue("old_quantity", "old_price")).alias("revenue_before"),
            F.sum(compute_revenue("new_quantity", "new_price")).alias("revenue_after"),
            F.sum(compute_revenue("new_quantity", "old_price")).alias("at_old_prices"),
        )
        .selectExpr(
            "* EXCEPT (at_old_prices)",
            "at_old_prices - revenue_before AS order_effect",
            "revenue_after - at_old_prices AS catalogue_effect",
        )
    )


def _with_effective_catalogue_date(orders: DataFrame, products: Snapshots) -> DataFrame:
    """Add the latest ``catalogue_date`` on or before each order date, falling back to the earliest.

    The as-of join is implemented as an equi-join with a calendar that spans the snapshots.
    """
    if not products.dates:
        return orders.selectExpr("*", "date(NULL) AS catalogue_date")
    first = products.dates[0]
    last = products.dates[-1]
    days = (first + timedelta(days=offset) for offset in range((last - first).days + 1))
    effective_dates = [(day, products.latest_date(not_after=day)) for day in days]
    calendar = create_local_df(
        products.spark, effective_dates, "day date, catalogue_date date"
    )
    clamped_date = F.expr(
        f"least(greatest(date(OrderDate), DATE '{first}'), DATE '{last}')"
    )
    return (
        orders.withColumn("day", clamped_date)
        .join(F.broadcast(calendar), "day", "left")
        .drop("day")
    )


def compute_revenue_at_historic_prices(
    orders: DataFrame, products: Snapshots
) -> DataFrame:
    """Compute monthly revenue at the prices effective on each order date and at the latest prices.

    ``unpriced_items`` counts the items with no price in the catalogue effective on the order date.
    """
    quantities = (
        basket_items(_with_effective_catalogue_date(orders, products))
        .groupBy(*year_and_month_of(), "catalogue_date", "ProductID")
        .agg(F.expr("sum(Quantity) AS quantity"), F.expr("count(*) AS items"))
    )
    historic_prices = _build_dated_price_lists(products, products.dates)
    return (
        quantities.join(historic_prices, ["catalogue_date", "ProductID"], "left")
        .join(
            _get_unit_revenue(products, products.latest_date(), "latest_price"),
            "ProductID",
            "left",
        )
        .groupBy("year", "month")
        .agg(
            F.sum(compute_revenue("quantity", "unit_revenue")).alias(
                "historic_revenue"
            ),
            F.sum(compute_revenue("quantity", "latest_price")).alias("latest_revenue"),
            F.expr("sum(quantity) AS quantity"),
            F.expr("sum(if(unit_revenue IS NULL, items, 0)) AS unpriced_items"),
        )
    )

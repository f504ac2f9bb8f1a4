"""Product reports, built on ``basket_items`` and a catalogue.

Quantities are pre-aggregated by product before the price join, so the join handles each product
once per period instead of once per item.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_number_of, year_and_month_of, year_of
from tallylake.functions.money import safe_divide, compute_revenue, sales_aggregates
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.lines import (
    build_price_list,
    sum_quantities_by_product,
    price_product_quantities,
)
from tallylake.operators.running import with_global_running_sums
from tallylake.storage import materialize, materialize_with_metrics

# A product is class A or B if higher-ranked products make up less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def _known_product_sales(
    items: DataFrame, catalogue: DataFrame, *period_columns
) -> DataFrame:
    items_with_id = items.filter("ProductID IS NOT NULL")
    return price_product_quantities(
        sum_quantities_by_product(items_with_id, *period_columns), catalogue
    )


def aggregate_by_category_and_supplier(
    items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by the category and supplier of each line's matched catalogue row."""
    quantities = sum_quantities_by_product(items, year_of())
    product_sales = price_product_quantities(
        quantities, catalogue, by=["CategoryID", "SuppliersID"]
    )
    # Wrap the join key in a struct to make the join null-safe.
    category_key = F.struct("year", "CategoryID").alias("category")
    supplier_sales = materialize(
        product_sales.groupBy(category_key, "SuppliersID").agg(
            F.expr("count(ProductID) AS products"), *sales_aggregates()
        ),
        "supplier-sales",
    )
    category_totals = supplier_sales.groupBy("category").agg(
        F.expr("sum(revenue) AS category_revenue")
    )
    return skew_join(supplier_sales, category_totals, ["category"]).select(
        "category.*",
        "SuppliersID",
        "products",
        "revenue",
        "quantity",
        safe_divide(F.col("revenue"), F.col("category_revenue")).alias(
            "category_share"
        ),
    )


def get_monthly_top_products(
    items: DataFrame, catalogue: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` products by revenue, breaking ties by lowest id.

    Spark pushes the ``top_n`` limit down to each task before the ranking shuffle.
    """
    product_sales = _known_product_sales(items, catalogue, *year_and_month_of())
    monthly_totals = product_sales.groupBy("year", "month").agg(
        F.expr("sum(revenue) AS month_revenue")
    )
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.desc("revenue"), "ProductID"
    )
    top_products = product_sales.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(f"rank <= {top_n}")
    return top_products.join(monthly_totals, ["year", "month"]).select(
        "year",
        "month",
        F.expr("bigint(rank) AS rank"),
        "ProductID",
        "revenue",
        "quantity",
        safe_divide(F.col("revenue"), F.col("month_revenue")).alias("revenue_share"),
    )


def compute_monthly_growth(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per product and calendar month."""
    product_window = Window.partitionBy("ProductID").orderBy("month_number")

    def lag_revenue(months: int):
        return F.coalesce(
            F.sum("revenue").over(product_window.rangeBetween(-months, -months)),
            F.lit(0),
        )

    def compute_growth_rate(baseline_column: str):
        baseline = F.col(baseline_column)
        return F.when(baseline > 0, safe_divide(F.col("revenue") - baseline, baseline))

    monthly_revenue = _known_product_sales(items, catalogue, month_number_of()).select(
        "ProductID",
        F.expr("month_number div 12 AS year"),
        F.expr("month_number % 12 + 1 AS month"),
        "revenue",
        lag_revenue(1).alias("previous_month_revenue"),
        lag_revenue(12).alias("previous_year_revenue"),
    )
    return monthly_revenue.withColumns(
        {
            "month_growth": compute_growth_rate("previous_month_revenue"),
            "year_growth": compute_growth_rate("previous_year_revenue"),
        }
    )


def summarize_returns(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarize returns (negative quantities) per product; sales tables only show net values."""
    unit_totals = (
        items.filter("ProductID IS NOT NULL")
        .groupBy("ProductID")
        .agg(
            F.expr("sum(greatest(Quantity, 0)) AS units_out"),
            F.expr("sum(greatest(-Quantity, 0)) AS units_back"),
        )
        .filter("units_back > 0")
    )
    return unit_totals.join(build_price_list(catalogue), "ProductID", "left").select(
        "ProductID",
        F.expr("units_out * coalesce(listings, 1) AS sold"),
        F.expr("units_back * coalesce(listings, 1) AS returned"),
        compute_revenue("units_back", "unit_revenue").alias("refunded"),
        F.expr("try_divide(units_back, units_out) AS return_rate"),
    )


def assign_abc_classes(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above it."""
    product_revenue, metrics = materialize_with_metrics(
        _known_product_sales(items, catalogue)
        .filter("revenue > 0")
        .select("ProductID", "revenue"),
        "product-revenue",
        total="sum(revenue)",
    )
    ranked = with_global_running_sums(
        product_revenue,
        {"rank": "1", "so_far": "revenue"},
        [F.desc("revenue"), "ProductID"],
    )
    total_revenue = F.lit(metrics["total"] or 0)
    scaled_preceding_revenue = (F.col("so_far") - F.col("revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "ProductID",
        "revenue",
        "rank",
        safe_divide(F.col("so_far"), total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )

"""Entry points that run the models on the current exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.models import anomalies, customers, forecasts, prices, recommendations
from tallylake.operators.lines import compute_item_sales
from tallylake.operators.sales import aggregate_by_day
from tallylake.sources import tables


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue for the next four weeks, with a backtest on the last four."""
    return forecasts.daily_revenue(aggregate_by_day(tables.sales(spark, data_dir)))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual quantity for the latest month."""
    return forecasts.product_demand(tables.items(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 90 days."""
    return recommendations.recommend(tables.orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return customers.segment_customers(tables.sales(spark, data_dir))


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering within 90 days, to identify churn risk."""
    return customers.repeat_purchase(tables.items(spark, data_dir))


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every product's price from other products, to suggest values for missing prices."""
    return prices.estimate_prices(tables.catalogue(spark, data_dir))


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's quantities, value and product mix against its customer's baseline."""
    sales = compute_item_sales(
        tables.numbered_orders(spark, data_dir), tables.catalogue(spark, data_dir)
    )
    return anomalies.score_order_anomalies(sales)

"""Streaming jobs that maintain sales aggregates. Late-arriving orders update their event dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import day_of
from tallylake.functions.money import sales_aggregates
from tallylake.operators.baskets import basket_items, order_count
from tallylake.operators.lines import (
    sum_quantities_by_product,
    price_product_quantities,
)
from tallylake.operators.sales import aggregate_by_day
from tallylake.schemas import AMOUNT_TYPE
from tallylake.sources.tables import with_order_dates
from tallylake.streaming.jobs import UpsertJob
from tallylake.streaming.orders import PricingJob

_MEASURES_SCHEMA = f"revenue {AMOUNT_TYPE}, quantity bigint"


class DailySales(PricingJob, UpsertJob):
    """Upserts the daily totals for the dates affected by each micro-batch."""

    table_schema = f"date date, {_MEASURES_SCHEMA}"

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = aggregate_by_day(self.sales_of(batch_df)).withColumn(
            "touched", F.lit(True)
        )
        by_date = updates_df.unionByName(
            self.table.read(), allowMissingColumns=True
        ).groupBy("date")
        totals_df = by_date.agg(*sales_aggregates(), F.expr("any(touched) AS touched"))
        self.table.upsert(
            totals_df.filter("touched").drop("touched"), ["date"], batch_id=batch_id
        )


class RollingSales(PricingJob, UpsertJob):
    """Aggregates sales in sliding ``days``-day windows, one starting at each midnight.

    ``window_end`` is exclusive. Batches are pre-aggregated by day, so few rows are exploded.
    """

    table_schema = (
        f"window_start date, window_end date, orders bigint, {_MEASURES_SCHEMA}"
    )
    days = 7

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start_expr = (
            f"explode(sequence(date - {self.days - 1}, date)) AS window_start"
        )
        window_totals_df = (
            self.sales_of(batch_df)
            .groupBy(day_of())
            .agg(order_count(), *sales_aggregates())
            .selectExpr("* EXCEPT (date)", window_start_expr)
            .withColumn("window_end", F.date_add("window_start", self.days))
            .unionByName(self.table.read())
            .groupBy("window_start", "window_end")
            .agg(F.expr("sum(orders) AS orders"), *sales_aggregates())
        )
        self.table.replace(window_totals_df, batch_id=batch_id)


class TopProducts(PricingJob, UpsertJob):
    """Ranks the top ``places`` products by cumulative revenue, breaking ties by lowest ID.

    Returns can drop a product from the top N and sales can restore it, so all product totals are
    stored in buckets. A batch prices only its own products and rewrites only their buckets. The
    output table stores the top N of each bucket, which together contain the global top N.
    """

    table_schema = f"ProductID bigint, {_MEASURES_SCHEMA}"
    places = 20

    def _leaders(self, totals_df: DataFrame, *partition_cols: Column) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("revenue"), "ProductID"
        )
        ranked_df = totals_df.select(
            F.row_number().over(rank_window).alias("rank"), "*"
        )
        return ranked_df.filter(F.col("rank") <= self.places)

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        items_df = basket_items(with_order_dates(batch_df)).filter(
            "ProductID IS NOT NULL"
        )
        totals, updated_buckets = self.buckets("ProductID", batch_df).revise(
            price_product_quantities(
                sum_quantities_by_product(items_df), self.catalogue
            ),
            lambda sales_df: sales_df.groupBy("ProductID").agg(*sales_aggregates()),
        )
        changed_df = self._leaders(totals.read(updated_buckets), totals.bucket()).drop(
            "rank"
        )
        unchanged_df = self.table.read().filter(~totals.bucket().isin(updated_buckets))
        self.table.replace(
            changed_df.union(unchanged_df), batch_id=batch_id, slots=totals.slots
        )

    def read(self) -> DataFrame:
        return self._leaders(self.table.read()).withColumn(
            "rank", F.expr("bigint(rank)")
        )


def merge_sessions(sessions_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``gap_days`` apart."""
    customer_window = Window.partitionBy("CustomerID").orderBy(
        "first_date", "last_date"
    )
    previous_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.datediff("first_date", previous_end) > gap_days
    return (
        sessions_df.withColumn("after_gap", is_new_session)
        .withColumn("spell", F.count_if("after_gap").over(customer_window))
        .groupBy("CustomerID", "spell")
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(orders) AS orders"),
            F.expr("sum(revenue) AS revenue"),
        )
        .drop("spell")
    )


class CustomerSessions(PricingJob, UpsertJob):
    """Sessionizes each customer's orders, allowing at most ``gap_days`` between orders.

    Each batch is pre-aggregated into one-day sessions, so even a hot customer has one row per day,
    then merged with the sessions stored in the affected buckets. A late order can therefore merge
    two sessions of any age. Spark's session windows would shuffle every order by customer.
    """

    table_schema = f"CustomerID bigint, first_date date, last_date date, orders bigint, revenue {AMOUNT_TYPE}"
    gap_days = 30

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_sessions_df = (
            self.sales_of(batch_df.filter("CustomerID IS NOT NULL"))
            .groupBy("CustomerID", F.expr("date(OrderDate) AS first_date"))
            .agg(order_count(), F.expr("sum(revenue) AS revenue"))
            .withColumn("last_date", F.col("first_date"))
        )
        sessions, _ = self.buckets("CustomerID", batch_df).revise(
            daily_sessions_df,
            lambda combined_df: merge_sessions(combined_df, self.gap_days),
        )
        self.table.replace(sessions.read([]), batch_id=batch_id, slots=sessions.slots)

    def read(self) -> DataFrame:
        return self.buckets("CustomerID").read()

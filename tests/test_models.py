"""Tests that the models beat simple baselines on holdout data, without data leakage."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.models import (
    anomalies,
    customers,
    forecasts,
    prices,
    queries,
    recommendations,
)
from tallylake.operators import sizing
from tallylake.operators.frames import create_local_df
from tallylake.operators.lines import compute_item_sales
from tallylake.operators.sales import aggregate_by_day
from tallylake.reports.periods import fill_missing_dates
from tallylake.session import settings
from tallylake.sources import tables
from tallylake.storage import materialize
from tests import made_up_data
from tests.support import (
    assert_close,
    assert_matches_sql,
    make_basket_json,
    query_duckdb,
    rows,
    stages_run,
)

CUTOFF_DATE_SQL = "(SELECT max(OrderDate)::DATE - 90 FROM {{exported_items}})"
ESTIMATE_CHECKS = {
    queries.forecast_daily_revenue: "forecast >= 0 AND forecast < 1e300",
    queries.forecast_product_demand: "forecast_quantity >= 0 AND forecast_quantity < 1e300",
    queries.recommend_products: "score > 0 AND score < 1e300",
    queries.customer_segments: "segment BETWEEN 1 AND 5",
    queries.predict_repeat_purchase: "probability BETWEEN 0 AND 1",
    queries.estimate_missing_prices: "estimated_price > 0 AND estimated_price < 1e300",
    queries.score_unusual_orders: "abs(score) < 1e300",
}


@pytest.fixture(scope="module")
def one_order(tmp_path_factory):
    return made_up_data.write(
        tmp_path_factory.mktemp("one"),
        order_export=[("a", 1, 1, None, "2024-01-01", None, make_basket_json((1, 1)))],
        product_export=[(1, None, None, None, None, "2")],
    )


@pytest.mark.parametrize("folder", ["awkward_data", "one_order", "empty_data"])
@pytest.mark.parametrize("query", ESTIMATE_CHECKS)
def test_estimates_are_in_range_on_edge_case_data(result, query, folder):
    assert all(
        in_range for (in_range,) in result.selectExpr(ESTIMATE_CHECKS[query]).collect()
    )


def test_daily_revenue_beats_recent_mean_baseline(spark, sample_data):
    revenues = query_duckdb(sample_data, "FROM {{daily_sales_trend}} ORDER BY date")[
        "revenue"
    ].to_numpy()
    forecast_pdf = (
        queries.forecast_daily_revenue(spark, sample_data).orderBy("date").toPandas()
    )
    assert forecast_pdf["actual"].to_list() == pytest.approx(
        [*revenues[-28:], *[np.nan] * 28], nan_ok=True
    )
    baseline_mae = np.abs(revenues[-28:] - revenues[-56:-28].mean()).mean()
    assert (
        forecast_pdf["forecast"] - forecast_pdf["actual"]
    ).abs().mean() < 0.7 * baseline_mae


def test_daily_revenue_recovers_known_pattern_without_leakage(spark):
    def forecast(revenues):
        start = date(2024, 1, 1)
        records = [
            (start + timedelta(n), value, 1)
            for n, value in enumerate(revenues)
            if value
        ]
        daily_df = create_local_df(
            spark, records, "date date, revenue double, quantity bigint"
        )
        return [
            value
            for _, value in rows(forecasts.daily_revenue(daily_df), "date", "forecast")
        ]

    pattern = [(1000.0 + n) * [2, 1, 1, 1, 1, 0.5, 0][n % 7] for n in range(211)]
    assert forecast(pattern[:-28] + [1.0] * 28)[:28] == pytest.approx(
        pattern[-28:], rel=0.01
    )
    with_spike = [*pattern[:170], 1e9, *pattern[171:]]
    assert forecast(with_spike)[:28] == pytest.approx(pattern[-28:], rel=0.01)
    assert forecast(pattern[:55]) == []


def test_product_demand_beats_previous_month_and_zero_baselines(spark, sample_data):
    demand_df = queries.forecast_product_demand(spark, sample_data)
    assert_matches_sql(
        demand_df.drop("forecast_quantity"),
        sample_data,
        """SELECT ProductID, sum(if(age = 1, Quantity, 0))::BIGINT AS previous_quantity,
                  sum(if(age = 0, Quantity, 0))::BIGINT AS actual_quantity
           FROM (SELECT *, date_diff('month', OrderDate, max(OrderDate) OVER ()) AS age
                 FROM {{exported_items}})
           WHERE ProductID IS NOT NULL GROUP BY ALL HAVING max(age) > 0""",
    )
    predictions = ("forecast_quantity", "previous_quantity", "0")
    error_exprs = [
        f"sum(abs({prediction} - actual_quantity))" for prediction in predictions
    ]
    model_error, *baseline_errors = demand_df.selectExpr(*error_exprs).first()
    assert model_error < 0.9 * min(baseline_errors)


def test_product_demand_ignores_holdout_month_and_spikes(spark):
    def forecast(recent_records):
        records = [
            (1, datetime(2024, month, 1), 5) for month in (1, 2, 2, 3, 3)
        ] + recent_records
        items_df = create_local_df(
            spark, records, "ProductID long, OrderDate timestamp_ntz, Quantity long"
        )
        return rows(
            forecasts.product_demand(items_df), "ProductID", "forecast_quantity"
        )

    april = datetime(2024, 4, 1)
    assert_close(forecast([(1, april, 900)] * 3), forecast([(None, april, 1)]))
    after_spike = [*[(1, april, 5)] * 500, (None, datetime(2024, 5, 1), 1)]
    assert_close(forecast(after_spike), forecast([(None, april, 1)]))


@pytest.mark.parametrize(
    ("period", "copies"),
    [
        ("2024-10-01 2024-12-31", 2),
        ("2024-10-01 2024-12-31", 3),
        ("2024-11-20 2024-11-20", 200),
    ],
)
def test_forecasts_track_sustained_growth_and_ignore_single_spike(
    spark, sample_data, period, copies
):
    in_period = F.to_date("OrderDate").between(*map(date.fromisoformat, period.split()))
    copy_index = F.explode(F.sequence(F.lit(1), F.when(in_period, copies).otherwise(1)))
    sales_df = tables.sales(spark, sample_data).select("*", copy_index)

    daily_df = aggregate_by_day(sales_df)
    revenues = (
        fill_missing_dates(daily_df)
        .orderBy("date")
        .toPandas()["revenue"]
        .to_numpy(float)
    )
    forecast_pdf = forecasts.daily_revenue(daily_df).toPandas()
    baseline_mae = np.abs(revenues[-28:] - revenues[-56:-28].mean()).mean()
    assert (
        forecast_pdf["forecast"] - forecast_pdf["actual"]
    ).abs().mean() < 0.7 * baseline_mae

    demand_df = forecasts.product_demand(
        tables.items(spark, sample_data).select("*", copy_index)
    )
    predictions = ("forecast_quantity", "previous_quantity", "0")
    error_exprs = [
        f"sum(abs({prediction} - actual_quantity))" for prediction in predictions
    ]
    model_error, *baseline_errors = demand_df.selectExpr(*error_exprs).first()
    assert model_error < 0.9 * min(baseline_errors)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample_data
):
    purchases_pdf = query_duckdb(
        sample_data,
        f"SELECT DISTINCT CustomerID, ProductID, OrderDate::DATE > {CUTOFF_DATE_SQL} AS later "
        "FROM {{exported_items}} WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL",
    )
    train, holdout = (
        split.groupby("CustomerID")["ProductID"].agg(set)
        for _, split in purchases_pdf.groupby("later")
    )
    popular_products = (
        purchases_pdf[~purchases_pdf["later"]]["ProductID"]
        .value_counts()
        .index.to_list()
    )
    recs_pdf = queries.recommend_products(spark, sample_data).orderBy("rank").toPandas()

    assert set(recs_pdf["CustomerID"]) == set(train.index)
    model_hits = baseline_hits = 0
    for customer, customer_recs in recs_pdf.groupby("CustomerID"):
        train_products, holdout_products = train[customer], holdout.get(customer, set())
        candidates = [
            product for product in popular_products if product not in train_products
        ]
        assert customer_recs["rank"].to_list() == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert (
            customer_recs["score"].is_monotonic_decreasing
            and customer_recs["ProductID"].is_unique
        )
        assert set(customer_recs["ProductID"]) <= set(candidates)
        model_hits += len(holdout_products & set(customer_recs["ProductID"]))
        baseline_hits += len(holdout_products & set(candidates[:10]))
    assert model_hits > 1.5 * baseline_hits


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_score_aggregation_task_count_scales_with_row_count(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "HELD_BY_A_TASK_ROWS", 1000, raising=False)
    # Customer 0 bought 2,000 products and ten others bought 100 each. Every product maps to the
    # same 20 suggestions.
    purchases_df = spark.range(3000).selectExpr(
        "greatest(id div 100 - 19, 0) AS CustomerID",
        "id % 2000 AS ProductID",
        "1L AS orders",
    )
    suggestions_df = spark.range(40_000).selectExpr(
        "id div 20 AS ProductID",
        "5000 + id % 20 AS suggested",
        "(1 + id % 20) / 32 AS confidence",
    )
    inputs = materialize(purchases_df, "owned"), materialize(
        suggestions_df, "suggestions"
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with settings(spark, broadcast_conf), stages_run(spark) as stages:
        ranked_df = recommendations._rank_top_candidates(*inputs, 3)
    assert rows(ranked_df, "CustomerID", "rank", "ProductID", "score") == [
        (customer, rank, 5020 - rank, (100 if customer else 2000) * (21 - rank) / 32)
        for customer in range(11)
        for rank in (1, 2, 3)
    ]
    assert max(stage.numTasks() for stage in stages) >= 60


def test_customer_segments_form_compact_clusters(spark, sample_data):
    segments_df = queries.customer_segments(spark, sample_data)
    assert_matches_sql(
        segments_df.drop("segment"),
        sample_data,
        """SELECT CustomerID, max(last_order) OVER () - last_order AS recency_days, orders, revenue
           FROM {{sales_by_customer}} WHERE CustomerID IS NOT NULL""",
    )
    segments_pdf = segments_df.toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "orders", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf["segment"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        centroids.index.to_list() == [1, 2, 3, 4, 5]
        and centroids["revenue"].is_monotonic_decreasing
    )
    assert (distances.argmin(axis=1) + 1 == segments_pdf["segment"]).mean() > 0.97
    assert (
        distances[segments_pdf.index, segments_pdf["segment"] - 1].sum()
        < 0.3 * features.size
    )


def test_repeat_purchase_meets_auc_and_brier_score_thresholds(spark, sample_data):
    predictions_df = queries.predict_repeat_purchase(spark, sample_data)
    assert_matches_sql(
        predictions_df.drop("probability"),
        sample_data,
        "SELECT CustomerID, "
        f"count(DISTINCT OrderID) FILTER (OrderDate::DATE <= {CUTOFF_DATE_SQL}) AS past_orders, "
        f"bool_or(OrderDate::DATE > {CUTOFF_DATE_SQL}) AS ordered_again "
        "FROM {{exported_items}} WHERE CustomerID IS NOT NULL "
        "GROUP BY CustomerID HAVING past_orders > 0",
    )
    predictions_pdf = predictions_df.toPandas()
    probs = predictions_pdf["probability"].to_numpy()
    labels = predictions_pdf["ordered_again"].to_numpy()
    assert (probs[labels, None] > probs[~labels]).mean() > 0.9
    assert ((probs - labels) ** 2).mean() < 0.6 * labels.var()


@pytest.mark.parametrize("hot_day", ["2023-06-15", "2024-06-15", "2024-08-15"])
def test_repeat_purchase_meets_auc_threshold_with_skewed_order_dates(
    spark, sample_data, hot_day
):
    skewed_date_expr = f"if(pmod(hash(file_name, line_no), 3) = 0, TIMESTAMP_NTZ '{hot_day}', OrderDate)"
    items_df = tables.items(spark, sample_data).withColumn(
        "OrderDate", F.expr(skewed_date_expr)
    )
    predictions_pdf = customers.repeat_purchase(items_df).toPandas()
    probs = predictions_pdf["probability"].to_numpy()
    labels = predictions_pdf["ordered_again"].to_numpy()
    assert (probs[labels, None] > probs[~labels]).mean() > 0.85


def test_repeat_purchase_does_not_train_on_data_after_cutoff(spark, small_data):
    items_df = tables.items(spark, small_data)
    last_date = items_df.selectExpr("date(max(OrderDate))").first()[0]
    filtered_df = items_df.where(
        ~F.datediff(F.lit(last_date), "OrderDate").between(1, 89)
    )
    full_probs, filtered_probs = (
        dict(rows(customers.repeat_purchase(df), "CustomerID", "probability"))
        for df in (items_df, filtered_df)
    )
    assert full_probs == pytest.approx(filtered_probs, abs=1e-8)


def test_price_estimates_beat_median_baseline_without_target_leakage(
    spark, sample_data
):
    catalogue_df = tables.catalogue(spark, sample_data)
    estimates_pdf = (
        prices.estimate_prices(catalogue_df).toPandas().set_index("ProductID")
    )
    log_prices = np.log(estimates_pdf.dropna())
    model_mae = (
        (log_prices["estimated_price"] - log_prices["listed_price"]).abs().mean()
    )
    assert (
        model_mae
        < 0.35
        * (log_prices["listed_price"] - log_prices["listed_price"].median())
        .abs()
        .mean()
    )

    product_id = int(log_prices.index.min())
    inflated_price = F.when(
        F.col("ProductID") == product_id, Decimal(10**9)
    ).otherwise(F.col("Price"))
    reestimated_df = prices.estimate_prices(
        catalogue_df.withColumn("Price", inflated_price)
    )
    product_df = reestimated_df.where(f"ProductID = {product_id}")
    assert_close(
        product_df.collect(),
        [(product_id, 1e9, estimates_pdf["estimated_price"][product_id])],
    )


def test_mistyped_quantities_score_highest(spark, sample_data):
    orders_df = tables.numbered_orders(spark, sample_data)
    sales_df = compute_item_sales(orders_df, tables.catalogue(spark, sample_data))
    # Inject data entry errors: two extra zeros in the first item of a few orders.
    is_mistyped = F.expr("OrderID % 500 = 0 AND position = 0 AND quantity >= 5")
    corrupted_df = sales_df.withColumns(
        {
            name: F.col(name) * F.when(is_mistyped, 100).otherwise(1)
            for name in ("revenue", "quantity")
        }
    )
    mistyped_ids = set(rows(sales_df.where(is_mistyped), "OrderID"))
    top_anomalies_df = (
        anomalies.score_order_anomalies(corrupted_df)
        .orderBy(F.desc("score"))
        .limit(200)
    )
    assert (
        len(mistyped_ids & set(rows(top_anomalies_df, "OrderID")))
        >= 0.95 * len(mistyped_ids)
        > 0
    )


def test_price_and_product_mix_anomalies_score_highest_with_correct_reasons(spark):
    # Synthetic orders: every customer buys the same three products, apart from two entry errors.
    items = [
        (
            order_id,
            order_id % 10,
            datetime(2024, 1, 1),
            product_id,
            10.0 * quantity,
            quantity,
        )
        for order_id in range(400)
        for product_id, quantity in enumerate([2, 3, 4 + order_id % 3])
    ]
    items += [(7, 7, datetime(2024, 1, 1), 0, 20_000.0, 2)]
    items += [
        (8, 8, datetime(2024, 1, 1), product_id, 0.5, 1)
        for product_id in range(100, 109)
    ]
    schema = (
        "OrderID long, CustomerID long, OrderDate timestamp_ntz, ProductID long, revenue double, "
        "quantity long"
    )
    scored_df = anomalies.score_order_anomalies(create_local_df(spark, items, schema))
    assert rows(scored_df.where("score > 3"), "OrderID", "reason") == [
        (7, "value"),
        (8, "mix"),
    ]

"""Customer segmentation and repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import day_of
from tallylake.functions.windows import rolling_median
from tallylake.operators.baskets import order_count
from tallylake.storage import materialize_with_metrics

_SEGMENT_FEATURES = (
    "log1p(recency_days)",
    "log1p(orders)",
    "log1p(greatest(revenue, 0))",
)

# Cap on a day's total visit weight, as a multiple of the rolling median of daily visits.
MAX_DAY_WEIGHT = 2

# A visit is a day with orders, so that resubmitted orders do not inflate a customer's activity.
_REPEAT_FEATURES = (
    "log1p(silent_days)",
    "pow(log1p(silent_days), 2)",
    "log1p(known_days)",
    "log1p(visits)",
    "log1p(recent_visits)",
    "log1p(visits_in_year)",
    # Expected visits during the inactive period, at the customer's historical visit rate.
    "log1p(silent_days * visits / (known_days - silent_days + 30))",
)


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM).

    ``sales`` is the output of ``compute_item_sales``. k-means runs on the log-transformed,
    standardised features. Segments are numbered from 1 in descending order of spending.
    """
    customer_stats, metrics = materialize_with_metrics(
        sales.filter("CustomerID IS NOT NULL")
        .groupBy("CustomerID")
        .agg(
            F.expr("date(max(OrderDate)) AS last_order"),
            order_count(),
            F.expr("double(sum(revenue)) AS revenue"),
        ),
        "customers",
        today="max(last_order)",
    )
    recency = F.datediff(F.lit(metrics["today"]), "last_order").cast("bigint")
    customers = customer_stats.select(
        "CustomerID", recency.alias("recency_days"), "orders", "revenue"
    )

    stat_exprs = [
        f"struct(avg({feature}), stddev_pop({feature}))"
        for feature in _SEGMENT_FEATURES
    ]
    feature_stats = zip(_SEGMENT_FEATURES, customers.selectExpr(*stat_exprs).first())
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in feature_stats
        if stddev
    ]
    if not scaled_features:
        return customers.selectExpr("*", "1L AS segment")
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    spending = [centroid[-1] for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(spending)), key=spending.__getitem__, reverse=True
    )
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction"))
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def _with_visit_weights(visits: DataFrame, cutoff: date) -> DataFrame:
    """Add a ``weight`` column that downweights visits on days with a spike in traffic.

    Such days carry little signal about individual customers, so the total weight of each day up to
    ``cutoff`` is capped at ``MAX_DAY_WEIGHT`` times the rolling median of daily visits.
    """
    window = "ORDER BY unix_date(date) RANGE BETWEEN 28 PRECEDING AND 28 FOLLOWING"
    weight_sql = f"least({MAX_DAY_WEIGHT} * {rolling_median('count', window)} / count, 1) AS weight"
    # Small enough to broadcast: one row per calendar day.
    daily_weights = (
        visits.filter(F.col("date") <= cutoff)
        .groupBy("date")
        .count()
        .selectExpr("date", weight_sql)
    )
    return visits.join(F.broadcast(daily_weights), "date", "left").fillna({"weight": 1})


def _build_customer_features(
    visits: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build ``features`` as of ``cutoff`` and a label for reordering within ``horizon_days``."""
    past_filter = "FILTER (WHERE age >= 0)"
    high_weight_filter = "FILTER (WHERE age >= 0 AND weight >= 0.5)"

    def weight_sum_sql(min_age: int, max_age: int) -> str:
        return f"sum(if(age BETWEEN {min_age} AND {max_age}, weight, 0))"

    history = (
        visits.withColumn("age", F.datediff(F.lit(cutoff), "date"))
        .groupBy("CustomerID")
        .agg(
            F.expr(f"sum(orders) {past_filter} AS past_orders"),
            F.expr(
                f"coalesce(min(age) {high_weight_filter}, min(age) {past_filter}) AS silent_days"
            ),
            F.expr(
                f"coalesce(max(age) {high_weight_filter}, max(age) {past_filter}) AS known_days"
            ),
            F.expr(f"sum(weight) {past_filter} AS visits"),
            F.expr(f"{weight_sum_sql(0, horizon_days - 1)} AS recent_visits"),
            F.expr(f"{weight_sum_sql(0, 364)} AS visits_in_year"),
            F.expr(f"any(age BETWEEN {-horizon_days} AND -1) AS ordered_again"),
            F.expr(f"least({weight_sum_sql(-horizon_days, -1)}, 1) AS label"),
        )
        .filter("past_orders IS NOT NULL")
    )
    return history.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, _REPEAT_FEATURES)))
    )


def repeat_purchase(items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict each customer's ``probability`` of ordering within ``horizon_days`` of the cutoff.

    The cutoff is ``horizon_days`` before the latest order. A logistic regression is trained on a
    snapshot one horizon earlier, so neither its features nor its labels leak data from after the
    cutoff. ``ordered_again`` is the observed outcome.
    """
    daily_orders, metrics = materialize_with_metrics(
        items.groupBy("CustomerID", day_of()).agg(order_count()),
        "visits",
        today="max(date)",
    )
    cutoff = (metrics["today"] or date.max) - timedelta(days=horizon_days)
    visits = _with_visit_weights(daily_orders.filter("CustomerID IS NOT NULL"), cutoff)
    training, label_counts = materialize_with_metrics(
        _build_customer_features(
            visits, cutoff - timedelta(days=horizon_days), horizon_days
        ).select("features", "label"),
        "training",
        customers="count(*)",
        returned="count_if(label = 1)",
    )
    customers = _build_customer_features(visits, cutoff, horizon_days)
    if 0 < label_counts["returned"] < label_counts["customers"]:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, predictionCol="probability"
        )
        predictions = regression.fit(training).transform(customers)
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (label_counts["returned"] + 1) / (label_counts["customers"] + 2)
        predictions = customers.withColumn("probability", F.lit(base_rate))
    return predictions.select(
        "CustomerID", "past_orders", "ordered_again", "probability"
    )

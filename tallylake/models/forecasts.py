"""Daily revenue and monthly demand forecasts, each backtested on a holdout period.

A period whose sales exceed the rolling median by a fraction *e* gets the robustness weight
exp(-e^2). An isolated spike therefore barely affects the fit, while sustained growth also raises
the median and keeps its full weight.
"""

import math
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_number_of
from tallylake.functions.windows import rolling_median
from tallylake.reports.periods import fill_missing_dates
from tallylake.storage import materialize

# Weekly seasonality is stable, so it uses a longer half-life than the trend.
PATTERN_HALF_LIFE_DAYS = 182
TREND_HALF_LIFE_DAYS = 56
# Weight of each month's demand relative to the following month.
MONTHLY_DECAY = 0.85


def daily_revenue(daily_sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue for the last and the next ``horizon`` days.

    The model is a linear trend times a day-of-week factor, fitted by weighted least squares that
    favours recent days and downweights outliers. It is fitted twice: once holding out the last
    ``horizon`` days as a backtest, and once on the full series. The result is empty for a series
    shorter than two horizons.
    """
    series = fill_missing_dates(daily_sales).selectExpr(
        "date AS day",
        "revenue",
        "max(date) OVER () AS last_day",
        "count(*) OVER () AS days",
    )

    def median_sql(partition_by: str, radius_days: int) -> str:
        window = f"ORDER BY x RANGE BETWEEN {radius_days} PRECEDING AND {radius_days} FOLLOWING"
        training_value = "if(x <= 0, nullif(abs(actual), 0), NULL)"
        return rolling_median(training_value, f"PARTITION BY {partition_by} {window}")

    baseline = f"greatest({median_sql('origin, dayofweek(date)', 28)}, {median_sql('origin', 14)})"
    extended = (
        series.filter(F.col("days") >= 2 * horizon)
        .selectExpr(
            "*",
            f"explode(sequence(day, day + if(day = last_day, {horizon}, 0))) AS date",
        )
        .selectExpr(
            "date",
            "if(date = day, double(revenue), NULL) AS actual",
            f"explode(array(last_day - {horizon}, last_day)) AS origin",
        )
        .selectExpr("*", "datediff(date, origin) AS x")
        .selectExpr(
            "*", f"exp(-pow(greatest(abs(actual) / {baseline} - 1, 0), 2)) AS trust"
        )
    )

    def weighted_mean_sql(value: str, weight: str, partition_by: str = "origin") -> str:
        """Build SQL for a weighted mean over the days up to and including the forecast origin."""
        training_weight = f"if(x <= 0, trust * {weight}, NULL)"
        over_clause = f"OVER (PARTITION BY {partition_by})"
        return f"try_divide(sum({training_weight} * {value}) {over_clause}, sum({training_weight}) {over_clause})"

    seasonal_weight = f"pow(2, x / {PATTERN_HALF_LIFE_DAYS})"
    weekday_level = weighted_mean_sql(
        "actual", seasonal_weight, "origin, dayofweek(date)"
    )
    # Low-revenue weekdays carry little signal about the trend, and closed days carry none.
    trend_weight = f"pow(2, x / {TREND_HALF_LIFE_DAYS}) * factor"
    fitted = (
        extended.selectExpr("*", f"greatest({weekday_level}, 0) AS factor")
        .selectExpr("*", "try_divide(actual, factor) AS y")
        .selectExpr(
            "*",
            f"{weighted_mean_sql('x', trend_weight)} AS mean_x",
            f"{weighted_mean_sql('y', trend_weight)} AS mean_y",
            f"{weighted_mean_sql('x * x', trend_weight)} AS mean_xx",
            f"{weighted_mean_sql('x * y', trend_weight)} AS mean_xy",
        )
    )
    slope = (
        "coalesce(try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x), 0)"
    )
    return fitted.filter(F.col("x").between(1, horizon)).selectExpr(
        "date",
        "actual",
        f"greatest((mean_y + {slope} * (x - mean_x)) * factor, 0) AS forecast",
    )


def _compute_month_weights(volumes: dict[int, int]) -> dict[int, float]:
    """Compute decay weights, scaled so the weighted ``volumes`` sum to the latest demand level."""
    months = sorted(volumes)
    weights = {}
    for index, month in enumerate(months):
        start = max(min(index - 1, len(months) - 3), 0)
        baseline = median_low(
            volumes[neighbour] for neighbour in months[start : start + 3]
        )
        robustness_weight = math.exp(-(max(volumes[month] / baseline - 1, 0) ** 2))
        weights[month] = robustness_weight * MONTHLY_DECAY ** (months[-1] - month)
        level = baseline + robustness_weight * (volumes[month] - baseline)
    total = sum(weight * volumes[month] for month, weight in weights.items())
    return {month: weight * level / total for month, weight in weights.items()}


def product_demand(items: DataFrame) -> DataFrame:
    """Forecast each product's quantity in the latest month from the preceding months.

    Order frequency and order size are smoothed separately, which suits intermittent demand. Each
    product's share of all line items is applied to the latest total demand level, which captures
    growth and seasonality. The forecast is the median, which minimises absolute error, so it is 0
    for a product with less than a 50% chance of selling.
    """
    monthly_demand = materialize(
        items.groupBy("ProductID", month_number_of()).agg(
            F.expr("count(*) AS items"), F.expr("sum(Quantity) AS quantity")
        ),
        "monthly-demand",
    )
    # Safe to collect: one row per calendar month.
    volumes = dict(monthly_demand.groupBy("month_number").sum("items").collect())
    test_month = max(volumes, default=0)
    weights = _compute_month_weights(
        {month: volumes[month] for month in volumes if month < test_month}
    )
    when_clauses = "".join(
        f"WHEN month_number = {month} THEN {weights[month]!r}D " for month in weights
    )
    weight_sql = (
        f"CASE WHEN month_number = {test_month} THEN NULL {when_clauses}ELSE 0D END"
    )
    products = (
        monthly_demand.filter("ProductID IS NOT NULL")
        .withColumn("weight", F.expr(weight_sql))
        .groupBy("ProductID")
        .agg(
            F.expr(
                f"sum(if(month_number = {test_month - 1}, quantity, 0)) AS previous_quantity"
            ),
            F.expr(
                f"sum(if(month_number = {test_month}, quantity, 0)) AS actual_quantity"
            ),
            F.expr("sum(weight * items) AS rate"),
            F.expr("try_divide(sum(weight * quantity), sum(weight * items)) AS size"),
        )
        .filter("rate IS NOT NULL")
    )
    # The Poisson median is 0 up to a rate of ln 2, and approximately rate - 1/3 above that.
    median_items = f"if(rate > {math.log(2)}, rate - 1 / 3, 0)"
    return products.selectExpr(
        "* EXCEPT (rate, size)",
        f"greatest({median_items} * size, 0) AS forecast_quantity",
    )

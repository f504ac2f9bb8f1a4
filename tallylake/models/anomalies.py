"""Per-customer anomaly scoring of orders, to detect data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.storage import materialize, materialize_with_metrics

# Pseudo-count of average orders that shrinks each customer's baseline toward the global one.
PRIOR_ORDERS = 5
# Variance floor, so that a trivial change does not score highly when orders are nearly identical.
MIN_VARIANCE = 0.01

_ORDER_COLUMNS = ("OrderID", "CustomerID", "order_date", "Revenue", "Quantity")
_SIGNALS = {
    "quantity": "log1p(largest_item)",
    "value": "log1p(abs(Revenue))",
    "mix": "sqrt(coalesce(one_off_products, 0))",
}


def _compute_order_signals(sales: DataFrame) -> DataFrame:
    columns = ["OrderID", "CustomerID", "OrderDate", "ProductID", "revenue", "quantity"]
    items = materialize(sales.select(*columns), "items")
    orders = items.groupBy("OrderID").agg(
        F.expr("max(CustomerID) AS CustomerID"),
        F.expr("date(max(OrderDate)) AS order_date"),
        F.expr("double(sum(revenue)) AS Revenue"),
        F.expr("sum(quantity) AS Quantity"),
        F.expr("max(abs(double(quantity))) AS largest_item"),
    )
    one_off_counts = (
        items.groupBy("CustomerID", "ProductID")
        .agg(
            F.expr("min(OrderID) AS first_order"), F.expr("max(OrderID) AS last_order")
        )
        .filter("first_order = last_order")
        .groupBy(F.expr("first_order AS OrderID"))
        .agg(F.expr("count(*) AS one_off_products"))
    )
    signal_exprs = [f"{signal} AS {name}_signal" for name, signal in _SIGNALS.items()]
    return orders.join(one_off_counts, "OrderID", "left").selectExpr(
        *_ORDER_COLUMNS, *signal_exprs
    )


def _z_score_sql(signal_name: str, global_moments: dict[str, float]) -> str:
    """Build SQL for a signal's leave-one-out z-score against the customer's other orders."""

    def moment_sql(power: int) -> str:
        leave_one_out_sum = (
            f"coalesce({signal_name}_{power} - pow({signal_name}_signal, {power}), 0)"
        )
        prior = PRIOR_ORDERS * global_moments[f"{signal_name}_{power}"]
        return f"(({leave_one_out_sum} + {prior!r}D) / (coalesce(orders - 1, 0) + {PRIOR_ORDERS}))"

    variance = f"greatest({moment_sql(2)} - pow({moment_sql(1)}, 2), {MIN_VARIANCE})"
    return f"({signal_name}_signal - {moment_sql(1)}) / sqrt({variance})"


def score_order_anomalies(sales: DataFrame) -> DataFrame:
    """Score each order against the same customer's other orders.

    ``sales`` is the output of ``compute_item_sales`` for orders that have an ``OrderID``.

    ``quantity_score``  for the largest quantity of any single item
    ``value_score``     for the order's revenue
    ``mix_score``       for the number of products that the customer bought in no other order

    Each is a z-score, with the order excluded from its customer's baseline. Orders without a
    customer use the global baseline. ``score`` is the maximum of the three and ``reason`` names
    it. Scoring is one-sided because the errors that distort sales are those that inflate an order.
    """
    power_exprs = {
        f"{name}_{n}": f"pow({name}_signal, {n})" for name in _SIGNALS for n in (1, 2)
    }
    moment_exprs = {
        name: f"coalesce(avg({expr}), 0)" for name, expr in power_exprs.items()
    }
    orders, global_moments = materialize_with_metrics(
        _compute_order_signals(sales), "order-signals", **moment_exprs
    )
    customer_stats = orders.groupBy("CustomerID").agg(
        F.expr("count(*) AS orders"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in power_exprs.items()),
    )
    score_exprs = [
        f"{_z_score_sql(name, global_moments)} AS {name}_score" for name in _SIGNALS
    ]
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS reason)" for name in _SIGNALS
    )
    return (
        skew_join(orders, materialize(customer_stats, "customer-norms"), ["CustomerID"])
        .selectExpr(*_ORDER_COLUMNS, *score_exprs)
        .selectExpr("*", f"greatest({score_structs}) AS highest")
        .selectExpr("* EXCEPT (highest)", "highest.*")
    )

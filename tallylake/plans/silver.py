"""Silver layer: the ``order_lines`` table, with one priced row per basket item.

All orders are priced from one catalogue regardless of date, so a new price restates past revenue.
"""

import logging
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallylake.errors import FaultyBaskets
from tallylake.functions.dates import year_and_month_of
from tallylake.operators.baskets import FAULTY, MALFORMED, item_count, parse_baskets
from tallylake.operators.hot_keys import Sampler, repartition_evenly, sample_keys
from tallylake.operators.lines import empty_catalogue, build_order_lines
from tallylake.schemas import ID_TYPE_KEY, LINE_COLUMNS
from tallylake.sinks.files import replace_table
from tallylake.sources.snapshots import Snapshots, drop_extra_columns

log = logging.getLogger(__name__)

_FAULTY_BASKET_MESSAGE = "a faulty basket stops the build"


@dataclass(frozen=True)
class SilverCounts:
    """Silver build counts. ``lines`` exceeds ``items`` if the catalogue duplicates a sold ID."""

    malformed_baskets: int
    items: int
    lines: int


def get_catalogue_snapshot(
    products: Snapshots, day: date | None, id_type: str = "bigint"
) -> DataFrame:
    """Return the catalogue snapshot for ``day``, or an empty catalogue if there is none."""
    return (
        products.read(day)
        if day in products.dates
        else empty_catalogue(products.spark, id_type)
    )


def _build_faulty_baskets_error(orders: DataFrame, id_type: str) -> FaultyBaskets:
    faulty_stats = parse_baskets(orders, id_type).selectExpr(
        f"count_if(state = '{FAULTY}')",
        f"min(OrderID) FILTER (WHERE state = '{FAULTY}')",
    )
    return FaultyBaskets(*faulty_stats.collect()[0])


def write_order_lines(
    orders: DataFrame, catalogue: DataFrame, silver_path: str
) -> SilverCounts:
    """Overwrite the Silver table. A faulty basket raises ``FaultyBaskets`` and leaves it intact.

    Baskets are validated during the write. The first faulty one aborts it, and only then are the
    orders rescanned to count all faulty baskets.
    """
    orders = drop_extra_columns(orders)
    id_type = dict(catalogue.dtypes)["ProductID"]
    metrics = Observation()

    def validate_baskets(baskets: DataFrame) -> DataFrame:
        malformed_count = F.count_if(F.col("state") == MALFORMED).alias("malformed")
        observed_df = baskets.observe(
            metrics, malformed_count, F.sum(item_count(id_type)).alias("items")
        )
        check_sql = (
            f"if(state = '{FAULTY}', raise_error('{_FAULTY_BASKET_MESSAGE}'), products)"
        )
        return observed_df.withColumn("products", F.expr(check_sql))

    projected_df = orders.select("OrderID", "OrderDate", "CustomerID", "products")
    try:
        lines = build_order_lines(
            projected_df, catalogue, inspect=validate_baskets
        ).select(*LINE_COLUMNS)
        line_count = replace_table(lines, silver_path)
    except (PySparkException, Py4JJavaError) as error:
        if _FAULTY_BASKET_MESSAGE in str(error):
            raise _build_faulty_baskets_error(orders, id_type) from None
        raise
    counts = SilverCounts(
        metrics.get.get("malformed", 0), metrics.get.get("items") or 0, line_count
    )
    log.info("stored %s in %s", counts, silver_path)
    return counts


def build_silver(
    orders: Snapshots,
    products: Snapshots,
    silver_path: str,
    orders_day: date | None = None,
    products_day: date | None = None,
    id_type: str | None = None,
) -> SilverCounts:
    """Rebuild Silver from the given snapshot dates, defaulting to each input's latest snapshot.

    Raises ``InputMissing`` if the orders snapshot is missing, or ``FaultyBaskets``. If the
    catalogue snapshot is missing, lines are written unpriced with product IDs of ``id_type``
    (``"bigint"`` or ``"string"``), which defaults to the type used when the orders were ingested.
    """
    snapshot = orders.read(orders_day)
    id_type = id_type or snapshot.schema["products"].metadata.get(ID_TYPE_KEY, "bigint")
    catalogue = get_catalogue_snapshot(
        products, products_day or products.latest_date(), id_type
    )
    return write_order_lines(snapshot, catalogue, silver_path)


def write_by_month(lines: DataFrame, path: str, sample: Sampler = None) -> int:
    """Overwrite an entire order lines table, partitioned by year and month of ``OrderDate``.

    Repartitioning by month prevents late orders from creating a small file per task in every
    partition. To handle skew, each month's writer count follows its share of the ``sample`` rows.
    """
    sampled_months = (sample() if sample else sample_keys(lines)).select(
        *year_and_month_of()
    )
    repartitioned_df = repartition_evenly(
        lines.select("*", *year_and_month_of()), ["year", "month"], sampled_months
    )
    return replace_table(repartitioned_df, path, "year", "month")


def overwrite_month_partition(
    lines: DataFrame, path: str, year: int, month: int
) -> int:
    """Overwrite one partition of a ``write_by_month`` table with that month's ``lines``."""
    month_lines = lines.filter(
        (F.year("OrderDate") == year) & (F.month("OrderDate") == month)
    )
    return replace_table(month_lines, f"{path}/year={year}/month={month}")

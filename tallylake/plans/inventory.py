"""Summary metrics computed from stored lake and published tables, used to reconcile a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import storage
from tallylake.operators.frames import create_empty_df, union_all
from tallylake.operators.sales import lines_to_sales
from tallylake.plans.gold import read_gold
from tallylake.plans.lake import Lake, Outlet
from tallylake.plans.publish import read_published
from tallylake.schemas import AMOUNT_TYPE
from tallylake.sources.extra_columns import unpivot_extra_columns
from tallylake.sources.snapshots import Snapshots
from tallylake.storage import read_table

SNAPSHOT_INVENTORY_SCHEMA = (
    "dataset string, ingestion_date date, ingestion_ts string, row_count bigint, max_id bigint, "
    "last_order timestamp_ntz, price_sum double"
)
LAKE_INVENTORY_SCHEMA = "table_name string, row_count bigint, ingestion_ts string, revenue double, quantity bigint"
EXTRA_VALUES_SCHEMA = "ingestion_date date, OrderID bigint, column_name string, occurrence bigint, value string"
MONTH_INVENTORY_SCHEMA = "year bigint, month bigint, lines bigint, orders bigint, revenue double, quantity bigint"


def compute_sales_totals(df: DataFrame, **labels: str) -> DataFrame:
    """Aggregate a sales table to one row: ``labels``, ``row_count``, ``revenue`` and ``quantity``.

    The quantity is null if its sum overflows 64 bits.
    """
    return lines_to_sales(df).selectExpr(
        *(f"'{value}' AS {name}" for name, value in labels.items()),
        "count(*) AS row_count",
        f"double(coalesce(sum(cast(revenue AS {AMOUNT_TYPE})), 0)) AS revenue",
        "if(count(*) = 0, 0, try_sum(quantity)) AS quantity",
    )


def snapshot_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the ingestion time, row count and summary metrics of each Bronze snapshot."""
    datasets = {
        "orders": (
            lake.bronze_orders,
            "max(OrderID) AS max_id",
            "max(OrderDate) AS last_order",
        ),
        "products": (
            lake.bronze_products,
            "max(ProductID) AS max_id",
            "double(sum(Price)) AS price_sum",
        ),
    }
    summary_dfs = [create_empty_df(spark, SNAPSHOT_INVENTORY_SCHEMA)]
    for dataset, (path, *metrics) in datasets.items():
        snapshots = Snapshots(spark, path)
        if snapshots.dates:
            group_cols = [
                F.lit(dataset).alias("dataset"),
                "ingestion_date",
                "ingestion_ts",
            ]
            agg_exprs = map(F.expr, ["count(*) AS row_count", *metrics])
            summary_dfs.append(
                snapshots.read_all().groupBy(*group_cols).agg(*agg_exprs)
            )
    return union_all(summary_dfs)


def extra_column_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Unpivot the extra columns of all orders snapshots, reading each with its own schema."""
    snapshots = Snapshots(spark, lake.bronze_orders)
    unpivoted_dfs = [
        unpivot_extra_columns(snapshots.read(day)) for day in snapshots.dates
    ]
    return union_all([create_empty_df(spark, EXTRA_VALUES_SCHEMA), *unpivoted_dfs])


def lake_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one summary row per table of a fully built lake. Silver and Gold totals match."""
    bronze_paths = {
        "bronze_orders": lake.bronze_orders,
        "bronze_products": lake.bronze_products,
    }
    bronze_summaries = [
        read_table(spark, path).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "max(ingestion_ts) AS ingestion_ts",
        )
        for name, path in bronze_paths.items()
        if storage.has_table(spark, path)
    ]
    sales_tables = {
        "order_lines": read_table(spark, lake.silver),
        **read_gold(spark, lake.gold),
    }
    totals = [
        compute_sales_totals(df, table_name=name) for name, df in sales_tables.items()
    ]
    return union_all(
        [create_empty_df(spark, LAKE_INVENTORY_SCHEMA), *bronze_summaries, *totals]
    )


def published_inventory(spark: SparkSession, outlet: Outlet) -> DataFrame:
    """Return the sales totals of every table in every sink. They match if no data was lost."""
    return union_all(
        compute_sales_totals(df, sink=sink, table_name=name)
        for sink, tables in read_published(spark, outlet).items()
        for name, df in tables.items()
    )


def month_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return line count, order count, revenue and quantity per month partition of order lines."""
    if not storage.has_table(spark, path):
        return create_empty_df(spark, MONTH_INVENTORY_SCHEMA)
    return (
        read_table(spark, path)
        .groupBy(F.expr("bigint(year) AS year"), F.expr("bigint(month) AS month"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(DISTINCT OrderID) AS orders"),
            F.expr("double(sum(Revenue)) AS revenue"),
            F.expr("sum(Quantity) AS quantity"),
        )
    )


def get_latest_month(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the latest ``(year, month)`` partition under ``path``, or None if there is none."""

    def get_max_partition_value(pattern: str) -> int | None:
        dir_names = storage.list_names(spark, pattern)
        return max((int(name.partition("=")[2]) for name in dir_names), default=None)

    year = get_max_partition_value(f"{path}/year=*")
    return (
        None
        if year is None
        else (year, get_max_partition_value(f"{path}/year={year}/month=*"))
    )

"""Entry points that run the data quality checks on a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.functions.money import cast_decimals_to_double
from tallylake.quality import catalogue, deliveries, orders, profiles
from tallylake.session import run_concurrently
from tallylake.sources import csv_lines, tables
from tallylake.sources.snapshots import drop_extra_columns
from tallylake.storage import read_table, create_scratch_dir


def _read_archived_lines(
    spark: SparkSession, data_dir: str, dataset: str
) -> csv_lines.CsvLines:
    return csv_lines.from_table(
        tables.delivery_lines(spark, data_dir, dataset), by=["run_id"]
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's delivery can be ingested, with the reason for any rejection."""
    read_jobs = [
        partial(_read_archived_lines, spark, data_dir, dataset)
        for dataset in ("orders", "products")
    ]
    runs = tables.delivery_runs(spark, data_dir).select("run_id")
    return deliveries.with_validation_status(
        deliveries.build_delivery_report(runs, *run_concurrently(spark, *read_jobs))
    )


def quarantine_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order records from all deliveries for repair, and return them."""
    scratch_dir = create_scratch_dir(spark, "quarantine")
    lines = _read_archived_lines(spark, data_dir, "orders")
    deliveries.quarantine_orders(
        lines, f"{scratch_dir}/quarantined", f"{scratch_dir}/kept"
    )
    return read_table(spark, f"{scratch_dir}/quarantined")


def profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return column profiles for each delivery, including schema drift."""
    datasets = ("orders", "products")
    read_jobs = [
        partial(_read_archived_lines, spark, data_dir, dataset) for dataset in datasets
    ]
    lines_by_dataset = dict(zip(datasets, run_concurrently(spark, *read_jobs)))
    path = create_scratch_dir(spark, "profiles")
    profiles.write_profiles(
        lines_by_dataset, tables.delivery_runs(spark, data_dir), path
    )
    schema = StructType.fromDDL(profiles.PROFILE_SCHEMA)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def basket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, empty, malformed and invalid baskets in each stored snapshot."""
    snapshots = tables.order_snapshots(spark, data_dir).read_all()
    return orders.count_basket_states(
        drop_extra_columns(snapshots), by=["ingestion_date"]
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per stage, showing orders dropped for bad baskets and catalogue join fan-out."""
    return orders.count_rows_by_stage(
        tables.orders(spark, data_dir), tables.catalogue(spark, data_dir)
    )


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exported orders, which count as extra sales because ids are positional."""
    return orders.find_duplicate_orders(tables.order_export(spark, data_dir))


def overstated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue before and after deduplicating orders and catalogue ids."""
    export = tables.order_export(spark, data_dir)
    return cast_decimals_to_double(
        orders.compute_revenue_overstatement(export, tables.catalogue(spark, data_dir))
    )


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order export delays, in days."""
    return orders.compute_lateness_distribution(
        tables.with_order_dates(tables.order_export(spark, data_dir))
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no catalogue entry, no price or no sales."""
    items = tables.items(spark, data_dir)
    return catalogue.find_coverage_gaps(items, tables.catalogue(spark, data_dir))


def catalogue_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each duplicate catalogue id inflates quantity and revenue."""
    items = tables.items(spark, data_dir)
    return cast_decimals_to_double(
        catalogue.compute_duplicate_impact(items, tables.catalogue(spark, data_dir))
    )

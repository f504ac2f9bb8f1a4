"""Publish the Gold tables to the sinks that the dashboard reads."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake import storage
from tallylake.plans.gold import GOLD_TABLES, read_gold
from tallylake.plans.lake import Outlet, parquet_path
from tallylake.session import run_concurrently
from tallylake.sinks.files import read_csv, replace_csv, replace_table
from tallylake.storage import read_table

log = logging.getLogger(__name__)

SINKS = ("parquet", "csv", "sql")


def _read_existing_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    paths = {name: parquet_path(folder, name) for name in GOLD_TABLES}
    existing_names = [
        name for name, path in paths.items() if storage.has_table(spark, path)
    ]
    read_tasks = [partial(read_table, spark, paths[name]) for name in existing_names]
    return dict(zip(existing_names, run_concurrently(spark, *read_tasks)))


def _write_to_sinks(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    outlet: Outlet,
    sinks: tuple[str, ...],
) -> None:
    writers = {
        "parquet": lambda name, df: replace_table(
            df, parquet_path(outlet.parquet, name)
        ),
        "csv": lambda name, df: replace_csv(df, outlet.csv_path(name)),
        "sql": outlet.database.replace,
    }
    write_tasks = [
        partial(writers[sink], *entry) for entry in tables.items() for sink in sinks
    ]
    run_concurrently(spark, *write_tasks)


def publish_gold(
    spark: SparkSession, gold_path: str, outlet: Outlet, sinks: tuple[str, ...] = SINKS
) -> list[str]:
    """Overwrite every Gold table in ``sinks``, and return the names of missing tables.

    Tables missing from Gold are skipped, so their published versions remain. If any write fails,
    all ``sinks`` are rolled back to the previously published Parquet data to avoid mixing runs.
    """
    tables = _read_existing_tables(spark, gold_path)
    with storage.workspace(spark, "published") as workspace:
        published_tables = _read_existing_tables(spark, outlet.parquet)
        backup_tasks = [
            partial(workspace.store, df, name) for name, df in published_tables.items()
        ]
        backups = dict(zip(published_tables, run_concurrently(spark, *backup_tasks)))
        try:
            _write_to_sinks(spark, tables, outlet, sinks)
        except Exception:
            log.error("publishing failed, so the earlier figures are restored")
            _write_to_sinks(spark, backups, outlet, sinks)
            raise
    skipped = [name for name in GOLD_TABLES if name not in tables]
    if skipped:
        log.warning(
            "not published, since missing from %s: %s", gold_path, ", ".join(skipped)
        )
    return skipped


def read_published(
    spark: SparkSession, outlet: Outlet
) -> dict[str, dict[str, DataFrame]]:
    """Read back every published table, keyed by sink and table name."""
    tables = read_gold(spark, outlet.parquet)
    return {
        "parquet": tables,
        "csv": {
            name: read_csv(spark, outlet.csv_path(name), tables[name].schema)
            for name in tables
        },
        "sql": {name: outlet.database.read(spark, name) for name in tables},
    }

"""Idempotent Parquet and CSV writers: a rerun overwrites the previous output.

Spark clears the target directory before computing an overwrite. If a table already exists, the new
data is therefore staged first, so a failed computation leaves the table unchanged.
"""

import re
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake import storage

# Standard CSV: quotes are escaped by doubling, backslashes are literal, whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _overwrite(
    table: DataFrame,
    path: str,
    folders: tuple[str, ...],
    overwrite_mode: str,
    partition_value: Column | None = None,
) -> int:
    table, observation = storage.observe_metrics(table, rows="count(*)")
    if partition_value is not None:
        # Add this after the observation, or Spark cannot tell it is constant and sorts by it.
        table = table.withColumn(*folders, partition_value)
    writer = table.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*folders).parquet(path)
    return observation.get["rows"]


def stage_for_overwrite(
    table: DataFrame, path: str
) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding ``table``, staged first if a table exists at ``path``."""
    exists = storage.has_table(table.sparkSession, path)
    return storage.drafted(table) if exists else nullcontext(table)


def replace_table(table: DataFrame, path: str, *folders: str) -> int:
    """Overwrite a whole Parquet table, partitioned by any ``folders``, and return the row count.

    A ``key=value`` partition path needs no extra staging, since Spark stages and swaps it itself.
    """
    partition_match = re.fullmatch(r"(.+)/([a-z_]+)=([\w-]+)", path)
    if partition_match and not folders and storage.has_table(table.sparkSession, path):
        parent_path, key, value = partition_match.groups()
        if key not in map(str.lower, table.columns):
            row_count = overwrite_partition(table, parent_path, key, value)
            return row_count or _overwrite(table.limit(0), path, (), "static")
    with stage_for_overwrite(table, path) as staged:
        return _overwrite(staged, path, folders, "static")


def replace_folders(df: DataFrame, path: str, *folders: str) -> int:
    """Overwrite only the Parquet partitions present in ``df`` and return its row count.

    Dynamic partition overwrite keeps the old partitions until the new ones are fully written.
    """
    return _overwrite(df, path, folders, "dynamic")


def overwrite_partition(df: DataFrame, path: str, key: str, value: str | date) -> int:
    """Like ``replace_folders``, but for the single partition ``key=value`` and without a sort."""
    return _overwrite(df, path, (key,), "dynamic", F.lit(value))


def replace_csv(table: DataFrame, path: str) -> None:
    """Overwrite a directory of UTF-8 CSV files with headers. Null and '' become empty fields."""
    with stage_for_overwrite(table, path) as staged:
        staged.write.mode("overwrite").options(**CSV_DIALECT, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``replace_csv`` output. Empty fields become '' in string columns, otherwise null."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False
    )
    return reader.csv(path, mode="FAILFAST").fillna("")

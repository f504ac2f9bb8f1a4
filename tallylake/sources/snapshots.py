"""Read Bronze tables, which hold a full snapshot of their input for each ``ingestion_date``.

Never sum across snapshots: each one repeats the previous day's orders.
"""

from bisect import bisect_right
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import storage
from tallylake.errors import InputMissing
from tallylake.schemas import ORDER_COLUMN_TYPES, PRODUCT_COLUMN_TYPES
from tallylake.sources.extra_columns import is_extra_column

_CANONICAL_COLUMN_NAMES = {
    name.lower(): name
    for name in ("OrderID", *ORDER_COLUMN_TYPES, *PRODUCT_COLUMN_TYPES)
}


def drop_extra_columns(orders: DataFrame) -> DataFrame:
    """Select only the standard Bronze order columns, since extra columns can have any name."""
    standard_columns = ("OrderID", *ORDER_COLUMN_TYPES, "ingestion_date")
    return orders.select(*(name for name in standard_columns if name in orders.columns))


class Snapshots:
    """Reader for the snapshots at ``path``, which are listed on first access and then cached.

    ``path`` has one ``ingestion_date=`` partition directory per day, or is an unpartitioned table
    with that column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _folders(self) -> list[str]:
        return storage.list_names(self.spark, f"{self.path}/ingestion_date=*")

    @cached_property
    def _table(self) -> DataFrame:
        if not storage.has_table(self.spark, self.path):
            raise InputMissing(f"no snapshots under {self.path}")
        return self._respell(self.spark.read.parquet(self.path))

    @staticmethod
    def _respell(df: DataFrame) -> DataFrame:
        """Restore the case of column names lowercased by other tools, except for extra columns."""
        return df.toDF(
            *(
                (
                    field.name
                    if is_extra_column(field)
                    else _CANONICAL_COLUMN_NAMES.get(field.name, field.name)
                )
                for field in df.schema
            )
        )

    @cached_property
    def dates(self) -> list[date]:
        """Sorted snapshot dates, taken from partition names where possible to avoid a scan."""
        if self._folders or not storage.has_table(self.spark, self.path):
            return [
                date.fromisoformat(name.partition("=")[2]) for name in self._folders
            ]
        return sorted(
            row[0] for row in self._table.select("ingestion_date").distinct().collect()
        )

    def latest_date(self, not_after: date = date.max) -> date | None:
        """Return the latest snapshot date on or before ``not_after``, or None if there is none."""
        index = bisect_right(self.dates, not_after)
        return self.dates[index - 1] if index else None

    def read(self, day: date | None = None) -> DataFrame:
        """Read the snapshot for ``day`` (default: the latest) without opening other partitions."""
        day = day or self.latest_date()
        if day not in self.dates:
            raise InputMissing(
                f"no snapshot {f'of {day} ' if day else ''}under {self.path}"
            )
        if not self._folders:
            return self._table.filter(F.col("ingestion_date") == day)
        reader = self.spark.read.option("basePath", self.path)
        return self._respell(reader.parquet(f"{self.path}/ingestion_date={day}"))

    def read_all(self) -> DataFrame:
        """Read all snapshots as one DataFrame, for jobs that compare them."""
        return self._table

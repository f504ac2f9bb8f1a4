"""SQL databases that a dashboard can query by table name."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from tallylake import storage
from tallylake.sinks.files import stage_for_overwrite

MAX_LOAD_ATTEMPTS = 3


def table_name(dataset: str) -> str:
    """Return the dataset's SQL table name, replacing ``-`` with ``_``."""
    return dataset.replace("-", "_")


class Database(Protocol):
    """A sink that stores one SQL table per dataset."""

    def replace(self, dataset: str, rows: DataFrame) -> None:
        """Overwrite the dataset's table, leaving it unchanged if computing ``rows`` fails."""

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        """Read the dataset's table."""


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in Spark's catalog. With a shared metastore, any SQL client can query it.

    It is created at ``location`` if it does not exist yet.
    """

    name: str
    location: str

    def replace(self, dataset: str, rows: DataFrame) -> None:
        spark = rows.sparkSession
        # The catalog would resolve a relative path against the warehouse directory.
        location = storage.qualify_path(spark, self.location)
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION :location"
        spark.sql(create_sql, args={"location": location})
        # An explicit path allows the overwrite even if the table is no longer in the catalog.
        path = f"{location}/{table_name(dataset)}"
        with stage_for_overwrite(rows, path) as staged:
            writer = staged.write.format("parquet").option("path", path)
            writer.mode("overwrite").saveAsTable(self._qualified(dataset))

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        return spark.table(self._qualified(dataset))

    def _qualified(self, dataset: str) -> str:
        return f"`{self.name}`.`{table_name(dataset)}`"


@dataclass(frozen=True)
class JdbcDatabase:
    """A database that every executor can reach at a JDBC ``url``.

    ``options`` are Spark JDBC data source options, such as credentials. At most ``connections``
    tasks read or write concurrently.
    """

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace(self, dataset: str, rows: DataFrame) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        with storage.drafted(rows) as staged:
            expected_count = staged.count()
            # If an executor is lost just after a task commits, the retry inserts duplicate rows.
            for _ in range(MAX_LOAD_ATTEMPTS):
                staged.write.jdbc(self.url, table_name(dataset), "overwrite", options)
                if (
                    self._ask(rows.sparkSession, dataset, "count(*) AS n")[0]
                    == expected_count
                ):
                    return
        raise OSError(
            f"{table_name(dataset)} does not hold the {expected_count} rows that were loaded"
        )

    def _ask(self, spark: SparkSession, dataset: str, aggregates: str) -> Row:
        query = f"(SELECT {aggregates} FROM {table_name(dataset)}) answer"
        return spark.read.jdbc(self.url, query, properties=self.options).first()

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        """Read the table, range-partitioned on its first bigint column (its key), if any."""
        unpartitioned = spark.read.jdbc(
            self.url, table_name(dataset), properties=self.options
        )
        partition_column = next(
            (name for name, data_type in unpartitioned.dtypes if data_type == "bigint"),
            None,
        )
        if partition_column is None:
            return unpartitioned
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        quoted_column = dialect.quoteIdentifier(partition_column)
        lower_bound, upper_bound = self._ask(
            spark, dataset, f"min({quoted_column}) AS lo, max({quoted_column}) AS hi"
        )
        partition_args = (
            partition_column,
            lower_bound or 0,
            upper_bound or 0,
            self.connections,
        )
        return spark.read.jdbc(
            self.url, table_name(dataset), *partition_args, properties=self.options
        )

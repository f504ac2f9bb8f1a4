"""Query ``order_lines`` and the five sales tables as temporary SQL views."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.money import cast_decimals_to_double
from tallylake.plans.gold import compute_gold_tables, read_gold
from tallylake.plans.lake import Lake
from tallylake.storage import read_table


def _register_views(lines: DataFrame, gold_tables: dict[str, DataFrame]) -> None:
    lines.createOrReplaceTempView("order_lines")
    for name, df in gold_tables.items():
        cast_decimals_to_double(df).createOrReplaceTempView(name)


def query_lake(spark: SparkSession, lake: Lake, statement: str) -> DataFrame:
    """Register the stored Silver and Gold tables as temporary views, and run ``statement``."""
    _register_views(read_table(spark, lake.silver), read_gold(spark, lake.gold))
    return spark.sql(statement)


def query_lines(lines: DataFrame, statement: str) -> DataFrame:
    """Run ``statement`` over ``lines`` and its sales views. Only referenced views are computed."""
    _register_views(lines, compute_gold_tables(lines))
    return lines.sparkSession.sql(statement)

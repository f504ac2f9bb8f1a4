"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so its size is known and no Python task runs."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame backed by one SQL literal from records of numbers, strings and lists."""
    parsed = F.from_json(
        F.lit(json.dumps(records)), ArrayType(StructType.fromDDL(schema))
    )
    return spark.tvf.inline(parsed)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)

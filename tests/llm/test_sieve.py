"""Tests for left-joining sparse results back to the full rows."""

from pyspark.sql import functions as F

from tallylake.llm.sieve import left_join_sparse
from tallylake.session import settings


def test_salted_join_spreads_hot_key_across_partitions(spark):
    docs_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS digest", "map(id, 1) AS m"
    )
    sparse_df = spark.range(100).selectExpr("id AS digest", "id + 1 AS finding")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = left_join_sparse(docs_df, sparse_df, "digest", salted=True)
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(9_000))
    assert all(
        row.finding == (row.digest + 1 if row.digest < 100 else None) for row in actual
    )
    partition_ids = [row.task for row in actual if row.digest == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.7 * len(partition_ids)

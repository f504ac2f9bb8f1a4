"""Tests for bounded hash sampling and Bloom filtering."""

from pyspark.sql import functions as F

from tallylake.llm.sampling import hash_sample
from tallylake.llm.sieve import apply_bloom_filter
from tests.support import rows


def test_hash_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(50_000).selectExpr(
        "id", "if(id < 7, NULL, string(id % 2)) AS kind"
    )
    sample, repartitioned_sample = (
        rows(hash_sample(input_df, 20, F.col("id"), F.col("kind")), "kind", "id")
        for input_df in (df, df.repartition(5))
    )
    assert sample == repartitioned_sample
    assert [kind for kind, _ in sample] == [None] * 7 + ["0"] * 20 + ["1"] * 20


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).withColumn("key", F.xxhash64("id"))
    filtered_df = apply_bloom_filter(df, df.filter("id < 50000"), "key")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives < 50

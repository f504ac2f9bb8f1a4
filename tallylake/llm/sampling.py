"""Deterministic, bounded-size sampling for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def hash_sample(
    df: DataFrame, size: int, key: Column, per: Column | None = None
) -> DataFrame:
    """Return the ``size`` rows with the smallest ``key`` hash, for each ``per`` group if given.

    Groups are counted first to estimate a hash threshold, so only about ``2 * size`` rows per group
    are shuffled, regardless of group size. ``per`` must have low cardinality.
    """
    group_key = F.lit("") if per is None else per
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    threshold = F.when(F.lit(False), 0.0)
    for value, count in df.groupBy(group_key).count().collect():
        threshold = threshold.when(
            group_key.eqNullSafe(value), _HASH_RANGE * (2 * size + 50) / count
        )
    row_number = F.row_number().over(
        Window.partitionBy(group_key).orderBy(key_hash, *df.columns)
    )
    ranked_df = df.filter(key_hash < threshold).withColumn("_place", row_number)
    return ranked_df.filter(F.col("_place") <= size).drop("_place")

"""A fixed-size, DataFrame-backed Bloom filter for pre-filtering rows before a shuffle."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.operators.sizing import can_broadcast

# Maximum number of rows in the filter (two longs each), regardless of the number of keys.
BLOOM_BLOCKS = 1 << 20


def _bloom_block_index(hash_col: str) -> Column:
    return F.pmod(F.shiftright(hash_col, 18), F.lit(BLOOM_BLOCKS))


def _bloom_bit_mask(hash_col: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return F.expr(" | ".join(bit_exprs))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_col: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows of ``df`` whose ``hash_col`` occurs in ``keys_df``, plus false positives.

    ``hash_col`` must hold a 64-bit hash. ``df`` is not shuffled. The false positive rate grows with
    the number of keys. With ``how="left_anti"``, returns the rejected rows instead.
    """
    bloom_df = keys_df.groupBy(_bloom_block_index(hash_col).alias("_cell")).agg(
        F.bit_or(_bloom_bit_mask(hash_col)).alias("_bits")
    )
    might_contain = F.col("_bits").bitwiseAND(
        _bloom_bit_mask(hash_col)
    ) == _bloom_bit_mask(hash_col)
    return df.join(
        F.broadcast(bloom_df),
        (_bloom_block_index(hash_col) == F.col("_cell")) & might_contain,
        how,
    )


def left_join_sparse(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salted: bool = False
) -> DataFrame:
    """Left join a wide ``df`` to a materialized ``lookup_df`` that matches few of its rows.

    Broadcasts ``lookup_df`` if possible. Otherwise, a Bloom filter limits the shuffle to likely
    matches, at the cost of a second scan of ``df``. Use ``salted`` when duplicates share a join
    key: a third scan detects hot keys, whose rows are salted by their content.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    hashed_df, keys_df = (
        side.withColumn("_hash", F.xxhash64(join_key)) for side in (df, lookup_df)
    )
    candidates_df = apply_bloom_filter(hashed_df, keys_df, "_hash")
    if salted:
        hashable_cols = [
            name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
        ]
        joined_df = skew_join(
            candidates_df, lookup_df, [join_key], spread_by=hashable_cols
        )
    else:
        joined_df = candidates_df.join(lookup_df, join_key, "left")
    unmatched_df = apply_bloom_filter(hashed_df, keys_df, "_hash", "left_anti")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).drop("_hash")

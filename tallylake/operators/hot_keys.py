"""Joins and shuffles that handle data skew by salting hot keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import create_literal_df
from tallylake.operators.sizing import (
    can_broadcast,
    get_shuffle_partitions,
    estimate_fanout_partitions,
    estimate_partitions_by_size,
)

SAMPLE_FRACTION = 0.01
# A hot key is split into salt buckets this many times smaller than an average shuffle partition.
SLICES_PER_PARTITION = 4
# A key with fewer rows than this in the sample of a lookup table is not worth salting.
MIN_HOT_KEY_SAMPLES = 10
ROWS_PER_BUNDLE = 256

# Supplies a sample on demand. The sample only affects task balance, never the result.
Sampler = Callable[[], DataFrame] | None


def sample_keys(rows: DataFrame) -> DataFrame:
    """Sample ``rows`` for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sample: Sampler = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a skew-aware ``rows.join(lookup_df, on, how)``: left, inner, left_semi or left_anti.

    If ``lookup_df`` is within the session's broadcast threshold, it is broadcast and ``rows`` is
    not shuffled. Otherwise both sides are shuffled, with each hot key of ``rows`` salted in
    proportion to its frequency. Only the ``lookup_df`` rows with hot keys are replicated.

    ``sample`` supplies rows with the same key distribution, for when sampling ``rows`` would repeat
    expensive work. ``spread_by`` names the columns hashed into the salt, which should vary within
    a hot key. It defaults to all columns, which prevents pruning: select the needed ones first.
    """
    on = list(on)
    if can_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), on, how)
    hot_keys = _HotKeys(sample() if sample else sample_keys(rows), on)
    if not hot_keys.count:
        return rows.join(lookup_df, on, how)
    return (
        hot_keys.salt(rows, spread_by)
        .join(hot_keys.copy(lookup_df), [*on, "_salt"], how)
        .drop("_salt")
    )


def skew_join_many(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    sample: Sampler = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a left ``skew_join`` against a ``lookup_df`` that may itself be skewed on ``key``.

    Hot keys of ``lookup_df`` are salted too, and matching ``rows`` are replicated to every bucket.
    """
    if can_broadcast(lookup_df):
        return skew_join(rows, lookup_df, [key])
    lookup_df = lookup_df.dropna(subset=key)
    right_hot_keys = _HotKeys(sample_keys(lookup_df), [key], MIN_HOT_KEY_SAMPLES)
    if not right_hot_keys.count:
        return skew_join(rows, lookup_df, [key], "left", sample, spread_by)
    # Duplicate rows would all hash to the same bucket, so collapse them into numbered batches.
    batches = (
        lookup_df.groupBy(lookup_df.columns)
        .agg(F.expr("count(*) AS _copies"))
        .selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {ROWS_PER_BUNDLE})) AS _first"
        )
    )
    salted_right = right_hot_keys.salt(batches).withColumnRenamed("_salt", "_section")
    replicated_left = right_hot_keys.copy(rows).withColumnRenamed("_salt", "_section")
    left_hot_keys = _HotKeys(sample() if sample else sample_keys(rows), [key])
    joined = left_hot_keys.salt(replicated_left, spread_by).join(
        left_hot_keys.copy(salted_right), [key, "_section", "_salt"], "left"
    )
    batch_size_sql = (
        f"nvl2(_copies, int(least(_copies - _first, {ROWS_PER_BUNDLE})), 1)"
    )
    return (
        right_hot_keys.marked(joined)
        .filter("_copies IS NOT NULL OR _slices IS NULL")
        .selectExpr("*", f"explode(array_repeat(0, {batch_size_sql})) AS _copy")
        .drop("_section", "_key", "_slices", "_copies", "_first", "_copy")
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows``, salted, shuffled and sorted once, to a table.

    The lookup tables are never broadcast. Each might be within the threshold, but all of them
    would pass through the driver.
    """
    on = list(on)
    hot_keys = _HotKeys(sample_keys(rows), on, MIN_HOT_KEY_SAMPLES)
    join_keys = [*on, "_salt"] if hot_keys.count else on
    salted = hot_keys.salt(rows) if hot_keys.count else rows
    num_partitions = max(
        estimate_fanout_partitions(rows), estimate_partitions_by_size(rows)
    )
    rows = salted.repartition(num_partitions, *join_keys).sortWithinPartitions(
        *join_keys
    )

    def join_lookup(lookup_df: DataFrame) -> DataFrame:
        lookup_df = hot_keys.copy(lookup_df) if hot_keys.count else lookup_df
        # With any other number of partitions, Spark would shuffle ``rows`` again to match.
        return rows.join(
            lookup_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        ).drop("_salt")

    rows.persist()
    try:
        yield join_lookup
    finally:
        rows.unpersist()


def repartition_evenly(
    rows: DataFrame, by: Sequence[str], sample: DataFrame
) -> DataFrame:
    """Repartition ``rows`` by key, salting only the keys that are hot in ``sample``."""
    return (
        _HotKeys(sample, list(by))
        .salt(rows)
        .hint("rebalance", *by, "_salt")
        .drop("_salt")
    )


def repartition_with_salt(
    rows: DataFrame,
    by: Sequence[str],
    spread_by: Sequence[str],
    num_partitions: int,
    sample: DataFrame,
) -> DataFrame:
    """Repartition ``rows`` so that grouping on ``by`` and ``_salt`` needs no further shuffle.

    The added ``_salt`` is derived from ``spread_by`` for keys that are hot in ``sample``, else 0.
    """
    hot_keys = _HotKeys(sample, list(by), MIN_HOT_KEY_SAMPLES, num_partitions)
    return hot_keys.salt(rows, spread_by).repartition(num_partitions, *by, "_salt")


class _HotKeys:
    """Keys that need multiple salt buckets. Their number is bounded by the total bucket count."""

    def __init__(
        self,
        sample: DataFrame,
        on: list[str],
        min_samples: int = 1,
        num_partitions: int = 0,
    ):
        self.key = F.xxhash64(*on)
        total_buckets = (
            num_partitions or get_shuffle_partitions(sample)
        ) * SLICES_PER_PARTITION
        counts_and_total = sample.select(self.key.alias("_key")).rollup("_key").count()
        counts = dict(counts_and_total.orderBy(F.desc("count")).take(total_buckets + 1))
        total_rows = counts.pop(None, 0)
        buckets_by_key = {
            key: math.ceil(total_buckets * n / total_rows)
            for key, n in counts.items()
            if n >= min_samples
        }
        # Embedding the keys as literals guarantees that both sides of a join see the same set.
        hot_keys = [
            {"_key": key, "_slices": buckets}
            for key, buckets in buckets_by_key.items()
            if buckets > 1
        ]
        self.keys = create_literal_df(
            sample.sparkSession, hot_keys, "_key bigint, _slices bigint"
        )
        self.count = len(hot_keys)

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add ``_key`` (key hash) and ``_slices`` (bucket count), both null unless the key is hot."""
        return rows.join(F.broadcast(self.keys), self.key == F.col("_key"), "left")

    def _with_salt(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        return (
            self.marked(rows)
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_key", "_slices")
        )

    def salt(
        self, rows: DataFrame, spread_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Salt each row by hashing its content, so that task retries are deterministic."""
        hash_columns = ", ".join(f"`{name}`" for name in spread_by or rows.columns)
        return self._with_salt(
            rows, f"nvl2(_slices, pmod(xxhash64({hash_columns}), _slices), 0)"
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._with_salt(df, "explode(sequence(0, coalesce(_slices, 1) - 1))")

"""A Parquet table hash-bucketed by key, where updates rewrite only the affected buckets."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.frames import create_empty_df
from tallylake.sinks.files import replace_folders
from tallylake.storage import workspace


@dataclass(frozen=True)
class BucketedTable:
    """One revision of a hash-bucketed Parquet table.

    Each bucket is double-buffered across two directories. ``slots`` holds each bucket's active slot
    in this revision, or None if the bucket is empty. A revision is committed once the writer has
    persisted its ``slots``, so a job that fails midway leaves the previous revision intact.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    slots: list[int | None]

    def bucket(self) -> Column:
        """Return an expression that hashes the key to a bucket id."""
        return F.pmod(F.xxhash64(self.key), F.lit(len(self.slots)))

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        bucket_paths = [
            f"{self.path}/bucket={bucket}/slot={self.slots[bucket]}"
            for bucket in (range(len(self.slots)) if buckets is None else buckets)
            if self.slots[bucket] is not None
        ]
        if not bucket_paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*bucket_paths)

    def revise(
        self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> tuple["BucketedTable", list[int]]:
        """Merge ``changes`` and return the next revision and the ids of the rewritten buckets.

        ``merge`` receives the union of ``changes`` and the existing rows of the affected buckets,
        and must keep at least one row per key.
        """
        with workspace(self.spark, "changes") as scratch:
            changes, metrics = scratch.store_and_measure(
                changes.withColumn("bucket", self.bucket()),
                "rows",
                buckets="collect_set(bucket)",
            )
            affected_buckets = sorted(metrics["buckets"])
            slots = list(self.slots)
            for bucket in affected_buckets:
                slots[bucket] = int(slots[bucket] == 0)
            merged = merge(
                changes.drop("bucket").unionByName(self.read(affected_buckets))
            )
            bucketed = merged.to(StructType.fromDDL(self.schema)).withColumn(
                "bucket", self.bucket()
            )
            in_second_slot = F.col("bucket").isin(
                [bucket for bucket in affected_buckets if slots[bucket]]
            )
            bucketed = bucketed.withColumn("slot", in_second_slot.cast("int")).hint(
                "rebalance", "bucket"
            )
            replace_folders(bucketed, self.path, "bucket", "slot")
        return replace(self, slots=slots), affected_buckets

"""Find documents that share a key with another document, in a single shuffle.

A posting is a (key, document) pair. Within a block, each key's posting with the lowest ``doc_id``
is marked as its ``delegate``. The others are already known to be duplicates, so they are salted
with their own ids. This limits skew: even a key present in every document contributes only one row
per block to any window partition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def posting_schema(*keys: str) -> str:
    """Return the output schema of ``build_block_postings`` for the given key columns."""
    key_fields = "".join(f"{name} bigint, " for name in keys)
    return f"{key_fields}doc_id bigint, delegate boolean, shared boolean"


def _change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def build_block_postings(doc_ids: np.ndarray, **keys: np.ndarray) -> pa.RecordBatch:
    """Build deduplicated postings with block-local ``delegate`` and ``shared`` flags."""
    order = np.lexsort([doc_ids, *keys.values()])
    columns = {name: key_col[order].view(np.int64) for name, key_col in keys.items()}
    is_new_key = np.logical_or.reduce(
        [_change_mask(key_col) for key_col in columns.values()]
    )
    columns |= {"doc_id": doc_ids[order], "delegate": is_new_key}
    is_distinct = is_new_key | _change_mask(columns["doc_id"])
    columns = {name: values[is_distinct] for name, values in columns.items()}
    is_singleton = columns["delegate"] & np.roll(columns["delegate"], -1)
    return pa.record_batch(columns | {"shared": ~is_singleton})


def _cross_block_window(keys: tuple[str, ...]):
    return Window.partitionBy(*keys, F.when(~F.col("delegate"), F.col("doc_id")))


def find_shared_postings(postings: DataFrame, *keys: str) -> DataFrame:
    """Return the key and ``doc_id`` of every posting whose key occurs in multiple documents."""
    is_shared = F.col("shared") | (F.count("*").over(_cross_block_window(keys)) > 1)
    return (
        postings.withColumn("shared", is_shared)
        .filter("shared")
        .select(*keys, "doc_id")
    )


def find_duplicate_postings(postings: DataFrame, *keys: str) -> DataFrame:
    """Return the key and ``doc_id`` of every posting except the lowest ``doc_id`` per key."""
    is_duplicate = ~F.col("delegate") | (
        F.min("doc_id").over(_cross_block_window(keys)) < F.col("doc_id")
    )
    return (
        postings.withColumn("later", is_duplicate)
        .filter("later")
        .select(*keys, "doc_id")
    )

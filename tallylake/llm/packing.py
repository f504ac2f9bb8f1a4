"""Pack tokenized documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). A sequence fits at most two pieces longer than a third of its capacity, so these
large pieces are paired by greedy matching. The small pieces are then packed with best-fit
decreasing.

Pieces are hash-partitioned into shards, so each shard has the corpus's length distribution. Shards
are packed independently, at a cost of about one partially filled sequence per shard. The packer
only needs the lengths, not the tokens.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.blocks import lengths_to_offsets, places, iter_text_blocks
from tallylake.llm.columns import OperatorInput, valid_text
from tallylake.llm.tokenizing import Vocabulary
from tallylake.storage import materialize_with_metrics

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 100_000


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_index, piece_index = places(-(-counts // capacity))
    end = ((counts - 1) % capacity + 1)[doc_index] + piece_index * capacity
    start = np.maximum(end - capacity, 0)
    data = token_ids.astype("<u4", copy=False)
    offsets = (lengths_to_offsets(end - start) * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split into pieces of at most ``capacity``.

    Returns one row per piece: ``doc_id``, a zero-based ``piece`` index, ``start`` within the
    document, ``length``, and ``token_ids`` as little-endian 32-bit integers. Only a document's
    first piece can be shorter than ``capacity``.

    A null or empty text produces one piece containing only ``eos_token_id``. Every row is
    tokenized, even if its ``doc_id`` is null or duplicated. Other input columns are dropped.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_text_blocks(batches):
            encoder = encoder or vocabulary.encoder()
            token_ids, counts = encoder.encode(block["text"])
            ids_with_eos = np.insert(token_ids, np.cumsum(counts), eos_token_id)
            yield _split_into_pieces(
                block["doc_id"], ids_with_eos, counts + 1, capacity
            )

    texts = OperatorInput(docs, "doc_id", "text").rows
    return texts.select(F.col("doc_id").cast("bigint"), valid_text()).mapInArrow(
        tokenize,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


class _SizeBuckets:
    """Items bucketed by size. There are few distinct sizes, so every operation is cheap."""

    def __init__(self):
        self.sizes = []
        self.things = defaultdict(list)

    def put(self, size: int, item: int) -> None:
        if not self.things[size]:
            insort(self.sizes, size)
        self.things[size].append(item)

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self.sizes):
            return None
        bucket = self.things[self.sizes[index]]
        if len(bucket) == 1:
            del self.sizes[index]
        return bucket.pop()

    def take_largest(self, max_size: int) -> int | None:
        return self._take(bisect_left(self.sizes, max_size + 1) - 1)

    def take_smallest(self, min_size: int) -> int | None:
        return self._take(bisect_left(self.sizes, min_size))


def assign_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack one shard and return each item's bin and its offset within that bin."""
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    loads = []
    large_items = _SizeBuckets()
    small_items = _SizeBuckets()
    bins_by_free_space = _SizeBuckets()
    for item, length in enumerate(lengths):
        (large_items if 3 * length > capacity else small_items).put(length, item)

    def add_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(loads)
            loads.append(0)
        bins[item], offsets[item] = bin_id, loads[bin_id]
        loads[bin_id] += lengths[item]
        return bin_id

    # Pair the largest remaining item with the largest one that fits, to maximize the pair count.
    while (item := large_items.take_largest(capacity)) is not None:
        bin_id = add_to_bin(item, None)
        if (
            paired_item := large_items.take_largest(capacity - lengths[item])
        ) is not None:
            add_to_bin(paired_item, bin_id)
        bins_by_free_space.put(capacity - loads[bin_id], bin_id)
    while (item := small_items.take_largest(capacity)) is not None:
        bin_id = add_to_bin(item, bins_by_free_space.take_smallest(lengths[item]))
        bins_by_free_space.put(capacity - loads[bin_id], bin_id)
    return bins, offsets


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` in it.

    The pieces of a sequence are contiguous from offset 0. Ties in length are broken by ``doc_id``
    and ``piece``, so the result does not depend on how the input is partitioned. Duplicate rows
    are each packed. Raises ``ValueError`` if a ``length`` is null or out of range.
    """
    source = OperatorInput(pieces, "doc_id", "piece", "length")
    # Materialize the row ids so they stay stable across task retries.
    materialized, metrics = materialize_with_metrics(
        source.rows.withColumn("row", F.monotonically_increasing_id()),
        "pieces",
        pieces="count(*)",
        valid=f"count_if(length BETWEEN 0 AND {capacity})",
    )
    if metrics["valid"] < metrics["pieces"]:
        raise ValueError(f"every piece needs a length from 0 to {capacity}")
    n_shards = max(math.ceil(metrics["pieces"] / pieces_per_shard), 1)

    def pack_shard(items: pa.Table) -> pa.Table:
        items = items.sort_by(
            [(name, "descending") for name in ("doc_id", "piece", "row")]
        )
        bins, offsets = assign_bins(items["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) * n_shards + items["shard"][0].as_py()
        return pa.table(
            {"row": items["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shard_id = F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), "piece"), F.lit(n_shards))
    assignments = (
        materialized.select("row", "doc_id", "piece", "length", shard_id.alias("shard"))
        .groupBy("shard")
        .applyInArrow(pack_shard, "row bigint, sequence_id bigint, offset bigint")
    )
    return source.restore(
        materialized.join(assignments, "row"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries for attention masking during training.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )

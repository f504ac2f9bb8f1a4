"""Remove passages duplicated from earlier documents, using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose differences produce every residue.
For any two positions, there is therefore a common offset below ``period`` that moves both onto a
cover position (Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and
checking", 2003). So two equal windows always contain, at the same offset, an *anchor* of
``window - period + 1`` words that starts at a cover position in both documents.

1. Hash and shuffle only the anchors: 6 of every 31 positions by default.
2. Extend each anchor shared by multiple documents to the windows that contain it.
3. Group the windows instead of comparing pairs, so cost is linear in a passage's occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.blocks import (
    lengths_to_offsets,
    places,
    split_words,
    iter_text_blocks,
    texts_to_utf8,
    utf8_to_texts,
    hash_windows,
    hash_words,
    find_word_starts,
)
from tallylake.llm.columns import OperatorInput
from tallylake.llm.holders import (
    find_shared_postings,
    posting_schema,
    build_block_postings,
    find_duplicate_postings,
)
from tallylake.storage import Workspace, workspace

# Above this period, searching for a minimum cover is slow and saves few anchors.
MAX_PERIOD = 40
_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size difference cover modulo ``period``."""
    if period == 1:
        return (0,)
    # Every cover has two members one apart and remains a cover when shifted, so fix 0 and 1.
    candidates = (
        (0, 1, *rest)
        for size in count()
        for rest in combinations(range(2, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


@dataclass(frozen=True)
class _AnchorConfig:
    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1


class _TokenizedBlock:
    """A block of documents flattened into words, with an anchor hash at each word position."""

    def __init__(self, block: pa.RecordBatch, config: _AnchorConfig):
        self.anchoring = config
        words, self.counts = split_words(block["text"])
        self.row, positions = places(self.counts)
        remaining_words = self.counts[self.row] - positions
        in_cover = np.isin(positions % config.period, config.cover)
        self.starts_anchor = in_cover & (remaining_words >= config.anchor_words)
        self.starts_window = remaining_words >= config.window
        self.anchors = hash_windows(hash_words(words), config.anchor_words)

    def windows(self) -> np.ndarray:
        return hash_windows(
            self.anchors, self.anchoring.window, self.anchoring.anchor_words
        )

    def locate(
        self, doc_hashes: pa.ListArray, hashes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return positions selected by ``mask`` whose hash is in their document's ``doc_hashes``."""
        lengths = pc.list_value_length(doc_hashes).fill_null(0).to_numpy()
        lookup_keys = doc_hashes.flatten().to_numpy() + places(lengths)[0]
        starts = np.flatnonzero(mask & (lengths > 0)[self.row])
        is_match = pc.is_in(
            hashes[starts].view(np.int64) + self.row[starts], pa.array(lookup_keys)
        )
        return starts[is_match.to_numpy(zero_copy_only=False)]

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words in any span of ``length`` words beginning at ``starts``."""
        size = len(self.row)
        start_counts = np.bincount(np.maximum(starts, 0), minlength=size + 1)
        return (
            np.cumsum(start_counts - np.bincount(starts + length, minlength=size + 1))[
                :size
            ]
            > 0
        )


def _extract_anchors(block: pa.RecordBatch, config: _AnchorConfig) -> pa.RecordBatch:
    tokenized = _TokenizedBlock(block, config)
    doc_ids = block["doc_id"].to_numpy()[tokenized.row[tokenized.starts_anchor]]
    return build_block_postings(
        doc_ids, anchor=tokenized.anchors[tokenized.starts_anchor]
    )


def _extend_anchors(block: pa.RecordBatch, config: _AnchorConfig) -> pa.RecordBatch:
    """Build postings for the windows that contain a shared anchor.

    Each has a 128-bit key: the window hash and the hash of its anchor-length prefix (``head``).
    """
    tokenized = _TokenizedBlock(block, config)
    anchor_starts = tokenized.locate(
        block["anchors"], tokenized.anchors, tokenized.starts_anchor
    )
    is_candidate = (
        tokenized.covered(anchor_starts - config.period + 1, config.period)
        & tokenized.starts_window
    )
    doc_ids = block["doc_id"].to_numpy()[tokenized.row[is_candidate]]
    return build_block_postings(
        doc_ids,
        window=tokenized.windows()[is_candidate],
        head=tokenized.anchors[is_candidate],
    )


def _remove_words(
    texts: pa.Array, row_indices: np.ndarray, remove_mask: np.ndarray
) -> pa.Array:
    """Remove the words selected by ``remove_mask``, along with their trailing whitespace."""
    if not remove_mask.any():
        return texts
    data, offsets = texts_to_utf8(texts)
    starts = find_word_starts(data, offsets)
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[row_indices + 1])
    starts = starts[remove_mask]
    ends = ends[remove_mask]
    row_indices = row_indices[remove_mask]
    toggles = np.zeros(len(data) + 1, bool)
    toggles[starts] = True
    toggles[ends] ^= True
    keep_mask = ~np.logical_xor.accumulate(toggles[:-1])
    removed_bytes = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    cleaned = utf8_to_texts(
        data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
    ).cast(texts.type)
    return pc.if_else(texts.is_valid(), cleaned, texts)


def _remove_passages_from_block(
    block: pa.RecordBatch, config: _AnchorConfig
) -> pa.StructArray:
    tokenized = _TokenizedBlock(block, config)
    duplicate_starts = tokenized.locate(
        block["windows"], tokenized.windows(), tokenized.starts_window
    )
    remove_mask = tokenized.covered(duplicate_starts, config.window)
    return pa.record_batch(
        {
            "text": _remove_words(block["text"], tokenized.row, remove_mask),
            "n_words": tokenized.counts,
            "n_removed": np.bincount(tokenized.row[remove_mask], minlength=len(block)),
        }
    ).to_struct_array()


def _find_repeated_windows(
    texts_df: DataFrame, config: _AnchorConfig, ws: Workspace
) -> DataFrame:
    """Return, per ``doc_id``, the hashes of ``windows`` that also occur in an earlier document."""
    anchors_df = texts_df.mapInArrow(
        lambda batches: (
            _extract_anchors(block, config) for block in iter_text_blocks(batches)
        ),
        posting_schema("anchor"),
    )
    shared_df = find_shared_postings(anchors_df, "anchor")
    doc_anchors_df = shared_df.groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors")
    )
    windows_df = texts_df.join(
        ws.store(doc_anchors_df, "anchors"), "doc_id"
    ).mapInArrow(
        lambda batches: (
            _extend_anchors(block, config) for block in iter_text_blocks(batches)
        ),
        posting_schema("window", "head"),
    )
    duplicates_df = find_duplicate_postings(windows_df, "window", "head")
    return duplicates_df.groupBy("doc_id").agg(
        F.collect_list("window").alias("windows")
    )


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 50, period: int = 31
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words also found under a lower ``doc_id``.

    Adds ``n_words`` (counted before removal) and ``n_removed``. Spans are matched against the
    original input, so removal order does not matter, and repeats within the first document that
    contains a span are kept. Whitespace in the remaining text is preserved. ``period`` only
    affects performance.

    Null texts and texts shorter than ``window`` words are unchanged. Rows with the same ``doc_id``
    are not deduplicated against each other. Rows with a null ``doc_id`` cannot be ordered, so they
    are unchanged and do not affect other rows.
    """
    if window < 1 or not 1 <= period <= MAX_PERIOD:
        raise ValueError(f"window must be positive, and period from 1 to {MAX_PERIOD}")
    period = min(period, window)
    config = _AnchorConfig(window, period, difference_cover(period))

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(batch), ["text", "windows"]) for batch in batches
        )
        return (
            _remove_passages_from_block(block, config)
            for block in iter_text_blocks(record_batches)
        )

    source = OperatorInput(docs_df, "doc_id", "text")
    texts_df = source.rows.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    with workspace(docs_df.sparkSession, "repeated-passages") as ws:
        duplicates_df = ws.keep(
            _find_repeated_windows(texts_df, config, ws), "repeated-windows"
        )
    result_df = source.rows.join(duplicates_df, "doc_id", "left").withColumn(
        "cut", remove_passages("text", "windows")
    )
    return source.restore(
        result_df,
        **{name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")},
    )

"""Reassemble multiline CSV records within the task that reads them.

A window function could do the same, but Spark would shuffle and sort every line, even though the
lines of a split already arrive together and in order.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE_STATE_COLUMNS = ["fixed", "flips", "starts_open", "first_filled"]
_FRAGMENT_COLUMN_TYPES = {
    "lines": "long",
    "open_before": "boolean",
    "open_after": "boolean",
    "first_seq": "long",
}


def build_record_fragments(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per record or empty line, with the ``columns`` of its first line.

    ``raw`` is the concatenated text, ``lines`` the line count and ``filled_seq`` a record counter.
    A record that crosses a split or batch boundary is emitted as fragments flagged ``open_before``
    or ``open_after``. Only those have a ``first_seq``: the ``line_seq`` at which the record starts,
    provided it starts in the same split.
    """
    fragment_columns = [
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in _FRAGMENT_COLUMN_TYPES.items()
    ]
    schema = lines.select(*columns, *fragment_columns).schema

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, split_batches in groupby(
            _slice_batches_by_split(batches), lambda batch: batch["part"][0].as_py()
        ):
            yield from _build_fragments_for_split(split_batches, columns)

    return lines.select(*columns, *_QUOTE_STATE_COLUMNS).mapInArrow(merge_lines, schema)


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        split_ids = np.asarray(batch["part"])
        boundaries = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def _ends_in_quotes(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field."""
    flip_parity = np.cumsum(np.asarray(batch["flips"])) % 2 == 1
    is_fixed = np.asarray(batch["fixed"].is_valid())
    base_states = np.asarray(batch["fixed"].drop_null()) != flip_parity[is_fixed]
    return np.append(starts_in_quotes, base_states)[np.cumsum(is_fixed)] != flip_parity


def _concat_ranges(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between consecutive ``offsets``. They may contain arbitrary bytes."""
    groups = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), strings)
    return pc.binary_join(groups, pa.scalar("", strings.type))


def _build_fragments_for_split(
    batches: Iterable[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    in_quotes = None
    next_record_seq = None
    last_start_seq = -1
    for batch in batches:
        if in_quotes is None:
            in_quotes = batch["starts_open"][0].as_py()
            next_record_seq = batch["first_filled"][0].as_py() or 0
        quote_states = np.append(in_quotes, _ends_in_quotes(batch, in_quotes))
        start_indices = np.flatnonzero(np.append(True, ~quote_states[1:-1]))
        offsets = np.append(start_indices, len(batch))
        open_before = quote_states[start_indices]
        open_after = quote_states[offsets[1:]]

        fragments = {name: batch[name].take(start_indices) for name in columns}
        is_record_start = np.asarray(fragments["filled_seq"].is_valid()) & ~open_before
        first_seq = np.maximum.accumulate(
            np.where(is_record_start, fragments["line_seq"], last_start_seq)
        )
        fragments |= {
            "raw": _concat_ranges(batch["raw"], offsets),
            "filled_seq": pa.array(
                next_record_seq - 1 + np.cumsum(is_record_start), mask=~is_record_start
            ),
            "lines": np.diff(offsets),
            "open_before": open_before,
            "open_after": open_after,
            "first_seq": pa.array(
                first_seq, mask=(first_seq < 0) | ~(open_before | open_after)
            ),
        }
        yield pa.RecordBatch.from_pydict(fragments)
        in_quotes = open_after[-1]
        next_record_seq = next_record_seq + is_record_start.sum()
        last_start_seq = first_seq[-1]

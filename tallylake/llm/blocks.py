"""Executor-side array helpers that process one size-bounded block of texts at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position in that segment, given segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` on row boundaries into blocks with about ``block_bytes`` of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in iter_bounded_slices(lengths, block_bytes):
            yield batch[row_slice]


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    binary_texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    offsets = lengths_to_offsets(pc.binary_length(binary_texts).to_numpy())
    return np.frombuffer(binary_texts.buffers()[2], np.uint8, offsets[-1]), offsets


def utf8_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``texts_to_utf8``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in the output of ``texts_to_utf8``."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    return np.flatnonzero(in_word & ~prev_in_word[:-1])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all ``texts`` in order, and each text's word count."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return tokens.filter(is_word).dictionary_encode(), counts


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()]


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed += second
    mixed ^= mixed >> 32
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> 29)


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Extend the n-gram hash at each position from ``current_width`` words to ``width`` words.

    The width doubles in each step, up to ``width``. Hashes of windows that extend past the end of
    their text are invalid.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _hash_pairs(hashes, np.roll(hashes, -step))
        current_width += step
    return hashes

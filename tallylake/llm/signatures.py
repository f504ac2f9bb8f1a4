"""Shingle sets, b-bit MinHash signatures, and multi-index hashing keys.

A signature has one 8-bit symbol per hash function (Li and König, "b-bit minwise hashing", 2010).
The Hamming distance between two signatures is the number of differing symbols. If they are split
into ``chunks`` and are at most ``chunks * (chunk_errors + 1) - 1`` apart, then by the pigeonhole
principle some chunk differs in at most ``chunk_errors`` symbols (Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", 2012). A signature gets one key per chunk and
combination of error positions, so every pair within that radius is guaranteed to share a key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallylake.llm.blocks import (
    lengths_to_offsets,
    split_words,
    hash_windows,
    hash_words,
)

SYMBOL_BITS = 8
# A key packs the chunk's symbols into the low bits and the index number into the high bits.
MAX_CHUNK_SYMBOLS = 6
INDEX_SHIFT = MAX_CHUNK_SYMBOLS * SYMBOL_BITS
MAX_CHUNKS = 128
PARITY_BITS = 2048
_SHINGLE_BATCH_SIZE = 1024


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle, or none if it has no words.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(
        hash_words(words), np.repeat(np.cumsum(counts), shingle_size - 1), 0
    )
    shingles = hash_windows(padded, shingle_size)
    for start, count in zip(lengths_to_offsets(counts + shingle_size - 1), counts):
        sorted_hashes = np.sort(
            shingles[start : start + min(count, max(count - shingle_size + 1, 1))]
        )
        yield np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )


def compute_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Compute a bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    flip_counts = np.bincount(
        (shingles % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS
    )
    return np.packbits(flip_counts % 2 == 1).tobytes()


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index hashing scheme: the signature layout and the mismatches allowed per chunk."""

    chunks: int
    chunk_symbols: int = MAX_CHUNK_SYMBOLS
    chunk_errors: int = 1

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_symbols <= MAX_CHUNK_SYMBOLS:
            raise ValueError(
                f"need chunk_errors < chunk_symbols <= {MAX_CHUNK_SYMBOLS}"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-5
    ) -> "MultiIndex":
        """Return the most selective index with ``miss_probability`` at most ``max_miss_rate``."""
        for chunk_symbols in range(MAX_CHUNK_SYMBOLS, 1, -1):
            for chunks in range(1, MAX_CHUNKS + 1):
                if (index := cls(chunks, chunk_symbols)).miss_probability(
                    similarity
                ) <= max_miss_rate:
                    return index
        raise ValueError(
            f"no index finds pairs of similarity {similarity} reliably enough"
        )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        p_mismatch = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        return 1 - sum(
            math.comb(self.length, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (self.length - n)
            for n in range(self.radius + 1)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        odd_multipliers = [
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.length)
        ]
        return np.array(odd_multipliers, np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the b-bit MinHash signature of a set of shingle hashes."""
        min_hashes = np.full(self.length, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = (shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32).astype(
                np.uint32
            )
            np.minimum(
                min_hashes, (self._multipliers * batch).min(axis=1), out=min_hashes
            )
        return (
            ((min_hashes * np.uint32(0x9E3779B1)) >> (32 - SYMBOL_BITS))
            .astype(np.uint8)
            .tobytes()
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one key per signature and index: a chunk with its error positions masked out."""
        positions = range(self.chunk_symbols)
        masks = [
            sum(
                0xFF << SYMBOL_BITS * pos
                for pos in positions
                if pos not in error_positions
            )
            for error_positions in combinations(positions, self.chunk_errors)
        ]
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_symbols] = signatures.reshape(
            -1, self.chunks, len(positions)
        )
        n_indexes = self.chunks * len(masks)
        masked = (padded.view("<i8") & np.array(masks)).reshape(-1, n_indexes)
        return masked | (np.arange(n_indexes) << INDEX_SHIFT)

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs whose Hamming distance is at most ``radius``."""
        return np.count_nonzero(left != right, axis=1) <= self.radius

"""Encode blocks of texts as token ids using a pretrained ``tokenizers`` vocabulary."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallylake.llm.blocks import (
    iter_bounded_slices,
    lengths_to_offsets,
    texts_to_utf8,
    utf8_to_texts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# A task clears its encoding cache when the cached words exceed this size.
REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 4096
# Bytes that never end a UTF-8 whitespace character. A space after one always starts a token.
_WORD_END_MASK = ~np.isin(
    range(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)


def _splits_before_spaces(config: dict) -> bool:
    """Return whether ``config`` is a plain byte-level BPE, whose tokens never span words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"].get("type") == "BPE"
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= config["model"]["vocab"].keys()
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _token_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking the spaces that directly follow a word."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (data[1:] == 0x20) & _WORD_END_MASK[data[:-1]]
    return mask


class Encoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        ids = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


class WordwiseEncoder(Encoder):
    """Caches token ids per word. Matches ``Encoder`` for byte-level BPE, several times faster."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        super().__init__(tokenizer)
        self.token_bytes = token_bytes
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.word_ids = pa.array([], pa.large_list(pa.uint32()))

    def _learn(self, words: pa.Array) -> None:
        """Encode ``words`` in batches, split the ids per word by byte offset, and cache them."""
        data, byte_offsets = texts_to_utf8(words)
        # Words can only be concatenated where they meet at a guaranteed token boundary.
        forced_splits = np.flatnonzero(~_token_start_mask(data)[byte_offsets[:-1]])
        batches = iter_bounded_slices(np.diff(byte_offsets), _BYTES_PER_CALL)
        starts = np.union1d(forced_splits, [batch.start for batch in batches])
        texts = words.to_numpy(zero_copy_only=False)
        chunks = (
            "".join(texts[start:end]) for start, end in pairwise([*starts, len(texts)])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.uint32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), byte_offsets
        )
        self.words = pa.concat_arrays([self.words, words])
        new_word_ids = pa.LargeListArray.from_arrays(token_offsets, ids)
        self.word_ids = pa.concat_arrays([self.word_ids, new_word_ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = texts_to_utf8(texts)
        is_boundary = _token_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = utf8_to_texts(data, word_offsets).dictionary_encode()

        if self.words.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words.dictionary), -1)
        dict_indices = (
            pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._learn(words.dictionary.take(cache_misses))
        ids = self.word_ids.take(cache_indices[words.indices.to_numpy()])
        counts = np.diff(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        )
        return ids.flatten().to_numpy(), counts


class Vocabulary:
    """Loads a tokenizer file once and broadcasts it, so executors do not need a local copy.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. If ``special_as_text`` is set,
    literal special tokens in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        special_as_text: bool = False,
    ):
        tokenizer_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        tokenizer_json = tokenizer_file.read_text("utf-8")
        config = json.loads(tokenizer_json)
        vocab = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.size = max(vocab.values()) + 1
        special_tokens = [token for token in config["added_tokens"] if token["special"]]
        self.special_ids = {token["content"]: token["id"] for token in special_tokens}
        token_bytes = None
        if _splits_before_spaces(config):
            token_bytes = np.zeros(self.size, np.int32)
            token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._special_as_text = special_as_text
        self._shared = spark.sparkContext.broadcast((tokenizer_json, token_bytes))

    def encoder(self) -> Encoder:
        """Create an encoder for use within a single task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_json, token_bytes = self._shared.value
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        if token_bytes is None:
            return Encoder(tokenizer)
        return WordwiseEncoder(tokenizer, token_bytes)

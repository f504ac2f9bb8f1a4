"""Tests for tokenization and packing: exact token IDs, valid sequences and packing efficiency."""

import json
import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import tokenizing
from tallylake.llm.packing import (
    assemble_sequences,
    pack,
    assign_bins,
    tokenize_into_pieces,
)
from tallylake.llm.tokenizing import Vocabulary
from tests.llm.support import make_documents_df, text
from tests.support import rows

FRAGMENTS = [
    *"ab1.'\n\t\r\x1f\x00éщ語🚚\x85\xa0\u2003\u3000",
    " ",
    " ",
    "  ",
    "'s",
    "<|endoftext|>",
]


def vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, monkeypatch, name, special_as_text):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 20_000)
    encoder = Vocabulary(spark, vocabulary_path(name), special_as_text).encoder()
    assert isinstance(encoder, tokenizing.WordwiseEncoder) == name.startswith("byte")
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = special_as_text
    rng = random.Random(3)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=n % 13)) for n in range(300)]
        for _ in range(9)
    ]
    for texts in [[""], [" "], [text(1, 3000)], *batches]:
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert actual == [
            tokenizer.encode(doc, add_special_tokens=False).ids for doc in texts
        ]


def test_encoder_ignores_truncation_in_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(vocabulary_path()).read_text("utf-8"))
    truncation = {
        "direction": "Right",
        "max_length": 4,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "short.json").write_text(
        json.dumps(config | {"truncation": truncation})
    )
    encoder = Vocabulary(spark, f"{tmp_path}/short.json").encoder()
    assert encoder.encode(pa.array(["a b c d e f"]))[1].tolist() == [6]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_assign_bins_packs_contiguously_and_maximizes_large_item_pairs(lengths):
    bins = defaultdict(list)
    for bin_id, offset, length in zip(*assign_bins(lengths, 30), lengths, strict=True):
        bins[bin_id].append((offset, length))
    for items in map(sorted, bins.values()):
        ends = np.cumsum([length for _, length in items])
        assert [offset for offset, _ in items] == [0, *ends[:-1]] and ends[-1] <= 30

    large_lengths = sorted(length for length in lengths if length > 10)
    max_pairs = 0
    while len(large_lengths) > 1:
        if large_lengths.pop() + large_lengths[0] <= 30:
            large_lengths = large_lengths[1:]
            max_pairs = max_pairs + 1
    bins_by_large_count = Counter(
        sum(length > 10 for _, length in items) for items in bins.values()
    )
    assert bins_by_large_count[2] == max_pairs


def test_assign_bins_uses_best_fit_for_small_items():
    assert assign_bins([20, 24, 27, 5, 3, 10], 30) == (
        [2, 1, 0, 1, 0, 2],
        [0, 0, 0, 24, 27, 20],
    )


def test_packing_keeps_each_token_once_with_low_padding(spark):
    texts = [text(n, n % 30) for n in range(600)] + [
        text(0, 500),
        " a" * 127,
        " a" * 128,
        None,
    ]
    pieces_df = tokenize_into_pieces(make_documents_df(spark, texts), capacity=128)
    packed_df = pack(pieces_df, capacity=128, pieces_per_shard=250)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.length == 128 or piece.piece == 0
        sequence = sequences[piece.sequence_id]
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        tokens_by_doc[piece.doc_id] += unpack_token_ids(sequence.token_ids)[
            piece.offset :
        ][: piece.length]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(doc or "").ids, 0] for doc in texts
    ]

    sizes = [
        len(unpack_token_ids(sequence.token_ids)) for sequence in sequences.values()
    ]
    assert max(sizes) <= 128 and sum(sizes) == sum(map(len, tokens_by_doc.values()))
    assert len(sizes) <= math.ceil(1.01 * sum(sizes) / 128) + 3
    repacked_df = pack(pieces_df.repartition(5), capacity=128, pieces_per_shard=250)
    assert rows(repacked_df.drop("token_ids")) == rows(packed_df.drop("token_ids"))


def test_pack_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8)

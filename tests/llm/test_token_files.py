"""Tests for per-document token counts in flat token files, including across block boundaries."""

import os
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tallylake.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.llm.support import make_documents_df, text
from tests.support import sort_rows, rows


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(1)
    files = {
        "a b+c%.bin": ([0, 0, 6, 7, 50, *(rng.randint(0, 15) for _ in range(20))], 0),
        "open.bin": ([3], 20),
        "no-separator.bin": ([], 9),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, trailing_length) in files.items():
        ids = []
        for doc_index, length in enumerate([*lengths, trailing_length]):
            is_terminated = doc_index < len(lengths)
            expected += [(name, doc_index, len(ids), length, is_terminated)] * (
                is_terminated or length > 0
            )
            # The separator's byte pattern can also appear across the boundary of these two IDs.
            ids += rng.choices([0x0100, 0x0001], k=length) + [0x0101] * is_terminated
        np.array(ids, dtype).tofile(tmp_path / name)
    counts_df = count_tokens(
        spark, str(tmp_path), TokenFormat(0x0101, dtype), block_tokens
    )
    assert rows(counts_df) == sort_rows(expected)


def test_raises_on_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="cut.bin ends in the middle"):
        count_tokens(spark, str(tmp_path), TokenFormat(0))


def test_documents_round_trip_through_token_files(spark, tmp_path):
    texts = [text(n, n * n) for n in range(20)] + [
        "a <|endoftext|> b!",
        None,
        text(1, 30_000),
    ]
    docs_df = make_documents_df(spark, texts)
    docs_df = docs_df.union(docs_df.filter("doc_id = 5")).union(
        spark.sql("SELECT NULL, 'no id'")
    )
    output_dir = tmp_path / "token files"
    token_format, manifest_df = write_token_files(
        docs_df.withColumn("file", docs_df.text), str(output_dir)
    )
    counts_df = count_tokens(spark, str(output_dir), token_format, block_tokens=500)
    joined_df = counts_df.join(manifest_df, ["file", "doc_index"], "full")

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    decoded = []
    for row in joined_df.collect():
        ids = np.fromfile(output_dir / row.file, token_format.dtype)[row.start :][
            : row.n_tokens
        ]
        decoded.append((row.doc_id, tokenizer.decode(ids.tolist())))
    assert sort_rows(decoded) == rows(docs_df.fillna(""))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir))


def test_empty_input_produces_empty_manifest_and_counts(spark, tmp_path):
    token_format, manifest_df = write_token_files(
        make_documents_df(spark, []), f"{tmp_path}/new"
    )
    assert (
        rows(manifest_df)
        == rows(count_tokens(spark, f"{tmp_path}/new", token_format))
        == []
    )

"""Flat token files for training: raw token ids with a separator after each document.

The files have no index, so documents are counted by scanning for separators. Tasks scan file blocks
in parallel, then a prefix scan over one summary row per block gives each block the number of
preceding documents and the start offset of the document that continues into it.

Tasks open the files through ``pyarrow.fs``, so any filesystem it supports can be used.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake import storage
from tallylake.llm.blocks import iter_text_blocks
from tallylake.llm.columns import OperatorInput, valid_text
from tallylake.llm.tokenizing import Vocabulary
from tallylake.operators.sizing import estimate_fanout_partitions

BLOCK_TOKENS = 1 << 23


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the NumPy dtype of the token ids."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        """The number of bytes per token id."""
        return np.dtype(self.dtype).itemsize


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    separator: str = "<|endoftext|>",
) -> tuple[TokenFormat, DataFrame]:
    """Write one token file per non-empty partition of ``docs_df`` to ``output_dir``.

    ``output_dir`` must not already contain token files. Returns the token format and a manifest
    with each row's ``doc_id``, ``file`` and ``doc_index`` within that file.

    ``separator`` must be a special token in the vocabulary; literal occurrences in a document are
    encoded as ordinary text. A null or empty text is written as just the separator. Rows are not
    deduplicated.
    """
    spark = docs_df.sparkSession
    if storage.exists(spark, f"{output_dir}/*.bin"):
        raise FileExistsError(f"{output_dir} already holds token files")
    vocabulary = Vocabulary(spark, tokenizer_path, special_as_text=True)
    dtype = "<u4" if vocabulary.size > 1 << 16 else "<u2"
    token_format = TokenFormat(vocabulary.special_ids[separator], dtype)
    output_uri = storage.ensure_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches)
        if (first_block := next(blocks, None)) is None:
            return
        fs, path = FileSystem.from_uri(output_uri)
        filename = f"tokens-{TaskContext.get().partitionId():06}.bin"
        # Retries are idempotent: each attempt writes the same bytes and renames only when complete.
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        encoder, docs_written = vocabulary.encoder(), 0
        with fs.open_output_stream(temp_path, compression=None) as out:
            for block in chain([first_block], blocks):
                ids, counts = encoder.encode(block["text"])
                out.write(
                    np.insert(ids, np.cumsum(counts), token_format.separator).astype(
                        token_format.dtype
                    )
                )
                doc_indices = docs_written + np.arange(len(block))
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "file": [filename] * len(block),
                        "doc_index": doc_indices,
                    }
                )
                docs_written += len(block)
        fs.move(temp_path, f"{path}/{filename}")

    input_df = OperatorInput(docs_df, "doc_id", "text").rows
    texts_df = input_df.select(F.col("doc_id").cast("bigint"), valid_text())
    manifest_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, "doc_id bigint, file string, doc_index bigint"
    )
    return token_format, storage.materialize(manifest_df, "token-file-contents")


def _plan_blocks(
    spark: SparkSession, input_dir: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Split the token files into blocks using only their sizes, returning one row per block."""
    files_df = spark.read.format("binaryFile").load(input_dir)
    token_count_expr = f"""if(length % {token_format.width} = 0, length div {token_format.width},
                    raise_error(concat(path, ' ends in the middle of a token')))"""
    sizes_df = files_df.selectExpr(
        "_metadata.file_path AS uri", f"{token_count_expr} AS file_tokens"
    )
    blocks_df = sizes_df.filter("file_tokens > 0").selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS block_start"
    )
    return blocks_df.repartition(
        estimate_fanout_partitions(files_df), "uri", "block_start"
    )


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    token_format: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens in the token files in ``input_dir``, returning one row per document.

    The columns are ``file`` (file name), ``doc_index`` (zero-based), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. Tokens after a file's last separator
    count as a document with ``terminated`` set to false. Consecutive separators delimit an empty
    document, and an empty file has no documents. A document may span any number of blocks. A file
    truncated in the middle of a token id fails the job.
    """

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = block["block_start"]
            file_tokens = block["file_tokens"]
            end = min(start + block_tokens, file_tokens)
            fs, path = FileSystem.from_uri(block["uri"])
            with fs.open_input_file(path) as file:
                data = file.read_at(
                    (end - start) * token_format.width, start * token_format.width
                )
            ids = np.frombuffer(data, token_format.dtype, end - start)
            ends = start + np.flatnonzero(ids == token_format.separator)
            if end == file_tokens and ids[-1] != token_format.separator:
                ends = np.append(ends, file_tokens)
            ends_array = pa.ListArray.from_arrays([0, len(ends)], ends)
            yield pa.RecordBatch.from_pylist([block]).append_column("ends", ends_array)

    blocks_df = _plan_blocks(spark, input_dir, token_format, block_tokens).mapInArrow(
        find_document_ends,
        "uri string, file_tokens bigint, block_start bigint, ends array<bigint>",
    )
    blocks_df = storage.materialize(
        blocks_df.selectExpr(
            "*", "size(ends) AS n_ends", "try_element_at(ends, -1) AS last_end"
        ),
        "separators",
    )
    file_window = Window.partitionBy("uri").orderBy("block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = blocks_df.select(
        "uri",
        "block_start",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    documents_expr = """inline(transform(ends, (end, i) -> named_struct(
        'doc_index', documents_before + i,
        'start', if(i = 0, end_before, ends[i - 1]) + 1,
        'end', end)))"""
    return (
        blocks_df.join(offsets_df, ["uri", "block_start"])
        .selectExpr("uri", "file_tokens", documents_expr)
        .selectExpr(
            "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B')) AS file",
            "doc_index",
            "start",
            "end - start AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )

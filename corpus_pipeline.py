"""Pipeline that converts raw documents into packed training sequences.

Each stage in ``STAGES`` takes the Spark session, the previous stage's output, and the data
directory. Every stage except the last preserves its input columns, including any extra ones, and
all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import tables
from tallylake.llm.columns import NON_WHITESPACE_PATTERN, OperatorInput
from tallylake.llm.contamination import drop_contaminated
from tallylake.llm.languages import fit_language_model, keep_languages
from tallylake.llm.line_templates import drop_recurring_lines
from tallylake.llm.near_duplicates import drop_near_duplicates
from tallylake.llm.packing import pack, tokenize_into_pieces
from tallylake.storage import materialize, workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose dominant language is one of the labels in the ``lang`` column.

    Documents with null text or no letters are dropped. A null ``lang`` only excludes the row from
    the model's training data.
    """
    return keep_languages(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template and recompute ``n_chars``.

    Documents left blank by the removal are dropped. Documents with no lines removed pass through
    unchanged, even if their text is null or empty.
    """
    source = OperatorInput(docs, "doc_id", "text", "n_chars")
    is_modified = F.col("n_dropped_lines") > 0
    cleaned_docs = drop_recurring_lines(source.rows).filter(
        ~is_modified | F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        cleaned_docs = cleaned_docs.withColumn("n_chars", n_chars)
    return source.restore(cleaned_docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping each group's first.

    Documents without words are never treated as near-duplicates. Repeated rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, checksum and packed position.

    Null or empty text produces a single chunk containing only the end-of-document token.
    """
    return pack(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = tables.read(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for name, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)

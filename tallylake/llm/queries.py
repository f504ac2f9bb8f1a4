"""Reports that run the corpus operators on the ``tables`` in a data directory.

Where an operator returns full texts or token ids, these reports return their hashes instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import tables
from tallylake.llm.columns import text_or_empty, words
from tallylake.llm.contamination import flag_contamination
from tallylake.llm.identifiers import IDENTIFIER_FORMATS
from tallylake.llm.languages import fit_language_model, identify_languages
from tallylake.llm.line_templates import drop_recurring_lines
from tallylake.llm.near_duplicates import find_near_duplicate_groups
from tallylake.llm.packing import pack, tokenize_into_pieces
from tallylake.llm.personal_data import redact_personal_data
from tallylake.llm.quality import fit_quality_rules, evaluate_quality
from tallylake.llm.repeated_passages import remove_repeated_passages
from tallylake.llm.url_filters import (
    ALLOW,
    BLOCK,
    RuleMiningConfig,
    SiteRule,
    classify_urls,
)

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document, and count the removed lines."""
    return drop_recurring_lines(_load_texts(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, redacted spans and sanitised text hash."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return redact_personal_data(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_FORMATS
        ),
        F.sha2(_format_spans(filter_spans(*IDENTIFIER_FORMATS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.sha2(text_or_empty(), 256).alias("sanitised_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the 2,048-token training sequences."""
    pieces = tokenize_into_pieces(_load_texts(spark, data_dir))
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as 50-word repeats of earlier documents, and hash the remaining text."""
    remaining_text = F.array_join(words(text_or_empty()), " ")
    return remove_repeated_passages(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using 4-word shingles and 0.8 similarity."""
    return find_near_duplicate_groups(
        _load_texts(spark, data_dir), shingle_words=4
    ).drop("text")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = tables.read(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out))
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base and learned quality rules."""
    docs = _load_texts(spark, data_dir)
    rules = fit_quality_rules(docs, tables.read(spark, data_dir, "labels"))
    return evaluate_quality(docs, rules).drop("text")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    benchmark = tables.read(spark, data_dir, "benchmark")
    return flag_contamination(_load_texts(spark, data_dir), benchmark).drop("text")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the site rules and mined rules.

    For rule mining, a page counts as blocked if its id is labelled toxic or low quality.
    """
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url")
    labels = tables.read(spark, data_dir, "labels")
    labels = labels.selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    mined_rules = RuleMiningConfig().rules(pages.join(labels, "page_id"))
    return classify_urls(pages, SITE_RULES, mined_rules).drop("url")

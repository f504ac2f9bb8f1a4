"""Integration tests for the reports and the pipeline on the sample corpus."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tallylake import cross_checks
from tallylake.llm import queries, tables
from tallylake.storage import materialize
from tests.llm.support import collect_by_doc_id, split_words
from tests.llm.test_personal_data import find_spans_with_python
from tests.support import assert_matches_sql, rows

NATIVE_QUERIES = [
    queries.texts_without_boilerplate,
    queries.personal_data_report,
    queries.quality_report,
    queries.contamination_report,
    queries.url_report,
]


@pytest.fixture(scope="module")
def corpus(spark, sample_data):
    return collect_by_doc_id(tables.read(spark, sample_data, "documents"))


@pytest.fixture(scope="module")
def leaked(spark, sample_data, corpus):
    """Return the IDs of documents containing a full benchmark item after whitespace normalization."""
    benchmark_df = tables.read(spark, sample_data, "benchmark")
    items = [" ".join(split_words(item)) for (item,) in rows(benchmark_df, "text")]
    normalized = {
        doc_id: " ".join(split_words(row.text)) for doc_id, row in corpus.items()
    }
    return {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    "report", [queries.repeated_passage_report, queries.near_duplicate_report]
)
def test_report_matches_reference_sql(spark, sample_data, report):
    statement = cross_checks.statement(report.__name__)
    assert_matches_sql(report(spark, sample_data), sample_data, statement)


@pytest.mark.parametrize("report", NATIVE_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, small_data, monkeypatch, report
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    materialize(report(spark, small_data), "result")
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_reports_all_identifiers_and_no_spans_for_clean_documents(
    spark, sample_data, corpus
):
    for doc_id, row in collect_by_doc_id(
        queries.personal_data_report(spark, sample_data)
    ).items():
        expected = [
            "{}:{}:{}".format(*span)
            for span in find_spans_with_python(corpus[doc_id].text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(",")) and bool(expected) == bool(
            row.spans
        )


def test_predicts_language_of_held_out_documents(spark, sample_data, corpus):
    predictions = collect_by_doc_id(queries.language_report(spark, sample_data))
    held_out = [
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert set(held_out) == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[n].lang_pred == corpus[n].lang for n in held_out
    ) > 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_quality_predictions_match_labels(spark, sample_data):
    labels = collect_by_doc_id(tables.read(spark, sample_data, "labels"), "quality")
    predictions = collect_by_doc_id(
        queries.quality_report(spark, sample_data).where("NOT base_failed"), "kept"
    )
    matches = [
        predictions[doc_id] == label
        for doc_id, label in labels.items()
        if doc_id in predictions
    ]
    assert sum(matches) > 0.97 * len(matches)


def test_flags_exactly_the_contaminated_documents(spark, sample_data, leaked):
    flagged_df = queries.contamination_report(spark, sample_data).where("contaminated")
    assert set(collect_by_doc_id(flagged_df)) == leaked != set()


def test_pipeline_packs_deduplicated_and_decontaminated_documents(
    spark, sample_data, corpus, leaked
):
    pieces = corpus_pipeline.run(spark, sample_data).collect()
    packed_ids = {piece.doc_id for piece in pieces}
    assert not packed_ids & leaked
    assert (
        len({corpus[doc_id].text for doc_id in packed_ids})
        == len(packed_ids)
        > 0.8 * len(corpus)
    )
    assert all(zlib.crc32(piece.token_ids) == piece.ids_crc32 for piece in pieces)
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(sequence_ids)

"""Tests that every document operator and pipeline stage handles edge-case input."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tallylake.llm import tables
from tallylake.llm.contamination import flag_contamination
from tallylake.llm.languages import fit_language_model, identify_languages
from tallylake.llm.line_templates import drop_recurring_lines
from tallylake.llm.near_duplicates import find_near_duplicate_groups
from tallylake.llm.personal_data import redact_personal_data
from tallylake.llm.quality import fit_quality_rules, evaluate_quality
from tallylake.llm.repeated_passages import remove_repeated_passages
from tallylake.operators.frames import create_local_df
from tallylake.storage import materialize
from tests.llm.support import text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# The source column names the edge case that each row covers.
EDGE_CASE_ROWS = [
    (1, text(1, 60), "aa", "repeated", 1),
    (1, text(1, 60), "aa", "repeated", 1),
    (2, text(1, 60), "aa", "tie", None),
    (None, text(1, 60), "aa", "no id", 1),
    (3, None, None, "null", None),
    (4, "", "aa", "empty", 0),
    (5, " \n\t\n", "aa", "blank", 4),
    (6, "\n".join(text(n, 5) for n in range(100, 20_100)), None, "long", 1),
    (7, "ka" * 50_000, "aa", "one word", 1),
    (None, None, None, None, None),
]
CONFLICTING_COLUMNS = (
    "document digest row key line leaf dropped edits tokens template place windows cut labels "
    "n_lines bad changed fingerprint shard _salt _input_0 a.b"
).split()
RESULT_COLUMNS = (
    "Kept n_words score spans contaminated n_dropped_lines length offset".split()
)

OPERATORS = {
    "lines": lambda spark, docs_df, data_dir: drop_recurring_lines(docs_df),
    "personal": lambda spark, docs_df, data_dir: redact_personal_data(docs_df),
    "passages": lambda spark, docs_df, data_dir: remove_repeated_passages(docs_df),
    "groups": lambda spark, docs_df, data_dir: find_near_duplicate_groups(docs_df),
    "languages": lambda spark, docs_df, data_dir: identify_languages(
        docs_df, fit_language_model(docs_df)
    ),
    "quality": lambda spark, docs_df, data_dir: evaluate_quality(
        docs_df, fit_quality_rules(docs_df, tables.read(spark, data_dir, "labels"))
    ),
    "leaks": lambda spark, docs_df, data_dir: flag_contamination(
        docs_df, tables.read(spark, data_dir, "benchmark")
    ),
}
STEPS = OPERATORS | dict(STAGES)


@pytest.fixture(scope="module")
def outcomes(spark, small_data):
    """Return futures of each step's dtypes and rows, for both edge-case and empty input."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS + RESULT_COLUMNS}
    edge_case_df = materialize(
        create_local_df(spark, EDGE_CASE_ROWS, SCHEMA)
        .withColumns(extra_columns)
        .coalesce(2),
        "odd",
    )
    inputs = {"odd": edge_case_df, "empty": materialize(edge_case_df.limit(0), "empty")}

    def run_step(step, docs_df):
        result_df = step(spark, docs_df, small_data)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            (step_name, input_name): pool.submit(partial(run_step, step, docs_df))
            for step_name, step in STEPS.items()
            for input_name, docs_df in inputs.items()
        }


def get_results_by_source(outcomes, step_name, *columns):
    return {
        row.source: tuple(row[c] for c in columns)
        for row in outcomes[step_name, "odd"].result()[1]
    }


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_output_with_same_schema(outcomes, name):
    assert outcomes[name, "empty"].result() == (outcomes[name, "odd"].result()[0], [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_all_rows_and_columns(outcomes, name):
    dtypes, results = outcomes[name, "odd"].result()
    assert len({column.lower() for column, _ in dtypes}) == len(dtypes)
    assert sorted(str(row.source) for row in results) == sorted(
        str(row[3]) for row in EDGE_CASE_ROWS
    )
    assert all(
        row[column] == column for row in results for column in CONFLICTING_COLUMNS
    )
    first, second = (row for row in results if row.source == "repeated")
    assert first == second
    expected = {row[3]: (row[1],) for row in EDGE_CASE_ROWS} | (
        {"tie": ("",)} if name == "passages" else {}
    )
    assert get_results_by_source(outcomes, name, "text") == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("lines", {"n_dropped_lines": 0}),
        ("personal", {"spans": []}),
        ("passages", {"n_words": 0, "n_removed": 0}),
        ("groups", {"n_shingles": 0, "kept": True}),
        ("languages", {"lang_pred": "und", "score": 0, "lang_spans": []}),
        ("quality", {"n_words": 0, "n_dup_lines": 0, "kept": False}),
        ("leaks", {"contaminated": False, "item_ids": []}),
    ],
)
def test_null_and_blank_texts_return_default_values(outcomes, name, expected):
    results = get_results_by_source(outcomes, name, *expected)
    assert all(
        results[source] == tuple(expected.values())
        for source in ("null", "empty", "blank", None)
    )


def test_breaks_ties_by_lowest_id_and_leaves_null_id_ungrouped(outcomes):
    groups = get_results_by_source(outcomes, "groups", "component_id", "kept")
    assert (groups["repeated"], groups["tie"]) == ((1, True), (1, False))
    assert groups["no id"] == (None, True)


def test_long_text_is_not_truncated(outcomes):
    assert get_results_by_source(outcomes, "passages", "n_words")["long"] == (100_000,)
    assert get_results_by_source(outcomes, "quality", "n_words")["long"] == (100_000,)
    assert get_results_by_source(outcomes, "groups", "n_shingles")["long"] == (99_996,)
    spans, full_text = get_results_by_source(
        outcomes, "languages", "lang_spans", "text"
    )["long"]
    assert spans[-1].end == len(full_text)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [4, 5, 6, 9]),
        ("line_dedup", []),
        ("near_dedup", [1, 2]),
        ("decontamination", []),
    ],
)
def test_filter_stage_leaves_remaining_rows_unchanged(outcomes, name, dropped):
    expected = [
        (*row, *CONFLICTING_COLUMNS, *RESULT_COLUMNS)
        for n, row in enumerate(EDGE_CASE_ROWS)
        if n not in dropped
    ]
    actual = map(tuple, outcomes[name, "odd"].result()[1])
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_packing_emits_first_piece_for_every_row(outcomes):
    first_pieces = [
        row for row in outcomes["packing", "odd"].result()[1] if row.piece == 0
    ]
    assert sorted(str(row.doc_id) for row in first_pieces) == sorted(
        str(row[0]) for row in EDGE_CASE_ROWS
    )
    assert [row.length for row in first_pieces if row.doc_id in (3, 4)] == [1, 1]

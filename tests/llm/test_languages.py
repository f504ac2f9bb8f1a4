"""Tests for language spans on synthetic languages, and for Viterbi decoding against brute force."""

from itertools import product

import numpy as np
import pytest

from tallylake.llm.languages import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    keep_languages,
)
from tallylake.operators.frames import create_local_df
from tests.llm.support import SYLLABLES, collect_by_doc_id, make_documents_df, text
from tests.support import rows


@pytest.fixture(scope="module")
def examples(spark):
    records = [(text(n, 100, lang), lang) for lang in SYLLABLES for n in range(10)]
    records += [(None, "aa"), ("123", "digits"), ("unlabelled", None)]
    records_with_ids = [(doc_id, *record) for doc_id, record in enumerate(records)]
    return create_local_df(
        spark, records_with_ids, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, docs_per_language=8)


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 20))
    word_counts = np.array([5, 0, 7, 1, 7, 2] * 5)
    word_ids = rng.integers(0, 20, word_counts.sum())

    def score_path(path, word_ids):
        return scores[list(path), word_ids].sum() - 0.8 * np.count_nonzero(
            np.diff(path)
        )

    paths = np.split(
        viterbi_decode(scores, word_ids, word_counts, 0.8), np.cumsum(word_counts)
    )
    for path, doc_words in zip(paths, np.split(word_ids, np.cumsum(word_counts))):
        best_score = max(
            score_path(candidate, doc_words)
            for candidate in product(range(3), repeat=len(doc_words))
        )
        assert score_path(path, doc_words) == pytest.approx(best_score)


def test_creates_span_for_foreign_passage_but_not_loanword(spark, model):
    parts = [f" 🚚 {text(50, 60, 'aa')} ", f"{text(51, 9, 'gr')}\n", text(52, 12, "cc")]
    loanword_text = f"{text(53, 20, 'bb')} kati {text(54, 20, 'bb').upper()}"
    results = collect_by_doc_id(
        identify_languages(
            make_documents_df(spark, ["".join(parts), loanword_text]), model
        )
    )
    spans = [
        (results[0].text[span.start : span.end], span.lang)
        for span in results[0].lang_spans
    ]
    assert spans == list(zip(parts, ["aa", "gr", "cc"]))
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (results[0].lang_pred, results[0].score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert [tuple(span) for span in results[1].lang_spans] == [
        (0, len(loanword_text), "bb")
    ]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    texts = ["ψυχή", "xyz", "привет", "12 + 3", " ", None]
    results = collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert model.languages == ("aa", "bb", "cc", "gr")
    assert (results[0].lang_pred, results[0].score) == ("gr", 1)
    assert results[1].lang_pred != "gr" and 0 < results[1].score < 0.9
    assert (results[2].lang_pred, results[2].score) == ("aa", 0)
    assert {(results[n].lang_pred, results[n].score) for n in (3, 4, 5)} == {("und", 0)}


def test_filters_documents_by_dominant_language(spark, model):
    mixed_text = " ".join(text(1, 30, lang) for lang in SYLLABLES)
    docs_df = make_documents_df(
        spark, [text(60, 5, "aa"), text(61, 5, "bb"), mixed_text, "привет", "1", None]
    )
    assert rows(keep_languages(docs_df, model), "doc_id") == [(0,), (1,)]
    assert rows(keep_languages(docs_df, model, ["bb"]), "doc_id") == [(1,)]


def test_empty_model_does_not_identify_or_filter_by_language(spark, examples):
    empty_model = fit_language_model(examples.filter("lang IS NULL"))
    docs_df = make_documents_df(spark, ["kaki", "1"])
    assert (
        rows(identify_languages(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows(keep_languages(docs_df, empty_model)) == [(0, "kaki")]

"""Test passage deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tallylake.llm.repeated_passages import difference_cover, remove_repeated_passages
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    split_words,
)


def deduplicate_by_brute_force(texts, window):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def assert_matches_reference(spark, texts, window, period):
    actual = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts), window, period)
    )
    expected = deduplicate_by_brute_force(texts, window)
    assert {doc_id: split_words(row.text) for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert (
            row.n_words
            == len(split_words(texts[doc_id]))
            == row.n_removed + len(expected[doc_id])
        )
    return actual


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_aligns_any_two_positions(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for shift in range(period):
        assert any((position + shift) % period in cover for position in cover)


def test_detects_single_window_passage_at_every_offset_pair(spark):
    texts = {}
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generate_words(31 * first_offset + second_offset, 50)
            for offset in (first_offset, second_offset):
                texts[len(texts)] = " ".join([f"own{len(texts)}"] * offset + passage)
    texts[-1] = " ".join(passage[1:])
    actual = assert_matches_reference(spark, texts, window=50, period=31)
    assert sum(row.n_removed for row in actual.values()) == 31 * 31 * 50


@pytest.mark.parametrize(("window", "period"), [(1, 31), (7, 7), (10, 7)])
def test_overlapping_and_random_repeats_are_matched_against_original_text(
    spark, window, period
):
    rng = random.Random(window)
    texts = {
        n: "".join(
            rng.choice("aé") + rng.choice([" ", "\n", "\t "]) for _ in range(n % 40)
        )
        for n in rng.sample(range(-500, 500), 120)
    }
    assert_matches_reference(spark, texts, window, period)


def test_deduplication_preserves_whitespace_and_is_case_sensitive(spark):
    texts = ["a b c a b c", " x\n\na  b\tc y\u00a0z \n", "A b c", "a b c", None, ""]
    actual = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts), window=3), "text"
    )
    assert actual == {
        0: "a b c a b c",
        1: " x\n\ny\u00a0z \n",
        2: "A b c",
        3: "",
        4: None,
        5: "",
    }

"""Tests for boilerplate line detection. All names and addresses are synthetic."""

import pytest

from tallylake.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.llm.support import collect_by_doc_id, make_documents_df, text
from tests.support import rows

TREE = TemplateTree(min_documents=4)


def make_content_lines(doc_id):
    return [
        f" {text(doc_id, 12)} ",
        "",
        f"It is {text(100 + doc_id, 6)}",
        f"It was a {text(200 + doc_id, 1)}{'z' * doc_id}",
        f"Total {doc_id} {doc_id + 1} {doc_id + 2}",
        *["Only in three documents"] * (3 * (doc_id < 3)),
    ]


def make_boilerplate_lines(doc_id):
    return [
        "All rights\treserved.\r" if doc_id % 2 else "  All  rights reserved.",
        f"Page {doc_id} of 99",
        f"Posted by {text(300 + doc_id, 1)}{'z' * doc_id} in the forum {text(400 + doc_id, 1)}",
        f"user{'x' * doc_id}@example.com wrote this at https://example.com/{'x' * doc_id}",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    lines = [
        make_boilerplate_lines(n)[:2]
        + make_content_lines(n)
        + make_boilerplate_lines(n)[2:]
        for n in range(30)
    ]
    return make_documents_df(spark, [*map("\n".join, lines), "Page 1 of 2", None])


def test_replaces_variable_fields_with_wildcards(docs):
    assert rows(TREE.recurring_lines(docs).groupBy("template").count()) == [
        ("<*> wrote this at <*>", 30),
        ("All rights reserved.", 30),
        ("Page <*> of <*>", 31),
        ("Posted by <*> in the forum <*>", 30),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_only_recurring_lines(docs, keep_first):
    results = collect_by_doc_id(drop_recurring_lines(docs, TREE, keep_first))
    expected = {n: ("\n".join(make_content_lines(n)), 4) for n in range(30)} | {
        30: ("", 1),
        31: (None, 0),
    }
    if keep_first:
        expected[0] = (collect_by_doc_id(docs, "text")[0], 0)
    assert {
        n: (row.text, row.n_dropped_lines) for n, row in results.items()
    } == expected


def test_tokenizes_all_whitespace_consistently(spark):
    separators = [" ", "  ", "\t", "\v", "\f", "\r", " \t "]
    docs_df = make_documents_df(
        spark, [f"{s}\n{s}Back{s}to the{s}top{s}" for s in separators]
    )
    actual = rows(TREE.recurring_lines(docs_df), "line_no", "template")
    assert actual == [(1, "Back to the top")] * len(separators)


def test_stop_words_in_large_leaf_do_not_form_template(spark):
    stop_words = "of the and to in a is for on as by at".split()
    texts = [
        f"It is {a} {b} {text(f'{a}{b}{n}', 3)}"
        for a in stop_words
        for b in stop_words
        for n in range(5)
    ]
    assert rows(TREE.recurring_lines(make_documents_df(spark, texts))) == []


def field(prefix, suffix_length):
    return prefix + "z" * suffix_length


def test_finds_template_with_low_relative_frequency_in_leaf(spark):
    texts = [
        f"Posted by {field('a', n)} in the forum {field('b', n)}" for n in range(20)
    ]
    texts += ["Posted by our staff with kind permission"] * 200
    texts += [f"Posted by {text(n, 5)}" for n in range(200)]
    assert rows(
        TREE.recurring_lines(make_documents_df(spark, texts))
        .groupBy("template")
        .count()
    ) == [
        ("Posted by <*> in the forum <*>", 20),
        ("Posted by our staff with kind permission", 200),
    ]


def test_finds_equally_frequent_templates_in_one_leaf(spark):
    events = [
        "logged in",
        "signed out",
        "left early",
        "came back",
        "was banned",
        "wrote again",
    ]
    texts = [
        f"2024-05-01 10:{n:02} {field(event[:3], n)} {event}"
        for event in events
        for n in range(12)
    ]
    actual = rows(
        TREE.recurring_lines(make_documents_df(spark, texts))
        .groupBy("template")
        .count()
    )
    assert actual == [(f"<*> <*> <*> {event}", 12) for event in sorted(events)]


def test_finds_template_sharing_all_tokens_with_more_frequent_templates(spark):
    counts = {"mail from": 40, "post to": 40, "mail to": 5}
    texts = [
        f"Sent by {phrase} {field(phrase[::3], n)}"
        for phrase in counts
        for n in range(counts[phrase])
    ]
    texts += [f"Sent by {text(n, 3)}" for n in range(300)]
    actual = rows(
        TREE.recurring_lines(make_documents_df(spark, texts))
        .groupBy("template")
        .count()
    )
    assert dict(actual) == {f"Sent by {phrase} <*>": n for phrase, n in counts.items()}

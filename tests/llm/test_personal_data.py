"""Tests for detecting and redacting identifiers and quasi-identifiers. All PII is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm.identifiers import find_identifier_spans
from tallylake.llm.personal_data import RedactionPolicy, redact_personal_data
from tests.llm.support import collect_by_doc_id, make_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(n * (1 + i % 2), 10))
        for i, n in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_spans_with_python(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans_with_spark(spark, texts):
    docs = collect_by_doc_id(
        make_documents_df(spark, texts).withColumn(
            "spans", find_identifier_spans(F.col("text"))
        )
    )
    return [
        [(s.kind, s.start, s.end) for s in docs[n].spans] for n in range(len(texts))
    ]


def test_identifier_spans_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [
        *"a_@.-+( \n🚚é0",
        "12",
        "255.",
        "256.",
        "007.",
        "1.2.3.4",
        "a@b.c",
        "+49 30",
        "4111",
    ]
    fragments += ["4111 1111-1111 1111", "0000 ", "123456", "99999999999"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    texts += [None, "a@b.c_d@e.f", "+000000000000@1.2.3.4"]
    expected = [find_spans_with_python(text) for text in texts]
    assert find_spans_with_spark(spark, texts) == expected
    assert {span[0] for spans in expected for span in spans} == set(
        REFERENCE_PII_PATTERNS
    )


def test_redaction_scales_to_long_runs_and_many_identifiers(spark):
    texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "é a@b.c" * 50_000,
    ]
    redacted = collect_by_doc_id(redact_personal_data(make_documents_df(spark, texts)))
    assert [len(redacted[n].spans) for n in range(5)] == [0, 0, 0, 1, 50_000]
    assert redacted[4].text == "é [EMAIL]" * 50_000


@pytest.fixture(scope="module")
def letters():
    signed_texts = [
        f"\ufeff🚚 note{n} from Quill Zabor of 48151, QZ@example.org" for n in range(4)
    ]
    clean_texts = [f"note{n} from quiet of 48{n:03}" for n in range(60)]
    duplicates = ["Lone writer, lone@example.net"] * 5
    return [
        *signed_texts,
        "Zabor sells insulin",
        *clean_texts,
        *duplicates,
        "+000000000000@1.2.3.4 ok",
        None,
    ]


def test_quasi_identifiers_are_generalised_with_removal_as_fallback(spark, letters):
    redacted = collect_by_doc_id(
        redact_personal_data(make_documents_df(spark, letters))
    )
    assert redacted[0].text == "\ufeff🚚 note0 from q*  of 48*, [EMAIL]"
    assert [(s.kind, letters[0][s.start : s.end]) for s in redacted[0].spans] == [
        ("generalised", "Quill"),
        ("removed", "Zabor"),
        ("generalised", "48151"),
        ("email", "QZ@example.org"),
    ]
    assert all(
        redacted[n].text == letters[n] and redacted[n].spans == []
        for n in [*range(4, 65), 71]
    )
    assert redacted[65].text == " , [EMAIL]"
    assert redacted[70].text == "[EMAIL][PHONE][CARD][IP] ok"


def test_redacts_names_near_rare_identifiers_but_keeps_distant_singleton_terms(spark):
    filler = "please write to our quiet zone by mail or visit us " * 5
    expected = {
        f"oddity {filler}Quill Zabor, a@example.org": f"oddity {filler}q* z*, [EMAIL]",
        f"+49 30 1234 5678 or Mirt {filler}plonk": f"[PHONE] or m* {filler}plonk",
        "write to Vosk, b@example.org": "write to v*, [EMAIL]",
        "mail Vosk, b@example.org": "mail v*, [EMAIL]",
    }
    texts = [*expected, *(f"{filler}note{n}" for n in range(300))]
    redacted = collect_by_doc_id(
        redact_personal_data(make_documents_df(spark, texts)), "text"
    )
    assert [redacted[n] for n in range(len(texts))] == [
        expected.get(text, text) for text in texts
    ]


def test_policy_supports_protected_terms_and_corpus_wide_redaction(spark, letters):
    policy = RedactionPolicy(
        protected_terms=("Insulin",),
        generalise=lambda term: F.lit("something"),
        everywhere=True,
    )
    redacted = collect_by_doc_id(
        redact_personal_data(make_documents_df(spark, letters), policy), "text"
    )
    assert (redacted[4], redacted[5]) == ("something sells [PROTECTED]", letters[5])


def test_redacted_terms_match_reference_pmi_formula(spark):
    rng = random.Random(6)
    corpus = []
    for n in range(300):
        owners = {owner for owner in range(6) if rng.random() < 0.05}
        terms = {
            f"w{w}"
            for w in range(30)
            if rng.random() < (0.7 if w % 6 in owners else w / 300)
        }
        corpus.append((owners, terms | {f"own{n}"}))
    corpus += corpus[:40]

    texts = [
        " ".join([*sorted(terms), *(f"p{n}@x.y" for n in owners)])
        for owners, terms in corpus
    ]
    clean_texts = [text for text in texts if "@" not in text]
    doc_freq = Counter(term for text in set(texts) for term in text.split())
    singleton_count = sum(
        doc_freq[term] == 1 for text in clean_texts for term in text.split()
    )
    singleton_rate = singleton_count / sum(map(len, clean_texts))

    def is_quasi_identifier(owner, term):
        cooccurrences = [
            text for text in texts if f"p{owner}@" in text and term in text.split()
        ]
        distance = min(
            text.index(f"p{owner}@") - text.index(f"{term} ") - len(term)
            for text in cooccurrences
        )
        smoothing = (
            0 if len(set(cooccurrences)) >= 3 else 0.5 + singleton_rate * distance
        )
        prior = sum(owner in owners for owners, _ in corpus) / len(corpus)
        pmi = math.log(
            len(cooccurrences)
            / (sum(term in terms for _, terms in corpus) + smoothing)
            / prior
        )
        return pmi / -math.log(prior) >= 0.8

    spans_by_doc = collect_by_doc_id(
        redact_personal_data(
            make_documents_df(spark, texts), RedactionPolicy(max_disclosure=0.8)
        ),
        "spans",
    )
    for n, (owners, terms) in enumerate(corpus):
        redacted_terms = {
            texts[n][span.start : span.end]
            for span in spans_by_doc[n]
            if span.kind != "email"
        }
        assert redacted_terms == {
            term
            for term in terms
            if any(is_quasi_identifier(owner, term) for owner in owners)
        }
    assert any(
        span.kind != "email" for spans in spans_by_doc.values() for span in spans
    )

"""Helpers for building synthetic test documents."""

import random
import re

from tallylake.operators.frames import create_local_df

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "sch ung ber ein lich ver".split(),
    "cc": "ol ro lo or mo po so".split(),
    "gr": "και το να με σε".split(),
}


def generate_words(seed, num_words, language="aa"):
    """Generate a deterministic list of synthetic words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def text(seed, num_words, language="aa"):
    return " ".join(generate_words(seed, num_words, language))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts):
    """Create a DataFrame from ``texts``, a dict keyed by ID or a sequence numbered from 0."""
    records = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, records, "doc_id bigint, text string").repartition(3)


def collect_by_doc_id(df, column=None):
    """Collect the rows, or the values of one ``column``, into a dict keyed by ``doc_id``."""
    return {row.doc_id: row[column] if column else row for row in df.collect()}

"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.components import find_connected_components
from tallylake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallylake.llm.signatures import MultiIndex, iter_shingle_sets
from tallylake.operators.frames import create_local_df
from tallylake.storage import Workspace, workspace
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    text,
    split_words,
)
from tests.support import rows


def cluster_by_brute_force(texts, shingle_size):
    shingles = {}
    for doc_id, content in texts.items():
        words = [word.encode().lower() for word in split_words(content)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in shingles
    )


def apply_random_edits(words, num_edits, rng):
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"x{rng.random()}"
    return edited_words


def assert_matches_reference(spark, texts, shingle_size=4, **options):
    doc_ids = random.Random(1).sample(range(-(2**40), 2**40), len(texts))
    texts = dict(zip(doc_ids, texts))
    actual_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), shingle_size, **options
    )
    assert rows(actual_df.drop("text")) == cluster_by_brute_force(texts, shingle_size)


@pytest.mark.parametrize(
    "index", [MultiIndex(4, 6, 0), MultiIndex(5, 6, 1), MultiIndex(3, 5, 2)]
)
def test_signatures_within_radius_share_a_key_and_bound_is_tight(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 256, (3000, index.length), dtype=np.uint8)
    errors = rng.permuted(
        np.tile(np.arange(index.length) < index.radius, (3000, 1)), axis=1
    )
    assert (index.keys(signatures) == index.keys(signatures + errors)).any(axis=1).all()

    worst_case_errors = (
        np.arange(index.length) % index.chunk_symbols <= index.chunk_errors
    )
    assert worst_case_errors.sum() == index.radius + 1
    assert (index.keys(signatures) != index.keys(signatures + worst_case_errors)).all()


def test_signature_distances_follow_the_binomial_model():
    index = MultiIndex.for_similarity(0.8)
    texts = [
        " ".join(f"{n}-{w}" for w in range(start, start + 90))
        for n in range(800)
        for start in (0, 10)
    ]
    signatures = np.array(
        [list(index.signature(s)) for s in iter_shingle_sets(pa.array(texts), 1)]
    )
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.length, rel=0.03)
    assert distances.var() == pytest.approx(0.16 * index.length, rel=0.15)
    assert distances.max() <= index.radius and index.miss_probability(0.8) <= 1e-5


def test_matches_reference_for_borderline_similarity_chains_and_short_texts(spark):
    rng = random.Random(4)
    texts = [
        " ".join(apply_random_edits(generate_words(n % 5, 150), rng.randint(1, 4), rng))
        for n in range(150)
    ]
    chain_words = generate_words("chain", 100)
    for _ in range(25):
        chain_words = apply_random_edits(chain_words, 2, rng)
        texts.append(" ".join(chain_words))
    # The first pair shares 80 of 100 shingles and matches. The second shares 79 and does not.
    texts += [text("at", 103), text("at", 83), text("below", 103), text("below", 82)]
    texts += [
        "a b",
        "A\n b",
        "a b c",
        "b a",
        "É",
        "é",
        "x " * 9,
        "x " * 4,
        "x",
        "",
        " ",
        "",
        None,
    ]
    assert_matches_reference(spark, texts, tile=4)


def test_avoids_all_pairs_comparison_for_large_groups_and_common_passages(
    spark, monkeypatch
):
    rng = random.Random(5)
    original = generate_words("original", 200)
    passage = generate_words("passage", 120)
    # These near-duplicates match the original, but rarely each other.
    texts = [" ".join(apply_random_edits(original, 4, rng)) for _ in range(300)] + [
        " ".join(original)
    ] * 200
    texts += [" ".join(passage + generate_words(n, 20 + n % 40)) for n in range(300)]
    pair_counts = []
    original_store_and_count = Workspace.store_and_count

    def spy_store_and_count(self, df, label):
        stored_df, count = original_store_and_count(self, df, label)
        pair_counts.append(count * (label == "pairs"))
        return stored_df, count

    monkeypatch.setattr(Workspace, "store_and_count", spy_store_and_count)
    assert_matches_reference(spark, texts, tile=32)
    assert 300 <= sum(pair_counts) < 1200


def test_keeps_lowest_doc_id_per_group(spark):
    texts = {7: text(1, 200), 3: text(1, 199), 5: text(2, 200), 8: None, 9: None}
    docs_df = make_documents_df(spark, texts)
    assert rows(drop_near_duplicates(docs_df.union(docs_df)), "doc_id") == [
        (3,),
        (5,),
        (8,),
        (9,),
    ]


def test_finds_components_of_chain_and_star_graphs_spanning_many_tasks(spark):
    shuffled_nodes = random.Random(2).sample(range(500, 700), 200)
    edges = [*zip(range(200), range(1, 201)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(1200, leaf) for leaf in range(1000, 1200)]
    with workspace(spark, "test") as ws:
        edges_df = create_local_df(spark, edges, "a bigint, b bigint")
        actual = collect_by_doc_id(
            find_connected_components(edges_df, len(edges), ws, links_per_task=60),
            "component_id",
        )
    assert actual == {node: node // 500 * 500 for edge in edges for node in edge}

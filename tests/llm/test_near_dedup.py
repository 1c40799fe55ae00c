"""Tests for near-duplicate detection."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from fxledger.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    verification,
)
from fxledger.llm.near_dedup.candidates import rare_shingle_keys
from fxledger.llm.near_dedup.components import connected_components
from fxledger.llm.near_dedup.signatures import super_minhash
from fxledger.llm.support.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from fxledger.llm.support.documents import DOC_REF_EXPR
from fxledger.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import make_numbered_text, apply_random_edits, generate_text
from tests.support.rows import to_sorted_tuples


def signature_without_early_exit(elements, num_slots):
    signature = [2**64 - 1] * num_slots
    for element in elements:
        perm = list(range(num_slots))
        hashes = mix64(
            element + GOLDEN_GAMMA * np.arange(1, num_slots + 1, dtype=np.uint64)
        )
        for rank, hash_value in enumerate(hashes.tolist()):
            swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            signature[perm[rank]] = min(
                signature[perm[rank]], rank << 32 | hash_value & 2**32 - 1
            )
    return signature


def get_rare_keys(docs):
    keys_df = rare_shingle_keys(
        docs, materialize(docs.selectExpr(f"{DOC_REF_EXPR} AS ref")), Similarity()
    )
    keys_by_doc = defaultdict(set)
    for doc_id, key in keys_df.select("ref.id", "key").collect():
        keys_by_doc[doc_id].add(key)
    return keys_by_doc


def test_early_exit_signatures_match_full_permutations():
    offsets = lengths_to_offsets([1, 0, 2, 7, 40, 400])
    elements = np.random.default_rng(1).integers(0, 2**64, offsets[-1], np.uint64)
    expected = [
        signature_without_early_exit(elements[start:end], 24)
        for start, end in pairwise(offsets)
    ]
    assert super_minhash(elements, offsets, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (1500, 60), np.uint64)
    offsets = lengths_to_offsets([45] * len(unions))
    left, right = (
        super_minhash(subset.ravel(), offsets, 128)
        for subset in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_threshold_is_inclusive_and_matches_are_transitive(documents):
    texts = [
        make_numbered_text(0, 100),
        make_numbered_text(0, 85),
        make_numbered_text(0, 73),
        make_numbered_text(500, 100),
        make_numbered_text(500, 84),
        "",
        "",
    ]
    result_df = find_near_duplicates(documents(texts), Similarity(percent=85))
    assert [
        root for _, root in to_sorted_tuples(result_df, "doc_id", "component_id")
    ] == [0, 0, 0, 3, 4, 5, 6]


def test_oversized_candidate_groups_match_brute_force(
    documents, monkeypatch, as_if_large
):
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", 25_000)
    monkeypatch.setattr(verification, "MAX_BLOCKS", 3)
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    variant = apply_random_edits(rng, base_text, 6)
    texts = [
        apply_random_edits(
            rng, rng.choice([base_text, base_text, variant]), rng.randint(0, 7)
        )
        for _ in range(300)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(150)]
    actual = to_sorted_tuples(
        find_near_duplicates(documents(texts), Similarity(percent=85)),
        "doc_id",
        "component_id",
    )
    assert [root for _, root in actual] == brute_force.components(texts, 85)


def test_shared_boilerplate_alone_yields_no_candidates(documents):
    rng = random.Random(4)
    passage = generate_text(rng, 100)
    assert not get_rare_keys(
        documents([f"{passage} {generate_text(rng, 40)}" for _ in range(300)])
    )


def test_templated_documents_just_below_threshold_yield_no_candidates(documents):
    def make_templated_docs(unique_words):
        return documents(
            [
                f"{make_numbered_text(0, 80)} {make_numbered_text(100 * n, unique_words - 4)}"
                for n in range(1, 301)
            ]
        )

    assert not get_rare_keys(make_templated_docs(unique_words=11))
    assert len(get_rare_keys(make_templated_docs(unique_words=10))) == 300


def test_every_similar_pair_shares_a_rare_key(documents):
    rng = random.Random(6)
    base_texts = [generate_text(rng, length) for length in (6, 30, 90, 200)]
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5))
        for base_text in base_texts
        for _ in range(60)
    ]
    keys = get_rare_keys(documents(texts))
    shingle_sets = enumerate(map(brute_force.shingles, texts))
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert len(similar_pairs) > 1000 and all(
        keys[i] & keys[j] for i, j in similar_pairs
    )


def test_connected_components_on_long_paths_and_large_stars(frame):
    path = random.Random(5).sample(range(200), 200)
    edges = [*pairwise(path), *[(999, leaf) for leaf in range(500, 999)], (7000, 7000)]
    roots = to_sorted_tuples(
        connected_components(frame("node BIGINT, other BIGINT", edges))
    )
    assert roots == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 1000)
    ]


def test_keeps_one_row_per_component_and_preserves_columns(awkward, as_if_large):
    rows = sorted(
        to_sorted_tuples(awkward), key=lambda row: (row[0] is None, row[0] or 0)
    )
    roots = brute_force.components([row[1] for row in rows], 80)
    deduped_df = drop_near_duplicates(awkward)
    assert deduped_df.columns == awkward.columns
    assert sorted(to_sorted_tuples(deduped_df), key=repr) == sorted(
        (rows[root] for root in set(roots)), key=repr
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        Similarity(percent=0)

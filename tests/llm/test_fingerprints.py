"""Tests for prefix hashes and text fingerprints."""

import random
from itertools import product
from os.path import commonprefix

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fxledger.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    compare_spans,
    fingerprint_texts,
)
from tests.llm.brute_force import likeness
from tests.support.rows import to_sorted_tuples

TEXT_STRATEGY = st.text("ab\0\U0010ffff", max_size=12)


def test_fingerprint_matches_polynomial_hash_at_any_offset():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("a\0é\U0010ffff", k=length))
        for length in (0, 1, 2046, 1, 2048, 5000, 0)
    ]
    for text, fingerprint in zip(
        texts, PrefixHashes(pa.array(texts)).fingerprints().to_pylist()
    ):
        residues = [
            sum((ord(char) + 1) * pow(base, i, prime) for i, char in enumerate(text))
            % prime
            for base, prime in zip(BASES.ravel().tolist(), PRIMES.ravel().tolist())
        ]
        assert fingerprint == "".join(
            f"{value:08x}" for value in (len(text), *residues)
        )


@settings(deadline=None)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=1))
def test_prefix_suffix_similarity_matches_brute_force(pairs):
    left_hashes, right_hashes = (PrefixHashes(pa.array(texts)) for texts in zip(*pairs))
    assert left_hashes.likeness(right_hashes).tolist() == [
        likeness(*pair) for pair in pairs
    ]


def test_compare_spans_returns_equality_and_longest_common_extension(spark):
    left, right = "abra😀cadabra", "cadabra😀c"
    queries = [
        *product(range(len(left) + 1), range(len(right) + 1), (0, 1, 4)),
        (-1, 0, 0),
        (0, 99, 0),
        (None, 0, 0),
    ]
    schema = "one STRING, other STRING, asked ARRAY<STRUCT<a: INT, b: INT, n: INT>>"
    pairs_df = spark.createDataFrame(
        [(left, right, queries), (None, right, None)], schema
    )
    row_with_queries, row_without_queries = compare_spans(
        pairs_df.coalesce(1), "one", "other", "asked"
    ).collect()
    extensions = [
        (len(commonprefix([left[a:], right[b:]])), length)
        for a, b, length in queries[:-3]
    ]
    assert (
        row_with_queries.answers
        == [(common_len >= length, common_len) for common_len, length in extensions]
        + [(False, 0)] * 3
    )
    assert row_without_queries.answers == []


def test_fingerprints_are_equal_iff_texts_are_equal(awkward):
    fingerprinted_df = fingerprint_texts(awkward)
    assert fingerprinted_df.columns == awkward.columns
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in to_sorted_tuples(
            fingerprinted_df, "text", "fingerprint"
        )
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))

"""Tests for tokenization and sequence packing."""

import struct
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fxledger.llm.packing import (
    assemble_sequences,
    cut_into_pieces,
    pack_pieces,
    tokenizer_file,
)
from fxledger.llm.packing.best_fit import best_fit_decreasing, plan_placements_by_block
from tests.llm.brute_force import best_fit_fill_levels, contiguous_fill_levels
from tests.support.rows import to_sorted_tuples


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=150)
        )
    )
)
def test_histogram_best_fit_matches_per_piece_best_fit(case):
    capacity, lengths = case
    placements = [
        (step.first_sequence + sequence, step.offset + slot * step.length, step.length)
        for step in best_fit_decreasing(Counter(lengths), capacity)
        for sequence in range(step.sequences)
        for slot in range(step.each)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert contiguous_fill_levels(placements) == best_fit_fill_levels(lengths, capacity)


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**9 // length + length % 7 for length in range(1, 4097)}
    assert len(list(best_fit_decreasing(histogram, 4096))) < 10 * 4096


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    length_expr = "IF(id % 3 = 0, 7, id % 64 + 1) AS length"
    pieces_df = spark.range(5_000).selectExpr(
        "id DIV 2 AS doc_id", length_expr, "0 AS offset"
    )
    results = [
        to_sorted_tuples(pack_pieces(pieces_df.repartition(num_partitions), 64))
        for num_partitions in (1, 5)
    ]
    assert results[0] == results[1]
    fill_levels = contiguous_fill_levels(
        (sequence_id, offset, length) for _, length, offset, sequence_id in results[0]
    )
    assert fill_levels == best_fit_fill_levels(
        [length for _, length, *_ in results[0]], 64
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_sequences(awkward, vocabulary):
    docs = awkward.filter("doc_id != 1000")
    tokenizer = Tokenizer.from_file(str(tokenizer_file(vocabulary)))
    packed_df = pack_pieces(
        cut_into_pieces(docs, tokenizer_file(vocabulary), capacity=300, end_id=9), 300
    )
    sequences = dict(
        to_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored = {}
    for doc_id, start, sequence_id, offset, length in to_sorted_tuples(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        assert start == len(restored.setdefault(doc_id, []))
        restored[doc_id] += struct.unpack_from(
            f"<{length}I", sequences[sequence_id], 4 * offset
        )
    texts = to_sorted_tuples(docs, "doc_id", "text")
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        for doc_id, text in texts
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(frame("length BIGINT", [(3,), (length,)]), 10)


def test_placement_join_fanout_is_bounded_for_skewed_lengths():
    histogram = {length: 10**6 for length in range(2049, 4097)} | {7: 10**9}
    plan = list(plan_placements_by_block(histogram, 4096))
    assert len(plan) <= 2 * len(list(best_fit_decreasing(histogram, 4096)))
    assert sum(entry["stride"] for entry in plan) <= 2 * sum(histogram.values())

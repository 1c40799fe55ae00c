"""Sparse text features: hashed words and stems, and selection of the statistically significant ones."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from fxledger.llm.support.arrays import (
    GOLDEN_GAMMA,
    distinct_per_list,
    lengths_to_offsets,
    positions_in_list,
    reduce_lists,
    mix64,
)
from fxledger.llm.support.tasks import Batches, chunk_slices, map_batches
from fxledger.llm.support.text import code_points, is_letter
from fxledger.storage.scratch import materialize_with_counts

# Fixed-length prefixes act as stems, matching inflected forms even if they are absent from the training data.
STEM_LENGTHS = (4, 5)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all words and stems, with duplicates, and per-text offsets. Words are runs of letters."""
    codepoints, offsets = code_points(pc.utf8_lower(texts))
    letter_mask = is_letter(codepoints)
    follows_letter = np.roll(letter_mask, 1)
    follows_letter[offsets[:-1][np.diff(offsets) > 0]] = False
    is_word_start = letter_mask & ~follows_letter
    word_offsets = np.append(
        np.flatnonzero(is_word_start[letter_mask]), np.count_nonzero(letter_mask)
    )
    # A prefix's hash is the sum of its letters' hashes, each of which includes the letter's position in the word.
    prefix_sums = np.zeros(word_offsets[-1] + 1, np.uint64)
    np.cumsum(
        mix64(
            positions_in_list(word_offsets).view(np.uint64) * GOLDEN_GAMMA
            + codepoints[letter_mask]
        ),
        out=prefix_sums[1:],
    )
    starts, ends = word_offsets[:-1], word_offsets[1:]
    word_hashes = ~(prefix_sums[ends] - prefix_sums[starts])
    stem_hashes = [
        np.where(
            ends - starts < length,
            word_hashes,
            prefix_sums[np.minimum(starts + length, ends)] - prefix_sums[starts],
        )
        for length in STEM_LENGTHS
    ]
    terms = np.column_stack([word_hashes, *stem_hashes])
    return (
        terms.ravel().view(np.int64),
        lengths_to_offsets(reduce_lists(is_word_start, offsets, np.int64))
        * terms.shape[1],
    )


def lookup_term_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary indices of each text's distinct terms, and per-text offsets."""
    hashes, offsets = hash_terms(texts)
    vocab_indices = pc.index_in(hashes, pa.array(vocabulary))
    match_positions = (
        pc.indices_nonzero(vocab_indices.is_valid()).to_numpy().astype(np.int64)
    )
    return distinct_per_list(
        vocab_indices.drop_null().to_numpy(), np.searchsorted(match_positions, offsets)
    )[:2]


def select_significant_terms(
    examples: DataFrame, toxic_count: int, clean_count: int, limit: int
) -> np.ndarray:
    """Return up to ``limit`` terms that are significantly overrepresented in toxic examples.

    The n terms found in more than one toxic example are scored with the G statistic. If all were independent of
    the label, the maximum score would be about ``2 ln n``, so that is the significance threshold.
    """
    if not toxic_count or not clean_count:
        return np.zeros(0, np.int64)
    chunk_counts = map_batches(
        examples.select("text", "label"),
        _count_document_frequencies,
        "term bigint, toxic int, seen int",
    )
    term_counts = chunk_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    candidates, counts = materialize_with_counts(
        term_counts.filter("toxic > 1"), terms="true"
    )
    total_count = toxic_count + clean_count
    contingency_cells = [
        ("toxic", "seen", toxic_count),
        ("seen - toxic", "seen", clean_count),
        (f"{toxic_count} - toxic", f"{total_count} - seen", toxic_count),
        (f"{clean_count} - seen + toxic", f"{total_count} - seen", clean_count),
    ]
    g_statistic = " + ".join(
        f"IF({observed} = 0, 0, 2 * ({observed}) * ln(({observed}) / ({marginal}) * {total_count} / {class_size}))"
        for observed, marginal, class_size in contingency_cells
    )
    scored = candidates.filter(
        f"toxic / seen > {toxic_count} / {total_count}"
    ).selectExpr("term", f"{g_statistic} AS evidence")
    significant = scored.filter(
        col("evidence") > 2 * math.log(counts["terms"] + 1)
    ).orderBy(desc("evidence"), "term")
    return np.array([row.term for row in significant.take(limit)], np.int64)


def _count_document_frequencies(batches: Batches) -> Batches:
    """Yield each term's document frequency per chunk, in all examples (``seen``) and in toxic ones (``toxic``)."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            terms, offsets, _ = distinct_per_list(*hash_terms(batch["text"][chunk]))
            unique_terms, doc_counts = np.unique(terms, return_counts=True)
            toxic_terms = terms[
                np.repeat(batch["label"][chunk].to_numpy() > 0, np.diff(offsets))
            ]
            toxic_counts = np.bincount(
                np.searchsorted(unique_terms, toxic_terms), minlength=len(unique_terms)
            )
            yield pa.record_batch(
                {
                    "term": unique_terms,
                    "toxic": toxic_counts.astype(np.int32),
                    "seen": doc_counts.astype(np.int32),
                }
            )

"""Language-agnostic, document-level signals that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fxledger.llm.support.arrays import distinct_per_list, parent_indices, reduce_lists
from fxledger.llm.support.text import (
    CharClass,
    classify_characters,
    code_points,
    shingle_hashes,
    split_lines,
    split_words,
)

# Words up to this length are mostly function words, which are common in prose and rare in lists.
SHORT_WORD_LENGTH = 3

REPEATED_NGRAM_SIZES = (2, 5)


def compute_text_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every signal for each text. All signals are 0 for an empty text."""
    return _character_signals(texts) | _word_signals(texts) | _line_signals(texts)


def get_signal_names() -> list[str]:
    return list(compute_text_signals(pa.array([""])))


def build_signal_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_signals(texts).values()))


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _character_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    codepoints, offsets = code_points(texts)
    lengths = np.diff(offsets)
    flat_indices = parent_indices(offsets) * len(CharClass) + classify_characters(
        codepoints
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * len(CharClass)).reshape(
        len(texts), len(CharClass)
    )
    return {"characters": lengths} | {
        f"{char_class.name.lower()}_share": _share(counts[:, char_class], lengths)
        for char_class in CharClass
    }


def _word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_counts = np.diff(words.offsets)

    def mean_per_text(per_distinct_word: np.ndarray) -> np.ndarray:
        return _share(
            reduce_lists(per_distinct_word[words.codes], words.offsets, np.int64),
            word_counts,
        )

    lengths = pc.utf8_length(words.distinct).to_numpy().astype(np.int64)
    mean_length = mean_per_text(lengths)
    _, distinct_offsets, frequencies = distinct_per_list(words.codes, words.offsets)
    distinct_counts = np.diff(distinct_offsets)
    signals = {
        "words": word_counts,
        "word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(mean_per_text(lengths**2) - mean_length**2, 0)
        ),
        "short_word_share": mean_per_text(lengths <= SHORT_WORD_LENGTH),
        "plain_word_share": mean_per_text(
            pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
        ),
        "distinct_word_share": _share(distinct_counts, word_counts),
        # Log type-token ratio. Unlike distinct_word_share, it barely decreases with text length.
        "vocabulary_growth": np.log1p(distinct_counts)
        / np.log1p(np.maximum(word_counts, 1)),
        "top_word_share": _share(
            reduce_lists(frequencies, distinct_offsets, np.int64, np.maximum),
            word_counts,
        ),
    }
    for ngram_size in REPEATED_NGRAM_SIZES:
        ngram_hashes, offsets = shingle_hashes(
            words.codes.astype(np.uint64), words.offsets, ngram_size
        )
        signals[f"repeated_{ngram_size}_word_share"] = _duplicate_fraction(
            ngram_hashes, offsets
        )
    return signals


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_lines(texts)
    return {"repeated_line_share": _duplicate_fraction(lines.codes, lines.offsets)}


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return _share(counts - np.diff(distinct_per_list(values, offsets)[1]), counts)

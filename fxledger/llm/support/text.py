"""Convert batches of non-null texts to flat arrays of bytes, code points or words."""

import sys
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fxledger.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    positions_in_list,
    reduce_lists,
    mix64,
)


class CharClass(IntEnum):
    """Character classes. Caseless letters count as lowercase."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    LINE_BREAK = 4
    FULL_STOP = 5
    COMMA = 6
    SYMBOL = 7


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_alpha = np.strings.isalpha(characters)
    table = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    table[is_alpha] = CharClass.LOWER
    table[is_alpha & np.strings.isupper(characters)] = CharClass.UPPER
    table[np.strings.isdecimal(characters)] = CharClass.DIGIT
    table[np.strings.isspace(characters)] = CharClass.SPACE
    table[[ord("\n"), ord("."), ord(",")]] = (
        CharClass.LINE_BREAK,
        CharClass.FULL_STOP,
        CharClass.COMMA,
    )
    return table


def classify_characters(codepoints: np.ndarray) -> np.ndarray:
    return _char_class_table().take(codepoints)


def is_letter(codepoints: np.ndarray) -> np.ndarray:
    return classify_characters(codepoints) <= CharClass.UPPER.value


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the offsets of its values."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, binary_values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets of each text."""
    joined = str(raw_bytes(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class EncodedSegments:
    """The dictionary-encoded words or lines of a batch of texts. ``codes`` are indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment that is stable across batches."""
        values = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))[
            self.codes
        ]


def _encode_non_empty_segments(segment_lists: pa.ListArray) -> EncodedSegments:
    segments = segment_lists.flatten()
    non_empty = pc.binary_length(segments).to_numpy() > 0
    encoded = segments.filter(non_empty).dictionary_encode()
    counts = reduce_lists(non_empty, segment_lists.offsets.to_numpy(), np.int64)
    return EncodedSegments(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def split_words(texts: pa.Array) -> EncodedSegments:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    return _encode_non_empty_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> EncodedSegments:
    return _encode_non_empty_segments(pc.split_pattern(texts, "\n"))


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``width`` words, and the offsets of each text's shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    lengths = np.diff(offsets)
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingle_offsets = lengths_to_offsets(shingle_counts)
    starts = np.repeat(offsets[:-1], shingle_counts) + positions_in_list(
        shingle_offsets
    )
    available_words = np.repeat(lengths, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        updated_hashes = mix64(
            hashes + GOLDEN_GAMMA + words.take(starts + position, mode="clip")
        )
        hashes = np.where(position < available_words, updated_hashes, hashes)
    return hashes, shingle_offsets

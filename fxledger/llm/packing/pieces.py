"""Tokenize documents and split their token ids into pieces that fit in a sequence."""

import os
from array import array
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fxledger.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
)
from fxledger.llm.support.documents import TEXT_EXPR
from fxledger.llm.support.tasks import Batches, chunk_slices, map_batches
from fxledger.llm.support.text import EncodedSegments, raw_bytes, split_words

TOKEN_ID_BYTES = 4

# Number of words whose token ids each worker caches, using about 20 MB.
WORD_CACHE_SIZE = 600_000

# Larger chunks have a higher share of repeated words, which are encoded only once.
_CHUNK_BYTES = 1 << 20

# The tokenizer needs about 1 KB of memory per word in a batch.
_ENCODE_BATCH_SIZE = 500

_PUNCTUATION = ".,;:!?#$%&*"
_IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_letters, _PUNCTUATION)
)

_PROBE_TEXT = (
    " It's 12 o'clock,\tNAÏVE  words.\r\n\nOne\x0bmore\x0cline "
    + "word".join(_PUNCTUATION)
    + " end!!"
)
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    ``end_id`` is appended to each document's tokens, so a null or empty text yields one piece with one id. A document
    longer than ``capacity`` is split into full pieces and a remainder. Token ids are little-endian unsigned 32-bit
    integers. Each row is a separate document, regardless of its id. Only the driver needs to read ``tokenizer_path``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    return map_batches(
        texts_df,
        partial(_tokenize_and_split, definition, capacity, end_id),
        _PIECE_SCHEMA,
    )


def _pre_tokenize(texts: pa.Array) -> EncodedSegments:
    """Split on whitespace, and between a letter and a punctuation mark to greatly reduce the distinct word count."""
    data, offsets = raw_bytes(texts)
    split_points = (
        np.flatnonzero(_IS_LETTER.take(data[:-1]) & _IS_MARK.take(data[1:])) + 1
    )
    spaced_data = np.insert(data, split_points, ord(" "))
    shifted_offsets = (offsets + np.searchsorted(split_points, offsets)).astype(
        np.int32
    )
    return split_words(
        pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(shifted_offsets), pa.py_buffer(spaced_data)
        )
    )


class Encoder:
    """Text encoder that caches token ids per word if word-level and full-text encoding agree on a probe text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        words = _pre_tokenize(probe)
        ids_per_word = self._encode(words.distinct.take(words.codes)).to_pylist()
        self._by_word = [b"".join(ids_per_word)] == self._encode(probe).to_pylist()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids = (
            array("I", encoding.ids).tobytes()
            for batch in batched(
                texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(ids, pa.binary(), size=len(texts))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. Frequent words appear early, so a full cache needs no eviction."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            [cache_misses, self._encode(cache_misses)], schema=self._known.schema
        )
        if len(self._known) < WORD_CACHE_SIZE:
            self._known = pa.concat_tables([self._known, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and their offsets."""
        if self._by_word:
            words = _pre_tokenize(texts)
            data, word_offsets = raw_bytes(
                self._look_up(words.distinct).take(words.codes)
            )
            offsets = word_offsets[words.offsets]
        else:
            data, offsets = raw_bytes(self._encode(texts))
        return data.view(np.uint32), offsets // TOKEN_ID_BYTES


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    # Each task gets one core, so stop the tokenizer from starting a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition)
    # Release parsing memory, which far exceeds what the loaded vocabulary needs.
    pa.system_memory_pool().release_unused()
    return encoder


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in batches:
        encoder = _get_worker_encoder(definition.value)
        for chunk in chunk_slices(batch["text"], limit=_CHUNK_BYTES):
            tokens, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(tokens, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = parent_indices(piece_offsets)
            piece_indices = positions_in_list(piece_offsets)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(
                    (lengths_to_offsets(lengths) * TOKEN_ID_BYTES).astype(np.int32)
                ),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

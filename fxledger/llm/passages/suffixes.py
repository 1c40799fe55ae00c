"""Suffix sampling with minimizers (Grabowski and Raniszewski, 2015).

A window's anchor is the position whose next ``HEAD_BYTES`` bytes, its **head**, have the smallest hash. Ties are broken
by the leftmost position.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from fxledger.llm.support.arrays import GOLDEN_GAMMA, run_offsets, mix64
from fxledger.llm.support.documents import RAW_TEXT_EXPR, DOC_REF_EXPR, DOC_REF_TYPE
from fxledger.llm.support.tasks import Batches, map_batches
from fxledger.llm.support.text import raw_bytes

HEAD_BYTES = 32

# Number of windows processed per block, chosen so that their hashes stay in the CPU cache.
_BLOCK_SIZE = 1 << 16
_BLOCKS_PER_BATCH = 16

_POSITION_MASK = np.uint64(2**24 - 1)

_SUFFIX_SCHEMA = f"head binary, ref {DOC_REF_TYPE}, digest bigint, start int, windows int, lead int, copies bigint"


def sample_suffixes(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per anchor, with its ``head``, its document's ``ref``, and its passage.

    A passage is described by a 64-bit ``digest``, its number of ``windows``, and its byte offset ``start``, which is
    ``lead`` bytes before the anchor. Consecutive identical passages, as in periodic text, are collapsed into one row and
    counted in ``copies``.
    """
    if window < HEAD_BYTES:
        raise ValueError(f"a repeat must be at least {HEAD_BYTES} bytes long")
    texts = docs.selectExpr(
        f"{DOC_REF_EXPR} AS ref", f"binary({RAW_TEXT_EXPR}) AS text"
    )
    return map_batches(texts, partial(_sample_suffix_batches, window), _SUFFIX_SCHEMA)


def _select_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor position of each window in ``data``."""
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    width = 8
    while width < HEAD_BYTES:
        hashes = (
            hashes[:-width] * np.uint64(2 * width + 1) ^ hashes[width:]
        ) * GOLDEN_GAMMA
        width *= 2
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    heads_per_window = window - HEAD_BYTES + 1
    while step := min(width, heads_per_window - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return (minimizers & _POSITION_MASK).view(np.int64)


def _sample_suffix_batches(window: int, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = raw_bytes(batch["text"])
        block_starts = range(0, len(data) - window + 1, _BLOCK_SIZE)
        for block_index in range(0, len(block_starts), _BLOCKS_PER_BATCH):
            chunk = block_starts[block_index : block_index + _BLOCKS_PER_BATCH]
            anchors = np.concatenate(
                [
                    start
                    + _select_anchors(
                        data[start : start + _BLOCK_SIZE + window - 1], window
                    )
                    for start in chunk
                ]
            )
            run_bounds = run_offsets(anchors)
            yield _build_suffix_batch(
                batch["ref"],
                data,
                offsets,
                anchors[run_bounds[:-1]],
                chunk.start + run_bounds,
                window,
            )


def _build_suffix_batch(
    refs: pa.Array,
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    run_bounds: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build suffix rows from anchors and their runs of windows, excluding windows that cross a document boundary."""
    doc_indices = np.searchsorted(offsets, anchors, side="right") - 1
    starts = np.maximum(run_bounds[:-1], offsets[doc_indices])
    ends = np.minimum(run_bounds[1:] + window - 1, offsets[doc_indices + 1])
    anchors, doc_indices, starts, ends = (
        column[ends - starts >= window]
        for column in (anchors, doc_indices, starts, ends)
    )

    content = memoryview(data)
    passages = (
        content[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    digests = np.fromiter(map(xxh3_64_intdigest, passages), np.uint64, len(starts))
    repeat_bounds = run_offsets(digests, doc_indices)
    anchors, doc_indices, starts, ends, digests = (
        column[repeat_bounds[:-1]]
        for column in (anchors, doc_indices, starts, ends, digests)
    )

    heads = pa.py_buffer(sliding_window_view(data, HEAD_BYTES)[anchors].tobytes())
    return pa.record_batch(
        {
            "head": pa.Array.from_buffers(
                pa.binary(HEAD_BYTES), len(anchors), [None, heads]
            ).cast(pa.binary()),
            "ref": refs.take(doc_indices),
            "digest": digests.view(np.int64),
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "windows": (ends - starts - window + 1).astype(np.int32),
            "lead": (anchors - starts).astype(np.int32),
            "copies": np.diff(repeat_bounds),
        }
    )

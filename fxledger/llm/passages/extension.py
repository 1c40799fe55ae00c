"""Extend suffix matches on a shared head to the exact windows that are duplicated.

Every window of a matched passage is a candidate duplicate. A passage that occurs more than once, by head and digest,
needs no verification; this covers the interior of every long repeat. Where distinct passages share a head, as at the
ends of a repeat, their bytes are fetched and compared, and the unique windows are subtracted from the candidates. Since
the comparison only reports unique windows, duplicates can be collapsed into a count at every step.

Passages are compared in groups keyed by **seed**, initially the hash of their head. A group too large for one task is
split: its passages are cut into shorter runs of windows, which share more bytes, and those bytes determine the new
seed. The final fallback is single windows, where identical windows are deduplicated into one row.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, expr, struct

from fxledger.llm.passages.suffixes import HEAD_BYTES
from fxledger.llm.support.arrays import parent_indices, find_true_runs
from fxledger.llm.support.documents import DOC_REF_TYPE, join_texts
from fxledger.llm.support.screening import bloom_filter_join
from fxledger.llm.support.tasks import Batches, map_batches, rebatch_by_group
from fxledger.llm.support.text import raw_bytes
from fxledger.operators.combine import lookup, union_all
from fxledger.storage.scratch import materialize, materialize_with_counts

# Maximum number of distinct passages that a task compares within one group.
MAX_GROUP = 4_096


def repeated_spans(docs: DataFrame, matches: DataFrame, window: int) -> DataFrame:
    """Return the ``ref`` and maximal repeated ``spans`` (``start``, ``end``) of each document that has repeats."""
    groups = _split_oversized_groups(
        _find_ambiguous_passages(docs, matches, window), window
    )
    sorted_groups = groups.repartition("seed").sortWithinPartitions("seed")
    unique_runs = map_batches(
        sorted_groups,
        partial(_find_unique_window_runs, window),
        f"ref {DOC_REF_TYPE}, start bigint, end bigint",
    )
    candidate_runs = matches.selectExpr(
        "ref", "bigint(start)", "start + windows * copies AS end"
    )

    # The deltas of adjacent runs of windows cancel out, leaving only the boundaries of the repeats.
    signed_runs = candidate_runs.selectExpr("*", "1 AS sign").union(
        unique_runs.selectExpr("*", "-1 AS sign")
    )
    deltas = signed_runs.selectExpr(
        "ref", "stack(2, start, sign, end, -sign) AS (at, change)"
    )
    boundaries = (
        deltas.groupBy("ref", "at")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    doc_boundaries = boundaries.groupBy("ref").agg(
        expr("sort_array(collect_list(at)) AS borders")
    )
    # A run of n windows covers ``n + window - 1`` bytes, so it may touch or overlap the next run and merge with it.
    is_span_start = (
        f"(at, i) -> i % 2 = 0 AND (i = 0 OR at >= get(borders, i - 1) + {window})"
    )
    is_span_end = f"(at, i) -> i % 2 = 1 AND (i = size(borders) - 1 OR get(borders, i + 1) >= at + {window})"
    to_span = (
        f"(first, last) -> struct(int(first) AS start, int(last + {window - 1}) AS end)"
    )
    return doc_boundaries.selectExpr(
        "ref",
        f"zip_with(filter(borders, {is_span_start}), filter(borders, {is_span_end}), {to_span}) AS spans",
    )


def _find_ambiguous_passages(
    docs: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    """Return the distinct passages, with ``bytes``, of heads that have several, at least one of which occurs once."""
    passages = materialize(
        _deduplicate_with_counts(matches, "seed", "digest").drop("digest")
    )
    head_stats = passages.groupBy("seed").agg(
        expr("count(*) AS rivals"), expr("min(copies) AS fewest")
    )
    ambiguous = bloom_filter_join(
        passages,
        materialize(head_stats.filter("rivals > 1 AND fewest = 1")),
        "seed",
        "rivals",
    )
    passage_list = expr(
        "collect_list(struct(seed, copies, start, windows, lead)) AS asked"
    )
    texts = join_texts(docs, materialize(ambiguous.groupBy("ref").agg(passage_list)))
    exploded = texts.selectExpr("ref", "binary(text) AS content", "asked").selectExpr(
        "ref", "content", "inline(asked)"
    )
    return exploded.withColumn(
        "bytes", expr(f"substring(content, start + 1, windows + {window - 1})")
    ).drop("content")


def _deduplicate_with_counts(rows: DataFrame, *key: str) -> DataFrame:
    """Keep one arbitrary row per key, with ``copies`` summed over all rows with that key."""
    value_columns = [name for name in rows.columns if name not in (*key, "copies")]
    aggregated = rows.groupBy(*key).agg(
        F.sum("copies").alias("copies"), any_value(struct(*value_columns)).alias("any")
    )
    return aggregated.select(*key, "copies", "any.*")


def _split_oversized_groups(passages: DataFrame, window: int) -> DataFrame:
    """Regroup the same windows so that no seed has more than ``MAX_GROUP`` rows."""
    within_limit_dfs = []
    for stride in (math.isqrt(window - HEAD_BYTES + 1), 1):
        passages = materialize(passages)
        group_sizes = passages.groupBy("seed").count()
        oversized_seeds, counts = materialize_with_counts(
            group_sizes.filter(f"count > {MAX_GROUP}").select("seed"), seeds="true"
        )
        if not counts["seeds"]:
            break
        within_limit_dfs.append(
            lookup(passages, oversized_seeds, ["seed"], "left_anti")
        )
        passages = _split_into_bands(
            lookup(passages, oversized_seeds, ["seed"], "left_semi"), stride, window
        )
    return union_all([*within_limit_dfs, passages])


def _split_into_bands(passages: DataFrame, stride: int, window: int) -> DataFrame:
    """Split passages into bands: runs of windows with the same distance to the anchor, integer-divided by ``stride``."""
    bands = passages.selectExpr(
        "*",
        f"explode(sequence((lead - windows + 1) DIV {stride}, lead DIV {stride})) AS band",
    )
    bounded = bands.selectExpr(
        "*",
        f"int(band * {stride}) AS nearest",
        f"int(least(band * {stride} + {stride - 1}, {window - HEAD_BYTES})) AS farthest",
    ).selectExpr(
        "*",
        "least(lead, farthest) AS first",
        "greatest(lead - windows + 1, nearest) AS last",
    )
    shared_bytes_expr = (
        f"substring(bytes, lead - nearest + 1, {window} - farthest + nearest)"
    )
    segments = bounded.selectExpr(
        f"xxhash64({stride}, band, {shared_bytes_expr}) AS seed",
        "copies",
        "ref",
        "start + lead - first AS start",
        "first - last + 1 AS windows",
        "first AS lead",
        f"substring(bytes, lead - first + 1, first - last + {window}) AS bytes",
    )
    return _deduplicate_with_counts(segments, "seed", "bytes")


def _find_unique_window_runs(window: int, batches: Batches) -> Batches:
    """Yield the runs of windows that occur exactly once.

    Passages are aligned at their anchors. Two windows are equal if they start at the same distance before the anchor,
    and both the suffixes at the anchor and the reversed prefixes before it match up to the window's bounds.
    """
    max_lead = window - HEAD_BYTES
    distances = np.arange(max_lead, -1, -1)[:, None]
    for rows, group_offsets in rebatch_by_group(batches, "seed", "bytes"):
        start, windows, lead, copies = (
            rows[name].to_numpy() for name in ("start", "windows", "lead", "copies")
        )
        data, offsets = raw_bytes(rows["bytes"])
        aligned = sliding_window_view(np.pad(data, max_lead), max_lead + window)[
            offsets[:-1] + lead
        ]
        group_ids = parent_indices(group_offsets)
        left_classes = _compute_prefix_classes(
            group_ids, aligned[:, :max_lead][:, ::-1], distances
        )
        right_classes = _compute_prefix_classes(
            group_ids, aligned[:, max_lead:], window - distances
        )
        in_passage = (distances <= lead) & (distances > lead - windows)
        is_unique = (
            _is_unique_in_row(
                np.where(in_passage, left_classes * len(rows) + right_classes + 1, 0)
            )
            & in_passage
            & (copies == 1)
        )

        run_starts, run_ends = find_true_runs(
            np.pad(is_unique.T, [(0, 0), (0, 1)]).ravel()
        )
        row, column = np.divmod(run_starts, max_lead + 2)
        unique_starts = start[row] + lead[row] - max_lead + column
        yield pa.record_batch(
            {
                "ref": rows["ref"].take(row),
                "start": unique_starts,
                "end": unique_starts + run_ends - run_starts,
            }
        )


def _compute_prefix_classes(
    group_ids: np.ndarray, strings: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return one row of class IDs per prefix length; strings in a group that share that prefix get the same ID.

    The strings are sorted, and a new class starts where the longest common prefix (LCP) of two neighbours is too short.
    """
    keys = np.hstack([group_ids.astype(">u4").view(np.uint8).reshape(-1, 4), strings])
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel())
    mismatches = np.pad(
        np.diff(keys[order], axis=0) != 0, [(0, 0), (0, 1)], constant_values=True
    )
    lcp_lengths = mismatches.argmax(axis=1) - 4
    return np.pad(np.cumsum(lcp_lengths < prefix_lengths, axis=1), [(0, 0), (1, 0)])[
        :, np.argsort(order)
    ]


def _is_unique_in_row(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur exactly once in their row."""
    index_bits = values.shape[1].bit_length()
    packed = np.sort(values << index_bits | np.arange(values.shape[1]), axis=1)
    boundaries = np.pad(
        np.diff(packed >> index_bits, axis=1) != 0,
        [(0, 0), (1, 1)],
        constant_values=True,
    )
    is_unique = np.empty(values.shape, bool)
    np.put_along_axis(
        is_unique,
        packed & (1 << index_bits) - 1,
        boundaries[:, :-1] & boundaries[:, 1:],
        axis=1,
    )
    return is_unique

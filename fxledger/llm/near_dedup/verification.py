"""Verify candidates by exact Jaccard similarity on the full shingle sets, in tiles of bounded size.

A tile is a small group of documents compared within one task. The task runs union-find, skips pairs that are already
connected, and returns a spanning forest, so its output is never larger than its input.

A normal pool is a single tile. An oversized pool is split into blocks, and its most central document (the pivot) is
replicated to each block. In a large near-duplicate cluster, almost every document connects to the pivot (is
"anchored") and is resolved in linear time. Only the unanchored documents are then compared with every block, so no
match is missed.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from fxledger.llm.near_dedup.candidates import build_candidate_pools, rare_shingle_keys
from fxledger.llm.near_dedup.signatures import Similarity
from fxledger.llm.support.arrays import lengths_to_offsets, parent_indices, reduce_lists
from fxledger.llm.support.documents import DOC_REF_TYPE, join_texts
from fxledger.llm.support.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    rebatch_by_group,
)
from fxledger.operators.combine import lookup
from fxledger.storage.files import Counts
from fxledger.storage.scratch import materialize, materialize_with_counts

# Target weight per block: shingle count plus a fixed per-document overhead that keeps blocks under 1,000 documents.
BLOCK_WEIGHT = 1_000_000
_DOC_WEIGHT_EXPR = "n_shingles + 1000"

# Pools with more blocks than this are first regrouped by their documents' rarest shingles. For smaller pools,
# regrouping would shuffle more data than comparing the blocks directly.
MAX_BLOCKS = 8


def verify_candidates(
    docs: DataFrame, members_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges from ``node`` to ``other`` that connect all matching documents within each pool."""
    oversized_df, pool_counts = _find_oversized_pools(members_df)
    if pool_counts["huge"]:
        skewed_pools_df = oversized_df.filter(f"blocks > {MAX_BLOCKS}")
        skewed_refs_df = materialize(
            lookup(members_df, skewed_pools_df, ["pool"], "left_semi")
            .select("ref")
            .distinct()
        )
        regrouped_df = build_candidate_pools(
            rare_shingle_keys(docs, skewed_refs_df, similarity)
        )
        members_df = lookup(
            members_df, skewed_pools_df, ["pool"], "left_anti"
        ).unionByName(regrouped_df)
        oversized_df, pool_counts = _find_oversized_pools(members_df)
    if pool_counts["pools"]:
        edges_df = _verify_in_blocks(docs, members_df, oversized_df, similarity)
    else:
        edges_df = _verify_tiles(
            docs,
            members_df.selectExpr("ref", "pool", "pool AS tile", "false AS anchored"),
            similarity,
        )
    return edges_df.select("node", "other")


def _find_oversized_pools(members_df: DataFrame) -> tuple[DataFrame, Counts]:
    """Return the pools that need multiple ``blocks``, each with its ``pivot``, along with pool counts."""
    pools_df = members_df.groupBy("pool").agg(
        _blocks("blocks"), expr("max(struct(pull, ref)).ref AS pivot")
    )
    return materialize_with_counts(
        pools_df.filter("blocks > 1"), pools="true", huge=f"blocks > {MAX_BLOCKS}"
    )


def _verify_in_blocks(
    docs: DataFrame,
    members_df: DataFrame,
    oversized_df: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    blocked_df = lookup(members_df, oversized_df, ["pool"], "left").selectExpr(
        "*", "pmod(xxhash64(ref), coalesce(blocks, 1)) AS block"
    )
    non_pivots_df = blocked_df.filter("NOT ref <=> pivot").selectExpr(
        "ref", "pool", "block", "false AS anchored"
    )
    pivots_df = oversized_df.selectExpr(
        "pivot AS ref",
        "pool",
        "explode(sequence(0, blocks - 1)) AS block",
        "true AS anchored",
    )
    assignments_df = non_pivots_df.unionByName(pivots_df).selectExpr(
        "ref", "pool", "xxhash64(pool, block) AS tile", "anchored"
    )
    block_edges_df = _verify_tiles(docs, materialize(assignments_df), similarity)

    anchored_df = block_edges_df.filter("anchored").selectExpr(
        "pool", "node AS ref", "anchored"
    )
    flagged_df = blocked_df.filter("blocks > 1").join(
        anchored_df, ["pool", "ref"], "left"
    )
    flagged_df = materialize(
        flagged_df.withColumn("anchored", expr("anchored IS NOT NULL OR ref = pivot"))
    )
    return block_edges_df.union(
        _verify_tiles(
            docs, materialize(_assign_unanchored_tiles(flagged_df)), similarity
        )
    )


def _blocks(alias: str) -> Column:
    return expr(
        f"least(ceil(sum({_DOC_WEIGHT_EXPR}) / {BLOCK_WEIGHT}), count(*)) AS {alias}"
    )


def _assign_unanchored_tiles(members_df: DataFrame) -> DataFrame:
    """Assign a tile to every pairing of an unanchored block with another block in its pool, anchored or not."""
    block_counts_df = materialize(
        members_df.filter("NOT anchored").groupBy("pool").agg(_blocks("stray_blocks"))
    )
    block_pairs_df = lookup(members_df, block_counts_df, ["pool"]).selectExpr(
        "*",
        "IF(anchored, stray_blocks + block, pmod(xxhash64(ref), stray_blocks)) AS own",
        "explode(sequence(0, stray_blocks + IF(anchored, 0, blocks) - 1)) AS partner",
    )
    tile_expr = "xxhash64(pool, least(own, partner), greatest(own, partner)) AS tile"
    return block_pairs_df.filter("own != partner").selectExpr(
        "ref", "pool", tile_expr, "anchored"
    )


def _verify_tiles(
    docs: DataFrame, assignments_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the edges within each tile. ``anchored`` documents are already connected; edges to them are flagged."""
    tiles_df = join_texts(docs, assignments_df).repartition("tile")
    sorted_df = tiles_df.sortWithinPartitions("tile", desc("anchored"), "ref")
    schema = f"node {DOC_REF_TYPE}, other {DOC_REF_TYPE}, pool bigint, anchored boolean"
    return materialize(
        map_batches(sorted_df, partial(_find_tile_edges, similarity), schema)
    )


def _find_tile_edges(similarity: Similarity, batches: Batches) -> Batches:
    for batch, tile_offsets in rebatch_by_group(batches, "tile", "text"):
        shingle_sets = [
            similarity.shingle_sets(batch["text"][chunk])
            for chunk in chunk_slices(batch["text"])
        ]
        shingles = np.concatenate([hashes for hashes, _ in shingle_sets])
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(bounds) for _, bounds in shingle_sets])
        )
        anchored = batch["anchored"].to_numpy(zero_copy_only=False)
        roots = np.arange(len(batch))
        for start, end in pairwise(tile_offsets.tolist()):
            bounds = offsets[start : end + 1]
            tile_shingles = shingles[bounds[0] : bounds[-1]]
            roots[start:end] = start + cluster_similar_sets(
                tile_shingles,
                bounds - bounds[0],
                anchored[start:end],
                similarity.percent,
            )
        matched_indices = np.flatnonzero((roots != np.arange(len(batch))) & ~anchored)
        yield pa.record_batch(
            {
                "node": batch["ref"].take(matched_indices),
                "other": batch["ref"].take(roots[matched_indices]),
                "pool": batch["pool"].take(matched_indices),
                "anchored": anchored[roots[matched_indices]],
            }
        )


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, anchored: np.ndarray, percent: int
) -> np.ndarray:
    """Return the smallest index in each set's component. ``anchored`` sets must come first and start out connected.

    Uses the quick-find variant of union-find, in which every member points directly to its root, so a single
    vectorized comparison finds all sets that still need to be compared.
    """
    sizes = np.diff(offsets)
    roots = np.where(anchored, 0, np.arange(len(sizes)))
    bitsets, shared_counts = _build_shingle_bitsets(shingles, offsets)
    candidates = np.flatnonzero(100 * shared_counts >= percent * sizes)
    for next_pos, current in enumerate(candidates[:-1].tolist(), 1):
        unconnected = candidates[next_pos:][
            roots[candidates[next_pos:]] != roots[current]
        ]
        overlaps = np.bitwise_count(bitsets[unconnected] & bitsets[current]).sum(
            axis=1, dtype=np.int64
        )
        matches = unconnected[
            100 * overlaps >= percent * (sizes[current] + sizes[unconnected] - overlaps)
        ]
        if len(matches):
            merge_mask = np.zeros(len(sizes), bool)
            merge_mask[roots[matches]] = merge_mask[roots[current]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def _build_shingle_bitsets(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitset over the shingles that occur in multiple sets, and its count of those shingles."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitsets = np.zeros(
        (len(offsets) - 1, np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    word_indices = parent_indices(offsets)[shared_mask] * bitsets.shape[1] + (
        bit_indices >> 6
    )
    np.add.at(
        bitsets.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return bitsets, reduce_lists(shared_mask, offsets, np.int64)

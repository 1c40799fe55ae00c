"""Exact deduplication using only DataFrame operations.

Documents are grouped by a 128-bit content hash, so the first shuffle carries no text. Only documents with a
duplicate hash are then compared byte for byte, which rules out hash collisions. Both steps are aggregations, so
partial aggregation reduces even a text with a billion copies to one row per task.
"""

import string
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.llm.support.documents import RAW_TEXT_EXPR, DOC_REF_EXPR, nest_documents
from fxledger.llm.support.screening import split_by_bloom_filter, bloom_filter_join
from fxledger.operators.combine import lookup
from fxledger.storage.scratch import materialize, materialize_with_counts

# The content hash is the first 128 bits of the SHA-256.
HASH_DIGITS = 32

KeepStrategy = Literal["smallest", "largest"]

_KEEP_AGGREGATES = {"smallest": "min", "largest": "max"}

# Sorts ids from most to least preferred. Bitwise NOT reverses the order without overflow.
_KEEP_SORT_KEYS = {"smallest": "bigint(doc_id)", "largest": "~bigint(doc_id)"}


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Each duplicate group keeps its smallest or largest id. ``fold_case`` ignores the case of ASCII letters. Null
    and empty texts are equal. A null id is kept only if the group has no non-null id. Duplicate rows each count
    toward the group size and get identical results.
    """
    content_expr = _normalized_text_expr(fold_case)
    hashed = _hash_contents(docs, content_expr)
    candidates, _ = split_by_bloom_filter(
        docs.selectExpr("doc_id", f"{DOC_REF_EXPR} AS ref", "text"),
        _find_duplicate_refs(hashed),
        "ref",
    )
    contents = _with_hashes(
        candidates.selectExpr("doc_id", f"{content_expr} AS content")
    )
    agg_exprs = expr(f"{_KEEP_AGGREGATES[keep]}(doc_id) AS keep_id"), expr(
        "count(*) AS group_size"
    )

    groups = materialize(
        contents.groupBy("hash", "content").agg(*agg_exprs).drop("content")
    )
    collisions, collision_counts = materialize_with_counts(
        _find_duplicate_hashes(groups), hashes="true"
    )
    if collision_counts["hashes"]:
        groups, hashed = (
            lookup(df, collisions, ["hash"], "left_anti") for df in (groups, hashed)
        )
    assignments = bloom_filter_join(
        hashed.drop("ref"),
        groups.filter("group_size > 1"),
        "hash",
        "group_size",
        "left",
    )
    if collision_counts["hashes"]:
        # These texts have colliding hashes, so use the full content as the join key.
        colliding_docs = lookup(contents, collisions, ["hash"], "left_semi")
        content_groups = materialize(colliding_docs.groupBy("content").agg(*agg_exprs))
        assignments = assignments.unionByName(
            lookup(colliding_docs, content_groups, ["content"]).drop("content")
        )
    return assignments.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return the rows :func:`find_exact_duplicates` keeps, unchanged: exactly one per text, even if ids tie."""
    content_expr = _normalized_text_expr(fold_case)
    nested_docs = nest_documents(docs, f"{DOC_REF_EXPR} AS ref")
    candidates, unique_docs = split_by_bloom_filter(
        nested_docs, _find_duplicate_refs(_hash_contents(docs, content_expr)), "ref"
    )
    contents = candidates.select(
        "document", "document.doc_id", "document.text"
    ).selectExpr("*", f"{content_expr} AS content")
    sort_key = (
        f"struct(doc_id IS NULL, {_KEEP_SORT_KEYS[keep]}, xxhash64(string(document)))"
    )
    deduped = (
        _with_hashes(contents)
        .groupBy("hash", "content")
        .agg(expr(f"min_by(document, {sort_key}) AS document"))
    )
    return unique_docs.select("document.*").union(deduped.select("document.*"))


def _normalized_text_expr(fold_case: bool) -> str:
    """Build SQL that normalizes text for comparison. ``lower`` is much faster, but also folds non-ASCII letters."""
    if not fold_case:
        return RAW_TEXT_EXPR
    ascii_lower = f"translate({RAW_TEXT_EXPR}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"IF(octet_length({RAW_TEXT_EXPR}) = char_length({RAW_TEXT_EXPR}), lower({RAW_TEXT_EXPR}), {ascii_lower})"


def _with_hashes(contents: DataFrame) -> DataFrame:
    with_digest = contents.selectExpr("*", "sha2(content, 256) AS digits")
    return with_digest.selectExpr(
        *contents.columns,
        "unhex(digits) AS sha256",
        f"unhex(left(digits, {HASH_DIGITS})) AS hash",
    )


def _hash_contents(docs: DataFrame, content_expr: str) -> DataFrame:
    contents = docs.selectExpr(
        "doc_id", f"{DOC_REF_EXPR} AS ref", f"{content_expr} AS content"
    )
    return materialize(_with_hashes(contents).drop("content"))


def _find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").count().filter("count > 1")


def _find_duplicate_refs(hashed: DataFrame) -> DataFrame:
    """Return the ``ref`` of every document whose hash occurs more than once."""
    duplicate_hashes = materialize(_find_duplicate_hashes(hashed))
    return materialize(
        bloom_filter_join(
            hashed.select("ref", "hash"), duplicate_hashes, "hash", "count"
        ).select("ref")
    )

"""Cluster documents into near-duplicate groups and deduplicate them.

Sketches are computed map-side. Documents with identical shingle sets are collapsed to one representative before
the search, and only the texts of documents that share an LSH band with another document are shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, expr

from fxledger.llm.near_dedup.candidates import build_candidate_pools
from fxledger.llm.near_dedup.components import connected_components
from fxledger.llm.near_dedup.signatures import SKETCH_TYPE, Similarity
from fxledger.llm.near_dedup.verification import verify_candidates
from fxledger.llm.support.documents import (
    NULL_ID_SENTINEL,
    RAW_TEXT_EXPR,
    DOC_REF_EXPR,
    nest_documents,
)
from fxledger.llm.support.screening import split_by_bloom_filter, bloom_filter_join
from fxledger.llm.support.tasks import make_text_udf
from fxledger.storage.scratch import materialize, materialize_and_clean_up


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A text shorter than
    the shingle width is a single shingle. A text that is null or has no words matches nothing. Null ids sort last.
    Duplicate rows get the same result, while different texts with the same id are treated as different documents.
    """
    sketches = _compute_sketches(docs, similarity)
    roots_df = materialize_and_clean_up(
        partial(_find_roots, docs, sketches, similarity)
    )
    return bloom_filter_join(
        sketches.drop("bands"), roots_df, "set_hash", "copies", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"coalesce(nullif(root.id, {NULL_ID_SENTINEL}), doc_id) AS component_id",
        "coalesce(root, ref) = ref AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, unchanged. Duplicate rows with words are kept once."""

    def find_duplicate_refs() -> DataFrame:
        sketches = _compute_sketches(docs, similarity)
        roots_df = materialize(_find_roots(docs, sketches, similarity))
        clustered_df = bloom_filter_join(
            sketches.select("ref", "set_hash"), roots_df, "set_hash", "copies"
        )
        return (
            clustered_df.groupBy("ref", expr("ref != root AS goes"))
            .count()
            .filter("goes OR count > 1")
        )

    duplicates_df = materialize_and_clean_up(find_duplicate_refs)
    candidates_df, unmatched_df = split_by_bloom_filter(
        nest_documents(docs, f"{DOC_REF_EXPR} AS ref"), duplicates_df, "ref"
    )
    deduped_df = unmatched_df.unionByName(
        candidates_df.join(duplicates_df, "ref", "left_anti")
    )
    keep_once_df = duplicates_df.filter("NOT goes")
    if not keep_once_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            candidates_df.dropDuplicates(["ref"]).join(keep_once_df, "ref", "left_semi")
        )
    return deduped_df.select("document.*")


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    sketch_udf = make_text_udf(docs.sparkSession, similarity.sketch, SKETCH_TYPE)
    sketched_df = docs.select(
        "doc_id",
        expr(f"{DOC_REF_EXPR} AS ref"),
        sketch_udf(expr(RAW_TEXT_EXPR)).alias("sketch"),
    )
    return materialize(sketched_df.select("doc_id", "ref", "sketch.*"))


def _find_roots(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``root`` document of each ``set_hash`` that has several ``copies`` or connects to an earlier set."""
    sketch_aggs = [any_value(name).alias(name) for name in ("n_shingles", "bands")]
    by_set_hash = sketches.filter("n_shingles > 0").groupBy("set_hash")
    sets_df = materialize(
        by_set_hash.agg(
            F.min("ref").alias("ref"), count("*").alias("copies"), *sketch_aggs
        )
    )
    members_df = build_candidate_pools(
        sets_df.selectExpr("ref", "n_shingles", "explode(bands) AS key")
    )
    roots_df = connected_components(
        verify_candidates(docs, members_df, similarity)
    ).toDF("ref", "root")
    duplicate_sets_df = sets_df.join(roots_df, "ref", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    return duplicate_sets_df.selectExpr(
        "set_hash", "copies", "coalesce(root, ref) AS root"
    )

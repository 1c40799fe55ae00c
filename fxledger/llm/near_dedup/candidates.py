"""Group candidate near-duplicates into pools without enumerating pairs.

Documents that share a key form a bucket. A cluster of near-duplicates spans dozens of overlapping buckets, and
sending its texts to each one would multiply the shuffle size. Instead, each whole bucket is assigned to the pool of
the largest bucket that any of its members belongs to. Any two documents with a common key then share a pool, and
most documents are in only one pool.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fxledger.llm.near_dedup.signatures import Similarity
from fxledger.llm.support.arrays import to_list_array
from fxledger.llm.support.documents import join_texts
from fxledger.llm.support.screening import bloom_filter_join
from fxledger.llm.support.tasks import make_text_udf
from fxledger.operators.combine import lookup
from fxledger.storage.scratch import materialize


def build_candidate_pools(keys_df: DataFrame) -> DataFrame:
    """Return the materialized members of each ``pool``, given rows of ``ref``, ``n_shingles`` and ``key``.

    ``pull`` is a centrality score: the total size of a member's buckets, which is highest at the center of a cluster.
    """
    shared_df = bloom_filter_join(keys_df, _find_shared_keys(keys_df), "key", "holders")
    members_df = materialize(
        shared_df.selectExpr(
            "ref",
            "n_shingles",
            "key",
            "max(struct(holders, key)) OVER (PARTITION BY ref) AS largest",
            "sum(holders) OVER (PARTITION BY ref) AS pull",
        )
    )
    pools_df = materialize(
        members_df.groupBy("key").agg(expr("max(largest).key AS pool"))
    )
    return materialize(
        lookup(members_df, pools_df, ["key"])
        .select("pool", "ref", "n_shingles", "pull")
        .distinct()
    )


def rare_shingle_keys(
    docs: DataFrame, refs_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return more selective keys for the documents in ``refs_df``: the rarest shingles each shares with another.

    LSH bands group all documents that quote the same popular passage, however much they differ otherwise. Prefix
    filtering avoids this: matching sets share at least ``percent`` of each set, so with shingles ranked from common
    to rare, their rarest shared shingle has at least that rank in both. The rank also bounds their overlap, which
    must be enough to match even the smallest set containing that shingle. These keys therefore miss no matches.
    A document with enough unique text gets no keys, nor do templated documents that all fall just below the threshold.
    """

    def compute_shingle_lists(texts: pa.Array) -> pa.ListArray:
        hashes, offsets = similarity.shingle_sets(texts)
        return to_list_array(hashes.view("int64"), offsets)

    shingles_udf = make_text_udf(
        docs.sparkSession, compute_shingle_lists, "array<bigint>"
    )
    sets_df = materialize(
        join_texts(docs, refs_df).select("ref", shingles_udf("text").alias("shingles"))
    )
    keys_df = sets_df.selectExpr(
        "ref", "bigint(size(shingles)) AS n_shingles", "shingles"
    )
    keys_df = keys_df.selectExpr("ref", "n_shingles", "explode(shingles) AS key")
    rank_expr = (
        "row_number() OVER (PARTITION BY ref ORDER BY holders DESC, key) AS rank"
    )
    shared_keys_df = _find_shared_keys(keys_df, F.min("n_shingles").alias("smallest"))
    ranked_df = bloom_filter_join(keys_df, shared_keys_df, "key", "holders").selectExpr(
        "*", rank_expr
    )
    min_union_expr = "n_shingles + greatest(smallest - rank, 0)"
    return materialize(
        ranked_df.filter(
            f"100L * rank >= {similarity.percent} * ({min_union_expr})"
        ).select(keys_df.columns)
    )


def _find_shared_keys(keys_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return materialize(
        keys_df.groupBy("key")
        .agg(expr("count(*) AS holders"), *extra_aggs)
        .filter("holders > 1")
    )

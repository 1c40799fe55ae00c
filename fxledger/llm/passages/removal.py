"""Exact substring deduplication: remove repeated passages from a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from fxledger.llm.passages.index import SuffixIndex
from fxledger.llm.passages.suffixes import sample_suffixes
from fxledger.llm.support.documents import DOC_REF_EXPR, nest_documents
from fxledger.llm.support.screening import split_by_bloom_filter
from fxledger.llm.support.shuffles import dropping_shuffle_files
from fxledger.storage.scratch import (
    materialize_and_clean_up,
    scratch_folder,
    scratch_scope,
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within one document. Repeats are detected on the
    original input and never span documents. Each row is a separate document regardless of its id, so all the text of a
    duplicate row counts as repeated. Texts that are null or shorter than a window are unaffected. See :func:`cut_spans`
    for the added columns.

    ``batches`` is the number of batches loaded into a temporary :class:`SuffixIndex`; it does not affect the result.
    """
    spark = docs.sparkSession

    def find_spans() -> DataFrame:
        index = SuffixIndex(spark, scratch_folder(spark), window)
        with scratch_scope():
            folder = f"{scratch_folder(spark)}/suffixes"
            suffixes = sample_suffixes(docs, window)
            batched = suffixes.selectExpr("*", f"pmod(hash(ref), {batches}) AS batch")
            batched.write.parquet(folder, partitionBy="batch", compression="zstd")
            staged_suffixes = spark.read.schema(batched.schema).parquet(folder)
            for batch_id in range(batches):
                index.add_suffixes(
                    staged_suffixes.filter(f"batch = {batch_id}").drop("batch")
                )
        return index.repeated_spans(docs)

    with dropping_shuffle_files(spark):
        spans = materialize_and_clean_up(find_spans)
    return cut_spans(docs, spans)


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` (byte offsets, end-exclusive) and the remaining content as ``kept_bytes`` and ``kept_text``.

    ``spans`` is a materialized result of :meth:`SuffixIndex.repeated_spans`. A span may start or end inside a multibyte
    character, so ``kept_bytes`` may be invalid UTF-8; ``kept_text`` uses replacement characters at those positions.
    """
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        nest_documents(docs, f"{DOC_REF_EXPR} AS ref"), spans, "ref"
    )
    docs_with_spans = candidate_docs.join(spans, "ref", "left").unionByName(
        unmatched_docs, allowMissingColumns=True
    )
    texts = docs_with_spans.selectExpr(
        "document",
        "binary(coalesce(string(document.text), '')) AS content",
        "coalesce(spans, array()) AS spans",
    )
    gap_bounds_sql = (
        "array_prepend(spans.end, 0), array_append(spans.start, length(content))"
    )
    segments_expr = f"zip_with({gap_bounds_sql}, (first, end) -> string(substring(content, first + 1, end - first)))"
    result = (
        col("document")
        .withField("removed_spans", col("spans"))
        .withField("kept_bytes", col("kept").cast("binary"))
        .withField("kept_text", make_valid_utf8("kept"))
    )
    return (
        texts.selectExpr("*", f"array_join({segments_expr}, '') AS kept")
        .select(result.alias("result"))
        .select("result.*")
    )

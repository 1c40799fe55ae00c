"""Helpers for reading, identifying and sampling the rows of a documents table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from fxledger.llm.support.screening import split_by_bloom_filter
from fxledger.storage.scratch import materialize

RAW_TEXT_EXPR = "coalesce(string(text), '')"

# Python rejects invalid UTF-8, so code that decodes text gets replacement characters instead.
TEXT_EXPR = f"make_valid_utf8({RAW_TEXT_EXPR})"

# Replaces a null id and sorts after all other ids.
NULL_ID_SENTINEL = f"{2**63 - 1}L"

# Identifies a document even if ids are null or duplicated, and sorts by id. Only rows with the same id and text
# share a reference.
DOC_REF_EXPR = f"named_struct('id', coalesce(bigint(doc_id), {NULL_ID_SENTINEL}), 'variant', xxhash64({RAW_TEXT_EXPR}))"
DOC_REF_TYPE = "struct<id: bigint, variant: bigint>"


def nest_documents(docs: DataFrame, *expressions: str) -> DataFrame:
    """Nest each row in a ``document`` struct so that the added ``expressions`` cannot collide with its columns."""
    return docs.selectExpr("struct(*) AS document", *expressions)


def with_struct_fields(
    docs: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return docs.withColumns({name: struct_col[name] for name in field_names})


def join_texts(docs: DataFrame, refs: DataFrame) -> DataFrame:
    """Join the document ``text`` onto a materialized table, using ``ref`` as the join key."""
    candidates, _ = split_by_bloom_filter(
        docs.selectExpr(f"{DOC_REF_EXPR} AS ref", f"{RAW_TEXT_EXPR} AS text"),
        refs,
        "ref",
    )
    return candidates.dropDuplicates(["ref"]).join(refs, "ref")


def uniform_draw(*expressions: str) -> str:
    """Build a SQL expression that hashes the given expressions to a deterministic, uniform value in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(expressions)}), 11) / {2**53}D)"


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered by a hash of ``key_cols`` (all columns by default)."""
    draw_expr = uniform_draw(*(key_cols or df.columns))
    # Pre-filter so that a job with many tasks doesn't send ``limit`` rows from each of them.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(f"{draw_expr} < {fraction:.17e}")
        .orderBy(expr(draw_expr))
        .limit(limit)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample the ``text`` and ``label`` of at most ``limit`` labelled documents.

    Null ids and labels are dropped. Duplicate ids keep the highest label and the text that sorts last.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = bounded_sample(
        materialize(
            matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        ),
        limit,
        "doc_id",
    )
    texts = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

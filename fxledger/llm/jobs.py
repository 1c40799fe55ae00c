"""Jobs that each apply one operator to a directory's full ``documents`` table and return a compact report."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.llm import production
from fxledger.llm.exact_dedup import find_exact_duplicates
from fxledger.llm.fingerprints import fingerprint_texts
from fxledger.llm.language import identify_language, train_language_model
from fxledger.llm.mixing import plan_mix
from fxledger.llm.near_dedup import find_near_duplicates
from fxledger.llm.passages import remove_repeated_passages
from fxledger.llm.pii import find_pii, planted_examples, train_pii_model
from fxledger.llm.pii.base import BASE_KINDS
from fxledger.llm.quality import score_quality, train_quality_model
from fxledger.llm.toxicity import score_toxicity
from fxledger.sources.tables import read_table, read_tables


def _fold_predicate(fold: int, num_folds: int) -> str:
    return f"coalesce(crc32(binary(string(doc_id))) % {num_folds} = {fold}, false)"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels from training."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = _fold_predicate(0, 5)
    model = train_quality_model(docs, labels.filter(f"NOT {held_out}"))
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "quality_score AS score",
        f"int(quality_score >= {production.QUALITY_THRESHOLD}D) AS predicted",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for every document. Identical texts have the same fingerprint."""
    return fingerprint_texts(_read_texts(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each chunk."""
    return production.build_sequence_layout(_read_texts(spark, data_dir), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights and report how many words each document contributes."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), production.MIX_CONFIG)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage that occurs more than once and summarize the removed and retained bytes per document."""
    return remove_repeated_passages(
        _read_texts(spark, data_dir), production.MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_predicate(2, 4)
    predictions = identify_language(
        docs, train_language_model(docs.filter(f"NOT {held_out}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "lang_score AS score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate is kept for every document, ignoring the case of ASCII letters."""
    return find_exact_duplicates(
        _read_texts(spark, data_dir), **production.EXACT_DEDUP_OPTIONS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document and count the standard-format spans by kind."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = _read_texts(spark, data_dir)
    detections = find_pii(docs, train_pii_model(planted_examples(docs)))
    return detections.selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(pii_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ],
        f"sha2({format_spans(f'filter(pii_spans, find -> find.kind IN {BASE_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('pii_spans')} AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, identified by the id of the document that is kept."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), production.NEAR_DEDUP_SIMILARITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document and flag those to reject."""
    scored = score_toxicity(
        _read_texts(spark, data_dir),
        production.train_toxicity_model_from_dir(spark, data_dir),
    )
    return scored.select("doc_id", "toxic", "toxic_score", "severity", "grade")


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        document_fingerprints,
        packed_sequences,
        source_mix,
        repeated_passages,
        document_languages,
        exact_duplicates,
        personal_data,
        near_duplicates,
        toxicity_scores,
    )
}

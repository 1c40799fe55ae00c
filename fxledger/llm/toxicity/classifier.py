"""Train the toxicity model on a bounded sample and score a corpus with it, without a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from fxledger.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    reduce_lists,
    to_struct_array,
)
from fxledger.llm.support.documents import (
    TEXT_EXPR,
    sample_labelled_texts,
    with_struct_fields,
)
from fxledger.llm.support.tasks import make_text_udf
from fxledger.llm.support.text import shingle_hashes, split_words
from fxledger.llm.toxicity.ordinal import OrdinalModel, fit_ordinal_model
from fxledger.llm.toxicity.terms import lookup_term_indices, select_significant_terms
from fxledger.storage.scratch import materialize_with_counts, scratch_scope

_PREDICTION_FIELDS = {
    "severity": "double",
    "grade": "int",
    "toxic_score": "double",
    "toxic": "boolean",
}


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    ordinal: OrdinalModel

    def judge(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        exceedance = self.ordinal.exceedance(
            *lookup_term_indices(texts, self.vocabulary)
        )
        return to_struct_array(
            severity=exceedance.sum(axis=1),
            grade=(exceedance >= 0.5).sum(axis=1, dtype=np.int32),
            toxic_score=exceedance[:, 0],
            toxic=exceedance[:, 0] >= threshold,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    spread_over: int | None = None,
    max_examples: int = 30_000,
    max_terms: int = 2_048,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents labelled with a severity grade: 0 for clean, then 1, 2 and so on.

    For binary labels, ``spread_over`` buckets the toxic examples into that many grades of similar size, by the number
    of significant terms they contain. Only each example's term indices, from a vocabulary of at most ``max_terms``,
    are collected to the driver, not its text. Null ids and labels are ignored, negative labels count as clean, and
    duplicate ids count once, with their highest label. With no toxic examples, the model flags nothing as toxic.
    """
    with scratch_scope():
        sample = _deduplicate_examples(
            sample_labelled_texts(docs, labels, label_col, max_examples)
        )
        examples, class_counts = materialize_with_counts(
            sample, toxic="label > 0", clean="label <= 0"
        )
        vocabulary = select_significant_terms(
            examples, class_counts["toxic"], class_counts["clean"], max_terms
        )
        terms_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: to_list_array(*lookup_term_indices(texts, vocabulary)),
            "array<int>",
        )
        training_data = (
            examples.select("doc_id", "label", terms_udf("text").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
    terms = training_data["terms"].combine_chunks()
    term_counts = terms.value_lengths().to_numpy()
    grades = np.maximum(training_data["label"].to_numpy(), 0)
    if spread_over and grades.any():
        grade_edges = np.unique(
            np.quantile(
                term_counts[grades > 0],
                np.arange(1, spread_over) / spread_over,
                method="lower",
            )
        )
        grades = np.where(grades > 0, 1 + np.searchsorted(grade_edges, term_counts), 0)
    ordinal_model = fit_ordinal_model(
        terms.flatten().to_numpy(),
        lengths_to_offsets(term_counts),
        grades,
        len(vocabulary),
    )
    return ToxicityModel(vocabulary, ordinal_model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns ``severity`` (expected grade), ``grade`` (median grade), ``toxic_score`` and ``toxic``.

    ``toxic_score`` is the probability of a grade above 0, and ``toxic`` is true if it is at least ``threshold``. Each
    row is scored on its text alone. Null or empty text gets the model's lowest possible scores.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, model, threshold), *_PREDICTION_FIELDS
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, leaving the others unchanged."""
    return docs.filter(~_prediction_column(docs, model, threshold)["toxic"])


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove exact and near duplicates within each label, using a single MinHash value.

    Otherwise every benign word in a heavily duplicated toxic text would appear significant.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        shingles, offsets = shingle_hashes(words.hashes(), words.offsets, width=5)
        return pa.array(
            reduce_lists(shingles.view(np.int64), offsets, np.int64, np.minimum)
        )

    minhash_udf = make_text_udf(examples.sparkSession, compute_minhash, "bigint")
    duplicate_groups = examples.withColumn("family", minhash_udf("text")).groupBy(
        "family", "label"
    )
    return duplicate_groups.agg(
        F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text")
    )


def _prediction_column(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> Column:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
    )
    return make_text_udf(
        docs.sparkSession, lambda texts: model.judge(texts, threshold), schema
    )(expr(TEXT_EXPR))

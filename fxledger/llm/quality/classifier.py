"""Train the quality model on a bounded sample and score a corpus with it, without a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.llm.quality.additive import AdditiveModel, Boosting, fit_additive_model
from fxledger.llm.quality.signals import build_signal_matrix, get_signal_names
from fxledger.llm.support.arrays import matrix_to_list_array, to_struct_array
from fxledger.llm.support.documents import (
    TEXT_EXPR,
    sample_labelled_texts,
    with_struct_fields,
)
from fxledger.llm.support.tasks import make_text_udf


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 40_000,
    boosting: Boosting = Boosting(),
) -> AdditiveModel:
    """Train on at most ``max_examples`` documents. A positive label marks a high-quality document.

    Only the signals (about 20 numbers per document) are collected to the driver, not the texts. Null ids and labels
    are ignored, and duplicate ids count once, with their highest label. With no examples, every score is 0.5.
    """
    signal_names = get_signal_names()
    signals_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: matrix_to_list_array(build_signal_matrix(texts)),
        "array<double>",
    )
    sample = sample_labelled_texts(docs, labels, label_col, max_examples)
    examples = (
        sample.select("doc_id", "label", signals_udf("text").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = (
        examples["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(signal_names))
    )
    return fit_additive_model(
        signal_names,
        values,
        (examples["label"].to_numpy() > 0).astype(np.float64),
        boosting,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the probability that a text is high quality.

    Rows are scored independently, and null text is treated as empty.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: to_struct_array(
            quality_score=model.predict(build_signal_matrix(texts))
        ),
        "struct<quality_score: double>",
    )
    return with_struct_fields(docs, score_udf(expr(TEXT_EXPR)), "quality_score")

"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Each task pre-aggregates its counts, so a dominant language
does not skew the shuffle. The log-probability matrix is broadcast, and a batch of texts is scored by multiplying
its sparse n-gram matrix by that matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fxledger.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    reduce_lists,
    to_struct_array,
)
from fxledger.llm.support.documents import TEXT_EXPR, with_struct_fields
from fxledger.llm.support.tasks import Batches, chunk_slices, map_batches, make_text_udf
from fxledger.llm.support.text import code_points, is_letter

UNDETERMINED_LANG = "und"

# Size limit (languages x buckets) for the matrix that is collected to the driver and broadcast.
MAX_MATRIX_CELLS = 1 << 24

_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class NgramSpace:
    """Feature space of character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def buckets(self, points: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """For each n, yield the bucket of the n-gram ending at each character. Texts are left-padded with spaces."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        hashes = np.zeros(len(points), np.uint64)
        padding_hash = np.zeros(1, np.uint64)
        for _ in range(self.longest):
            hashes = np.roll(hashes, 1)
            hashes[starts] = padding_hash
            hashes += points
            hashes *= GOLDEN_GAMMA
            padding_hash = (padding_hash + _SPACE_CODE_POINT) * GOLDEN_GAMMA
            yield (hashes >> np.uint64(64 - self.bits)).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier. ``log_likelihoods`` has one row per language and one column per bucket."""

    space: NgramSpace
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        points, offsets = _normalize_letters(texts)
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            for buckets in self.space.buckets(points, offsets):
                log_joint += [
                    reduce_lists(row.take(buckets), offsets, np.float64)
                    for row in self.log_likelihoods
                ]
            has_letters = np.diff(offsets) > 0
            lang_indices = np.where(has_letters, log_joint.argmax(axis=0), lang_indices)
            scores = has_letters / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED_LANG]).take(lang_indices),
            lang_score=scores,
        )


def train_language_model(
    docs: DataFrame, space: NgramSpace = NgramSpace(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of all rows with a non-null ``lang``. Duplicate rows are each counted."""
    labelled_df = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT_EXPR} AS text"
    )
    max_languages = MAX_MATRIX_CELLS >> space.bits
    docs_per_lang = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a space of fewer than {space.bits} bits"
        )
    languages = list(docs_per_lang)

    task_counts_df = map_batches(
        labelled_df,
        partial(_count_ngrams, space, languages),
        "cell bigint, count bigint",
    )
    totals = task_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), 1 << space.bits), float(smoothing))
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    doc_counts = np.array(list(docs_per_lang.values()), float)
    return LanguageModel(
        space, languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its posterior probability as ``lang_score``.

    Each prediction depends only on the row's text. A text that is null or has no letters gets ``und`` with score 0,
    as does every text if the model has no languages. Ties go to the first language in code point order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, lang_score double",
    )
    return with_struct_fields(
        docs, predict_udf(expr(TEXT_EXPR)), "lang_pred", "lang_score"
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and offsets. Leading non-letters are dropped; other runs collapse to one space."""
    points, offsets = code_points(pc.utf8_lower(texts))
    letter_mask = is_letter(points)
    follows_letter = np.roll(letter_mask, 1)
    follows_letter[offsets[:-1][np.diff(offsets) > 0]] = False
    keep_mask = letter_mask | follows_letter
    return np.where(letter_mask, points, _SPACE_CODE_POINT)[keep_mask].astype(
        np.uint64
    ), lengths_to_offsets(reduce_lists(keep_mask, offsets, np.int64))


def _count_ngrams(space: NgramSpace, languages: list[str], batches: Batches) -> Batches:
    counts = np.zeros(len(languages) << space.bits, np.int64)
    for batch in batches:
        lang_indices = (
            pc.index_in(batch["lang"], pa.array(languages, pa.string()))
            .to_numpy()
            .astype(np.int64)
        )
        for chunk in chunk_slices(batch["text"]):
            points, offsets = _normalize_letters(batch["text"][chunk])
            cell_offsets = np.repeat(
                lang_indices[chunk] << space.bits, np.diff(offsets)
            )
            for buckets in space.buckets(points, offsets):
                np.add.at(counts, cell_offsets + buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})

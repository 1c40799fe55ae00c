"""Tests for the quality, toxicity and language classifiers."""

import random

import numpy as np
import pytest

from fxledger.llm import language
from fxledger.llm.language import NgramSpace, identify_language, train_language_model
from fxledger.llm.quality import Boosting, score_quality, train_quality_model
from fxledger.llm.quality.additive import fit_additive_model
from fxledger.llm.support.arrays import lengths_to_offsets
from fxledger.llm.support.documents import sample_labelled_texts
from fxledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from fxledger.llm.toxicity.ordinal import fit_ordinal_model
from fxledger.sources.tables import read_tables
from tests.llm.corpus import INSULTS, LABELS_SCHEMA, SYLLABLES, generate_text
from tests.support.rows import to_sorted_tuples


def match_rate_by_group(df, condition, by):
    return dict(
        df.selectExpr(by, f"int({condition}) AS meets")
        .groupBy(by)
        .avg("meets")
        .collect()
    )


@pytest.fixture(scope="module")
def generated(spark, data_root):
    """Return the documents, training labels and holdout labels."""
    docs_df, labels_df = read_tables(
        spark, str(data_root / "sf0.1"), "documents", "labels"
    )
    return (
        docs_df,
        labels_df.filter("doc_id % 4 > 0"),
        labels_df.filter("doc_id % 4 = 0").toDF("doc_id", "good", "offensive"),
    )


@pytest.fixture(scope="module")
def graded(documents, frame):
    """Return a toxicity model trained on synthetic texts graded by their number of insults."""
    rng = random.Random(1)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=600)
    docs_df = documents(
        [
            " ".join([generate_text(rng, 30), *rng.sample(INSULTS, grade)])
            for grade in grades
        ]
    )
    return train_toxicity_model(
        docs_df,
        frame(LABELS_SCHEMA, [(n, None, grade) for n, grade in enumerate(grades)]),
    )


def test_training_sample_is_bounded_clean_and_deterministic(documents, frame):
    docs_df = documents(
        [*[f"text {n}" for n in range(500)], (0, "again"), (None, "no id")]
    )
    labels_df = frame(
        LABELS_SCHEMA,
        [*[(n, n % 2) for n in range(0, 2_000, 2)], (0, 1), (1, None), (None, 1)],
    )
    samples = [
        to_sorted_tuples(
            sample_labelled_texts(
                docs_df.repartition(num_partitions), labels_df, "quality", 40
            )
        )
        for num_partitions in (1, 4)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert to_sorted_tuples(sample_labelled_texts(docs_df, labels_df, "quality", 999))[
        :2
    ] == [(0, 1, "text 0"), (2, 0, "text 2")]


def test_additive_model_needs_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(1).normal(size=(4_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    baseline_model, pairwise_model = (
        fit_additive_model("abcd", features[:3_000], labels[:3_000], Boosting(pairs=n))
        for n in (0, 1)
    )
    accuracy = [
        ((model.predict(features[3_000:]) > 0.5) == labels[3_000:]).mean()
        for model in (baseline_model, pairwise_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95
    assert list(pairwise_model.contributions(features)) == [*"abcd", "b & d"]


def test_quality_model_generalizes_to_holdout_set(generated):
    docs_df, labels_df, holdout_df = generated
    scored_df = score_quality(
        docs_df.join(holdout_df, "doc_id"), train_quality_model(docs_df, labels_df)
    )
    pass_rates = match_rate_by_group(scored_df, "quality_score >= 0.5", by="good")
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_quality_model_scores_edge_cases_without_labels(awkward, frame):
    scored_df = score_quality(
        awkward, train_quality_model(awkward, frame(LABELS_SCHEMA, []))
    )
    assert scored_df.columns == awkward.columns
    assert to_sorted_tuples(scored_df, "quality_score") == [(0.5,)] * awkward.count()


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(2)
    weights = np.array([0, 0.7, 1.5, 3])
    thresholds = np.array([1, 2.5, 4])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal_model(
        features.nonzero()[1], lengths_to_offsets(features.sum(axis=1)), grades, 4
    )
    assert model.weights == pytest.approx(
        weights, abs=0.1
    ) and model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_severity_matches_grade_regardless_of_insult_position(documents, graded):
    padding = generate_text(random.Random(3), 100_000)
    texts = [
        None,
        "",
        padding,
        "Blockheads!",
        f"{padding} halfwit,DIMWIT",
        "halfwit dimwit numbskull",
    ]
    rows = to_sorted_tuples(
        score_toxicity(documents(texts), graded), "doc_id", "grade", "toxic", "severity"
    )
    assert [row[1:3] for row in rows] == [(0, False)] * 3 + [
        (1, True),
        (2, True),
        (3, True),
    ]
    assert [row[3] for row in rows] == pytest.approx([0, 0, 0, 1, 2, 3], abs=0.4)


def test_toxicity_model_learns_from_binary_labels(generated):
    docs_df, labels_df, holdout_df = generated
    model = train_toxicity_model(docs_df, labels_df, spread_over=3)
    assert len(model.ordinal.thresholds) == 3
    # Exclude low-quality documents, which may be labelled toxic even though no offensive words remain in them.
    scored_df = score_toxicity(
        docs_df.join(holdout_df.filter("good = 1"), "doc_id"), model
    )
    rejection_rates = match_rate_by_group(scored_df, "toxic", by="offensive")
    assert rejection_rates[1] >= 0.97 and rejection_rates[0] < 0.005


def test_duplicated_toxic_text_does_not_make_benign_words_toxic(documents, frame):
    rng = random.Random(5)
    benign_text = generate_text(rng, 200)
    toxic_texts = [
        " ".join([text, *rng.sample(INSULTS, 2)])
        for text in [benign_text] * 60 + [generate_text(rng, 30) for _ in range(40)]
    ]
    docs_df = documents([*toxic_texts, *[generate_text(rng, 30) for _ in range(300)]])
    model = train_toxicity_model(
        docs_df,
        frame(LABELS_SCHEMA, [(n, None, int(n < 100)) for n in range(400)]),
        spread_over=3,
    )
    assert to_sorted_tuples(
        drop_toxic(documents([benign_text, toxic_texts[0]]), model), "doc_id"
    ) == [(0,)]


def test_drop_toxic_preserves_non_toxic_edge_cases(awkward, graded, frame):
    for model in (graded, train_toxicity_model(awkward, frame(LABELS_SCHEMA, []))):
        assert to_sorted_tuples(drop_toxic(awkward, model)) == to_sorted_tuples(awkward)


def test_language_identification_uses_full_text(documents):
    rng = random.Random(4)
    training_rows = [(0, generate_text(rng, 300, lang), lang) for lang in SYLLABLES]
    model = train_language_model(documents([*training_rows, (1, "unlabelled", None)]))
    german_with_english_prefix = (
        f"{generate_text(rng, 2_000)} {generate_text(rng, 100_000, 'de')}"
    )
    texts = [
        generate_text(rng, 5),
        generate_text(rng, 5, "ru").upper(),
        german_with_english_prefix,
        None,
        "",
        "12 + 34 ²",
    ]
    rows = to_sorted_tuples(
        identify_language(documents(texts), model), "doc_id", "lang_pred", "lang_score"
    )
    assert [row[1] for row in rows] == ["en", "ru", "de", "und", "und", "und"]
    assert [row[2] for row in rows] == pytest.approx([1, 1, 1, 0, 0, 0], abs=0.01)


def test_language_scores_match_naive_bayes_posteriors(documents):
    model = train_language_model(
        documents([(0, "aab", "x"), (1, "b", "y"), (1, "b", "y")]), NgramSpace(1, 8), 1
    )
    joint_probs = {"x": 1 / 3 * (3 / 259) ** 2, "y": 2 / 3 * (1 / 258) ** 2}
    posterior = pytest.approx(joint_probs["x"] / sum(joint_probs.values()), rel=1e-5)
    assert to_sorted_tuples(
        identify_language(documents(["aa"]), model), "lang_pred", "lang_score"
    ) == [("x", posterior)]


def test_language_prediction_is_independent_of_partitioning(awkward):
    model = train_language_model(awkward)
    single_partition_df, multi_partition_df = (
        identify_language(awkward.repartition(num_partitions), model)
        for num_partitions in (1, 7)
    )
    assert single_partition_df.columns == [
        *awkward.columns,
        "lang_score",
    ] and to_sorted_tuples(single_partition_df) == to_sorted_tuples(multi_partition_df)


def test_language_training_raises_when_matrix_exceeds_limit(documents, monkeypatch):
    monkeypatch.setattr(language, "MAX_MATRIX_CELLS", 2 << 16)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(documents([(n, "text", str(n)) for n in range(3)]))

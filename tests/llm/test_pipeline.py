"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from fxledger.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    INSULTS,
    LABELS_SCHEMA,
    make_numbered_text,
    apply_random_edits,
    generate_text,
)
from tests.support.rows import to_sorted_tuples, write_table

CLEAN = range(200)
TOXIC = range(200, 260)
EXACT = range(300, 320)
NEAR = range(400, 420)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a synthetic corpus with known toxic, duplicate and near-duplicate documents. Only odd IDs are labelled."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {doc_id: generate_text(rng, 200) for doc_id in CLEAN}
    texts |= {
        doc_id: " ".join([generate_text(rng, 200), *rng.sample(INSULTS, 3)])
        for doc_id in TOXIC
    }
    texts |= {doc_id: texts[doc_id - 300].upper() for doc_id in EXACT}
    texts |= {
        doc_id: apply_random_edits(rng, texts[doc_id - 350], 1) + "." for doc_id in NEAR
    }
    write_table(
        data_dir,
        "documents",
        [(doc_id, text, "en", f"s{doc_id % 4}") for doc_id, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    write_table(
        data_dir,
        "labels",
        [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 2],
        LABELS_SCHEMA,
    )
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, folder):
    docs, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")
        )
    assert ids_by_stage["toxicity"] == Counter([*CLEAN, *EXACT, *NEAR])
    assert ids_by_stage["exact_dedup"] == Counter([*CLEAN[len(EXACT) :], *EXACT, *NEAR])
    assert ids_by_stage["near_dedup"] == Counter([*CLEAN[len(EXACT) :], *EXACT])
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert ids_by_stage["mixing"].total() == pytest.approx(1.5 * len(CLEAN), rel=0.05)
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
    assert (
        max(
            brute_force.contiguous_fill_levels(
                to_sorted_tuples(docs, "sequence_id", "offset", "length")
            )
        )
        <= 4096
    )
    assert to_sorted_tuples(corpus_pipeline.run(spark, folder)) == to_sorted_tuples(
        docs
    )


def test_removes_near_duplicates_at_or_above_80_percent_similarity(
    spark, folder, documents
):
    texts = [
        make_numbered_text(0, 100),
        make_numbered_text(0, 80),
        make_numbered_text(500, 100),
        make_numbered_text(500, 79),
    ]
    assert to_sorted_tuples(
        corpus_pipeline.remove_near_copies(spark, documents(texts), folder), "doc_id"
    ) == [(0,), (2,), (3,)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(spark, folder, awkward, name, stage):
    result_df = stage(spark, awkward, folder)
    empty_df = stage(spark, awkward.filter("doc_id = 123456"), folder)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
    if name == "packing":
        assert result_df.filter("piece = 0").count() == awkward.count()
    else:
        assert result_df.dtypes == awkward.dtypes and set() < set(
            to_sorted_tuples(result_df)
        ) <= set(to_sorted_tuples(awkward))

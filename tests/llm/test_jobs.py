"""Check every corpus job against a brute-force reference or held-out labels on generated, edge-case and empty data."""

import math
import struct
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import mean
from typing import NamedTuple
from zlib import crc32

import duckdb
import pytest
from tokenizers import Tokenizer

from fxledger.definitions import read_sql_definition
from fxledger.llm.__main__ import main
from fxledger.llm.jobs import JOBS
from fxledger.llm.packing import tokenizer_file
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, make_edge_case_documents
from tests.support.rows import to_multiset, read_rows, to_sorted_tuples, write_table


class Corpus(NamedTuple):
    kind: str
    folder: str
    rows: list[dict]
    running: dict

    def result(self, job, *columns):
        return to_sorted_tuples(self.running[job].result(), *columns)

    def texts(self):
        return [(row["doc_id"], row["text"] or "") for row in self.rows]

    def labels(self, name):
        return {row["doc_id"]: row[name] for row in read_rows(self.folder, "labels")}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def corpus(request, spark, data_root, tmp_path_factory):
    """Start all jobs concurrently. Auto-broadcast joins are disabled for the generated tables to mimic large inputs."""
    folder, session = data_root / "sf0.01", spark.newSession()
    if request.param == "generated":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.ansi.enabled", "false")
    else:
        folder, rows = tmp_path_factory.mktemp(
            request.param
        ), make_edge_case_documents() * (request.param == "awkward")
        write_table(folder, "documents", rows, DOCUMENTS_SCHEMA)
        write_table(
            folder,
            "labels",
            [(row[0], [0, 1, None][n % 3], n % 2) for n, row in enumerate(rows)],
            LABELS_SCHEMA,
        )
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(
                lambda job: job(session, str(folder)).toArrow(), JOBS[name]
            )
            for name in JOBS
        }
        yield Corpus(
            request.param, str(folder), read_rows(folder, "documents"), futures
        )


def in_fold(doc_id, fold, num_folds):
    return doc_id is not None and crc32(str(doc_id).encode()) % num_folds == fold


@pytest.mark.parametrize("job", sorted(set(JOBS) - {"packed_sequences"}))
def test_returns_one_row_per_input_row(corpus, job):
    assert Counter(corpus.result(job, "doc_id")) == Counter(
        (row["doc_id"],) for row in corpus.rows
    )


def test_quality_scores(corpus):
    rows = corpus.result("quality_scores")
    labels = corpus.labels("quality")
    for doc_id, held_out, score, predicted in rows:
        assert 0 <= score <= 1 and (held_out, predicted) == (
            in_fold(doc_id, 0, 5),
            score >= 0.3,
        )
    if corpus.kind == "generated":
        eval_pairs = [
            (labels[doc_id], pred)
            for doc_id, held_out, _, pred in rows
            if held_out and doc_id in labels
        ]
        assert mean(label == pred for label, pred in eval_pairs) >= 0.97


def test_document_fingerprints(corpus):
    def group_ids_by_value(rows):
        return Counter(
            frozenset(key for key, row_value in rows if row_value == value)
            for value in {value for _, value in rows}
        )

    assert group_ids_by_value(
        corpus.result("document_fingerprints")
    ) == group_ids_by_value(corpus.texts())


def test_packed_sequences(corpus):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    expected = []
    for doc_id, text in corpus.texts():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    assert to_multiset(
        row[:5] for row in corpus.result("packed_sequences")
    ) == to_multiset(expected)
    fill_levels = brute_force.contiguous_fill_levels(
        corpus.result("packed_sequences", "sequence_id", "offset", "length")
    )
    assert fill_levels == brute_force.best_fit_fill_levels(
        [row[3] for row in expected], 4096
    )


def test_source_mix(corpus):
    rows = corpus.result(
        "source_mix", "doc_id", "source", "size", "source_size", "target", "taken"
    )
    word_counts = [
        (
            row["doc_id"],
            row["source"],
            len(brute_force.WORD_PATTERN.findall(row["text"] or "")),
        )
        for row in corpus.rows
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(word_counts)
    sizes = {
        source: sum(size for _, doc_source, size in word_counts if doc_source == source)
        for _, source, _ in word_counts
    }
    for source, target in brute_force.compute_mix_targets(
        sizes, (3, 1, 2), 1.5, 2
    ).items():
        source_rows = [row[2:] for row in rows if row[1] == source]
        assert all(
            (total, actual_target) == (sizes[source], pytest.approx(target))
            for _, total, actual_target, _ in source_rows
        )
        assert all(
            sampled_size in (0, size, 2 * size)
            for size, *_, sampled_size in source_rows
        )
        max_stddev = math.hypot(*[size for size, *_ in source_rows]) / 2
        assert (
            abs(sum(sampled_size for *_, sampled_size in source_rows) - target)
            <= 4 * max_stddev
        )


def test_repeated_passages(corpus):
    texts = corpus.texts()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts, brute_force.without_repeats([text for _, text in texts], 200)
        )
    ]
    assert to_multiset(corpus.result("repeated_passages")) == to_multiset(expected)


def test_document_languages(corpus):
    rows = corpus.result("document_languages")
    docs_by_id = {row["doc_id"]: row for row in corpus.rows}
    for doc_id, held_out, language, score in rows:
        assert 0 <= score <= 1 and held_out == in_fold(doc_id, 2, 4)
        assert (language != "und") == any(
            map(str.isalpha, docs_by_id[doc_id]["text"] or "")
        )
    if corpus.kind == "generated":
        assert (
            mean(
                language == docs_by_id[doc_id]["lang"]
                for doc_id, held_out, language, _ in rows
                if held_out
            )
            >= 0.98
        )


def test_exact_duplicates(corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus.folder}/documents.parquet").create("documents")
    expected = connection.sql(read_sql_definition("exact_duplicates")).to_arrow_table()
    assert corpus.result("exact_duplicates") == to_sorted_tuples(expected)


def test_personal_data(corpus):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in corpus.texts():
        spans = brute_force.find_base_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in brute_force.BASE_PII_PATTERNS
        ]
        expected.append((doc_id, *counts, digest(format_spans(spans))))
    rows = corpus.result("personal_data")
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)
    for *_, checksum, spans in rows:
        parsed_spans = [span.split(":") for span in spans.split(",") if span]
        assert (
            digest(
                format_spans(
                    span
                    for span in parsed_spans
                    if span[0] in brute_force.BASE_PII_PATTERNS
                )
            )
            == checksum
        )


def test_near_duplicates(corpus):
    texts = sorted(corpus.texts(), key=lambda row: (row[0] is None, row[0] or 0))
    roots = [
        texts[root][0]
        for root in brute_force.components([text for _, text in texts], 85)
    ]
    expected = [
        (doc_id, len(brute_force.shingles(text)), root, doc_id == root)
        for (doc_id, text), root in zip(texts, roots)
    ]
    assert to_multiset(corpus.result("near_duplicates")) == to_multiset(expected)


def test_toxicity_scores(corpus):
    rows = corpus.result("toxicity_scores")
    labels = corpus.labels("toxic")
    for _, toxic, score, severity, grade in rows:
        assert 0 <= score <= severity <= 3 and toxic == (score >= 0.5) == (grade > 0)
    if corpus.kind == "generated":
        assert not any(toxic for doc_id, toxic, *_ in rows if labels.get(doc_id) == 0)
        # Check recall on English only: other languages have about six toxic examples each at this scale, too few to train on.
        toxic_english_ids = {
            row["doc_id"]
            for row in corpus.rows
            if row["lang"] == "en" and labels.get(row["doc_id"]) == 1
        }
        assert (
            mean(toxic for doc_id, toxic, *_ in rows if doc_id in toxic_english_ids)
            >= 0.9
        )


def test_job_runs_from_cli(spark, data_root, tmp_path):
    main(
        ["document_fingerprints", str(data_root / "sf0.001"), str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_rows(data_root / "sf0.001", "documents")
    )

"""Synthetic training examples for a corpus that has no PII annotations.

Synthetic PII values and non-PII hard negatives are inserted into corpus snippets, so the trees learn value formats
and context keywords on the same kind of text they see at inference time. All values are randomly generated.
"""

import random
import string
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from fxledger.llm.pii.base import Span, extract_digits, luhn_remainder
from fxledger.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    CONTEXT_CHARS,
    KEY_PREFIXES,
    iban_remainder,
)
from fxledger.llm.support.documents import TEXT_EXPR, bounded_sample
from fxledger.llm.support.tasks import Batches, map_batches
from fxledger.storage.scratch import materialize_with_counts

# Template placeholders. Each one is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": "0123456789abcdef",
    "!": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
}


class ValueFamily(NamedTuple):
    """Templates for one type of synthetic value.

    ``kind`` is the PII type, or None for non-PII. ``announced`` is the probability that a value is preceded by a
    context keyword from ``topic``.
    """

    kind: str | None
    topic: str
    announced: float
    templates: tuple[str, ...]


VALUE_FAMILIES = (
    ValueFamily(
        "number",
        "contact",
        0.5,
        ("(%##) %##-####", "%##-%##-####", "%##.%##.####", "0% ## ## ## ##"),
    ),
    ValueFamily(
        "number",
        "contact",
        0.9,
        ("0%# #######", "0%## ### ####", "0%#/#######", "00%# %## ######", "%##-####"),
    ),
    ValueFamily("number", "contact", 1.0, ("%#########", "0%#########", "%## ### ###")),
    ValueFamily("number", "identity", 0.6, ("%##-##-####",)),
    ValueFamily("number", "identity", 1.0, ("#########", "## ### ### ###")),
    ValueFamily("card", "payment", 0.5, ("4###.####.####.####", "5###/####/####/####")),
    ValueFamily(
        "account",
        "payment",
        0.5,
        ("DE## #### #### #### #### ##", "GB## ^^^^ #### #### #### ##", "ES" + "#" * 22),
    ),
    ValueFamily(
        "device",
        "network",
        0.5,
        ("2001:&&&:&&&&::&&&&", ":".join(["&&&&"] * 8), ":".join(["&&"] * 6)),
    ),
    ValueFamily(
        "mailbox",
        "contact",
        0.5,
        (
            "~~~~~ at ~~~~~~ dot com",
            "~~~.~~~~ [at] ~~~~ [dot] org",
            "~~~~~(at)~~~~~.de",
        ),
    ),
    ValueFamily(
        "secret",
        "credential",
        1.0,
        ("~~~~~~##", "^~~~~~~####", "?" * 12, "?" * 24, "&" * 16, "&" * 32, "&" * 40),
    ),
    ValueFamily(
        "secret",
        "credential",
        0.2,
        tuple(
            prefix + body for prefix in KEY_PREFIXES for body in ("!" * 16, "?" * 32)
        ),
    ),
    ValueFamily(
        None,
        "business",
        0.6,
        (
            "%######",
            "%########",
            "%#########",
            "%###-######",
            "978-#-###-#####-#",
            "%" * 16,
        ),
    ),
    ValueFamily(
        None,
        "business",
        0.4,
        (
            "% ### ###",
            "%#.###.###",
            "%####.##",
            "#.########",
            "%# %# %# %#",
            "19##-20##",
        ),
    ),
    ValueFamily(
        None,
        "business",
        0.5,
        (
            "^^##" + "!" * 12,
            "^^## #### ####",
            "^" * 20,
            "^" * 24,
            "%###.####.####.####",
        ),
    ),
    ValueFamily(
        None,
        "technical",
        0.4,
        ("20##-0%-1#", "1#.0%.19##", "0%/2#/20##", "20##0%1#", "1#.#.#####.###"),
    ),
    ValueFamily(None, "technical", 0.4, ("1#:3#:4#", "%:1#:2#", "%:%:%", "abc::def")),
    ValueFamily(
        None,
        "technical",
        0.6,
        ("&" * 32, "&" * 40, "&" * 64, "&&&&&&&&-&&&&-4&&&-a&&&-&&&&&&&&&&&&"),
    ),
    ValueFamily(
        None,
        "technical",
        0.2,
        ("~~~~~~_~~~~~_20##_~~~~~", "~~~~-~~~~~~~-~~~~~-##", "~~~~~~ at ~~~~~~.com"),
    ),
    ValueFamily(
        None,
        "credential",
        1.0,
        (
            "none",
            "null",
            "true",
            "required",
            "********",
            "xxxxxxxx",
            "<value>",
            "${^^^}",
        ),
    ),
    ValueFamily(
        None,
        "credential",
        1.0,
        ("~~~~", "~~~~~~~", "^~~~~~~~~", "~~~~~~~~~~~~", "~~~~~-~~~~~", "20##", ""),
    ),
)

# Fraction of examples that also get an earlier keyword from any topic, so the model learns to use the nearest one.
DISTRACTOR_RATE = 0.4

_JOINERS = (" ", " ", ": ", "=", " = ", ' = "', " is ", " no. ")
_ENDINGS = (" ", " ", ". ", ", ", "\n", '" ')

_EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


def planted_examples(docs: DataFrame, count: int = 8_000) -> DataFrame:
    """Generate about ``count`` rows of ``text`` with ground-truth ``spans``, or no rows if ``docs`` is empty.

    Digits and the characters ``@=:`` are stripped from the snippets because they could be part of unlabelled PII.
    """
    start_expr = f"1 + pmod(hash(text), greatest(char_length({TEXT_EXPR}) - {2 * CONTEXT_CHARS}, 1))"
    snippet_expr = f"regexp_replace(substring({TEXT_EXPR}, {start_expr}, {2 * CONTEXT_CHARS}), '[0-9@=:]', '') AS snippet"
    sample = bounded_sample(docs.selectExpr("doc_id", snippet_expr), count, "doc_id")
    snippets, counts = materialize_with_counts(sample, rows="true")
    replicated = snippets.selectExpr(
        "*", f"explode(sequence(1, {count // max(counts['rows'], 1)})) AS use"
    )
    seeded = replicated.selectExpr("snippet", "xxhash64(doc_id, snippet, use) AS seed")
    return map_batches(
        seeded,
        _generate_example_batches,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_example_batches(batches: Batches) -> Batches:
    for batch in batches:
        examples = [
            _generate_example(row["snippet"], random.Random(row["seed"]))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)


def _generate_example(snippet: str, rng: random.Random) -> dict:
    family = rng.choice(VALUE_FAMILIES)
    value = _generate_value(family, rng)
    before = snippet[: len(snippet) // 2] + " "
    after = snippet[len(snippet) // 2 :]
    if rng.random() < DISTRACTOR_RATE:
        before += f"{rng.choice(' '.join(CONTEXT_KEYWORDS.values()).split())} {rng.choice(['', 'and ', 'or the '])}"
    if rng.random() < family.announced:
        before += rng.choice(CONTEXT_KEYWORDS[family.topic].split()) + rng.choice(
            _JOINERS
        )
    spans = (
        [Span(family.kind, len(before), len(before) + len(value))]
        if family.kind
        else []
    )
    return {"text": before + value + rng.choice(_ENDINGS) + after, "spans": spans}


def _generate_value(family: ValueFamily, rng: random.Random) -> str:
    template = rng.choice(family.templates)
    value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)
    if family.kind == "card":
        return f"{value[:-1]}{-luhn_remainder(extract_digits(value[:-1]) + '0') % 10}"
    if family.kind == "account":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:].replace(' ', '')):02d}{value[4:]}"
    return value

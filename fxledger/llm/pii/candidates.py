"""PII candidate generation, favouring recall over precision, and span feature extraction for the classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fxledger.llm.pii.base import Span, extract_digits, luhn_remainder

# Number of characters before a span that are used as its context.
CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """Generates a candidate from the last group of each ``pattern`` match, in texts that pass the ``cue`` prefilter."""

    kind: str
    cue: str
    pattern: str


# Keywords that indicate the type of the value that follows, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "contact": "call phone tel mobile cell fax contact mail email write telefon handy téléphone teléfono móvil correo",
    "identity": "ssn social passport licence taxpayer ausweis steuernummer passeport pasaporte dni",
    "payment": "card visa iban account pay konto karte carte compte cuenta tarjeta",
    "credential": "password passwd pwd secret token key bearer passwort contraseña",
    "network": "ip ipv mac host client login address adresse dirección",
    "business": "order invoice ticket part sku isbn serial total price ref item rechnung commande facture pedido",
    "technical": "version build commit sha md checksum hash uuid id date time timestamp line file datum fecha",
}

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_MAILBOX = r"(?<![\w.+-])[\w.+-]{1,64}+(?: dot \w{1,32}){0,3}"
_SECRET_NAME = rf"(?i)(?:{'|'.join(CONTEXT_KEYWORDS['credential'].split())})(?:[\"']? ?[=:] ?| is | no\. | )"

# Quantifiers are bounded or anchored to the start of a word to avoid quadratic backtracking.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "number",
        r"[0-9]([ ()./-]{0,2}[0-9]){6}",
        r"[(0-9](?<![\w(].)(?:[ ()./-]{0,2}[0-9]){6,18}(?!\w)",
    ),
    CandidateGenerator(
        "number", r"[0-9]([./-]?[0-9]){6}", r"[0-9](?<!\w.)(?:[./-]?[0-9]){6,18}(?!\w)"
    ),
    CandidateGenerator(
        "account",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "device",
        r"[0-9a-fA-F:]:[0-9a-fA-F]{0,4}:",
        r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}\b",
    ),
    CandidateGenerator(
        "mailbox",
        rf"(?i){_AT}[\w-]+{_DOT}\w",
        rf"(?i){_MAILBOX}{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z]+){{1,4}}",
    ),
    CandidateGenerator(
        "secret", _SECRET_NAME, rf"{_SECRET_NAME}[\"']?([^\s\"',;]{{3,}}[^\s\"',;.])"
    ),
    CandidateGenerator(
        "secret",
        r"\d[\w-]{9}|[\w-]{9}\d|[A-Z]{20}",
        r"(?a)(?<![\w-])(?=[\w-]*\d|[A-Z]{20})[\w-]{18,}",
    ),
)

CANDIDATE_KINDS = tuple(
    dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS)
)
CANDIDATE_PREFILTER = "|".join(
    f"(?:{generator.cue})" for generator in CANDIDATE_GENERATORS
)

# Access key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_", "xoxb-")

_KEYWORD_TOPICS = {
    word: topic for topic, words in CONTEXT_KEYWORDS.items() for word in words.split()
}
_WORD = re.compile(r"[^\W\d_]+")
_GROUP = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-][01]\d[./-][0-3]\d(?!\d)|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d(?!\d)"
)
_SEPARATORS = " -./:(_["


def generate_candidates(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its candidate spans, which may overlap."""
    prefilter_masks = [
        pc.match_substring_regex(texts, generator.cue).to_pylist()
        for generator in CANDIDATE_GENERATORS
    ]
    for text, *prefilter_results in zip(texts.to_pylist(), *prefilter_masks):
        spans = {
            Span(generator.kind, *match.span(match.lastindex or 0))
            for generator, passes_prefilter in zip(
                CANDIDATE_GENERATORS, prefilter_results
            )
            if passes_prefilter
            for match in re.finditer(generator.pattern, text)
        }
        yield text, sorted(spans)


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum of an alphanumeric account number, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def extract_span_features(text: str, span: Span) -> list[float]:
    kind_one_hot = [span.kind == kind for kind in CANDIDATE_KINDS]
    return [
        *kind_one_hot,
        *_format_features(text[span.start : span.end]),
        *_context_features(text, span),
    ]


def build_feature_matrix(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows, np.float32).reshape(
        len(rows), len(extract_span_features("0", Span("", 0, 1)))
    )


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    groups = _GROUP.findall(value) or [""]
    char_counts = Counter(value)
    alphanumeric = "".join(groups)
    group_lengths = [len(group) for group in groups]
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *[char_counts[separator] for separator in _SEPARATORS],
        value.lower().count("dot"),
        int(digits[0]) if digits else -1,
        12 <= len(digits) <= 19 and luhn_remainder(digits) == 0,
        15 <= len(alphanumeric) <= 34
        and alphanumeric.isascii()
        and iban_remainder(alphanumeric) == 1,
        bool(_DATE.match(value)),
        set(alphanumeric.lower()) <= set("0123456789abcdef"),
        value.startswith(KEY_PREFIXES),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    words = _WORD.findall(before.lower())
    keyword_distances = dict.fromkeys(CONTEXT_KEYWORDS, CONTEXT_CHARS)
    keyword_distances.update(
        {
            _KEYWORD_TOPICS[word]: len(words) - position
            for position, word in enumerate(words)
            if word in _KEYWORD_TOPICS
        }
    )
    return [
        *keyword_distances.values(),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(("#", "$", "€", "£")),
        before.endswith(("/", ".", ",", "-", "+")),
        before.rstrip()[-1:].isdigit(),
        after[-1:].isdigit(),
    ]

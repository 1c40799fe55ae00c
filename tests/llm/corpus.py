"""Small test corpora. All texts, including insults, addresses, numbers and keys, are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "ref document hash content origin draw copies rate size spans count key first root goes piece length start "
    "ids score label toxic severity fingerprint lang_pred quality_score pii_spans kept_bytes _word _own _salt"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion".split(),
    "de": "sch ein ung keit ver ge ch ie ä ö ü ß tz pf".split(),
    "ru": "ов ен ни ст ра ко про ть ый ая ще ль".split(),
}
INSULTS = "blockhead nincompoop dunderhead numbskull halfwit dimwit".split()


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def make_numbered_text(start: int, num_shingles: int) -> str:
    """Return a text of numbered words with exactly ``num_shingles`` five-word shingles."""
    return " ".join(f"w{i}" for i in range(start, start + num_shingles + 4))


def apply_random_edits(rng: random.Random, text: str, edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty, very long and (near-)duplicate texts, and duplicate IDs and rows."""
    rng = random.Random(5)
    base_text = generate_text(rng, 300)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 110_000)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "x",
            "1 2 3",
            "a b c d",
            "A B  C\x0bD",
            "a b c d e",
            "a b c d",
            "\x00 \x1c \x85",
        ),
        *(
            "Ünï Code 😀 İß",
            "ünï code 😀 İß",
            "Ünï cODE 😀 İß",
            "<|endoftext|> it's",
            "é ́e ΟΔΟΣ",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            apply_random_edits(rng, base_text, 2),
            apply_random_edits(rng, base_text, 5),
            apply_random_edits(rng, base_text, 40),
        ),
        *(
            f"{generate_text(rng, 40, lang)} {passage} {generate_text(rng, 30, lang)}"
            for lang in SYLLABLES
        ),
        *(
            "a" * 199,
            "b" * 200,
            "c" * 201,
            "né " * 500,
            "😀" * 60,
            f"{passage}{passage}",
            f"{long_text} {passage}",
        ),
        "mail a.b@c.de@f.gh or +49 (30) 1234-5678, 4111 1111 1111 1111 at 10.0.0.256 and 010.1.2.3.4.5.6.7",
        *(
            generate_text(rng, rng.randint(1, 200), rng.choice(list(SYLLABLES)))
            for _ in range(40)
        ),
    ]
    doc_ids = rng.sample([-(2**63), 2**62, *range(-5, 2 * len(texts))], len(texts))
    rows = [
        (
            doc_id,
            text,
            rng.choice([None, *SYLLABLES]),
            rng.choice([None, "", "a", "a", "a", "B", "é", "😀", "￿"]),
        )
        for doc_id, text in zip(doc_ids, texts)
    ]
    duplicate_row = (1000, generate_text(rng, 60), "en", "a")
    null_id_rows = [(None, base_text, None, None), (None, "no id", "en", "a")]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (1000, generate_text(rng, 60), "en", "B"),
        *null_id_rows,
    ]

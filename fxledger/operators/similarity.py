"""Exact set-similarity join that finds ledgers sharing most of their receipts without an all-pairs comparison.

With receipts sorted by ascending frequency, two similar ledgers must share some of their rarer receipts,
so high-frequency receipts generate no candidates. This is the prefix filter of Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).

In a large history even rare receipts collide by chance, so the join key is a signature of two receipts. Receipts
are hashed into k buckets, with k derived from the ledger's size to keep the buckets small. By the pigeonhole
principle, two of any k + 1 shared receipts land in the same bucket, so within-bucket pairs find every match.

A signature shared by many ledgers is a skewed key that would pair them all. Those ledgers are joined on single
receipts instead, where the filter is tight: a set of common receipts too small for a match generates no candidates.

Identical ledgers are deduplicated before the search and expanded again afterwards.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.operators.combine import lookup, with_runtime_stats
from fxledger.operators.history import get_current_versions
from fxledger.operators.ordering import with_window_columns
from fxledger.storage.scratch import materialize, materialize_with_counts

RECEIPT_KEY = ["date_id", "income_usd"]

# Large groups of duplicate ledgers are expanded into pairs by one task per block of this size.
COPIES_PER_BLOCK = 256

# A signature or receipt shared by more ledgers than this is a skewed key, and is salted into blocks of this size.
LEDGERS_PER_KEY = 64


def find_similar_pairs(
    history: DataFrame, threshold: Fraction = Fraction(1, 2), min_receipts: int = 5
) -> DataFrame:
    """Return all pairs of ledgers whose sets of current receipts have at least the given Jaccard similarity."""
    if 2 * min_receipts * threshold / (1 + threshold) <= 1:
        raise ValueError(
            "with so low a threshold and minimum, a single shared receipt would make a match"
        )
    receipts = materialize(
        get_current_versions(history)
        .filter("income_usd IS NOT NULL")
        .select("ledger_id", *RECEIPT_KEY)
        .distinct()
    )
    ledgers = materialize(_group_identical_ledgers(receipts, min_receipts))
    canonical_ledgers = ledgers.filter("ledger_id = original")
    canonical_receipts = lookup(
        receipts, canonical_ledgers.select("ledger_id", "size"), ["ledger_id"]
    )
    receipt_rarity = (
        canonical_receipts.groupBy(*RECEIPT_KEY)
        .agg(expr("-count(*) AS rarity"))
        .filter("rarity < -1")
    )
    shared = materialize(
        lookup(canonical_receipts, with_runtime_stats(receipt_rarity), RECEIPT_KEY)
    )

    candidates = with_runtime_stats(candidate_pairs(shared, threshold))
    matches = (
        lookup(
            shared.selectExpr("ledger_id AS smaller", *RECEIPT_KEY),
            candidates,
            ["smaller"],
        )
        .join(
            shared.selectExpr("ledger_id AS larger", *RECEIPT_KEY),
            ["larger", *RECEIPT_KEY],
            "left_semi",
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(expr("count(*) AS shared_count"))
        .filter(_meets_threshold("shared_count", "sizes", threshold))
    )
    duplicate_matches = canonical_ledgers.filter("copies > 1").selectExpr(
        "ledger_id AS smaller",
        "ledger_id AS larger",
        "size * 2 AS sizes",
        "size AS shared_count",
    )
    return _expand_duplicate_pairs(matches.unionByName(duplicate_matches), ledgers)


def _meets_threshold(overlap: str, combined_size: str, threshold: Fraction) -> str:
    """Return a SQL predicate testing whether two sets with this overlap and combined size meet the threshold."""
    return f"{overlap} * {threshold.numerator + threshold.denominator} >= ({combined_size}) * {threshold.numerator}"


def _group_identical_ledgers(receipts: DataFrame, min_receipts: int) -> DataFrame:
    """Group ledgers by a 128-bit fingerprint of their receipts.

    Returns each ledger's ``size``, and its group's canonical ledger (``original``) and member count (``copies``).
    """
    fingerprint_cols = ["size", "hash1", "hash2"]
    fingerprints = materialize(
        receipts.groupBy("ledger_id")
        .agg(
            expr("count(*) AS size"),
            *[
                expr(
                    f"bit_xor(xxhash64({seed}, {', '.join(RECEIPT_KEY)})) AS hash{seed}"
                )
                for seed in (1, 2)
            ],
        )
        .filter(f"size >= {min_receipts}")
    )
    groups = fingerprints.groupBy(*fingerprint_cols).agg(
        expr("min(ledger_id) AS original"), expr("count(*) AS copies")
    )
    return lookup(fingerprints, with_runtime_stats(groups), fingerprint_cols).select(
        "ledger_id", "size", "original", "copies"
    )


def _hash_class_bits(size: str, threshold: Fraction) -> str:
    """Return SQL for log2 of the bucket count k, given the smaller ledger's size. k is at most half the overlap."""
    half_overlap = f"{size} * {threshold.numerator} DIV {threshold.numerator + threshold.denominator}"
    return f"int(log2(greatest({half_overlap}, 1)))"


def candidate_pairs(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate (``smaller``, ``larger``) ledger pairs from the receipts found in more than one ledger."""
    ranked_receipts = materialize(
        with_window_columns(
            shared,
            ["ledger_id"],
            ["rarity", *RECEIPT_KEY],
            position="left_over",
            overall={"shared_size": "1L"},
        )
        .filter(
            f"shared_size * {threshold.denominator} >= size * {threshold.numerator}"
        )
        .selectExpr(
            "ledger_id",
            "size",
            "shared_size",
            "left_over",
            f"xxhash64({', '.join(RECEIPT_KEY)}) AS receipt",
        )
    )
    pair_signatures = materialize(_build_pair_signatures(ranked_receipts, threshold))
    skewed_keys, skew_counts = materialize_with_counts(
        _find_skewed_keys(pair_signatures), keys="true"
    )
    if not skew_counts["keys"]:
        return _find_candidate_pairs(
            pair_signatures.selectExpr("*", "1L AS blocks"), threshold
        )

    skewed_ledgers = with_runtime_stats(
        lookup(pair_signatures, skewed_keys, ["key"], "left_semi")
        .select("ledger_id")
        .distinct()
    )
    single_signatures = materialize(
        lookup(ranked_receipts, skewed_ledgers, ["ledger_id"], "left_semi")
        .filter(f"left_over * {threshold.denominator} >= size * {threshold.numerator}")
        .selectExpr(
            "ledger_id", "size", "left_over AS reach", "receipt AS key", "true AS leads"
        )
    )
    with_block_counts = lookup(
        single_signatures,
        with_runtime_stats(_find_skewed_keys(single_signatures)),
        ["key"],
        "left",
    )
    keys = with_block_counts.unionByName(
        lookup(pair_signatures, skewed_keys, ["key"], "left_anti"),
        allowMissingColumns=True,
    )
    return _find_candidate_pairs(keys.fillna({"blocks": 1}), threshold)


def _build_pair_signatures(
    ranked_receipts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build each ledger's signatures from pairs of rare receipts in the same hash bucket.

    Signatures are generated for the ledger's own k, flagged by ``leads``, and for smaller values of k.
    ``reach`` is an upper bound on the overlap with another ledger if the pair is among their k + 1 rarest receipts.
    """
    min_match_size = f"(size * {threshold.numerator} DIV {threshold.denominator})"
    max_bits = _hash_class_bits("size", threshold)
    prefix_receipts = (
        ranked_receipts.selectExpr(
            "*",
            f"explode(sequence({_hash_class_bits(min_match_size, threshold)}, {max_bits})) AS bits",
        )
        .selectExpr(
            "*",
            "least(left_over + shiftleft(1L, bits), shared_size) AS reach",
            "pmod(receipt, shiftleft(1L, bits)) AS class",
        )
        .filter(f"reach * {threshold.denominator} >= size * {threshold.numerator}")
    )
    key_expr = "xxhash64(bits, a.receipt, b.receipt) AS key"
    return (
        prefix_receipts.alias("a")
        .join(prefix_receipts.alias("b"), ["ledger_id", "size", "bits", "class"])
        .filter("a.left_over < b.left_over")
        .selectExpr(
            "ledger_id", "size", "a.reach", key_expr, f"bits = {max_bits} AS leads"
        )
    )


def _find_skewed_keys(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy("key")
        .agg(expr(f"ceil(count(*) / {LEDGERS_PER_KEY}) AS blocks"))
        .filter("blocks > 1")
    )


def _find_candidate_pairs(keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join ledgers on the salted signature key, keeping pairs whose overlap upper bounds meet the threshold."""
    smaller_side = keys.filter(
        f"leads AND {_meets_threshold('reach', 'size * 2', threshold)}"
    )
    return (
        smaller_side.selectExpr("*", "pmod(hash(ledger_id), blocks) AS block")
        .alias("a")
        .join(
            keys.selectExpr("*", "explode(sequence(0, blocks - 1)) AS block").alias(
                "b"
            ),
            ["key", "block"],
        )
        .filter("(a.size, a.ledger_id) < (b.size, b.ledger_id)")
        .filter(
            _meets_threshold("least(a.reach, b.reach)", "a.size + b.size", threshold)
        )
        .selectExpr(
            "a.ledger_id AS smaller",
            "b.ledger_id AS larger",
            "a.size + b.size AS sizes",
        )
        .distinct()
    )


def _expand_duplicate_pairs(matches: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Expand matches between canonical ledgers to all pairs of their duplicates, using a salted join on each side."""
    block_count_expr = f"((copies - 1) DIV {COPIES_PER_BLOCK} + 1)"
    block_counts = ledgers.filter("ledger_id = original AND copies > 1").selectExpr(
        "original", block_count_expr
    )
    salted_ledgers = ledgers.selectExpr(
        "original", f"pmod(hash(ledger_id), {block_count_expr})", "ledger_id"
    )
    pairs = matches
    for side in ("smaller", "larger"):
        pairs = pairs.join(block_counts.toDF(side, f"{side}_blocks"), side, "left")
    for side, duplicate_col in (("smaller", "one"), ("larger", "two")):
        salted_pairs = pairs.selectExpr(
            "*", f"explode(sequence(0, coalesce({side}_blocks, 1) - 1)) AS block"
        )
        pairs = (
            salted_pairs.hint("rebalance")
            .join(salted_ledgers.toDF(side, "block", duplicate_col), [side, "block"])
            .drop("block")
        )
    return pairs.filter("smaller <> larger OR one < two").selectExpr(
        "least(one, two) AS ledger_a",
        "greatest(one, two) AS ledger_b",
        "shared_count",
        "shared_count / (sizes - shared_count) AS similarity",
    )

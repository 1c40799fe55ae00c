"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, cycle, groupby
from os.path import commonprefix

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

BASE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def likeness(left, right):
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        (prefix_len + suffix_len) / max(len(left), len(right)) if left or right else 1.0
    )


def shingles(text):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def components(texts, threshold_pct):
    """Return the smallest index in each text's connected component, linking texts by Jaccard similarity."""
    shingle_sets = list(map(shingles, texts))
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    roots = list(range(len(texts)))
    for i, j in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if roots[i] != roots[j] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def without_repeats(texts, window_size):
    """Remove duplicated byte windows, and return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window_size])
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[hash(data[i : i + window_size])] > 1:
                removed_mask[i : i + window_size] = b"\1" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], remaining)
        )
    return results


def find_base_pii_spans(text):
    def is_valid(pii_type, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_sum = sum(digits[-1::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_mix_targets(sizes, weights, budget, max_repeats):
    """Compute each source's target size by iteratively redistributing the excess from capped sources."""
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    remaining_budget = Fraction(budget) * sum(sizes.values())
    while uncapped:
        per_weight = remaining_budget / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if per_weight * weights[source] > max_repeats * sizes[source]
        }
        targets |= {
            source: min(per_weight * weights[source], max_repeats * sizes[source])
            for source in uncapped
        }
        remaining_budget -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return {source: float(target) for source, target in targets.items()}


def best_fit_fill_levels(lengths, capacity):
    """Return the sorted sequence fill levels after best-fit decreasing bin packing."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        if candidates := [level for level in fill_levels if level + length <= capacity]:
            fill_levels[fill_levels.index(max(candidates))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def contiguous_fill_levels(placements):
    """Return the sorted fill levels from (sequence, offset, length) tuples, asserting that chunks are contiguous."""
    fill_levels = []
    for _, chunks in groupby(sorted(placements), key=lambda placement: placement[0]):
        fill_levels.append(0)
        for _, offset, length in chunks:
            assert offset == fill_levels[-1]
            fill_levels[-1] += length
    return sorted(fill_levels)

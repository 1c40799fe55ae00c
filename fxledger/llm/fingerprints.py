"""Document fingerprints based on polynomial prefix hashes.

For every position in a text, the prefix array stores the sum of ``(code point + 1) * base ** index`` over the
preceding positions, modulo a prime. Any span's hash can be derived from two entries, so spans are compared in
constant time and the longest common extension of two positions is found by binary search. Three primes give a
93-bit hash. The bases are fixed so that fingerprints can be persisted, so they are not safe against adversarial input.
"""

from collections.abc import Callable, Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, make_valid_utf8

from fxledger.llm.support.arrays import parent_indices, to_struct_array
from fxledger.llm.support.documents import with_struct_fields
from fxledger.llm.support.tasks import chunk_slices, ship_library, make_text_udf
from fxledger.llm.support.text import code_points

# The three largest primes below 2 ** 31, and an arbitrary base for each; one row per prime.
PRIMES = np.array([[2_147_483_647], [2_147_483_629], [2_147_483_587]], np.int64)
BASES = np.array([[1_205_843_917], [731_590_463], [1_794_026_381]], np.int64)

# Number of products of a code point (21 bits) and a power (31 bits) that can be summed without int64 overflow.
_BLOCK_SIZE = 1 << 11

_BASE_INVERSES = np.array(
    [[pow(int(base), -1, int(prime))] for base, prime in zip(BASES.flat, PRIMES.flat)]
)


def _mod_pow(bases: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    result = np.ones((len(PRIMES), len(exponents)), np.int64)
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        result = np.where(exponents >> bit & 1, result * bases % PRIMES, result)
        bases = bases * bases % PRIMES
    return result


@cache
def _block_powers() -> np.ndarray:
    return _mod_pow(BASES, np.arange(_BLOCK_SIZE))


class PrefixHashes:
    """Prefix hash arrays for a batch of concatenated texts. Positions are arrays of offsets into the concatenation.

    Each entry is stored as a within-block sum plus the sum of all earlier blocks, which avoids most modulo operations.
    """

    def __init__(self, texts: pa.Array):
        codepoints, offsets = code_points(texts)
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.lengths = np.diff(offsets)
        symbols = np.zeros((len(codepoints) // _BLOCK_SIZE + 1, _BLOCK_SIZE), np.int64)
        symbols.ravel()[1 : len(codepoints) + 1] = codepoints + 1
        self._within = np.empty((len(PRIMES), *symbols.shape), np.int32)
        for block_prefixes, powers, prime in zip(
            self._within, _block_powers(), PRIMES.flat
        ):
            sums = np.cumsum(symbols * powers, axis=1)
            block_prefixes[:] = sums - sums // prime * prime
        self._scales = _mod_pow(BASES, np.arange(len(symbols)) * _BLOCK_SIZE)
        block_totals = self._within[:, :, -1] * self._scales % PRIMES
        self._before = (np.cumsum(block_totals, axis=1) - block_totals) % PRIMES

    def _prefix(self, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, _BLOCK_SIZE)
        return (
            self._before[:, block]
            + self._scales[:, block] * self._within[:, block, offset]
        )

    def _measured_from(self, origins: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes position-independent hashes of spans from ``origins`` to given positions."""
        origin_prefixes = self._prefix(origins)
        inverse_powers = _mod_pow(_BASE_INVERSES, origins + 1)
        return (
            lambda positions: (self._prefix(positions) - origin_prefixes)
            % PRIMES
            * inverse_powers
            % PRIMES
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one column of residues per span. Equal spans have equal columns."""
        return self._measured_from(starts)(ends)

    def fingerprints(self) -> pa.Array:
        """Encode each text's length and hash as 32 hexadecimal digits."""
        words = np.vstack(
            [self.lengths, self.span_hashes(self.starts, self.ends)]
        ).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in words], pa.string())

    def extension(
        self,
        pos: np.ndarray,
        other: "PrefixHashes",
        other_pos: np.ndarray,
        max_length: np.ndarray,
        direction: int = 1,
    ) -> np.ndarray:
        """Return the longest common extension in code points, up to ``max_length``. ``direction=-1`` goes backward."""
        hash_self = self._measured_from(pos)
        hash_other = other._measured_from(other_pos)
        low, high = np.zeros_like(max_length), max_length
        while (low < high).any():
            mid = (low + high + 1) // 2
            matches = (
                hash_self(pos + direction * mid)
                == hash_other(other_pos + direction * mid)
            ).all(axis=0)
            low = np.where(matches, mid, low)
            high = np.where(matches, high, mid - 1)
        return low

    def likeness(self, other: "PrefixHashes") -> np.ndarray:
        """Return the fraction of the longer text covered by the common prefix and suffix, or 1 if both are empty."""
        min_len = np.minimum(self.lengths, other.lengths)
        max_len = np.maximum(self.lengths, other.lengths)
        prefix_len = self.extension(self.starts, other, other.starts, min_len)
        suffix_len = self.extension(
            self.ends, other, other.ends, min_len - prefix_len, direction=-1
        )
        return np.where(
            max_len > 0, (prefix_len + suffix_len) / np.maximum(max_len, 1), 1.0
        )


def fingerprint_texts(
    docs: DataFrame, compare_with: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` column. Rows are processed independently, and null texts are treated as empty.

    ``compare_with`` maps names to additional text columns. Each entry adds ``<name>_fingerprint`` and
    ``near_<name>``, the column's similarity to the row's text (see :meth:`~PrefixHashes.likeness`).
    """
    compare_cols = compare_with or {}
    fields = {"fingerprint": "string"}
    for name in compare_cols:
        fields |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    compare_udf = make_text_udf(
        docs.sparkSession,
        partial(_compare_fingerprints, list(fields)),
        f"struct<{schema}>",
    )
    return with_struct_fields(
        docs,
        compare_udf(*map(_to_valid_utf8, ["text", *compare_cols.values()])),
        *fields,
    )


def compare_spans(
    pairs: DataFrame, left_col: str, right_col: str, spans_col: str
) -> DataFrame:
    """Evaluate any number of span comparison queries on two text columns, hashing each text once.

    ``spans_col`` is an array of (left start, right start, length) structs, in code points with 0-based offsets. For
    each query, the added ``answers`` array reports whether the two spans are ``equal`` and the longest common
    ``extension`` of their start positions. Null or out-of-bounds spans compare as unequal.
    """
    ship_library(pairs.sparkSession)

    def compare_in_chunks(
        lefts: pa.Array, rights: pa.Array, queries: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _answer(lefts[chunk], rights[chunk], queries[chunk])
                for chunk in chunk_slices(lefts, rights)
            ]
        )

    compare_udf = arrow_udf(
        compare_in_chunks, "array<struct<equal: boolean, extension: bigint>>"
    )
    queries = coalesce(
        col(spans_col).cast(
            "array<struct<here: bigint, there: bigint, length: bigint>>"
        ),
        array(),
    )
    return pairs.withColumn(
        "answers",
        compare_udf(_to_valid_utf8(left_col), _to_valid_utf8(right_col), queries),
    )


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def _compare_fingerprints(
    names: list[str], texts: pa.Array, *others: pa.Array
) -> pa.StructArray:
    hashes = PrefixHashes(texts)
    results = [hashes.fingerprints()]
    for other_hashes in map(PrefixHashes, others):
        results += [other_hashes.fingerprints(), hashes.likeness(other_hashes)]
    return pa.StructArray.from_arrays(results, names)


def _answer(lefts: pa.Array, rights: pa.Array, queries: pa.ListArray) -> pa.ListArray:
    left = PrefixHashes(lefts)
    right = PrefixHashes(rights)
    offsets = queries.offsets.to_numpy() - queries.offsets[0].as_py()
    row_idx = parent_indices(offsets)
    left_pos, right_pos, length = (
        field.fill_null(-1).to_numpy() for field in queries.flatten().flatten()
    )
    max_length = np.minimum(
        left.lengths[row_idx] - left_pos, right.lengths[row_idx] - right_pos
    )
    valid_start = (left_pos >= 0) & (right_pos >= 0) & (max_length >= 0)
    left_pos = left.starts[row_idx] + left_pos * valid_start
    right_pos = right.starts[row_idx] + right_pos * valid_start
    valid_span = valid_start & (length >= 0) & (length <= max_length)
    matches = left.span_hashes(
        left_pos, left_pos + length * valid_span
    ) == right.span_hashes(right_pos, right_pos + length * valid_span)
    results = to_struct_array(
        equal=valid_span & matches.all(axis=0),
        extension=left.extension(left_pos, right, right_pos, max_length * valid_start),
    )
    return pa.ListArray.from_arrays(offsets, results)

"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each shingle generates a permutation of the signature slots, and a candidate value between j and j + 1 for the slot
at rank j. Each slot keeps its minimum value. Because a shingle uses each low rank only once, it supplies the minimum
for few slots, which gives lower-variance estimates than independent hashes. Once every slot is filled, higher ranks
cannot change the result, so permutations are generated rank by rank with early termination. A long text needs only
the first rank.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from fxledger.llm.support.arrays import (
    GOLDEN_GAMMA,
    distinct_per_list,
    matrix_to_list_array,
    parent_indices,
    mix64,
    to_struct_array,
)
from fxledger.llm.support.text import shingle_hashes, split_words

SKETCH_TYPE = "n_shingles bigint, set_hash binary, bands array<bigint>"

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with only A to Z lowercased. Two texts match if their sets of
    ``width``-word shingles have a Jaccard similarity of at least ``percent``. They are compared only if their
    signatures agree in at least one of the ``bands``, each of ``slots_per_band`` slots. With the defaults, the false
    negative rate is 1 in 17,000 at 80 percent similarity and 1 in 3.8 million at 85 percent.
    """

    percent: int = 80
    width: int = 5
    bands: int = 32
    slots_per_band: int = 6

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.bands, self.slots_per_band) < 1
        ):
            raise ValueError(
                f"{self} needs a percentage up to 100, and positive numbers"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        words = split_words(pc.ascii_lower(texts))
        return distinct_per_list(
            *shingle_hashes(words.hashes(), words.offsets, self.width)
        )[:2]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit hash of its shingle set, and one LSH key per band."""
        shingles, offsets = self.shingle_sets(texts)
        signatures = super_minhash(shingles, offsets, self.bands * self.slots_per_band)
        band_keys = mix64(np.arange(self.bands, dtype=np.uint64) + GOLDEN_GAMMA)
        for slot in range(self.slots_per_band):
            band_keys = mix64(band_keys + signatures[:, slot :: self.slots_per_band])
        set_hashes = [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return to_struct_array(
            n_shingles=np.diff(offsets),
            set_hash=set_hashes,
            bands=matrix_to_list_array(band_keys.view(np.int64)),
        )


def super_minhash(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one signature per set. Each value has the rank in its upper 32 bits and the fraction in its lower 32."""
    signatures = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT, np.uint64)
    set_indices = parent_indices(offsets)
    has_empty_slots = np.diff(offsets) > 0
    for rank in range(num_slots):
        hashes = mix64(elements + np.uint64(int(GOLDEN_GAMMA) * (rank + 1) % 2**64))
        swap_indices = rank + (
            (hashes >> _HALF_WORD_BITS) * np.uint64(num_slots - rank) >> _HALF_WORD_BITS
        ).view(np.int64)
        if rank == 0:
            slot_indices = swap_indices
        else:
            # One step of a Fisher-Yates shuffle of each element's slots.
            slot_indices = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        candidate_values = np.uint64(rank) << _HALF_WORD_BITS | hashes & np.uint64(
            2**32 - 1
        )
        np.minimum.at(
            signatures.ravel(), set_indices * num_slots + slot_indices, candidate_values
        )

        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots] == _EMPTY_SLOT
        ).any(axis=1)
        active_indices = np.flatnonzero(has_empty_slots[set_indices])
        if not len(active_indices):
            break
        elements = elements[active_indices]
        set_indices = set_indices[active_indices]
        if rank == 0:
            # Allocate permutations lazily to save memory: only elements of short texts get past the first rank.
            row_offsets = np.arange(len(elements)) * num_slots
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
            )
            permutations[row_offsets + swap_indices[active_indices]] = 0
        else:
            row_offsets = row_offsets[active_indices]
    return signatures

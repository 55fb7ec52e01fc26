"""Word shingling, SuperMinHash signatures (Ertl, 2017) and LSH band keys."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from clickrank.models.arrays import mix_bits

_ELEMENTS_AT_ONCE = 1 << 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_FRACTION_BITS = 40
_UNSET = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair with similarity J shares no band with probability about ``(1 - J ** band_rows) ** bands``. With the defaults,
    this false negative rate is 5e-6 at 0.8 and 6e-9 at 0.85. A lower ``percent`` needs more bands or fewer rows.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes, after lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than ``shingle_words`` words yields a single shingle, or none if it has no words.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        shingle_hashes = np.sort(
            _hash_columns(
                [
                    word_hashes[shift : len(words) - width + 1 + shift]
                    for shift in range(width)
                ]
            )
        )
        return shingle_hashes[
            np.concatenate([[True], shingle_hashes[1:] != shingle_hashes[:-1]])
        ]

    def band_keys(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of LSH keys per set. The band index is hashed in, so keys differ between bands."""
        signatures = compute_signatures(
            shingle_sets, self.bands * self.band_rows
        ).reshape(len(shingle_sets), self.band_rows, self.bands)
        return _hash_columns(
            [np.arange(self.bands, dtype=np.uint64), *signatures.swapaxes(0, 1)]
        ).view(np.int64)

    def reached_by(self, intersection_size, union_size):
        return 100 * intersection_size >= self.percent * union_size


def compute_signatures(hash_sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature for each set of hashes. Requires at least one set.

    Each element ranks the slots by its own random permutation, and its candidate value for a slot is that rank plus a
    random fraction. Each slot keeps the minimum candidate. An element uses each rank only once, which distributes slots
    across elements more evenly than independent hashes do, and so reduces the variance.
    """
    signatures = np.full((len(hash_sets), num_slots), _UNSET)
    elements = np.concatenate(hash_sets)
    set_ids = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        chunk = slice(start, start + _ELEMENTS_AT_ONCE)
        first_set, last_set = set_ids[chunk][[0, -1]]
        _update_signatures(
            signatures[first_set : last_set + 1],
            elements[chunk],
            set_ids[chunk] - first_set,
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update the signature minima in place, with one vectorised Fisher-Yates step per rank across all elements. A set
    stops early once each of its slots holds a value of the current rank or lower."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        random_bits = mix_bits(elements + np.uint64((rank + 1) * _GOLDEN_RATIO % 2**64))
        swap_indices = (
            offsets
            + rank
            + (
                (random_bits >> _FRACTION_BITS) * (num_slots - rank)
                >> 64 - _FRACTION_BITS
            ).view(np.int64)
        )
        selected_slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        candidates = random_bits & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS
        np.minimum.at(
            signatures.reshape(-1), set_ids * num_slots + selected_slots, candidates
        )

        active_sets = np.flatnonzero(np.bincount(set_ids))
        finished_sets = active_sets[
            signatures[active_sets].max(axis=1) >> _FRACTION_BITS <= rank
        ]
        if len(finished_sets) == len(active_sets):
            return
        if len(finished_sets):
            is_active = np.ones(len(signatures), bool)
            is_active[finished_sets] = False
            element_mask = is_active[set_ids]
            elements = elements[element_mask]
            set_ids = set_ids[element_mask]
            offsets = offsets[element_mask]


def _hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine several columns into an order-sensitive hash."""
    combined = columns[0]
    for column in columns[1:]:
        combined = mix_bits(combined) ^ column
    return combined

"""Compute shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band keys for texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.ragged import (
    GOLDEN_GAMMA,
    hash_columns,
    row_offsets,
    row_indices,
    concat_ranges,
    find_runs,
)
from tickloom.llm.words import hash_words, split_words

_EMPTY = np.iinfo(np.uint64).max
# A slot stores the shuffle step that filled it in its high bits, followed by this many random bits.
_FRACTION_BITS = 40
# Limits the number of permutations held in memory at once.
_ELEMENTS_PER_PASS = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    Uses the widest bands for which the false-negative rate of a pair exactly at the threshold is at most ``max_miss``.
    """

    percent: int = 80
    shingle_words: int = 5
    signature_size: int = 192
    max_miss: float = 1e-6

    @property
    def band_width(self) -> int:
        def miss_rate(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (self.signature_size // width)

        return max(
            (
                width
                for width in range(1, self.signature_size + 1)
                if miss_rate(width) <= self.max_miss
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        return self.signature_size // self.band_width

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit key for each signature and band. The hash includes the band index to keep bands distinct."""
        bands = signatures[:, : self.n_bands * self.band_width].reshape(
            -1, self.n_bands, self.band_width
        )
        band_ids = np.broadcast_to(np.arange(self.n_bands), bands.shape[:2])
        return hash_columns(band_ids, *np.moveaxis(bands, 2, 0)).view(np.int64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a ragged array of sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = words.per_text
    # Zero-pad each text so that a short text's window does not overlap the next text.
    starts = row_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.int64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_words(words.distinct)[
        words.codes
    ]
    window_hashes = hash_columns(
        *(padded[shift : shift + starts[-1]] for shift in range(shingle_words))
    )
    sizes = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingles = window_hashes[concat_ranges(starts[:-1], sizes)]
    text_ids = row_indices(sizes)
    for text_shingles in np.split(shingles, np.cumsum(sizes)):
        text_shingles.sort()
    unique_indices, _ = find_runs(text_ids, shingles)
    return shingles[unique_indices], np.bincount(
        text_ids[unique_indices], minlength=len(sizes)
    )


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``signature_size`` slots for each set.

    Each element draws its own permutation of the slots and generates a candidate value, ``j`` plus a random fraction,
    for the slot of rank ``j``. Each slot keeps its minimum candidate. Because an element cannot give small values to
    two slots, slots are negatively correlated and estimate similarity better than independent hashes. A set terminates
    early once all its slots are filled, since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(sizes), signature_size), _EMPTY, np.uint64)
    offsets = row_offsets(sizes)
    for start, count in zip(*find_runs(offsets[:-1] // _ELEMENTS_PER_PASS)):
        end = start + count
        _fill_signature_slots(
            signatures[start:end],
            elements[offsets[start] : offsets[end]],
            sizes[start:end],
        )
    return signatures


def draw_shuffle_step(
    elements: np.ndarray, rank: int, signature_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the swap index and candidate value for step ``rank`` of each element's Fisher-Yates shuffle."""
    hashes = hash_columns(elements + np.uint64(rank * int(GOLDEN_GAMMA) % 2**64))
    swap_indices = rank + (
        (hashes >> _FRACTION_BITS) * (signature_size - rank) >> (64 - _FRACTION_BITS)
    ).view(np.int64)
    return swap_indices, hashes & (2**_FRACTION_BITS - 1) | rank << _FRACTION_BITS


def _fill_signature_slots(
    signatures: np.ndarray, elements: np.ndarray, sizes: np.ndarray
) -> None:
    signature_size = signatures.shape[1]
    flat_slots = signatures.reshape(-1)
    set_ids = row_indices(sizes)
    swap_indices, candidates = draw_shuffle_step(elements, 0, signature_size)
    np.minimum.at(flat_slots, set_ids * signature_size + swap_indices, candidates)
    # Large sets have already filled every slot, so allocate permutations only for the elements of small sets.
    active = (signatures == _EMPTY).any(axis=1)[set_ids]
    elements = elements[active]
    set_ids = set_ids[active]
    swap_indices = swap_indices[active]
    permutations = np.tile(
        np.arange(signature_size, dtype=np.min_scalar_type(signature_size)),
        len(elements),
    )
    perm_offsets = np.arange(len(elements)) * signature_size
    permutations[perm_offsets + swap_indices] = 0
    for rank in range(1, signature_size):
        if not len(elements):
            break
        swap_indices, candidates = draw_shuffle_step(elements, rank, signature_size)
        swap_indices += perm_offsets
        np.minimum.at(
            flat_slots,
            set_ids * signature_size + permutations[swap_indices],
            candidates,
        )
        permutations[swap_indices] = permutations[perm_offsets + rank]
        active = np.flatnonzero((signatures == _EMPTY).any(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        perm_offsets = perm_offsets[active]

"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup 2017).

As with classic MinHash, two sketches match at a coordinate with probability equal to the sets' Jaccard similarity, and
the fraction of matches obeys Chernoff bounds. However, a sketch of t coordinates needs O(n + t log t) hashes, not nt.
"""

import math

import numpy as np

from wardscore.llm.words import GOLDEN_RATIO, mix64

_EMPTY = np.iinfo(np.uint64).max
_DRAW_BITS = 44


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Build a sketch with ``size`` bins from a non-empty set of 64-bit hashes.

    Each of the first ``size`` rounds hashes every element to a bin and a value. Round ``size + i`` assigns all
    elements to bin ``i``, so no bin stays empty. Each bin keeps the minimum value from the earliest round that fills
    it, which allows an early exit once all bins are filled.
    """
    sketch = np.full(size, _EMPTY, np.uint64)
    rounds_per_batch = math.ceil(size * (math.log(size) + 2) / len(elements))
    for start in range(0, size, rounds_per_batch):
        bins, values = _hash_to_bins(
            elements, np.arange(start, min(start + rounds_per_batch, size)), size
        )
        np.minimum.at(sketch, bins.ravel(), values.ravel())
        if sketch.max() != _EMPTY:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY)
    sketch[empty_bins] = _hash_to_bins(elements, size + empty_bins, size)[1].min(axis=1)
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """Hash each of ``bands`` equal-sized bands to an LSH key, salted by position so that keys differ across bands."""
    salted_hashes = mix64(
        sketch + np.arange(len(sketch), dtype=np.uint64) * GOLDEN_RATIO
    )
    return salted_hashes.reshape(bands, -1).sum(axis=1).view(np.int64)


def _hash_to_bins(
    elements: np.ndarray, rounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bin and a value for each round and element. The round number is stored in the value's high bits."""
    rounds = rounds.astype(np.uint64)[:, None]
    hashes = mix64(elements + rounds * GOLDEN_RATIO)
    bins = ((hashes >> _DRAW_BITS) * size) >> (64 - _DRAW_BITS)
    return bins.view(np.int64), rounds << _DRAW_BITS | hashes & ((1 << _DRAW_BITS) - 1)

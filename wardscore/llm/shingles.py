"""Near-duplicate detection by Jaccard similarity of shingles, with exact comparison of a few thousand texts per task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from wardscore.llm.ragged import get_sizes
from wardscore.llm.sketches import band_keys, similarity_sketch
from wardscore.llm.words import CASELESS, rolling_hashes, hash_words

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair with similarity s shares no LSH band with probability about ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is 3e-6 at the threshold and 5e-9 at 0.8. Lower thresholds need shorter bands.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"{self} needs a percent from 1 to 100 and positive sizes")

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(CASELESS.split(text))
        hashes = np.sort(
            rolling_hashes(word_hashes, min(self.shingle_words, len(word_hashes) or 1))
        )
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def summary(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the size, digest and LSH band keys of a text's shingle set."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        sketch = similarity_sketch(hashes, self.bands * self.band_rows)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            band_keys(sketch, self.bands),
        )

    def links(self, text: bytes, other: bytes) -> bool:
        """Return whether two texts are near duplicates, comparing exact shingles rather than hashes."""
        left = self._shingles(text)
        right = self._shingles(other)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def links_among(
        self, texts: Sequence[bytes], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges, as index pairs into ``texts``, connecting near duplicates across ``components``.

        All pairs are compared in bulk on hashed shingles, and each candidate edge is then verified by :meth:`links`.
        """
        shingle_sets = [self.shingle_hashes(text) for text in texts]
        sizes = get_sizes(shingle_sets)
        components = components.copy()
        for i, overlaps in enumerate(_count_pairwise_overlaps(shingle_sets)):
            is_similar = 100 * overlaps >= self.percent * (sizes + sizes[i] - overlaps)
            for j in np.flatnonzero(is_similar & (components != components[i])):
                if components[j] != components[i] and self.links(texts[i], texts[j]):
                    components[components == components[j]] = components[i]
                    yield i, j

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = CASELESS.split(text)
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )


def _count_pairwise_overlaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose, block by block.

    Only hashes that occur in multiple sets get a column. Columns are ordered by the first set containing the hash, so
    each block involves few rows unless many sets actually overlap.
    """
    set_indices = np.arange(len(shingle_sets)).repeat(get_sizes(shingle_sets))
    _, first_indices, inverse_indices, counts = np.unique_all(
        np.concatenate(shingle_sets)
    )
    shared_indices = np.flatnonzero(counts[inverse_indices] > 1)
    blocks, columns = np.divmod(
        np.unique_inverse(
            first_indices[inverse_indices[shared_indices]]
        ).inverse_indices,
        _SHINGLE_BATCH_SIZE,
    )
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
    for entries in np.split(np.argsort(blocks), np.cumsum(np.bincount(blocks)))[:-1]:
        block_set_indices, rows = np.unique_inverse(
            set_indices[shared_indices[entries]]
        )
        incidence = np.zeros(
            (len(block_set_indices), columns[entries].max() + 1), np.float32
        )
        incidence[rows, columns[entries]] = 1
        overlaps[np.ix_(block_set_indices, block_set_indices)] += (
            incidence @ incidence.T
        )
    return overlaps

"""What counts as a word, and hashes of word sequences.

Only ASCII characters ever separate words or change case, so texts are handled as UTF-8 bytes and never decoded.
"""

import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove

from wardscore.llm.ragged import split_bytes, sizes_to_offsets, get_sizes

Span = tuple[int, int]

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


class WordTokenizer:
    """Words are the runs between ``separators``, with A to Z lower-cased if ``fold_case``."""

    def __init__(self, separators: str, fold_case: bool):
        table = bytes.maketrans(separators.encode(), b" " * len(separators))
        self._table = table.lower() if fold_case else table

    def split(self, text: bytes) -> list[bytes]:
        return text.translate(self._table).split()

    def split_all(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts side by side, and how many each text has."""
        joined = b" ".join(texts)
        starts, ends = self.bounds(joined).T
        words = split_bytes(
            joined.translate(self._table).translate(None, b" "),
            sizes_to_offsets(ends - starts),
        )
        return words, np.diff(
            np.searchsorted(starts, sizes_to_offsets(get_sizes(texts) + 1))
        )

    def bounds(self, text: bytes) -> np.ndarray:
        """Return each word's first byte and the byte after its last, as two columns."""
        inside = np.frombuffer(
            b" " + text.translate(self._table) + b" ", np.uint8
        ) != ord(" ")
        return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)

    def cut(self, text: bytes, spans: Iterable[Span]) -> bytes:
        """Remove ordered, disjoint ranges of words with the separators after them. All else stays as it is."""
        starts = np.append(self.bounds(text)[:, 0], len(text))
        edges = [0, *(starts[word] for span in spans for word in span), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
        )


VERBATIM = WordTokenizer(string.whitespace, fold_case=False)
CASELESS = WordTokenizer(string.whitespace, fold_case=True)
ALPHANUMERIC = WordTokenizer(_NOT_ALPHANUMERIC, fold_case=True)


def split_verbatim_words(text: Column) -> Column:
    """Split a text column as ``VERBATIM`` does, without leaving the JVM."""
    return array_remove(F.split(text, r"[ \t-\r]+"), "")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive word hashes."""
    rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolled *= GOLDEN_RATIO
        rolled += hashes[offset : offset + len(rolled)]
    return rolled


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every bit depends on all others. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Join half-open ranges that overlap or touch, and order them."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged

"""Binary feature hashing of word n-grams and word-shape n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardscore.llm.ragged import dictionary_encode, sizes_to_offsets
from wardscore.llm.words import GOLDEN_RATIO, VERBATIM, hash_words

_SHAPE_TABLE = bytes.maketrans(
    f"{string.digits}{string.ascii_uppercase}{string.ascii_lowercase}".encode()
    + bytes(range(128, 256)),
    b"0" * 10 + b"A" * 26 + b"a" * (26 + 128),
)
_REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``words`` words and up to ``shapes`` word shapes into ``2 ** bits`` buckets.

    Words are split on ASCII whitespace, with A-Z lowercased. A word shape maps letters and digits to their character
    class, keeps punctuation and collapses runs, so ``Hello!!`` becomes ``Aa!`` and ``$25`` becomes ``$0``. A word that
    repeats the previous word gets a special shape. Shapes generalize to words and languages unseen in training.
    """

    words: int = 2
    shapes: int = 3
    bits: int = 20

    def __post_init__(self):
        if (
            min(self.words, self.shapes) < 0
            or not self.words + self.shapes
            or not 1 <= self.bits <= 26
        ):
            raise ValueError(f"{self} needs some n-grams, and from 1 to 26 bits")

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def indicators(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct bucket indices in one flat array, and the number of indices per text."""
        words, lengths = VERBATIM.split_all(texts)
        vocab, word_ids = dictionary_encode(words)
        vocab_text = b" ".join(vocab)
        doc_keys = np.repeat(np.arange(len(texts)) << self.bits, lengths)
        word_hashes = hash_words(vocab_text.lower().split())[word_ids]
        shape_hashes = ~hash_words(_extract_word_shapes(vocab_text))[word_ids]
        shape_hashes[1:][
            (word_hashes[1:] == word_hashes[:-1]) & (doc_keys[1:] == doc_keys[:-1])
        ] = _REPEAT_MARKER

        remaining_words = np.repeat(sizes_to_offsets(lengths)[1:], lengths) - np.arange(
            len(word_ids)
        )
        feature_keys = []
        for token_hashes, max_n in (
            (word_hashes, self.words),
            (shape_hashes, self.shapes),
        ):
            hashes = np.zeros_like(token_hashes)
            for offset in range(max_n):
                hashes = (hashes + np.roll(token_hashes, -offset)) * GOLDEN_RATIO
                feature_keys.append(
                    (doc_keys | (hashes >> (64 - self.bits)).view(np.int64))[
                        remaining_words > offset
                    ]
                )
        feature_keys = np.sort(np.concatenate(feature_keys))
        feature_keys = feature_keys[np.diff(feature_keys, prepend=-1) != 0]
        return feature_keys & (self.buckets - 1), np.bincount(
            feature_keys >> self.bits, minlength=len(texts)
        )


def _extract_word_shapes(words: bytes) -> list[bytes]:
    char_classes = np.frombuffer(b" " + words.translate(_SHAPE_TABLE), np.uint8)
    return char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes().split()

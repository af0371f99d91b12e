"""Encoding of the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece BPE (B)."""

import os
import re
from array import array
from collections.abc import Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from wardscore.llm.ragged import (
    split_bytes,
    dictionary_encode,
    sizes_to_offsets,
    ranges,
    get_sizes,
    sum_segments,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"
CACHE_BYTES = 160 << 20

_BYTES_PER_ENTRY = 130
_WORD_BATCH_SIZE = 512
_SPACE = ord(" ")
# Lookup table of the UTF-8 lead bytes of all Unicode whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class TokenBatch(NamedTuple):
    """The flattened tokens of a batch of texts. ``ends`` holds byte offsets that are cumulative across the batch."""

    ids: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray


class _EncodedWords:
    """One tokenizer's cached token ids, indexed by word id. Words that do not round-trip have no tokens."""

    def __init__(self, token_bytes: Sequence[bytes]):
        self._spellings = pa.array(token_bytes, pa.binary())
        self._lengths = get_sizes(token_bytes)
        self.clear()

    def clear(self) -> None:
        self._ids, self._edges = array("i"), array("q", [0])

    def extend(self, words: Sequence[bytes], tokens: Sequence[Sequence[int]]) -> None:
        token_ids = np.fromiter(chain.from_iterable(tokens), np.int32)
        sizes = get_sizes(tokens)
        decoded = pc.binary_join(
            pa.LargeListArray.from_arrays(
                sizes_to_offsets(sizes), self._spellings.take(token_ids)
            ),
            b"",
        )
        is_lossless = pc.equal(decoded, pa.array(words)).to_numpy(zero_copy_only=False)
        self._edges.frombytes(
            (len(self._ids) + np.cumsum(sizes * is_lossless)).tobytes()
        )
        self._ids.frombytes(token_ids[is_lossless.repeat(sizes)].tobytes())

    def sizes(self, word_ids: np.ndarray) -> np.ndarray:
        offsets = np.asarray(self._edges)
        return offsets[word_ids + 1] - offsets[word_ids]

    def tokens(self, word_ids: np.ndarray, n_words: np.ndarray) -> TokenBatch:
        """Return the tokens of a batch of texts, given their flattened ``word_ids`` and per-text word counts."""
        sizes = self.sizes(word_ids)
        token_ids = np.asarray(self._ids)[
            ranges(np.asarray(self._edges)[word_ids], sizes)
        ]
        return TokenBatch(
            token_ids,
            np.cumsum(self._lengths.take(token_ids)),
            sum_segments(sizes, n_words),
        )


class TokenizerPair:
    """Encodes each text, prefixed with a space, with both tokenizers. Special-token strings are treated as plain text.

    Neither tokenizer merges a word with the space after it, so texts are split before those spaces and each distinct
    word is encoded once. Up to ``CACHE_BYTES`` of encoded words are cached for later texts.
    """

    def __init__(self, byte_bpe_path: str, piece_bpe_path: str):
        self._a = Tokenizer.from_file(byte_bpe_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe_path)
        pieces = _decode_sentencepiece_vocabulary(self._b)
        if any(re.search(rb"[^ ] ", piece) for piece in pieces):
            raise ValueError(f"{piece_bpe_path} has pieces that span several words")
        self._by_a = _EncodedWords(_decode_byte_level_vocabulary(self._a))
        self._by_b = _EncodedWords(pieces)
        self._numbers: dict[bytes, int] = {}
        self._known_bytes = 0

    @classmethod
    def from_folder(cls, folder: str | None = None) -> "TokenizerPair":
        """Load the two standard tokenizer files from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        return cls(
            os.path.join(folder, BYTE_BPE_FILE), os.path.join(folder, PIECE_BPE_FILE)
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[TokenBatch, TokenBatch]:
        """Return the tokens from A and B. A text that is empty or fails either round trip has no tokens in either."""
        words, word_indices, n_words = _pre_tokenize(
            [text and b" " + text for text in texts]
        )
        self._learn(words)
        word_ids = np.fromiter(map(self._numbers.get, words), np.int64)
        is_lossy_word = (self._by_a.sizes(word_ids) == 0) | (
            self._by_b.sizes(word_ids) == 0
        )
        is_lossless_text = sum_segments(is_lossy_word[word_indices], n_words) == 0
        word_ids = word_ids[word_indices[is_lossless_text.repeat(n_words)]]
        n_words = n_words * is_lossless_text
        return self._by_a.tokens(word_ids, n_words), self._by_b.tokens(
            word_ids, n_words
        )

    def _learn(self, words: Sequence[bytes]) -> None:
        """Encode and assign an id to each uncached word. ``words`` must be distinct."""
        if self._known_bytes > CACHE_BYTES:
            self._numbers, self._known_bytes = {}, 0
            self._by_a.clear()
            self._by_b.clear()
        # Spark already runs one task per core, and encode_special_tokens is lost when the tokenizer is pickled.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a.encode_special_tokens = True
        uncached_words = [word for word in words if word not in self._numbers]
        self._known_bytes += _BYTES_PER_ENTRY * len(uncached_words) + 4 * sum(
            map(len, uncached_words)
        )
        for start in range(0, len(uncached_words), _WORD_BATCH_SIZE):
            batch = uncached_words[start : start + _WORD_BATCH_SIZE]
            decoded = [word.decode(errors="replace") for word in batch]
            self._by_a.extend(
                batch,
                [
                    encoding.ids
                    for encoding in self._a.encode_batch_fast(
                        decoded, add_special_tokens=False
                    )
                ],
            )
            self._by_b.extend(
                batch, self._b.encode([word[1:] for word in decoded], num_threads=1)
            )
            self._numbers.update(zip(batch, count(len(self._numbers))))


def _pre_tokenize(texts: Sequence[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each word occurrence, and the word count of each text.

    Whitespace runs are not split, because their tokenization depends on their length.
    """
    joined = b"".join(texts)
    text_offsets = sizes_to_offsets(get_sizes(texts))
    byte_values = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(byte_values[1:-1] == _SPACE) + 1
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[spaces] = (
        byte_values[spaces - 1] != _SPACE
    ) & ~_IS_WHITESPACE_LEAD_BYTE[byte_values[spaces + 1]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return *dictionary_encode(split_bytes(joined, word_offsets)), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def _decode_byte_level_vocabulary(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's raw bytes. Visible Latin-1 bytes map to themselves, the rest to code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocabulary(
    model: sentencepiece.SentencePieceProcessor,
) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in pieces
    ]

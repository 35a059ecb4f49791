"""Vectorised tokenisation of text batches into 64-bit word and word n-gram hashes."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from millgauge.llm.batches import sizes_to_offsets

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class TokenisedTexts:
    """The words of a batch of texts, flattened into one sequence with ASCII letters lower-cased.

    Text ``t`` spans words ``offsets[t]:offsets[t + 1]``. For each word, ``owner`` is the index of its text and
    ``remaining`` is the number of words left in that text, including the word itself.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        upper = string.ascii_uppercase.encode()
        lower = string.ascii_lowercase.encode()
        translation_table = bytes.maketrans(
            upper + separators, lower + b" " * len(separators)
        )
        self._bytes = b" ".join([b"", *raw_texts, b" " * 8]).translate(
            translation_table
        )
        is_word_byte = np.frombuffer(self._bytes, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in raw_texts])
        )
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(raw_texts)), self.counts)
        self.remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.owner)
        )
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        starts = self._starts
        lengths = self._ends - self._starts
        hashes = (
            mix64(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            longer_words = np.flatnonzero(lengths > offset)
            next_bytes = (
                uint64_view[starts[longer_words] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(lengths[longer_words] - offset, 8)]
            )
            hashes[longer_words] = mix64(hashes[longer_words] ^ next_bytes)
        for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._bytes[starts[word_index] : self._ends[word_index]]
            )
        return hashes

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes[:-step] += self.hashes[step:] * (self.remaining[:-step] > step)
        return mix64(hashes)

    def passage(self, first: int, last: int) -> str:
        """Return words ``first`` to ``last`` inclusive, joined by single spaces."""
        return b" ".join(
            self._bytes[self._starts[first] : self._ends[last]].split()
        ).decode(errors="replace")

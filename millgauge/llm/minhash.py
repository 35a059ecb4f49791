"""Shingle sets, b-bit MinHash signatures, and LSH keys for multi-index Hamming search.

A signature has 128 symbols of 8 bits (Li and König, 2010), and the distance between two signatures is the number of
symbols that differ. Each signature is split into 16 chunks of 8 symbols (Norouzi, Punjani and Fleet, 2012). By the
pigeonhole principle, two signatures within ``GUARANTEED_DISTANCE`` have a chunk with at most one mismatch. Each chunk
is indexed once per symbol position with that symbol masked out, so such a pair always shares a key. Slightly more
distant pairs almost always do too: the false negative rate is 1 in 70,000 at similarity 0.8, and 1 in 25 million at
0.85.

Signatures are stored bit-sliced: word ``2 * b + h`` holds bit ``b`` of the 64 symbols in half ``h``.
"""

import math
import operator
from collections.abc import Callable
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import to_list_array, sizes_to_offsets, make_text_udf
from millgauge.llm.words import GOLDEN_RATIO_64, WHITE_SPACE, TokenisedTexts, mix64

SYMBOLS, SYMBOL_BITS, CHUNK_SYMBOLS = 128, 8, 8
GUARANTEED_DISTANCE = 2 * (SYMBOLS // CHUNK_SYMBOLS) - 1

_WORDS_PER_BIT_PLANE = SYMBOLS // 64
_PARITY_BITS = 2048
_PERMUTATIONS = (
    mix64(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
).astype(np.uint32)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    words = TokenisedTexts(texts, WHITE_SPACE)
    is_shingle_start = words.remaining >= shingle_words
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    hashes = words.ngrams(shingle_words)[is_shingle_start]
    text_indices = words.owner[is_shingle_start]
    for start, end in pairwise(sizes_to_offsets(np.bincount(text_indices))):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], sizes_to_offsets(
        np.bincount(text_indices[is_first], minlength=len(texts))
    )


def make_shingle_udf(shingle_words: int) -> Callable[[Column | str], Column]:
    """Create a UDF that maps text to a struct of ``shingles`` and their ``parities`` for ``difference_lower_bound``."""

    def compute_shingles(texts: pa.Array) -> tuple:
        hashes, offsets = compute_shingle_sets(texts, shingle_words)
        bit_indices = np.repeat(
            np.arange(len(texts)) * _PARITY_BITS, np.diff(offsets)
        ) + (hashes % _PARITY_BITS).astype(int)
        parity_bits = np.bincount(bit_indices, minlength=len(texts) * _PARITY_BITS) % 2
        parities = np.packbits(parity_bits.astype(bool)).view(np.int64)
        return to_list_array(offsets, hashes.view(np.int64)), to_list_array(
            np.arange(len(texts) + 1) * _PARITY_BITS // 64, parities
        )

    return make_text_udf(compute_shingles, "shingles array<long>, parities array<long>")


def difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two shingle sets, given their ``parities``.

    Each shingle that is in only one of the sets flips one parity bit.
    """
    return reduce(
        operator.add,
        (F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(_PARITY_BITS // 64)),
    )


def make_signature_udf(shingle_words: int) -> Callable[[Column | str], Column]:
    """Create a UDF that maps text to a struct of ``n_shingles``, a 128-bit ``set_hash`` and the ``signature``."""

    def compute_signatures(texts: pa.Array) -> tuple:
        hashes, offsets = compute_shingle_sets(texts, shingle_words)
        set_hashes = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        bit_planes = bit_slice_signatures(_compute_minhash_symbols(hashes, offsets))
        return (
            np.diff(offsets),
            set_hashes,
            to_list_array(
                np.arange(len(texts) + 1) * bit_planes.shape[1], bit_planes.ravel()
            ),
        )

    return make_text_udf(
        compute_signatures, "n_shingles long, set_hash binary, signature array<long>"
    )


def _compute_minhash_symbols(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty = np.flatnonzero(np.diff(offsets))
    values = hashes.astype(np.uint32)
    starts = offsets[non_empty]
    min_hashes = np.zeros((len(offsets) - 1, SYMBOLS), np.uint64)
    min_hashes[non_empty] = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ],
        axis=1,
    )
    return mix64(min_hashes).astype(np.uint8)


def bit_slice_signatures(symbols: np.ndarray) -> np.ndarray:
    """Convert signatures from rows of ``SYMBOLS`` bytes to the bit-sliced storage format."""
    bits = np.unpackbits(symbols[:, None, :], axis=1, bitorder="little")
    return np.packbits(bits.reshape(len(symbols), -1), axis=1, bitorder="little").view(
        "<i8"
    )


def signature_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two signatures, counted in symbols."""

    def count_mismatches(half: int) -> Column:
        word_indices = range(
            half, SYMBOL_BITS * _WORDS_PER_BIT_PLANE, _WORDS_PER_BIT_PLANE
        )
        return F.bit_count(
            reduce(
                lambda a, b: a.bitwiseOR(b),
                (left[i].bitwiseXOR(right[i]) for i in word_indices),
            )
        )

    return reduce(operator.add, map(count_mismatches, range(_WORDS_PER_BIT_PLANE)))


def compute_distance_threshold(
    similarity: float, false_negative_rate: float = 1e-6
) -> int:
    """Return a distance that sets with this ``similarity`` exceed with probability below ``false_negative_rate``.

    The result is never less than ``GUARANTEED_DISTANCE``.
    """
    probabilities = (
        math.comb(SYMBOLS, d) * (1 - similarity) ** d * similarity ** (SYMBOLS - d)
        for d in range(SYMBOLS)
    )
    return max(
        GUARANTEED_DISTANCE,
        sum(cdf < 1 - false_negative_rate for cdf in accumulate(probabilities)),
    )


def explode_lsh_keys(signatures: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` with one LSH ``key`` per symbol of ``signature``, hashing the rest of its chunk."""
    symbol = F.col("symbol")
    chunk_mask = (
        f"shiftleft({2**CHUNK_SYMBOLS - 1}L, symbol % 64 - symbol % {CHUNK_SYMBOLS})"
    )
    key_mask = F.expr(f"{chunk_mask} ^ shiftleft(1L, symbol % 64)")
    bit_planes = (
        F.get("signature", bit * _WORDS_PER_BIT_PLANE + F.shiftright(symbol, 6))
        for bit in range(SYMBOL_BITS)
    )
    exploded = signatures.withColumn(
        "symbol", F.explode(F.sequence(F.lit(0), F.lit(SYMBOLS - 1)))
    )
    return exploded.select(
        *keep_columns,
        F.xxhash64(symbol, *(plane.bitwiseAND(key_mask) for plane in bit_planes)).alias(
            "key"
        ),
    )

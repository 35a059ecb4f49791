"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millgauge.llm.batches import broadcast_with_code, to_list_array, sizes_to_offsets

# Larger slices contain more repeated words, so deduplication saves more work.
ENCODING_SLICE_BYTES = 2**21

_MEMO_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": _ID_LIST_TYPE})


@dataclass(frozen=True)
class Vocabulary:
    """Path to a tokenizer's JSON file. The file is only needed on the driver.

    Set ``word_wise`` only if the tokenizer drops whitespace and no token spans it. A text's ids are then the
    concatenated ids of its words, and each distinct word is encoded once, which is many times faster.
    """

    path: str
    word_wise: bool = False

    @classmethod
    def default(cls, directory: str | None = None) -> "Vocabulary":
        """Return the 49k word-level BPE in ``directory`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
            word_wise=True,
        )

    def encoder(self, spark: SparkSession) -> Broadcast:
        """Broadcast an ``Encoder`` for use in tasks. The encoder and its cache persist for the worker's lifetime."""
        return broadcast_with_code(
            spark, Encoder(Path(self.path).read_text("utf-8"), self.word_wise)
        )


class Encoder:
    """Encodes full texts without padding, truncation or added special tokens."""

    def __init__(self, tokenizer_json: str, word_wise: bool):
        self._definition = tokenizer_json
        self._word_wise = word_wise
        self._tokenizer = None
        self._memo = []
        self._uses = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        if not self._word_wise:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, _ID_LIST_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding and caching any cache misses.

        The cache is kept as one batch per call, because concatenating the batches would double its memory use.
        """
        while sum(batch.nbytes for batch in self._memo) > _MEMO_BYTES:
            self._forget_rare_words()
        cache = pa.Table.from_batches(self._memo, _CACHE_SCHEMA)
        input_indices = pc.index_in(cache["word"], value_set=distinct_words)
        is_hit = input_indices.is_valid()
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        cached_ids = cache["ids"].filter(is_hit).chunks
        new_words = distinct_words.take(miss_indices)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL].to_pylist())
            for start in batch_starts
        ]
        new_ids = pa.chunked_array(encoded, _ID_LIST_TYPE).combine_chunks()
        self._uses = np.concatenate(
            [self._uses + is_hit.to_numpy(), np.ones(len(new_words), np.uint32)]
        )
        if len(new_words):
            self._memo.append(pa.record_batch([new_words, new_ids], _CACHE_SCHEMA))
        return pa.concat_arrays([*cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _forget_rare_words(self) -> None:
        """Halve each cached word's usage count and evict the words whose count reaches zero."""
        self._uses //= 2
        offsets = sizes_to_offsets([len(batch) for batch in self._memo])
        for i, (start, end) in enumerate(pairwise(offsets)):
            self._memo[i] = self._memo[i].filter(self._uses[start:end] > 0)
        self._memo, self._uses = [
            batch for batch in self._memo if len(batch)
        ], self._uses[self._uses > 0]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            sizes_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )

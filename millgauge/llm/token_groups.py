"""Encode texts with two tokenizers and split the tokens into groups at the byte offsets where both end a token."""

import os
import string
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millgauge.llm.batches import to_list_array, sizes_to_offsets
from millgauge.llm.words import WHITE_SPACE

# A link packs the two ids that end a group into one integer: the B id in this many low bits, and the A id above them.
B_ID_BITS = 32

_MEMO_BYTES = 48 * 2**20
_CHUNKS_PER_CALL = 256
_IS_VISIBLE_ASCII = (np.arange(256) > ord(" ")) & (np.arange(256) <= ord("~"))

# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that field.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to a byte-level BPE tokenizer (A) and a SentencePiece model (B). The files are only needed on the driver.

    Set ``chunk_wise`` only if neither tokenizer normalizes text and A uses the standard byte-level pre-tokenizer
    pattern. Texts are then split into chunks at positions where both must start a token, and each distinct chunk is
    encoded once, which is several times faster.
    """

    byte_level_path: str
    sentencepiece_path: str
    chunk_wise: bool = False

    @classmethod
    def default(cls, directory: str | None = None) -> "TokenizerPair":
        """Return the 50k byte-level BPE and 32k SentencePiece BPE in ``directory`` (default: ``$TOKENIZER_DIR``)."""
        directory = directory or os.environ["TOKENIZER_DIR"]
        return cls(
            os.path.join(directory, "byte_bpe_50k.json"),
            os.path.join(directory, "piece_bpe_32k.model"),
            True,
        )

    def aligner(self) -> "Aligner":
        """Build an aligner that embeds the contents of both files."""
        a = _ByteLevel(Path(self.byte_level_path).read_bytes())
        b = _Pieces(Path(self.sentencepiece_path).read_bytes())
        return Aligner(a, b, self.chunk_wise)


class Alignment(NamedTuple):
    """Texts dictionary-encoded over distinct ``chunks``: text ``t`` is the rows ``order[offsets[t]:offsets[t + 1]]``.

    Each chunk has its token counts ``n_a`` and ``n_b``, its serialized ``groups``, and its ``links``.
    """

    chunks: pa.RecordBatch
    order: np.ndarray
    offsets: np.ndarray


class Aligner:
    """Aligns the tokens of full texts, caching the most frequently used chunks."""

    def __init__(self, a: "_ByteLevel", b: "_Pieces", chunk_wise: bool):
        self._sides, self._chunk_wise = (a, b), chunk_wise
        self._memo = None
        self._uses = np.zeros(0, np.int64)

    def align(self, texts: pa.Array) -> Alignment:
        """Align each text with a space prepended. Texts that are empty or fail either round trip have no chunks."""
        prefixed = [
            text and b" " + text for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        joined = b"".join(prefixed)
        text_starts = sizes_to_offsets(list(map(len, prefixed)))
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._chunk_wise:
            is_boundary[2:-1] = self._safe_cuts(np.frombuffer(joined, np.uint8))
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        dict_encoded = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        chunks = self._recalled(dict_encoded.dictionary)
        order = dict_encoded.indices.to_numpy()
        offsets = np.searchsorted(boundaries, text_starts)
        is_lossless = (
            np.diff(sizes_to_offsets(chunks["n_a"].to_numpy()[order] == 0)[offsets])
            == 0
        )
        return Alignment(
            chunks,
            order[np.repeat(is_lossless, np.diff(offsets))],
            sizes_to_offsets(np.diff(offsets) * is_lossless),
        )

    def possible_links(self) -> int:
        """Return an upper bound on the number of linked id pairs in any corpus.

        If two tokens end at the same byte offset, one must be a suffix of the other.
        """
        a, b = (Counter(tokenizer.spellings.to_pylist()) for tokenizer in self._sides)
        return sum(
            count * suffix_vocab[token[start:]]
            for vocab, suffix_vocab in ((a, b), (b, a))
            for token, count in vocab.items()
            for start in range(len(token))
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte from the third on, whether splitting just before it leaves all tokens unchanged."""
        return self._cuttable[data[1:-1], data[2:]] & (
            (data[1:-1] != ord("\n")) | _IS_VISIBLE_ASCII[data[:-2]]
        )

    @cached_property
    def _cuttable(self) -> np.ndarray:
        """Mask of adjacent byte pairs that occur in no token and between which A's pattern needs no context."""
        is_splittable = np.zeros((256, 256), bool)
        is_splittable[:, list(WHITE_SPACE)] = is_splittable[ord("\n")] = True
        is_splittable[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for tokenizer in self._sides:
            token_bigrams = {
                pair
                for token in tokenizer.spellings.to_pylist()
                for pair in zip(token, token[1:])
            }
            is_splittable[tuple(zip(*token_bigrams))] = False
        return is_splittable

    def _recalled(self, distinct_chunks: pa.Array) -> pa.RecordBatch:
        if self._memo is None:
            self._memo = self._grouped(distinct_chunks[:0])
        while self._memo.nbytes > _MEMO_BYTES:
            most_used = np.argsort(-self._uses)[: len(self._uses) * 3 // 4]
            self._memo, self._uses = self._memo.take(most_used), self._uses[most_used]
        input_indices = (
            pc.index_in(self._memo["chunk"], value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_chunks = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(
            len(uncached_chunks)
        )
        self._memo = pa.concat_batches([self._memo, self._grouped(uncached_chunks)])
        self._uses = np.pad(self._uses, (0, len(uncached_chunks)))
        self._uses[cache_indices] += 1
        return self._memo.take(cache_indices)

    def _grouped(self, chunks: pa.Array) -> pa.RecordBatch:
        texts = [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        encoded = [
            (tokenizer.encode(texts), tokenizer.spellings) for tokenizer in self._sides
        ]
        is_lossless = np.logical_and(
            *(
                _ids_match_chunks(ids, token_bytes, chunks)
                for ids, token_bytes in encoded
            )
        )
        a, b = (
            _Tokens.of(ids, token_bytes, is_lossless) for ids, token_bytes in encoded
        )
        _, last_a, last_b = np.intersect1d(
            a.byte_ends, b.byte_ends, assume_unique=True, return_indices=True
        )
        groups = pc.binary_join_element_wise(
            a.spelt_up_to(last_a), b.spelt_up_to(last_b), "|"
        )
        group_offsets = np.searchsorted(last_a, sizes_to_offsets(a.counts))
        links = to_list_array(group_offsets, a.ids[last_a] << B_ID_BITS | b.ids[last_b])
        columns = [
            chunks,
            a.counts,
            b.counts,
            pc.binary_join(to_list_array(group_offsets, groups), ";"),
            links,
        ]
        return pa.record_batch(
            columns, names=["chunk", "n_a", "n_b", "groups", "links"]
        )


def _ids_match_chunks(
    ids: pa.ListArray, token_bytes: pa.Array, chunks: pa.Array
) -> np.ndarray:
    """Return whether each list of ids decodes to exactly the bytes of its chunk."""
    decoded = pc.binary_join(
        to_list_array(ids.offsets, token_bytes.take(ids.values)),
        pa.scalar(b"", token_bytes.type),
    )
    return pc.equal(decoded, chunks).to_numpy(zero_copy_only=False)


class _Tokens(NamedTuple):
    """One tokenizer's concatenated tokens for the chunks that round-trip, with the token count of each chunk."""

    ids: np.ndarray
    byte_ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, encoded: pa.ListArray, token_bytes: pa.Array, is_lossless: np.ndarray
    ) -> "_Tokens":
        ids = encoded.filter(is_lossless).flatten().to_numpy()
        byte_ends = np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
        return cls(ids, byte_ends, encoded.value_lengths().to_numpy() * is_lossless)

    def spelt_up_to(self, last_indices: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(
                np.r_[0, last_indices + 1], pa.array(self.ids).cast(pa.string())
            ),
            ",",
        )


class _ByteLevel:
    """Tokenizer A (byte-level BPE). Special token strings are encoded as plain text."""

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json
        # Byte-level vocabularies represent printable Latin-1 bytes as themselves and the rest as characters from U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        to_latin1 = dict(enumerate(remapped_bytes, 256))
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            token.translate(to_latin1).encode("latin-1", "replace") for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> pa.ListArray:
        ids, counts = [], []
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            batch = texts[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return to_list_array(sizes_to_offsets(counts), np.array(ids, np.int64))


class _Pieces:
    """Tokenizer B (SentencePiece). The dummy prefix is disabled because the caller supplies the leading space."""

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if processor.is_byte(piece_id)
                else piece.replace("▁", " ").encode()
            )
            for piece_id, piece in enumerate(
                processor.id_to_piece(list(range(processor.get_piece_size())))
            )
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _NO_DUMMY_PREFIX)

    def encode(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            self._processor.encode(texts, num_threads=1) if texts else [],
            pa.list_(pa.int64()),
        )

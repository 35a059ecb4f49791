"""Sequence packing: pack documents into training sequences with as little padding as possible.

Spark tokenises the documents, splits them into pieces and counts the pieces of each length. A packing plan is built
from this histogram, which has at most ``capacity`` rows, by matching exact complements and then applying best fit. Each
piece is then ranked among the pieces of the same length, and its rank determines its slot in the plan. The packing is
therefore global and independent of partitioning.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millgauge.llm.batches import to_list_array, sizes_to_offsets, make_text_udf
from millgauge.llm.frames import select_keyed_texts, assign_salt
from millgauge.llm.packing_patterns import PackingPattern, plan_patterns
from millgauge.llm.tokens import ENCODING_SLICE_BYTES, Vocabulary
from millgauge.session import stored
from millgauge.sources.tables import create_small_table

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, first_offset long, times long"
_MIN_SALTS = 64
_PIECES_PER_SALT = 2**20


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: Vocabulary | None = None,
    end_id: int = 0,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are split,
    into full-length pieces and a remainder. ``start`` is a piece's position in its document, ``offset`` is its position
    in its sequence, and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers. ``with_ids`` adds
    the ``ids`` column required by ``assemble_sequences``.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including those with a null or duplicate
    id; pieces of equal length are ordered by a hash of the id. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    encoder = (vocabulary or Vocabulary.default()).encoder(docs.sparkSession)
    piece_schema = "piece int, start long, length long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    split_udf = make_text_udf(
        lambda texts: [
            _split_into_pieces(*encoder.value.encode(texts), capacity, end_id, with_ids)
        ],
        f"pieces array<struct<{piece_schema}>>",
        ENCODING_SLICE_BYTES,
    )
    encoded = select_keyed_texts(docs, id_column, text_column).select(
        "doc_id", split_udf("text").alias("cut")
    )
    return _assign_to_sequences(
        stored(encoded.select("doc_id", F.inline("cut.pieces"))), capacity
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Assemble pieces packed ``with_ids`` into training rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    Null and duplicate document ids are listed once per piece. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int, with_ids: bool
) -> pa.ListArray:
    """Append ``end_id`` to each document in the flat ``ids`` array and split it into pieces of up to ``capacity``."""
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = sizes_to_offsets(piece_counts)
    piece_indices = np.arange(piece_offsets[-1]) - np.repeat(
        piece_offsets[:-1], piece_counts
    )
    piece_lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_indices * capacity, capacity
    )
    token_offsets = sizes_to_offsets(piece_lengths)
    checksums = [
        zlib.crc32(ids[start:end])
        for start, end in zip(token_offsets, token_offsets[1:])
    ]
    fields = {
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": piece_lengths,
        "ids_crc32": checksums,
    }
    if with_ids:
        fields["ids"] = to_list_array(token_offsets, ids)
    return to_list_array(
        piece_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = create_small_table(
        pieces.sparkSession,
        _generate_slots(plan_patterns(length_counts, capacity)),
        _SLOT_SCHEMA,
    )
    ranked = _with_rank(
        pieces, max(_MIN_SALTS, sum(length_counts.values()) // _PIECES_PER_SALT)
    )
    matched = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return matched.selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def _generate_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple]:
    """Yield one slot per piece length in each pattern, mapping a range of ranks to sequence ids and offsets."""
    next_rank, sequence_id = Counter(), 0
    for length_counts, n_sequences in patterns:
        offset = 0
        for length, count in length_counts:
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, sequence_id, offset, count
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences


def _with_rank(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length. The window is salted, since most pieces may have one length."""
    salted = pieces.withColumn(
        "lane", assign_salt(F.lit(n_salts), "doc_id", "piece", "ids_crc32")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece", "ids_crc32")
    )
    return salted.join(salt_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + rank_in_salt - 1
    )

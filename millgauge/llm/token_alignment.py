"""Align the tokens of two tokenizers, for model distillation or transfer across vocabularies.

The first pass finds the token id pairs that are linked in the corpus. A minimal perfect hash assigns each pair a slot,
tasks fill dense count vectors, and the vectors are summed by tree aggregation. The second pass aligns the documents
again and looks up their links. No text or tokens are shuffled. The number of pairs, and hence the broadcast size, is
bounded by the vocabularies rather than the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millgauge.llm.batches import (
    broadcast_with_code,
    to_list_array,
    sizes_to_offsets,
    slice_batches,
    use_small_batches,
)
from millgauge.llm.frames import column, text_or_empty
from millgauge.llm.perfect_hash import PerfectHash
from millgauge.llm.token_groups import B_ID_BITS, Alignment, TokenizerPair
from millgauge.operators.dense_sums import tree_sum
from millgauge.session import stored

# Each pair uses about 17 bytes of memory in every task.
MAX_PAIRS = 2**22

_SLICE_BYTES = 2**20
_ALIGNMENT_SCHEMA = "n_a long, n_b long, groups string, link_counts array<long>, link_is_best array<boolean>"


class LinkCounts(NamedTuple):
    """Each id pair's link count and whether it is the highest for its B id, indexed by the pair's hash slot."""

    aligner: Broadcast
    index: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``links`` and ``is_best`` per pair. The best pairs map B's vocabulary to A's."""
        a_ids, b_ids = np.divmod(self.index.keys, 2**B_ID_BITS)
        pairs = pa.table(
            {
                "a_id": a_ids,
                "b_id": b_ids,
                "links": self.counts,
                "is_best": self.is_best,
            }
        )
        return spark.createDataFrame(pairs)


def count_links(
    docs: DataFrame, tokenizers: TokenizerPair | None = None, text_column: str = "text"
) -> LinkCounts:
    """Count how often each pair of an A token and a B token ends at the same byte offset, over all texts in full.

    Duplicate rows are each counted. A text has no links if it is null, empty, or does not round-trip byte for byte
    through both tokenizers. Empty input gives no pairs.
    """
    use_small_batches()
    spark = docs.sparkSession
    local_aligner = (tokenizers or TokenizerPair.default()).aligner()
    if (possible_pairs := local_aligner.possible_links()) > MAX_PAIRS:
        raise ValueError(
            f"These vocabularies can link {possible_pairs} pairs, but only {MAX_PAIRS} may be broadcast."
        )
    aligner_bc = broadcast_with_code(spark, local_aligner)

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = pa.table(
            {"link": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)}
        )
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            combined = pa.concat_tables(
                [
                    running_counts,
                    _extract_link_occurrences(aligner_bc.value.align(batch["text"])),
                ]
            )
            summed = combined.group_by("link", use_threads=False).aggregate(
                [("count", "sum")]
            )
            running_counts = pa.table(
                {"link": summed["link"], "count": summed["count_sum"]}
            )
        yield from running_counts.to_batches()

    partial_counts = stored(
        docs.select(text_or_empty(docs, text_column).alias("text")).mapInArrow(
            count_partition_links, "link long, count long"
        )
    )
    index = PerfectHash(
        partial_counts.select("link").distinct().toArrow()["link"].to_numpy()
    )
    index_bc = broadcast_with_code(spark, index)

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            counts,
            index_bc.value.slots(batch["link"].to_numpy()),
            batch["count"].to_numpy(),
        )

    counts = tree_sum(partial_counts, accumulate_counts, len(index.keys))
    b_ids = index.keys % 2**B_ID_BITS
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    return LinkCounts(aligner_bc, index, counts, counts == max_counts[b_ids])


def align_tokens(
    docs: DataFrame,
    links: LinkCounts,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, token counts ``n_a`` and ``n_b``, token ``groups``, and per-group statistics from ``links``.

    A group ends wherever an A token and a B token end at the same byte offset; those two tokens are its link.
    ``groups`` has the format ``a1,a2|b1;a3|b2,b3``; see ``parse_groups``. ``link_counts`` and ``link_is_best`` have one
    element per group. Tied pairs all count as best, and a pair missing from ``links`` has count 0 and is not best. A
    text has no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers. Texts are
    never truncated, duplicate rows are preserved, empty input gives an empty result, and other columns are ignored.
    """
    use_small_batches()
    # Unknown pairs map to slot -1, which selects the default value appended to each array.
    lookup_bc = broadcast_with_code(
        docs.sparkSession,
        (links.index, np.r_[links.counts, 0], np.r_[links.is_best, False]),
    )
    texts = docs.select(
        column(docs, id_column).alias("id"),
        text_or_empty(docs, text_column).alias("text"),
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_ALIGNMENT_SCHEMA)])
    aligner_bc = links.aligner

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            alignment_cols = _assemble_text_alignments(
                aligner_bc.value.align(batch["text"]), *lookup_bc.value
            )
            yield pa.record_batch([batch["id"], *alignment_cols], names=schema.names)

    return texts.mapInArrow(align_batches, schema).withColumnRenamed("id", id_column)


def parse_groups(groups: Column | str) -> Column:
    """Parse ``groups`` into an array of structs with the array fields ``a_ids`` and ``b_ids``."""

    def parse_group(group: Column) -> Column:
        id_arrays = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(
            *(ids.alias(name) for ids, name in zip(id_arrays, ("a_ids", "b_ids")))
        )

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _extract_link_occurrences(alignment: Alignment) -> pa.Table:
    links = alignment.chunks["links"]
    chunk_counts = np.bincount(alignment.order, minlength=len(alignment.chunks))
    counts = np.repeat(chunk_counts, links.value_lengths().to_numpy())
    return pa.table({"link": links.flatten(), "count": counts}).filter(counts > 0)


def _assemble_text_alignments(
    alignment: Alignment, index: PerfectHash, counts: np.ndarray, is_best: np.ndarray
) -> list:
    chunks, order, offsets = alignment
    slots = to_list_array(
        chunks["links"].offsets, index.slots(chunks["links"].values.to_numpy())
    ).take(order)
    link_offsets = slots.offsets.to_numpy()[offsets]
    slots = slots.values.to_numpy()
    return [
        *(
            np.diff(sizes_to_offsets(chunks[name].to_numpy()[order])[offsets])
            for name in ("n_a", "n_b")
        ),
        pc.binary_join(to_list_array(offsets, chunks["groups"].take(order)), ";"),
        to_list_array(link_offsets, counts[slots]),
        to_list_array(link_offsets, is_best[slots]),
    ]

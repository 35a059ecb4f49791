"""Group rare spellings under much more frequent words at edit distance one.

Spark counts the words and shuffles the entries of a pivotal-gram index by bucket; each task then verifies the candidate
pairs in its buckets. A bucket too large for one task is split in two, without losing any pair, and shuffled again.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.llm import pivotal_grams
from millgauge.llm.batches import slice_batches, runs, use_small_batches
from millgauge.llm.frames import column, text_or_empty
from millgauge.llm.pivotal_grams import (
    ENTRY_DTYPE,
    GRAM_SLOTS,
    MIN_WORD_LENGTH,
    WordArray,
)
from millgauge.operators.dense_sums import tree_sum
from millgauge.operators.groups import join_lookup, find_large_groups, measured
from millgauge.session import stored, get_compute_partition_count

# Matches a run of ASCII letters and accented Latin-1 letters.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENTRY_FIELDS = [name for name in ENTRY_DTYPE.names if name != "word"]
_ENTRY_SCHEMA = "word string, n long, bucket long, last long, head int, span int, longer byte, pivot boolean"
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_word_occurrences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = LATIN_WORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``pattern`` in the full text, with A-Z lowercased.

    Null and empty texts produce no words, duplicate rows are each counted, and other columns are ignored.
    """
    lowercased = F.translate(
        text_or_empty(docs, text_column), _UPPER_CASE, _UPPER_CASE.lower()
    )
    words = F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0))
    return docs.select(column(docs, id_column).alias("doc_id"), words.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    word_column: str = "word",
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and a count ``n >= min_count``.

    ``n_near`` counts the word's neighbors: other such words that differ by one inserted, deleted or substituted code
    point. The most frequent neighbor, with ties broken by code-point order, is the word's ``form`` if its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. Following ``form`` transitively gives
    ``root``, which identifies the group. There is no maximum word length. Null words and other columns are ignored, and
    empty input gives an empty result.
    """
    if min_length < MIN_WORD_LENGTH or dominance <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH}, and dominance above 1."
        )
    word = F.make_valid_utf8(column(occurrences, word_column))
    word_counts = (
        occurrences.filter(F.length(word) >= min_length)
        .groupBy(word.alias("word"))
        .agg(F.count("*").alias("n"))
    )
    words = stored(word_counts.filter(F.col("n") >= min_count))
    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    candidate_form = F.when(
        F.col("other_n") >= dominance * F.col("n"),
        F.struct((-F.col("other_n")).alias("rank"), "other"),
    )
    neighbors = (
        find_near_word_pairs(words).selectExpr(symmetric_pairs_expr).groupBy("word")
    )
    neighbors = neighbors.agg(
        F.count("*").alias("n_near"), F.min(candidate_form).alias("best")
    )
    neighbors = stored(
        neighbors.selectExpr(
            "word", "n_near", "best.other AS form", "-best.rank AS form_n"
        )
    )
    with_roots = join_lookup(
        neighbors, _resolve_root_forms(neighbors, dominance), ["form"]
    )
    return words.join(with_roots, "word", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, form, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )


def find_near_word_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` must be materialized, with one row per distinct ``word`` of at least four code points and its count ``n``.
    """
    use_small_batches()
    spark = words.sparkSession
    frequencies = spark.sparkContext.broadcast(
        tree_sum(words.select("word"), _count_bigrams, GRAM_SLOTS)
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word"):
            yield _entries_to_batch(
                pivotal_grams.build_index_entries(
                    WordArray(batch["word"]), frequencies.value
                ),
                batch,
            )

    entries = words.mapInArrow(index_batches, _ENTRY_SCHEMA)
    final_parts = []
    while (
        large_buckets := find_large_groups(entries.filter("span > 1"), ["bucket"])
    ) is not None:
        final_parts.append(join_lookup(entries, large_buckets, ["bucket"], "left_anti"))
        entries = stored(
            join_lookup(entries, large_buckets, ["bucket"], "left_semi").mapInArrow(
                _split_bucket_batches, _ENTRY_SCHEMA
            )
        )
    partitioned = reduce(DataFrame.unionByName, final_parts, entries).repartition(
        get_compute_partition_count(spark), "bucket"
    )
    return (
        partitioned.sortWithinPartitions("bucket")
        .mapInArrow(_verify_pairs, _PAIR_SCHEMA)
        .distinct()
    )


def _count_bigrams(frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
    words = WordArray(batch["word"])
    frequencies += np.bincount(
        words.gram_slots(*runs(words.lengths - 1)), minlength=GRAM_SLOTS
    )


def _entries_to_batch(entries: np.ndarray, words: pa.RecordBatch) -> pa.RecordBatch:
    entry_cols = {name: np.ascontiguousarray(entries[name]) for name in _ENTRY_FIELDS}
    return pa.record_batch(
        {name: words[name].take(entries["word"].copy()) for name in ("word", "n")}
        | entry_cols
    )


def _batch_to_entries(batch: pa.RecordBatch) -> tuple[WordArray, np.ndarray]:
    entries = np.zeros(len(batch), ENTRY_DTYPE)
    entries["word"] = np.arange(len(batch))
    for name in _ENTRY_FIELDS:
        entries[name] = batch[name].to_numpy(zero_copy_only=False)
    return WordArray(batch["word"]), entries


def _split_bucket_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word"):
        yield from (
            _entries_to_batch(half, batch)
            for half in pivotal_grams.split_buckets(*_batch_to_entries(batch))
        )


def _verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        left, right = (
            np.concatenate(
                list(pivotal_grams.find_near_pairs(*_batch_to_entries(batch)))
            )
            .astype(np.int64)
            .T.copy()
        )
        is_ordered = pc.less(
            batch["word"].take(left), batch["word"].take(right)
        ).to_numpy(zero_copy_only=False)
        packed_pairs = np.unique(
            np.where(is_ordered, left << 32 | right, right << 32 | left)
        )
        pair_cols = [
            batch[name].take(indices)
            for indices in np.divmod(packed_pairs, 2**32)
            for name in ("word", "n")
        ]
        yield pa.record_batch(pair_cols, names=["word", "n", "other", "other_n"])


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by bucket so that no bucket spans two batches."""
    pending = []
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start or (
            pending and pending[0]["bucket"][0].as_py() != buckets[-1]
        ):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _resolve_root_forms(neighbors: DataFrame, dominance: int) -> DataFrame:
    """Return ``form`` and ``root`` for each form that itself maps to another form.

    Counts grow by a factor of at least ``dominance`` per hop, which bounds the chain length. Each round of pointer
    jumping doubles the number of hops covered.
    """
    edges = neighbors.filter("form IS NOT NULL")
    roots = edges.selectExpr("word AS form", "form AS root").join(
        edges.select("form").distinct(), "form", "left_semi"
    )
    max_chain_length = math.log(edges.agg(F.max("form_n")).first()[0] or 1, dominance)
    roots = measured(roots)
    for _ in range(math.ceil(math.log2(max(max_chain_length, 1)))):
        with_next_hop = join_lookup(roots, roots.toDF("root", "further"), ["root"])
        roots = measured(
            with_next_hop.selectExpr("form", "coalesce(further, root) AS root")
        )
    return roots

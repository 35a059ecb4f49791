"""Detect benchmark passages in training text using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its k-grams. Adjacent windows usually share a fingerprint, so a text has
far fewer fingerprints than windows. Identical windows have identical fingerprints, so there are no false negatives.
Training and benchmark data are joined on fingerprint, each candidate match is expanded to the windows with that
fingerprint, and those windows are verified word for word.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import make_text_udf
from millgauge.llm.bloom import build_bloom_filter, may_contain
from millgauge.llm.frames import ROW_KEY, select_keyed_texts, drop_rows_by_key
from millgauge.llm.words import NOT_ALPHANUMERIC, TokenisedTexts, mix64
from millgauge.operators.groups import join_lookup, measured
from millgauge.session import stored

_WINNOWED_SCHEMA = "n_words long, runs array<struct<fingerprint long, first long, width int, passage string>>"

# Takes the window width, each run's fingerprint and the word count of each run's text. Returns a mask of runs to keep.
RunFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each document's overlap with a benchmark.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A word matches if it is part of ``window`` consecutive words that also occur in a
    benchmark item, or of a full occurrence of a shorter item. ``spans`` holds the maximal ranges of matched words
    (zero-based, end exclusive), and ``item_ids`` the sorted ids of the matched items. ``gram`` only affects performance.

    Texts are never truncated. Null and empty texts have no words in either input, and an empty benchmark matches
    nothing. An item with a null id still matches words but is omitted from ``item_ids``, and duplicate items count
    once. Rows with null or duplicate ids are each evaluated on their own text. Other columns are ignored, and empty
    input produces empty output.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1.")
    item_runs = stored(_fingerprint_benchmark(benchmark, window, gram))
    widths = [row.width for row in item_runs.select("width").distinct().collect()]
    bloom = build_bloom_filter(item_runs, "fingerprint")
    winnow_udf = _make_winnow_udf(
        widths,
        gram,
        lambda width, fingerprints, counts: may_contain(bloom, fingerprints),
    )
    texts = select_keyed_texts(docs, id_column, text_column)
    winnowed = stored(
        texts.select(*ROW_KEY, winnow_udf("text").alias("found")).select(
            *ROW_KEY, "found.*"
        )
    )

    fingerprints = measured(item_runs.select("fingerprint").distinct())
    candidates = winnowed.select(*ROW_KEY, F.inline("runs")).join(
        fingerprints, "fingerprint", "left_semi"
    )
    item_windows = measured(
        _explode_windows(item_runs).select("words", "item_id").distinct()
    )
    matched_windows = _explode_windows(candidates).join(item_windows, "words")
    positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    overlaps = matched_windows.groupBy(*ROW_KEY).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(positions)))).alias(
            "hit"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    result = join_lookup(winnowed.drop("runs"), overlaps, ROW_KEY)
    result = result.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit", "item_ids")}
    )
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return result.select(
        *ROW_KEY,
        "n_words",
        n_hit,
        _positions_to_spans(F.col("hit")).alias("spans"),
        "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``compute_benchmark_overlap`` finds no match."""
    overlap = compute_benchmark_overlap(
        docs, benchmark, window, id_column=id_column, text_column=text_column
    )
    return drop_rows_by_key(docs, overlap.filter("n_hit > 0"), id_column, text_column)


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    winnow = _make_winnow_udf(
        range(1, window + 1),
        gram,
        lambda width, _, counts: np.minimum(counts, window) == width,
    )
    items = select_keyed_texts(benchmark, "item_id", "text")
    winnowed = items.select(
        F.col("doc_id").alias("item_id"), winnow("text").alias("found")
    )
    return winnowed.select("item_id", F.inline("found.runs"))


def _make_winnow_udf(
    widths: Sequence[int], gram: int, run_filter: RunFilter
) -> Callable[[str], Column]:
    def winnow(texts: pa.Array) -> tuple:
        words = TokenisedTexts(texts, NOT_ALPHANUMERIC)
        runs = [[] for _ in range(len(texts))]
        for width in widths:
            fingerprints, firsts, lasts = compute_winnowed_runs(
                words, width, min(gram, width)
            )
            mask = run_filter(width, fingerprints, words.counts[words.owner[firsts]])
            for fingerprint, first, last in zip(
                fingerprints[mask].view(np.int64), firsts[mask], lasts[mask]
            ):
                text_index = words.owner[first]
                passage = words.passage(first, last + width - 1)
                runs[text_index].append(
                    (fingerprint, first - words.offsets[text_index], width, passage)
                )
        return words.counts, runs

    return make_text_udf(winnow, _WINNOWED_SCHEMA)


def compute_winnowed_runs(
    words: TokenisedTexts, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows that share a fingerprint into runs.

    Returns each run's fingerprint and the start positions of its first and last windows.
    """
    gram_hashes = words.ngrams(gram)
    min_hashes = gram_hashes.copy()
    for offset in range(1, width - gram + 1):
        np.minimum(min_hashes[:-offset], gram_hashes[offset:], out=min_hashes[:-offset])
    is_run_start = words.remaining >= width
    is_run_end = words.remaining >= width
    is_boundary = (min_hashes[1:] != min_hashes[:-1]) | (words.remaining[:-1] <= width)
    is_run_start[1:] &= is_boundary
    is_run_end[:-1] &= is_boundary
    run_starts = np.flatnonzero(is_run_start)
    return (
        mix64(min_hashes[run_starts] + np.uint64(width)),
        run_starts,
        np.flatnonzero(is_run_end),
    )


def _explode_windows(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per window, adding ``start`` and ``words`` columns."""
    runs = runs.withColumn("passage", F.split("passage", " "))
    exploded = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.size("passage") - F.col("width")))
    )
    words = F.array_join(F.slice("passage", F.col("step") + 1, F.col("width")), " ")
    return exploded.withColumns(
        {"start": F.col("first") + F.col("step"), "words": words}
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into ``(start, end)`` spans, with ``end`` exclusive."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    lasts = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )

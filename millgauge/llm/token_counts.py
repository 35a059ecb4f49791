"""Corpus token statistics, computed from an exact histogram of document lengths in tokens.

A corpus of ``T`` tokens has at most about ``sqrt(2 T)`` distinct lengths. Suffix sums over the histogram are enough to
compute totals, quantiles and the effect of context limits without tokenizing the corpus again.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millgauge.llm.batches import make_text_udf
from millgauge.llm.frames import text_or_empty
from millgauge.llm.tokens import ENCODING_SLICE_BYTES, Vocabulary
from millgauge.session import stored

# Suffix sums run within bands of this many lengths, then across bands. Even 10**13 tokens give under a million bands.
_BAND_WIDTH = 64


def compute_length_histogram(
    docs: DataFrame, vocabulary: Vocabulary | None = None, text_column: str = "text"
) -> DataFrame:
    """Return one row per document length ``n_tokens``, with its ``n_docs`` and the columns from ``with_suffix_sums``.

    Every row is counted with its full text, including duplicates; null and empty texts have length 0. Other columns are
    ignored, and empty input gives an empty result.
    """
    encoder_bc = (vocabulary or Vocabulary.default()).encoder(docs.sparkSession)
    token_count_udf = make_text_udf(
        lambda texts: [np.diff(encoder_bc.value.encode(texts)[1])],
        "n_tokens long",
        ENCODING_SLICE_BYTES,
    )
    lengths = docs.select(
        token_count_udf(text_or_empty(docs, text_column))["n_tokens"].alias("n_tokens")
    )
    return with_suffix_sums(
        stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums and corpus totals to a table of distinct ``n_tokens`` and their ``n_docs``.

    ``docs_longer`` and ``tokens_longer`` sum over strictly longer documents, and ``next_length`` is the minimum length
    among those, if any. ``quantile`` is the fraction of documents of at most this length. ``truncated_tokens`` is how
    many of ``total_tokens`` remain if all ``total_docs`` are truncated to this length.
    """
    banded = counts.withColumns(
        {
            "band": F.expr(f"n_tokens div {_BAND_WIDTH}"),
            "tokens": F.expr("n_tokens * n_docs"),
        }
    )
    band_totals = banded.groupBy("band").agg(
        F.min("n_tokens").alias("n_tokens"),
        F.sum("n_docs").alias("n_docs"),
        F.sum("tokens").alias("tokens"),
    )

    def build_suffix_aggs(*partition_cols: str) -> list:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc("n_tokens"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = [
            F.coalesce(F.sum(name).over(window), F.lit(0)).alias(name)
            for name in ("n_docs", "tokens")
        ]
        return [*sums, F.min("n_tokens").over(window).alias("shortest")]

    totals = [
        F.sum(name).over(Window.partitionBy()).alias(name)
        for name in ("n_docs", "tokens")
    ]
    band_suffix_sums = band_totals.select(
        "band",
        F.struct(*build_suffix_aggs()).alias("beyond"),
        F.struct(*totals).alias("corpus"),
    )
    joined = banded.withColumn("nearby", F.struct(*build_suffix_aggs("band"))).join(
        band_suffix_sums, "band"
    )
    return joined.selectExpr(
        "n_tokens",
        "n_docs",
        "coalesce(nearby.shortest, beyond.shortest) AS next_length",
        "nearby.n_docs + beyond.n_docs AS docs_longer",
        "nearby.tokens + beyond.tokens AS tokens_longer",
        "corpus.n_docs AS total_docs",
        "corpus.tokens AS total_tokens",
    ).selectExpr(
        "*",
        "(total_docs - docs_longer) / total_docs AS quantile",
        "total_tokens - tokens_longer + n_tokens * docs_longer AS truncated_tokens",
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_truncated``, ``tokens_kept`` and ``tokens_lost`` for truncation at each distinct ``context_limit``.

    A document exactly at the limit is not truncated, so null and empty texts never are. An empty histogram gives an
    empty result.
    """
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )
    truncates_all = "context_limit < n_tokens AND docs_longer + n_docs = total_docs"
    is_longest_within_limit = "context_limit >= n_tokens AND (next_length IS NULL OR context_limit < next_length)"
    boundary_rows = with_limits.filter(
        f"({truncates_all}) OR ({is_longest_within_limit})"
    ).selectExpr(
        "*",
        f"if({truncates_all}, total_docs, docs_longer) AS docs_truncated",
        f"if({truncates_all}, total_tokens, tokens_longer) AS tokens_before",
    )
    tokens_lost = F.col("tokens_before") - F.col("context_limit") * F.col(
        "docs_truncated"
    )
    tokens_kept = F.col("total_tokens") - tokens_lost
    return boundary_rows.select(
        "context_limit",
        "docs_truncated",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact length quantile ``n_tokens`` for each distinct probability, which is output as ``share``.

    The quantile is the smallest length that at least this fraction of documents does not exceed. Null and empty texts
    count as length 0, and duplicate rows are each counted. An empty histogram gives an empty result.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares must lie between 0 and 1.")
    decimal_probabilities = F.lit([Decimal(str(p)) for p in set(probabilities)]).cast(
        "array<decimal(13, 12)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    last_rank = F.col("total_docs") - F.col("docs_longer")
    with_probabilities = histogram.withColumn("share", F.explode(decimal_probabilities))
    quantile_rows = with_probabilities.filter(
        rank.between(last_rank - F.col("n_docs") + 1, last_rank)
    )
    return quantile_rows.select(F.col("share").cast("double"), "n_tokens")

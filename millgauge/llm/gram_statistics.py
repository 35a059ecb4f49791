"""Estimate Kneser-Ney models from an arbitrarily large table of n-gram counts.

Spark computes continuation counts, context totals and discounts over all n-grams. The models keep every n-gram unless
the caller sets a limit. Pruning runs last, so it affects neither the discounts nor the discounted probabilities of the
retained n-grams.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from millgauge.llm.kneser_ney import KneserNey, NgramLevel
from millgauge.session import stored
from millgauge.sources.tables import create_small_table

SYMBOL_BYTES = 4

_DEFAULT_DISCOUNT = 0.75
_TIE_GROUPS = 16


def estimate_models(
    counts: DataFrame,
    count_cols: Sequence[str],
    order: int,
    max_grams: int | None = None,
) -> list[dict[str, KneserNey]]:
    """For each column in ``count_cols``, estimate one model per language that has a non-zero count in it.

    ``counts`` has one row per ``lang`` and ``gram``, where ``gram`` is ``order`` code points encoded as bytes. If set,
    ``max_grams`` limits the number of n-grams of each length across all languages. Each language keeps the n-grams
    with the highest counts in the first of ``count_cols``.
    """
    grams = stored(
        _with_context_totals(
            _with_continuation_counts(counts, count_cols, order), count_cols
        )
    )
    summaries = _summarise_ngrams(grams, count_cols)
    quotas = _allocate_ngram_quotas(summaries, max_grams)
    within_quota = all(
        summary.kinds <= quotas[key] for key, summary in summaries.items()
    )
    retained = (
        grams if within_quota else _select_top_ngrams(grams, count_cols[0], quotas)
    ).toArrow()

    def build_level(lang: str, size: int, col: str) -> NgramLevel:
        rows = retained.filter(
            (pc.field("lang") == lang)
            & (pc.field("size") == size)
            & (pc.field(col) > 0)
        )
        symbols = np.frombuffer(b"".join(rows["gram"].to_pylist()), np.uint32).reshape(
            -1, size
        )
        return NgramLevel(
            symbols,
            rows[col].to_numpy(),
            rows[f"{col}_total"].to_numpy(),
            summaries[lang, size][col],
        )

    def build_models(col: str) -> dict[str, KneserNey]:
        languages = sorted(
            pc.unique(retained.filter(pc.field(col) > 0)["lang"]).to_pylist()
        )
        return {
            lang: KneserNey(
                [build_level(lang, size, col) for size in range(1, order + 1)]
            )
            for lang in languages
        }

    return [build_models(col) for col in count_cols]


def _with_continuation_counts(
    counts: DataFrame, count_cols: Sequence[str], order: int
) -> DataFrame:
    """Add lower-order n-grams, counted by their number of distinct preceding characters rather than by frequency."""
    suffix = F.substring("gram", SYMBOL_BYTES + 1, SYMBOL_BYTES * order).alias("gram")
    continuations = [F.count_if(F.col(col) > 0).alias(col) for col in count_cols]
    levels = [counts]
    for _ in range(order - 1):
        levels.append(levels[-1].groupBy("lang", suffix).agg(*continuations))
    return reduce(DataFrame.unionByName, levels).withColumn(
        "size", F.expr(f"length(gram) div {SYMBOL_BYTES}")
    )


def _with_context_totals(grams: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add per-context totals. Window partitions are bounded, as a context has at most one n-gram per letter."""
    with_context = grams.withColumn(
        "context", F.substring("gram", 1, F.length("gram") - SYMBOL_BYTES)
    )
    totals = {
        f"{col}_total": F.sum(col).over(Window.partitionBy("lang", "context"))
        for col in count_cols
    }
    return with_context.withColumns(totals).drop("context")


def _summarise_ngrams(
    grams: DataFrame, count_cols: Sequence[str]
) -> dict[tuple[str, int], Row]:
    """Return the distinct n-gram count (``kinds``) and each count column's discount, keyed by language and length."""

    def estimate_discount(col: str) -> Column:
        n1, n2 = (
            F.nullifzero(F.count_if(F.col(col) == frequency)) for frequency in (1, 2)
        )
        return F.coalesce(n1 / (n1 + 2 * n2), F.lit(_DEFAULT_DISCOUNT)).alias(col)

    summaries = grams.groupBy("lang", "size").agg(
        F.count("*").alias("kinds"), *map(estimate_discount, count_cols)
    )
    return {
        (row.lang, row.size): row for row in summaries.orderBy("lang", "size").collect()
    }


def _allocate_ngram_quotas(
    summaries: dict[tuple[str, int], Row], max_grams: int | None
) -> dict[tuple[str, int], int]:
    """Split ``max_grams`` evenly across languages for each n-gram length, redistributing any unused quota."""
    quotas = {key: summary.kinds for key, summary in summaries.items()}
    if max_grams is None:
        return quotas
    for size in {size for _, size in quotas}:
        remaining = max_grams
        sorted_keys = sorted((key for key in quotas if key[1] == size), key=quotas.get)
        for i, key in enumerate(sorted_keys):
            quotas[key] = min(quotas[key], remaining // (len(sorted_keys) - i))
            remaining -= quotas[key]
    return quotas


def _select_top_ngrams(
    grams: DataFrame, count_col: str, quotas: dict[tuple[str, int], int]
) -> DataFrame:
    """Keep the top n-grams per language and length, up to ``quotas``. Cutoffs come from a small count histogram."""
    keys = ["lang", "size"]
    ranked = grams.withColumn(
        "rank",
        F.struct(
            count_col, F.pmod(F.xxhash64("gram"), F.lit(_TIE_GROUPS)).alias("tie")
        ),
    )
    running_total = (
        F.sum("count")
        .over(Window.partitionBy(*keys).orderBy(F.desc("rank")))
        .alias("so_far")
    )
    ranks = ranked.groupBy(*keys, "rank").count().select(*keys, "rank", running_total)
    records = [(*key, quota) for key, quota in quotas.items()]
    quota_df = F.broadcast(
        create_small_table(
            grams.sparkSession, records, "lang string, size long, allowed long"
        )
    )
    cutoffs = (
        ranks.join(quota_df, keys)
        .filter("so_far <= allowed")
        .groupBy(*keys)
        .agg(F.min("rank").alias("cut"))
    )
    return (
        ranked.join(F.broadcast(cutoffs), keys)
        .filter("rank >= cut")
        .select(grams.columns)
    )

"""Language identification using one character n-gram language model per language.

Spark counts n-grams over a bounded sample of the labelled documents. Each text is assigned the language whose model
gives the lowest cross-entropy (bits per character). A text is rejected if its cross-entropy exceeds that language's
calibrated threshold even when each span is scored by its best-fitting language, so a text that quotes another known
language is not rejected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgauge.functions.draws import random_uniform
from millgauge.llm.batches import (
    broadcast_with_code,
    make_text_udf,
    slice_texts,
    use_small_batches,
)
from millgauge.llm.frames import column, text_or_empty
from millgauge.llm.gram_statistics import SYMBOL_BYTES, estimate_models
from millgauge.llm.kneser_ney import CharacterNgrams, KneserNey
from millgauge.operators.groups import measured
from millgauge.operators.ordering import top_n_per_group
from millgauge.session import stored

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, bits double, rival_bits double, n_symbols long, rejected boolean"
_CALIBRATION_FOLDS = 10
_LIMIT_DIGITS = 6
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and rejection limits.

    With limits ``(a, b)``, the threshold for a text of ``n`` characters is ``a + b / sqrt(n)`` bits per character.
    """

    order: int
    models: dict[str, KneserNey]
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def judge(self, texts: pa.Array) -> tuple:
        """Compute the prediction columns of ``identify_languages`` for one slice of texts."""
        ngrams = CharacterNgrams(texts, self.order)
        lengths = np.diff(ngrams.offsets)
        is_blank = lengths == 0
        safe_lengths = np.maximum(lengths, 1)
        if not self.models:
            nulls = [None] * len(texts)
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                nulls,
                nulls,
                lengths,
                is_blank,
            )
        models = list(self.models.values())
        costs, mixed_cost = ngrams.totals(
            [-np.log2(model.probabilities(ngrams.distinct)) for model in models]
        )
        best_index = costs.argmin(axis=0)
        sorted_costs = np.sort(costs, axis=0)
        if len(models) > 1:
            runner_up_cost = sorted_costs[1]
        else:
            # A single language has no runner-up, so use its unigram model as the baseline.
            _, runner_up_cost = ngrams.totals(
                [-np.log2(models[0].probabilities(ngrams.distinct[:, -1:]))]
            )
        base_limit, margin = np.array(
            [self.limits.get(lang, (math.inf, 0)) for lang in self.models]
        )[best_index].T
        return (
            np.where(
                is_blank, UNDETERMINED, np.array(list(self.models), object)[best_index]
            ),
            np.where(
                is_blank, 0, 1 / np.exp2(sorted_costs[0] - sorted_costs).sum(axis=0)
            ),
            np.ma.array(sorted_costs[0] / safe_lengths, mask=is_blank),
            np.ma.array(runner_up_cost / safe_lengths, mask=is_blank),
            lengths,
            is_blank
            | (mixed_cost / safe_lengths > base_limit + margin / np.sqrt(safe_lengths)),
        )


def fit_language_models(
    labelled: DataFrame,
    order: int = 4,
    max_grams: int | None = None,
    n_stddevs: float = 4.0,
    text_column: str = "text",
    lang_column: str = "lang",
    max_texts: int = 1000,
    max_bytes: int = 2**23,
) -> LanguageModels:
    """Fit language models on a bounded random sample of the rows that have a language label and at least one letter.

    Distinct texts are sampled by hash until each language reaches ``max_texts`` or its equal share of ``max_bytes``.
    Sampled texts are not truncated, and duplicate rows all count. The models store every n-gram of the sample and are
    broadcast to every task, so bounding the sample keeps their size independent of the corpus size. To reduce memory
    further, set ``max_grams``: the models then keep that many n-grams of each length in total, and back off to shorter
    contexts for rarer n-grams.

    Rejection limits are calibrated on a held-out fold containing a tenth of all texts. The runner-up model's
    cross-entropy estimates that of a foreign language; the limit is the midpoint between this and the language's own
    mean, plus ``n_stddevs`` standard deviations for the text's length. A language that cannot be calibrated on this
    fold is retried on another. If that also fails, for example because it has only one text, it falls back to the mean
    limit of the other languages, raised as needed to cover its own texts.
    """
    use_small_batches()
    text = text_or_empty(labelled, text_column)
    lang = column(labelled, lang_column).cast("string")
    fold = F.pmod(F.xxhash64(text), F.lit(_CALIBRATION_FOLDS))
    df = labelled.select(
        text.alias("text"), lang.alias("lang"), fold.alias("fold")
    ).dropna()
    df = df.withColumn("calibrates", F.col("fold") == 0)
    sample = _sample_per_language(
        df.where(F.col("text").rlike(r"\p{L}")), max_texts, max_bytes
    )
    full_models, train_models = estimate_models(
        _count_ngrams(sample, order), ["seen", "fitted"], order, max_grams
    )
    limits = _calibrate_limits(
        df.where("calibrates"), LanguageModels(order, train_models), n_stddevs
    )
    if uncalibrated := full_models.keys() - limits.keys():
        retry_sample = _with_calibration_fold(
            sample.where(F.col("lang").isin(uncalibrated))
        )
        _, refitted_models = estimate_models(
            _count_ngrams(retry_sample, order), ["seen", "fitted"], order, max_grams
        )
        calibrated_models = {
            name: model for name, model in train_models.items() if name in limits
        }
        limits |= _calibrate_limits(
            retry_sample.where("calibrates"),
            LanguageModels(order, calibrated_models | refitted_models),
            n_stddevs,
        )
    if uncalibrated := full_models.keys() - limits.keys():
        in_sample_limits = _calibrate_limits(
            sample.where(F.col("lang").isin(uncalibrated)),
            LanguageModels(order, full_models),
            n_stddevs,
        )
        limits |= _pool_limits(uncalibrated, limits, in_sample_limits)
    return LanguageModels(order, full_models, limits)


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Predict the language of each row of ``docs`` independently, from its full text.

    Returns one row per input row with ``doc_id``, ``lang_pred``, ``score`` (posterior probability among the known
    languages), ``bits`` and ``rival_bits`` (bits per character under the best and runner-up models), ``n_symbols`` and
    ``rejected``. Ties are broken by language name. A text that is null or has no letters is labelled ``und`` with
    score 0 and rejected. If ``models`` has no languages, every text is labelled ``und``, but only null and letterless
    texts are rejected. Empty input returns an empty DataFrame.
    """
    prediction = _predict_language(docs, models, text_column).alias("verdict")
    return docs.select(column(docs, id_column).alias("doc_id"), prediction).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_languages`` does not reject, unchanged and without a shuffle."""
    return docs.where(~_predict_language(docs, models, text_column)["rejected"])


def _predict_language(
    docs: DataFrame, models: LanguageModels, text_column: str
) -> Column:
    broadcast_models = broadcast_with_code(docs.sparkSession, models)
    return make_text_udf(
        lambda texts: broadcast_models.value.judge(texts),
        _PREDICTION_SCHEMA,
        _SLICE_BYTES,
    )(text_or_empty(docs, text_column))


def _sample_per_language(df: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Sample texts by hash within each language's count and byte budgets. Only hashes and sizes are shuffled."""
    sample_key = random_uniform("language sample", "text")
    sample_keys = stored(
        df.select(
            "lang", sample_key.alias("lot"), F.octet_length("text").alias("bytes")
        ).distinct()
    )
    lang_counts = measured(sample_keys.groupBy("lang").count())
    # Pre-filter so that each language's task receives only about twice the keys it needs. Ending up with too few
    # would take a shortfall of more than ten standard deviations.
    candidates = sample_keys.join(lang_counts, "lang").where(
        F.col("lot") * F.col("count") < 2 * max_texts + 100
    )
    top_keys = top_n_per_group(candidates, ["lang"], ["lot"], max_texts, "draw_no")
    byte_budget = max_bytes / max(lang_counts.count(), 1)
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("lot")
    ) - F.col("bytes")
    selected_keys = top_keys.withColumn("before", preceding_bytes).where(
        F.col("before") < byte_budget
    )
    cutoffs = measured(
        selected_keys.groupBy("lang").agg(F.max("lot").alias("last_lot"))
    )
    return stored(
        df.join(cutoffs, "lang").where(sample_key <= F.col("last_lot")).drop("last_lot")
    )


def _with_calibration_fold(df: DataFrame) -> DataFrame:
    """Set ``calibrates`` to mark each language's first non-empty fold after fold 0."""
    next_folds = df.groupBy("lang").agg(F.min(F.nullifzero("fold")).alias("next_fold"))
    return df.join(measured(next_folds), "lang").withColumn(
        "calibrates", F.expr("fold <=> next_fold")
    )


def _count_ngrams(df: DataFrame, order: int) -> DataFrame:
    df = df.select("text", "lang", "calibrates")
    partial_counts = df.mapInArrow(
        lambda batches: _count_partition_ngrams(batches, order),
        "gram binary, lang string, seen long, fitted long",
    )
    return stored(
        partial_counts.groupBy("lang", "gram").agg(
            *(F.sum(name).alias(name) for name in ("seen", "fitted"))
        )
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts: ``seen`` covers all texts, and ``fitted`` excludes the calibration fold."""
    for batch in batches:
        labels = batch.select(["lang", "calibrates"]).to_pandas()
        for (lang, is_holdout), row_indices in labels.groupby(
            ["lang", "calibrates"]
        ).indices.items():
            for texts in slice_texts(batch["text"].take(row_indices), _SLICE_BYTES):
                ngrams = CharacterNgrams(texts, order)
                counts = np.bincount(ngrams.codes)
                ngram_bytes = pa.array(
                    ngrams.distinct.view(f"V{SYMBOL_BYTES * order}").ravel().tolist(),
                    pa.binary(),
                )
                train_counts = np.zeros_like(counts) if is_holdout else counts
                yield pa.record_batch(
                    dict(
                        gram=ngram_bytes,
                        lang=pa.repeat(lang, len(counts)),
                        seen=counts,
                        fitted=train_counts,
                    )
                )


def _calibrate_limits(
    calibration_df: DataFrame, models: LanguageModels, n_stddevs: float
) -> dict[str, tuple[float, float]]:
    predictions = calibration_df.select(
        "lang", _predict_language(calibration_df, models, "text").alias("verdict")
    ).select("lang", "verdict.*")
    mean_bits = F.sum(F.expr("n_symbols * bits")) / F.sum("n_symbols")
    mean_runner_up_bits = F.sum(F.expr("n_symbols * rival_bits")) / F.sum("n_symbols")
    variance = F.avg(F.expr("n_symbols * bits * bits")) - mean_bits * mean_bits * F.avg(
        "n_symbols"
    )
    base_limit = (mean_bits + mean_runner_up_bits) / 2
    margin = n_stddevs * F.sqrt(F.greatest(variance, F.lit(0.0)))
    # Aggregate only texts whose prediction matches their label, since mislabelled texts would bias the mean.
    limit_exprs = F.round(base_limit, _LIMIT_DIGITS), F.round(margin, _LIMIT_DIGITS)
    limits = (
        predictions.where("lang_pred = lang AND bits >= 0")
        .groupBy("lang")
        .agg(*limit_exprs)
    )
    return {lang: (base_limit, margin) for lang, base_limit, margin in limits.collect()}


def _pool_limits(
    languages: set[str],
    calibrated_limits: dict[str, tuple[float, float]],
    in_sample_limits: dict[str, tuple[float, float]],
) -> dict[str, tuple[float, float]]:
    """Return fallback limits: the mean of ``calibrated_limits``, floored at each language's ``in_sample_limits``."""
    if not (known_limits := calibrated_limits or in_sample_limits):
        return {}
    mean_limits = np.mean(sorted(known_limits.values()), axis=0)
    # A text that fits two languages equally lies exactly on the limit. Add an epsilon so rounding cannot reject it.
    return {
        lang: tuple(
            (
                np.maximum(mean_limits, in_sample_limits.get(lang, mean_limits))
                + 10**-_LIMIT_DIGITS
            ).tolist()
        )
        for lang in languages
    }

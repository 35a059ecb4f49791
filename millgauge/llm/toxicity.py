"""Toxicity scoring with logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). N-gram features are binary, so an insult carries the same weight in a long text as in
a short one. Feature hashing into a fixed number of buckets bounds the model size for any corpus.
Spark aggregates the counts and gradients over all labelled rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.numeric import sigmoid
from millgauge.llm.batches import (
    decode_code_points,
    to_list_array,
    sizes_to_offsets,
    make_text_udf,
    slice_batches,
    runs,
    use_small_batches,
)
from millgauge.llm.frames import column, text_or_empty
from millgauge.llm.words import GOLDEN_RATIO_64
from millgauge.models.descent import minimize
from millgauge.operators.dense_sums import tree_sum
from millgauge.session import stored

# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
MIN_RATIO = 3.0


@dataclass(frozen=True)
class CharacterNgramHasher:
    """Hashes the character n-grams of each lower-cased, space-padded word into ``2 ** bits`` buckets."""

    shortest: int = 3
    longest: int = 7
    bits: int = 22

    def of(
        self, texts: pa.Array, feature_index: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs as two arrays, sorted by text index.

        If given, ``feature_index`` maps buckets to feature ids; buckets mapped to -1 are dropped.
        """
        words = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
        encoded = words.values.dictionary_encode()
        text_indices, word_ids = _deduplicate_pairs(
            pc.list_parent_indices(words).to_numpy(), encoded.indices.to_numpy()
        )
        buckets = self._of_words(encoded.dictionary, feature_index).take(word_ids)
        return _deduplicate_pairs(
            np.repeat(text_indices, buckets.value_lengths().to_numpy()),
            buckets.values.to_numpy(),
        )

    def _of_words(
        self, words: pa.Array, feature_index: np.ndarray | None
    ) -> pa.ListArray:
        characters, offsets = decode_code_points(
            pc.binary_join_element_wise("", words, "", " ")
        )
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(characters)
        )
        hashes = np.zeros(len(characters), np.uint64)
        by_length = []
        for length in range(1, self.longest + 1):
            hashes = (
                (hashes ^ (hashes >> 29)) + np.roll(characters, 1 - length)
            ) * GOLDEN_RATIO_64
            if length >= self.shortest:
                buckets = (hashes >> (64 - self.bits)).astype(np.int32)
                by_length.append(
                    np.where(
                        remaining >= length,
                        buckets if feature_index is None else feature_index[buckets],
                        -1,
                    )
                )
        ngrams = np.stack(by_length, axis=1).ravel()
        valid_indices = np.flatnonzero(ngrams >= 0)
        return to_list_array(
            np.searchsorted(valid_indices, offsets * len(by_length)),
            ngrams[valid_indices],
        )


class ToxicityModel(NamedTuple):
    """A fitted classifier. A text's log-odds are ``intercept`` plus weight * ratio for each of ``buckets`` it contains."""

    grams: CharacterNgramHasher
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    labelled_df: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    hasher: CharacterNgramHasher = CharacterNgramHasher(),
    l2_penalty: float = 1.0,
    min_g_statistic: float = MIN_G_STATISTIC,
    min_ratio: float = MIN_RATIO,
) -> ToxicityModel:
    """Fit a model on the full text of all rows labelled 0 or 1. Other labels, including null, are ignored.

    Selects the n-grams that are at least ``min_ratio`` times as frequent in one class as in the other and have a G
    statistic of at least ``min_g_statistic``; the thousands of others would only add noise to long texts. Minimises
    the total log loss plus ``l2_penalty / 2`` times the sum of squared weights. Duplicate rows each count, and null
    text is treated as empty. If a class is missing or the input is empty, the model predicts the smoothed fraction of
    toxic rows for every text.
    """
    label = column(labelled_df, label_column).try_cast("double")
    examples_df = labelled_df.filter(label.isin(0, 1))
    examples_df = examples_df.select(
        label.cast("int").alias("label"),
        _to_valid_utf8(labelled_df, text_column).alias("text"),
    )
    buckets, ratios, (num_clean, num_toxic) = _compute_log_count_ratios(
        examples_df, hasher, min_g_statistic, min_ratio
    )
    prior = float(np.log((num_toxic + 0.5) / (num_clean + 0.5)))
    if not len(buckets):
        return ToxicityModel(hasher, buckets, ratios, np.zeros(0), prior)
    broadcast_index = labelled_df.sparkSession.sparkContext.broadcast(
        _build_feature_index(hasher, buckets)
    )

    def extract_features(texts: pa.Array) -> list:
        text_indices, features = hasher.of(texts, broadcast_index.value)
        return [
            to_list_array(
                sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
                features.astype(np.int32),
            )
        ]

    features = make_text_udf(extract_features, "features array<int>")("text")[
        "features"
    ].alias("features")
    train_df = stored(examples_df.select("label", features).hint("rebalance"))
    intercept, *weights = minimize(
        _make_objective(train_df, ratios, l2_penalty),
        np.r_[prior, np.zeros(len(buckets))],
    )
    return ToxicityModel(hasher, buckets, ratios, np.array(weights), float(intercept))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, the ``score`` (0 to 1) of its full text, and ``predicted`` (1 if the score is at least 0.5).

    Null or empty text is scored like text with no known n-grams, and identical texts get identical scores. Duplicate
    rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    scored_df = docs.select(
        column(docs, id_column), _predict_score(docs, model, text_column).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, with all columns unchanged."""
    return docs.filter(_predict_score(docs, model, text_column) < threshold)


def _predict_score(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    hasher = model.grams
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (_build_feature_index(hasher, model.buckets), model.weights * model.ratios)
    )

    def compute_margins(texts: pa.Array) -> list:
        feature_index, coefficients = broadcast_model.value
        text_indices, features = hasher.of(texts, feature_index)
        return [np.bincount(text_indices, coefficients[features], len(texts))]

    return sigmoid(
        make_text_udf(compute_margins, "margin double")(
            _to_valid_utf8(docs, text_column)
        )["margin"]
        + model.intercept
    )


def _to_valid_utf8(docs: DataFrame, text_column: str) -> Column:
    return F.make_valid_utf8(text_or_empty(docs, text_column))


def _compute_log_count_ratios(
    examples_df: DataFrame,
    hasher: CharacterNgramHasher,
    min_g_statistic: float,
    min_ratio: float,
) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
    """Return the selected buckets, their log-count ratios, and the clean and toxic row counts."""
    use_small_batches()
    totals_bucket = 2**hasher.bits

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((totals_bucket + 1, 2), np.int32)
        for batch in slice_batches(batches, "text"):
            (text_indices, buckets), labels = (
                hasher.of(batch["text"]),
                batch["label"].to_numpy(),
            )
            np.add.at(counts.ravel(), 2 * buckets + labels[text_indices], np.int32(1))
            counts[totals_bucket] += np.bincount(labels, minlength=2)
        nonzero = np.flatnonzero(counts.view(np.int64))
        yield pa.record_batch(
            {
                "bucket": nonzero.astype(np.int32),
                "clean": counts[nonzero, 0],
                "toxic": counts[nonzero, 1],
            }
        )

    partial_counts_df = examples_df.mapInArrow(
        count_buckets, "bucket int, clean int, toxic int"
    )
    counts_df = stored(
        partial_counts_df.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    num_clean, num_toxic = counts_df.filter(F.col("bucket") == totals_bucket).select(
        "clean", "toxic"
    ).first() or (0, 0)
    if not (num_clean and num_toxic):
        return np.zeros(0, np.int32), np.zeros(0), (num_clean, num_toxic)
    log_ratio = F.log(
        (F.col("toxic") / num_toxic + 1 / (num_clean + num_toxic))
        / (F.col("clean") / num_clean + 1 / (num_clean + num_toxic))
    )
    selected = counts_df.filter(
        (F.abs(log_ratio) >= np.log(min_ratio))
        & (_g_statistic(num_clean, num_toxic) >= min_g_statistic)
    )
    selected = selected.filter(F.col("bucket") < totals_bucket)
    selected = (
        selected.select("bucket", log_ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return (
        selected["bucket"].to_numpy(),
        selected["ratio"].to_numpy(),
        (num_clean, num_toxic),
    )


def _g_statistic(num_clean: int, num_toxic: int) -> Column:
    """Return the G statistic of a bucket's 2x2 contingency table (present or absent, by class)."""
    pooled_rate = (F.col("clean") + F.col("toxic")) / (num_clean + num_toxic)
    cells = [
        (F.col(name), total * pooled_rate)
        for name, total in (("clean", num_clean), ("toxic", num_toxic))
    ]
    cells += [
        (total - F.col(name), total * (1 - pooled_rate))
        for name, total in (("clean", num_clean), ("toxic", num_toxic))
    ]
    return F.abs(
        2
        * sum(
            F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
            for observed, expected in cells
        )
    )


def _make_objective(
    train_df: DataFrame, ratios: np.ndarray, l2_penalty: float
) -> Callable:
    """Return a function that computes the L2-regularised loss and its gradient from the intercept and weights."""

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        intercept, weights = parameters[0], parameters[1:]
        coefficients = weights * ratios

        def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
            text_indices, _ = runs(batch["features"].value_lengths().to_numpy())
            features = batch["features"].flatten().to_numpy()
            labels = batch["label"].to_numpy()
            margins = intercept + np.bincount(
                text_indices, coefficients[features], len(batch)
            )
            softplus = np.logaddexp(0, margins)
            errors = np.exp(margins - softplus) - labels
            sums[:2] += (softplus - labels * margins).sum(), errors.sum()
            np.add.at(sums[2:], features, errors[text_indices])

        sums = tree_sum(train_df, accumulate_batch, 2 + len(ratios), np.float64)
        return (
            sums[0] + l2_penalty / 2 * weights @ weights,
            np.r_[sums[1], sums[2:] * ratios + l2_penalty * weights],
        )

    return compute_loss_and_gradient


def _build_feature_index(
    hasher: CharacterNgramHasher, buckets: np.ndarray
) -> np.ndarray:
    feature_index = np.full(2**hasher.bits, -1, np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _deduplicate_pairs(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices.astype(np.int64) << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & (2**32 - 1)

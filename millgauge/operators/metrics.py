"""Exact evaluation metrics, computed per group so that many models can be evaluated at once.

Classification metrics expect a boolean ``positive`` label and a ``score``, the positive-class probability.
Regression metrics expect ``predicted`` and ``measured`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.numeric import fast_round
from millgauge.operators.groups import join_lookup
from millgauge.operators.ordering import with_running_aggregates
from millgauge.session import materialize

DECISION_THRESHOLD = 0.5

_PROBABILITY_EPSILON = 1e-15


def log_loss(true_class_prob: Column) -> Column:
    """Return the mean negative log-likelihood aggregate, clipping probabilities to keep it finite."""
    return F.avg(-F.log(F.greatest(true_class_prob, F.lit(_PROBABILITY_EPSILON))))


def _f1(true_positives: Column, errors: Column) -> Column:
    return F.coalesce(
        F.try_divide(2 * true_positives, 2 * true_positives + errors), F.lit(0.0)
    )


def compute_confusion_metrics(
    df: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix counts, accuracy and F1 at ``threshold``, plus log loss."""
    positive = F.col("positive")
    score = F.col("score")
    predicted = score >= threshold
    tp = F.count_if(predicted & positive)
    fp = F.count_if(predicted & ~positive)
    fn = F.count_if(~predicted & positive)
    tn = F.count_if(~predicted & ~positive)
    return df.groupBy(*keys).agg(
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        F.try_divide(tp + tn, F.count("*")).alias("accuracy"),
        _f1(tp, fp + fn).alias("f1_score"),
        log_loss(F.when(positive, score).otherwise(1 - score)).alias("log_loss"),
    )


def compute_ranking_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC and the best accuracy and F1 with their thresholds, in one descending pass over distinct scores.

    Tied scores share a threshold and count as half in the AUC, which is null unless both classes are present.
    If several thresholds perform equally well, the highest is returned.
    """
    counts_df = df.groupBy(*keys, "score").agg(
        F.count_if("positive").alias("hits"),
        F.count_if(~F.col("positive")).alias("misses"),
    )
    cumulative_df = with_running_aggregates(
        materialize(counts_df), keys, [F.desc("score")], sums=["hits", "misses"]
    )
    positives = F.col("hits_total")
    negatives = F.col("misses_total")
    tp = F.col("hits_before") + F.col("hits")
    fp = F.col("misses_before") + F.col("misses")

    def maximize(metric: Column) -> Column:
        return F.max(F.struct(metric.alias("figure"), "score"))

    accuracy = maximize((tp + negatives - fp) / (positives + negatives))
    f1 = maximize(_f1(tp, fp + positives - tp))
    concordant_pairs = F.sum(
        F.col("misses") * (F.col("hits_before") + F.col("hits") / 2)
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("hits").alias("positives"),
        F.sum("misses").alias("negatives"),
        F.try_divide(
            concordant_pairs, F.sum("hits").cast("double") * F.sum("misses")
        ).alias("auc_score"),
        accuracy["figure"].alias("best_accuracy"),
        accuracy["score"].alias("accuracy_threshold"),
        f1["figure"].alias("best_f1"),
        f1["score"].alias("f1_threshold"),
    )


def compute_binary_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute both the confusion and ranking metrics. Scores are rounded to nine decimals for ranking."""
    ranking_df = compute_ranking_metrics(
        df.withColumn("score", fast_round(F.col("score"), 9)), keys
    )
    return join_lookup(compute_confusion_metrics(df, keys), ranking_df, keys)


def regression_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MSE, RMSE, MAE, R squared (null for a constant target) and RMSLE (null if any value is <= -1)."""
    error = F.col("predicted") - F.col("measured")
    log_error = F.log1p("predicted") - F.log1p("measured")
    mse = F.avg(error * error)
    return df.groupBy(*keys).agg(
        F.count("*").alias("cases"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min("measured") < F.max("measured"),
            1 - F.try_divide(mse, F.var_pop("measured")),
        ).alias("r2"),
        F.when(
            F.min(F.least("predicted", "measured")) > -1,
            F.sqrt(F.avg(log_error * log_error)),
        ).alias("rmsle"),
    )

"""Z-score scaling using the population standard deviation, with per-group parameters stored in a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.numeric import finite
from millgauge.operators.groups import collect_ordered_list


def mean_and_stddev(value: Column) -> tuple[Column, Column]:
    """Return mean and stddev aggregates. A constant column yields its value and 1, so it scales to exactly 0."""
    # Merging partial aggregates across files can give a constant column a tiny nonzero stddev, so also check min == max.
    stddev = F.stddev_pop(value)
    is_constant = (F.min(value) == F.max(value)) | (stddev == 0)
    return F.when(is_constant, F.min(value)).otherwise(F.avg(value)), F.when(
        is_constant, 1.0
    ).otherwise(stddev)


def fit_scalers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fit a scaler per group: ``columns``, with the means (``centers``) and stddevs (``spreads``) of finite values."""
    stats = [mean_and_stddev(finite(name)) for name in columns]
    return df.groupBy(*keys).agg(
        F.lit(list(columns)).cast("array<string>").alias("columns"),
        F.array(*(mean for mean, _ in stats)).cast("array<double>").alias("centers"),
        F.array(*(stddev for _, stddev in stats))
        .cast("array<double>")
        .alias("spreads"),
    )


def fit_point_scalers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group ``row_count``, ``centers`` and ``spreads`` for a ``point`` array of finite or null values.

    Unlike ``fit_scalers``, this stays fast for hundreds of features and allows array lengths to differ by group.
    """
    mean, stddev = mean_and_stddev(F.col("value"))
    exploded_df = df.select(*keys, F.posexplode("point").alias("place", "value"))
    stats_df = exploded_df.groupBy(*keys, "place").agg(
        F.count("*").alias("rows"), mean.alias("center"), stddev.alias("spread")
    )
    return stats_df.groupBy(*keys).agg(
        F.max("rows").alias("row_count"),
        collect_ordered_list("center", "place").alias("centers"),
        collect_ordered_list("spread", "place").alias("spreads"),
    )


def standardize_value(value: Column, index: Column | int) -> Column:
    """Return the z-score of ``value``, using the row's ``centers`` and ``spreads`` at ``index``."""
    return (value - F.col("centers")[index]) / F.col("spreads")[index]

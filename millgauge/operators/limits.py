"""Compute lower and upper limits per measure and flag out-of-range values. Values are never clipped."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.numeric import names_where_true, present
from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.quantiles import exact_percentiles

# Automatic limits are the 5th and the 95th percentile.
LIMIT_QUANTILES = (0.05, 0.95)
LIMIT_DECIMALS = 6


def compute_percentile_limits(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentile_func: Callable[..., DataFrame] = exact_percentiles,
) -> DataFrame:
    """Compute ``value_count`` and the 5th and 95th percentile limits per group and ``measure``."""
    return percentile_func(df, keys, columns, LIMIT_QUANTILES).select(
        *keys,
        F.col("column_name").alias("measure"),
        "value_count",
        F.col("percentiles")[0].alias("min_value"),
        F.col("percentiles")[1].alias("max_value"),
    )


def compute_rounded_limits(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute percentile limits rounded to six decimals, so that a value equal to a limit reliably passes."""
    limits = (
        compute_percentile_limits(df, keys, columns)
        .filter("value_count > 0")
        .drop("value_count")
    )
    return limits.withColumns(
        {name: F.round(name, LIMIT_DECIMALS) for name in ("min_value", "max_value")}
    )


def apply_manual_overrides(
    auto_limits: DataFrame, manual_limits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Override automatic limits with manual ones where they exist, and record the origin in ``limit_source``."""
    overrides_df = manual_limits.select(
        *keys, "measure", F.struct("min_value", "max_value").alias("manual")
    )
    return join_lookup(auto_limits, overrides_df, [*keys, "measure"]).select(
        *keys,
        "measure",
        F.when(F.col("manual").isNull(), "auto")
        .otherwise("manual")
        .alias("limit_source"),
        F.coalesce("manual.min_value", "min_value").alias("min_value"),
        F.coalesce("manual.max_value", "max_value").alias("max_value"),
    )


def with_limits(
    df: DataFrame,
    limits: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add ``lows`` and ``highs`` arrays in ``columns`` order, using a single join for all measures."""

    def pivot_to_array(limit_col: str) -> Column:
        return F.array(
            *(
                F.max(F.when(F.col("measure") == name, F.col(limit_col)))
                for name in columns
            )
        )

    pivoted_df = limits.groupBy(*keys).agg(
        pivot_to_array("min_value").alias("lows"),
        pivot_to_array("max_value").alias("highs"),
    )
    return join_lookup(df, measured(pivoted_df), keys, how)


def with_violations(
    df: DataFrame, limits: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``violated_measures`` and ``is_manual_outlier``. Limits are inclusive, and null and NaN values pass."""
    out_of_range = {
        name: ~present(name).between(F.col("lows")[i], F.col("highs")[i])
        for i, name in enumerate(columns)
    }
    checked_df = with_limits(df, limits, keys, columns).withColumn(
        "violated_measures", names_where_true(out_of_range)
    )
    return checked_df.withColumn(
        "is_manual_outlier", (F.size("violated_measures") > 0).cast("int")
    ).drop("lows", "highs")


def check_values_against_limits(
    df: DataFrame, limits: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot non-missing values that have limits into ``measure``, ``observed``, the limits and any violated ``side``."""
    joined_df = with_limits(df, limits, keys, columns, "inner")
    values_df = joined_df.select(
        "*", F.posexplode(F.array(*map(present, columns))).alias("place", "observed")
    )
    index = F.col("place")
    observed = F.col("observed")
    low = F.col("lows")[index]
    high = F.col("highs")[index]
    output_cols = {
        "measure": F.lit(list(columns))[index],
        "min_value": low,
        "max_value": high,
        "side": F.when(observed < low, "low").when(observed > high, "high"),
    }
    return (
        values_df.filter(observed.isNotNull() & low.isNotNull())
        .withColumns(output_cols)
        .drop("lows", "highs", "place")
    )

"""ARIMA(p, 1, p) without a constant term for many series of any length, fitted by conditional least squares.

For fixed moving-average (MA) coefficients, the residuals are linear in the autoregressive (AR) coefficients, which
then have a closed-form solution. The MA coefficients are found by grid search, and each candidate needs only a few
sufficient statistics.

These statistics are additive across chunks of a series. The grid only includes candidates whose impulse response
decays by at least 1% per step, so a chunk that starts ``_WARMUP_POINTS`` points early gives the same residuals, to
double precision, as a single pass over the full series. Every point is used, and no task holds more than one chunk
at a time.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.operators.blocks import apply_per_row, array_sum
from millgauge.operators.groups import (
    join_lookup,
    measured,
    collect_ordered_list,
    split_by_group_size,
)
from millgauge.operators.ordering import with_position
from millgauge.session import (
    get_max_block_rows,
    materialize,
    get_compute_partition_count,
)

_MAX_ROOT_MODULUS = 0.99
_WARMUP_POINTS = 4096
_FIT_SCHEMA = "ar array<double>, ma array<double>, forecast array<double>"


class ArimaConfig(NamedTuple):
    """The model order, a bound on the AR coefficients, and the grid for each search pass.

    Each grid is a spacing and a number of steps on either side of the current best MA coefficients. The bound is
    exact for order 1 only.
    """

    order: int
    ar_bound: float
    grids: tuple[tuple[float, int], ...]


ARIMA_111 = ArimaConfig(order=1, ar_bound=0.99, grids=((0.01, 99),))
ARIMA_212 = ArimaConfig(order=2, ar_bound=np.inf, grids=((0.16, 12), (0.025, 6)))


def forecast_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    model: ArimaConfig,
    steps: int,
) -> DataFrame:
    """Fit each series and return its ``ar`` and ``ma`` coefficients and a ``forecast`` of the next ``steps`` values."""
    short_df, long_df = split_by_group_size(
        df.select(*keys, *order_by, F.col(value_column).cast("double").alias("value")),
        keys,
    )
    grouped = short_df.repartition(
        get_compute_partition_count(df.sparkSession), *keys
    ).groupBy(*keys)
    series_df = grouped.agg(
        collect_ordered_list("value", F.struct(*order_by)).alias("values")
    )
    fitted_df = apply_per_row(
        series_df,
        partial(_fit_single_chunk, model=model, steps=steps),
        ["values"],
        _FIT_SCHEMA,
        keys,
    )
    if long_df is None:
        return fitted_df
    return fitted_df.unionByName(
        _fit_chunked(_split_into_chunks(long_df, keys, order_by), keys, model, steps)
    )


def _split_into_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split each series into overlapping chunks of ordered ``values``.

    The first ``lead`` values of a chunk are warm-up only, and ``is_last`` flags the final chunk of each series.
    """
    chunk_size = max(get_max_block_rows(df.sparkSession), _WARMUP_POINTS)
    chunk_id = F.expr(f"position div {chunk_size}")
    last_chunk_id = F.expr(f"(group_rows - 1) div {chunk_size}")
    target_chunk_ids = F.sequence(
        chunk_id,
        F.least(
            F.expr(f"(position + {_WARMUP_POINTS}) div {chunk_size}"), last_chunk_id
        ),
    )
    exploded_df = with_position(df, keys, order_by).withColumn(
        "piece", F.explode(target_chunk_ids)
    )
    grouped = exploded_df.repartition(
        get_compute_partition_count(df.sparkSession), *keys, "piece"
    ).groupBy(*keys, "piece")
    return materialize(
        grouped.agg(
            collect_ordered_list("value", "position").alias("values"),
            F.count_if(chunk_id < F.col("piece")).alias("lead"),
            F.bool_or(last_chunk_id == F.col("piece")).alias("is_last"),
        )
    )


def _fit_chunked(
    chunks_df: DataFrame, keys: Sequence[str], model: ArimaConfig, steps: int
) -> DataFrame:
    fitted_df = chunks_df.filter("is_last").withColumn("ma", F.lit([0.0] * model.order))
    for grid in model.grids:
        chunk_stats_df = apply_per_row(
            join_lookup(chunks_df, measured(fitted_df.select(*keys, "ma")), keys),
            partial(_compute_chunk_stats, grid=grid),
            inputs=["values", "lead", "is_last", "ma"],
            returns="sums array<double>",
            keep=[*keys, "ma"],
        )
        totals_df = chunk_stats_df.groupBy(*keys, "ma").agg(
            array_sum("sums").alias("sums")
        )
        select_best = partial(
            _select_best_fit, grid=grid, ar_bound=model.ar_bound, steps=steps
        )
        fitted_df = apply_per_row(
            totals_df, select_best, ["sums", "ma"], _FIT_SCHEMA, keys
        )
    return fitted_df


def _fit_single_chunk(values: np.ndarray, model: ArimaConfig, steps: int):
    """Run the same grid search as ``_fit_chunked`` on a series that fits in one chunk."""
    ma = [0.0] * model.order
    for grid in model.grids:
        ar, ma, forecast = _select_best_fit(
            *_compute_chunk_stats(values, 0, True, ma, grid),
            ma,
            grid,
            model.ar_bound,
            steps,
        )
    return ar, ma, forecast


def _generate_ma_candidates(
    centre: Sequence[float], grid: tuple[float, int]
) -> np.ndarray:
    """Return MA candidates around ``centre`` whose impulse response decays fast enough, sorted by ascending L1 norm."""
    spacing, radius = grid
    offsets = (
        np.indices([2 * radius + 1] * len(centre)).reshape(len(centre), -1).T - radius
    )
    candidates = (centre + spacing * offsets).round(6)
    scaled_ma1 = candidates[:, 0] / _MAX_ROOT_MODULUS
    scaled_ma2 = candidates[:, 1:].sum(axis=1) / _MAX_ROOT_MODULUS**2
    candidates = candidates[(np.abs(scaled_ma1) <= 1 + scaled_ma2) & (scaled_ma2 <= 1)]
    return candidates[np.argsort(np.abs(candidates).sum(axis=1), kind="stable")]


def _compute_chunk_stats(
    values: np.ndarray,
    lead: int,
    is_last: bool,
    centre: Sequence[float],
    grid: tuple[float, int],
):
    """Compute each candidate's lagged cross-products of the differenced series after inverse MA filtering.

    The last chunk appends the initial state for the forecast; other chunks append zeros instead.
    """
    candidates = _generate_ma_candidates(centre, grid)
    order = len(centre)
    padding = 2 * order
    differences = np.r_[np.zeros(padding), np.diff(values)]
    filtered = _apply_inverse_ma_filter(differences, candidates)
    lags = [
        filtered[padding + max(lead - 1, 0) - lag : len(filtered) - lag]
        for lag in range(order + 1)
    ]
    products = np.stack(
        [np.einsum("tc,tc->c", a, b) for a in lags for b in lags], axis=1
    )
    forecast_state = np.r_[
        values[-1],
        differences[: -order - 1 : -1],
        filtered[: -padding - 1 : -1].T.ravel(),
    ]
    return [np.r_[products.ravel(), forecast_state * is_last]]


def _apply_inverse_ma_filter(series: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute ``y[t] = series[t] - ma[0] * y[t - 1] - ma[1] * y[t - 2] ...``, with one column per candidate.

    The series is split into about sqrt(n) blocks of sqrt(n) points. All blocks are filtered together from a zero
    initial state, along with a unit impulse. The carry-over from each block to the next is then added as scaled
    copies of the impulse response.
    """
    ma = np.ascontiguousarray(candidates.T)
    order = len(ma)
    block_size = math.isqrt(len(series)) + len(ma)
    padded = np.r_[
        1.0, np.zeros(block_size - 1), series, np.zeros(-len(series) % block_size)
    ]
    blocks = np.repeat(padded.reshape(-1, block_size, 1), len(candidates), axis=2)
    for t in range(1, block_size):
        for lag in range(1, min(t, order) + 1):
            blocks[:, t] -= ma[lag - 1] * blocks[:, t - lag]
    impulse_response, blocks = blocks[0], blocks[1:]
    for previous_block, block in pairwise(blocks):
        for t in range(order):
            carry = (ma[t:] * previous_block[: t - order - 1 : -1]).sum(axis=0)
            block[t:] -= carry * impulse_response[: block_size - t]
    return blocks.reshape(-1, len(candidates))[: len(series)]


def _select_best_fit(
    sums: np.ndarray,
    centre: Sequence[float],
    grid: tuple[float, int],
    ar_bound: float,
    steps: int,
):
    candidates = _generate_ma_candidates(centre, grid)
    order = len(centre)
    products, (level,), recent_diffs, filtered_tails = np.split(
        sums, np.cumsum([len(candidates) * (order + 1) ** 2, 1, order])
    )
    products = np.nan_to_num(products, posinf=0.0, neginf=0.0).reshape(
        len(candidates), order + 1, order + 1
    )
    ar_estimates = (
        np.linalg.pinv(products[:, 1:, 1:], 1e-13, hermitian=True) @ products[:, 1:, :1]
    )[..., 0]
    ar_estimates = ar_estimates.clip(-ar_bound, ar_bound)
    polynomials = np.column_stack([np.ones(len(ar_estimates)), -ar_estimates])
    squared_errors = np.einsum("ci,cij,cj->c", polynomials, products, polynomials)
    best_index = np.argmax(
        squared_errors <= squared_errors.min() + 1e-9 * abs(squared_errors.min())
    )

    ar, ma, recent_diffs = (
        ar_estimates[best_index].tolist(),
        candidates[best_index].tolist(),
        recent_diffs.tolist(),
    )
    residuals = np.correlate(
        filtered_tails.reshape(len(candidates), -1)[best_index], polynomials[best_index]
    ).tolist()
    forecast = []
    for _ in range(steps):
        next_diff = sum(
            coefficient * lagged
            for coefficient, lagged in zip(ar + ma, recent_diffs + residuals)
        )
        recent_diffs, residuals, level = (
            [next_diff, *recent_diffs[:-1]],
            [0.0, *residuals[:-1]],
            level + next_diff,
        )
        forecast.append(level)
    return ar, ma, forecast

"""Compare fitted ARIMA models with a sequential reference implementation run on each full series."""

from datetime import timedelta

import numpy as np
import pytest

from millgauge.models.arima import ARIMA_111, ARIMA_212, forecast_series
from millgauge.plans import forecasting
from millgauge.sources.tables import create_small_table
from tests.helpers import assert_same_rows, index_by, rows


def reference_arma_forecast(values, ar, ma, steps=0):
    """Return the sum of squared errors and the forecast. Coefficients may be arrays, to evaluate many at once."""
    diffs, residuals, sse = [0.0] * len(ar), [0.0] * len(ma), 0.0

    def predict_diff():
        return sum(coef * lagged for coef, lagged in zip([*ar, *ma], diffs + residuals))

    for diff in np.diff(values):
        residual = diff - predict_diff()
        diffs, residuals, sse = (
            [diff, *diffs[:-1]],
            [residual, *residuals[:-1]],
            sse + residual**2,
        )
    levels = [values[-1]]
    for _ in range(steps):
        diffs, residuals = [predict_diff(), *diffs[:-1]], [0.0, *residuals[:-1]]
        levels.append(levels[-1] + diffs[0])
    return sse, levels[1:]


def load_series(sql, key_col, value_col):
    source = "{{timed_readings}}"
    query = f"SELECT {key_col}, list({value_col} ORDER BY ts, reading_id) AS values, max(ts) AS last_ts FROM {source}"
    return index_by(
        key_col,
        sql(
            f"{query} WHERE ts IS NOT NULL AND isfinite({value_col}) AND {key_col} IS NOT NULL GROUP BY ALL"
        ),
    )


def test_next_failure_forecast(spark, data_dir, sql, warehouse):
    series = {
        key: row
        for key, row in load_series(sql, "sensor_id", "machine_failure").items()
        if len(row["values"]) >= 3
    }
    actual = index_by(
        "sensor_id", rows(forecasting.next_failure_forecast(spark, data_dir, warehouse))
    )
    logged = index_by("sensor_id", rows(warehouse.read("forecast_log")))
    assert actual.keys() == series.keys() == logged.keys()
    ar_grid, ma_grid = np.meshgrid(*[np.linspace(-0.99, 0.99, 150)] * 2)
    for sensor_id, row in actual.items():
        values = series[sensor_id]["values"]
        last_ts = series[sensor_id]["last_ts"]
        sse, forecast = reference_arma_forecast(values, [row["ar"]], [row["ma"]], 100)
        assert max(abs(row["ar"]), abs(row["ma"])) <= 0.99
        assert (
            sse
            <= 1.002 * reference_arma_forecast(values, [ar_grid], [ma_grid])[0].min()
        )
        minutes = next(
            (step for step, level in enumerate(forecast) if level >= 0.5), 100
        )
        expected_ts = last_ts + timedelta(minutes=minutes)
        assert (row["points"], row["last_ts"], row["interval_minutes"]) == (
            len(values),
            last_ts,
            minutes,
        )
        assert (row["crossed"], row["predicted_ts"], row["detected_from"]) == (
            minutes < 100,
            expected_ts,
            f"{expected_ts:%Y%m%d}",
        )
        assert list(logged[sensor_id].values()) == [
            sensor_id,
            len(values),
            minutes,
            f"{expected_ts:%Y%m%d}",
        ]


def test_retrain_interval(spark, data_dir, sql):
    series = load_series(sql, "upload_id", "process_temp_k")
    actual = rows(forecasting.retrain_interval(spark, data_dir))
    assert len(actual) == len(sql("SELECT DISTINCT upload_id FROM sensor_readings"))
    for row in actual:
        values = series.get(row["upload_id"], {"values": []})["values"]
        assert row["points"] == len(values)
        assert row["threshold"] == (
            pytest.approx(np.quantile(values, 0.9)) if values else None
        )
        if len(values) < 20:
            assert (row["coefficients"], row["forecast"], row["retrain_steps"]) == (
                None,
                None,
                10,
            )
            continue
        sse, forecast = reference_arma_forecast(
            values, row["coefficients"][:2], row["coefficients"][2:], 10
        )
        diffs = np.r_[0, 0, np.diff(values)]
        ols_ar = np.linalg.lstsq(np.column_stack([diffs[1:-1], diffs[:-2]]), diffs[2:])[
            0
        ]
        assert sse <= reference_arma_forecast(values, ols_ar, [0, 0])[0] * (1 + 1e-9)
        assert row["forecast"] == pytest.approx(forecast, abs=1e-9)
        assert row["retrain_steps"] == next(
            (n for n, level in enumerate(forecast, 1) if level > row["threshold"]), 10
        )


@pytest.mark.parametrize(
    "model, ar, ma", [(ARIMA_111, [0.5], [-0.98]), (ARIMA_212, [0.6, -0.4], [0.5, 0.3])]
)
def test_blockwise_fit_matches_full_series_fit(spark, request, model, ar, ma):
    ma_noise = np.convolve(
        np.random.default_rng(10).normal(size=15_000), [1, *ma], "valid"
    )
    diffs = [0.0, 0.0]
    for noise in ma_noise:
        diffs.append(noise + sum(coef * diffs[-lag] for lag, coef in enumerate(ar, 1)))
    levels = np.cumsum(diffs).tolist()
    records = [("long", *point) for point in enumerate(levels)]
    records += [("flat", step, 1.0) for step in range(5)] + [("one", 0, 2.0)]
    df = create_small_table(
        spark, records, "key string, step long, level double"
    ).repartition(3)

    full_fit = rows(forecast_series(df, ["key"], ["step"], "level", model, 4))
    request.getfixturevalue("small_blocks")
    blockwise_fit = rows(forecast_series(df, ["key"], ["step"], "level", model, 4))
    assert_same_rows(blockwise_fit, full_fit)
    fitted = index_by("key", blockwise_fit)
    assert fitted["long"]["ar"] + fitted["long"]["ma"] == pytest.approx(
        ar + ma, abs=0.04
    )
    assert fitted["long"]["forecast"] == pytest.approx(
        reference_arma_forecast(levels, fitted["long"]["ar"], fitted["long"]["ma"], 4)[
            1
        ]
    )
    assert (
        fitted["flat"]["forecast"] == [1.0] * 4
        and fitted["one"]["forecast"] == [2.0] * 4
    )

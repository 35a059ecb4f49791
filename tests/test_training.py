"""Test that trained models perform well on held-out data and remain usable after being saved."""

import itertools
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from millgauge.plans import sensor_batch, stored_uploads
from millgauge.sources.tables import read_table
from millgauge.vocabulary import CORE_MEASURES
from tests.helpers import (
    assert_same_rows,
    index_by,
    connect_duckdb,
    group_by,
    select_fields,
    rows,
    write_tables,
)

USABLE_READINGS_FILTER = (
    f"isfinite({' + '.join(CORE_MEASURES)}) AND machine_failure IN (0, 1)"
)


def entropy(labels):
    probabilities = np.unique(labels, return_counts=True)[1] / len(labels)
    return -(probabilities * np.log(probabilities)).sum()


def assert_optimal(features, labels, weights, objective):
    """Assert that the weights minimize the ridge objective. It is strictly convex, so a zero gradient suffices."""
    stddevs = np.where(
        np.nanmax(features, axis=0) > np.nanmin(features, axis=0),
        np.nanstd(features, axis=0),
        np.inf,
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(features)),
            np.nan_to_num((features - np.nanmean(features, axis=0)) / stddevs),
        ]
    )
    margins = design_matrix @ weights
    ridge = 0.0005 * np.r_[0, weights[1:]]
    assert (1 / (1 + np.exp(-margins)) - labels) @ design_matrix / len(
        labels
    ) + 2 * ridge == pytest.approx(0, abs=1e-8)
    assert objective == pytest.approx(
        (np.logaddexp(0, margins) - labels * margins).mean() + ridge @ weights,
        abs=1e-10,
    )


UPLOAD_KPIS_SQL = """
WITH sparse AS (
    SELECT upload_id, list(measure ORDER BY place) AS names
    FROM (SELECT upload_id, place, measure FROM {{reading_cells}} GROUP BY ALL HAVING avg((given IS NULL)::INT) > 0.5)
    GROUP BY upload_id
), repairs AS (
    SELECT upload_id, avg(minutes) AS minutes
    FROM (SELECT DISTINCT upload_id, sensor_id FROM sensor_readings) JOIN {{timed_repairs}} USING (sensor_id)
    GROUP BY upload_id
)
SELECT upload_id, coalesce(names, []) AS dropped_columns, count(*) AS prod_count,
       coalesce(avg(torque_nm) FILTER (isfinite(torque_nm)), 0) AS avg_value,
       avg((coalesce(machine_failure, 0) = 0)::INT) AS first_time_pass_rate, coalesce(minutes, 0) AS mttr_minutes,
       least(count(*) FILTER (machine_failure = 0), count(*) FILTER (machine_failure = 1)) >= 10 AS trained
FROM sensor_readings LEFT JOIN sparse USING (upload_id) LEFT JOIN repairs USING (upload_id)
GROUP BY upload_id, names, minutes
"""


def test_sensor_batch_job_end_to_end(spark, data_dir, sql, warehouse):
    actual = rows(sensor_batch.sensor_batch_job(spark, data_dir, warehouse))
    expected = sql(UPLOAD_KPIS_SQL)
    assert_same_rows(select_fields(actual, *expected[0]), expected)
    trained = group_by("trained", actual)[True]
    untrained = group_by("trained", actual)[False]
    assert {(row["auc_score"], row["alarm_count"]) for row in untrained} == {(None, 0)}
    assert np.mean([row["auc_score"] for row in trained]) > 0.8
    assert all(
        row["q_cost"] == 5.5 * row["alarm_count"] < 5.5 * row["prod_count"]
        for row in trained
    )
    reading_count = sum(row["prod_count"] for row in actual)
    expected_counts = {
        "uploads": len(actual),
        "upload_limits": 9 * len(actual),
        "upload_scalers": len(actual),
    }
    expected_counts |= {
        "model_registry": len(trained),
        "upload_failure_models": len(trained),
    }
    expected_counts |= {
        "stored_readings": reading_count,
        "production_log": reading_count,
        "repairs": len(sql("FROM repair_log")),
    }
    assert {
        table: warehouse.read(table).count() for table in expected_counts
    } == expected_counts
    assert warehouse.read("upload_failure_models_leaderboard").count() == 6 * len(
        trained
    )
    assert warehouse.read("upload_failure_models_importances").filter(
        "scaled_importance = 1"
    ).count() == len(trained)
    assert 0 < warehouse.read("upload_forecast_log").count() <= len(trained)


def test_sensor_batch_job_continues_after_forecast_error(
    spark, tiny_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(sensor_batch, "forecast_failures", lambda *_: 1 / 0)
    assert sensor_batch.sensor_batch_job(spark, tiny_dir, warehouse).count() > 0
    assert not warehouse.exists("upload_forecast_log")
    assert "ZeroDivisionError" in warehouse.read("skipped_steps").first().error


def test_csv_model_trains_on_file_columns_and_saved_target(
    spark, tiny_dir, tmp_path, warehouse
):
    rng = np.random.default_rng(4)
    modified_at = datetime(2025, 5, 1)
    lines = [
        f"{i},{torque:.3f},note,{coolant:.3f},{int(coolant > 0.5)},{i % 2}"
        for i, (torque, coolant) in enumerate(rng.random((200, 2)))
    ]
    content = "\n".join(
        ["UDI,Torque [Nm],Note,Coolant [l/min],Leak,Machine failure", *lines]
    )
    request = {
        "file_type": "sensor_csv",
        "company_id": "plant",
        "binary_target_column": "Machine failure",
    }
    input_dir = write_tables(
        tmp_path,
        tiny_dir,
        csv_files=[
            {"path": f"{upload_id}.csv", "modified_at": modified_at, "content": content}
            for upload_id in (1, 2)
        ],
        upload_requests=[
            request | {"upload_id": upload_id, "file_key": f"{upload_id}.csv"}
            for upload_id in (1, 2)
        ],
        dataset_settings=[
            {
                "setting_id": 1,
                "file_key": "1.csv",
                "kind": "target",
                "entries": ["Leak"],
            }
        ],
    )
    actual = index_by(
        "upload_id", rows(stored_uploads.csv_model_job(spark, input_dir, warehouse))
    )
    assert (actual["1"]["target"], actual["1"]["input_columns"]) == (
        "Leak",
        ["torque_nm", "Coolant [l/min]"],
    )
    assert actual["1"]["auc_score"] > 0.95 and any(
        "sensor_1" in name for name in actual["1"]["derived_features"]
    )
    assert (actual["2"]["target"], actual["2"]["row_count"]) == (
        "machine_failure",
        200,
    ) and actual["2"]["auc_score"] < 0.8
    registry_df = warehouse.read("model_registry").select(
        "trained_on_upload_id", "company_id", "target"
    )
    assert sorted(registry_df.collect()) == [
        (1, "plant", "Leak"),
        (2, "plant", "machine_failure"),
    ]

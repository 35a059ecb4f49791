"""Test jobs on empty tables and on tables with many nulls and duplicate rows."""

import json
import math
import random

import pytest

from millgauge.catalog import discover_jobs
from millgauge.plans.ingest import pack_sensor_rows
from millgauge.statements import load_statements
from millgauge.vocabulary import MEASURES
from tests.helpers import (
    assert_same_rows,
    index_by,
    connect_duckdb,
    run_jobs,
    rows,
    write_tables,
)

# Non-nullable columns per table. The ID column, if there is one, comes first.
REQUIRED_COLUMNS = {
    "upload_requests": ["upload_id", "file_key", "file_type", "created_at"],
    "sensor_readings": ["reading_id", "upload_id"],
    "sensor_feed": ["message_id", "upload_id", "created_at"],
    "production_log": ["product_id", "ts"],
    "repair_log": [],
    "sensor_predictions": ["prediction_id", "upload_id"],
    "station_measurements": ["unit_id"],
    "dataset_settings": [
        "setting_id",
        "file_key",
        "kind",
        "saved_at",
        "entries",
        "bounds",
    ],
    "csv_files": ["path", "modified_at", "content"],
    "image_files": ["image_id", "path", "modified_at", "content"],
    "image_scores": ["result_id", "image_path", "writer", "tested_at"],
}
TABLES_WITH_EXACT_DUPLICATES = ["sensor_feed", "production_log", "repair_log"]
TABLES_DUPLICATED_WITH_NEW_IDS = [
    "sensor_readings",
    "sensor_predictions",
    "dataset_settings",
    "image_scores",
]


@pytest.fixture(scope="module")
def odd_dir(tiny_dir, tmp_path_factory):
    sql = connect_duckdb(tiny_dir)
    rng = random.Random(12)
    tables = {"model_registry": sql("FROM model_registry")}
    for name, required_cols in REQUIRED_COLUMNS.items():
        tables[name] = records = [
            {
                column: value
                for column, value in record.items()
                if column in required_cols or rng.random() > 0.1
            }
            for record in sql(f"SELECT DISTINCT * FROM {name} ORDER BY ALL")
        ]
        duplicates = rng.choices(records[:3], k=len(records) // 2)
        if name in TABLES_WITH_EXACT_DUPLICATES:
            records += duplicates
        if name in TABLES_DUPLICATED_WITH_NEW_IDS:
            records += [
                record | {required_cols[0]: 10**9 + i}
                for i, record in enumerate(duplicates)
            ]
        rng.shuffle(records)
    return write_tables(tmp_path_factory.mktemp("odd"), tiny_dir, **tables)


@pytest.fixture(scope="module")
def odd_outcomes(spark, odd_dir):
    return run_jobs(spark, odd_dir, load_statements())


@pytest.fixture(scope="module")
def empty_outcomes(spark, tiny_dir, tmp_path_factory):
    tables = {name: [] for name in REQUIRED_COLUMNS} | {
        "model_registry": connect_duckdb(tiny_dir)("FROM model_registry")
    }
    return run_jobs(
        spark,
        write_tables(tmp_path_factory.mktemp("empty"), tiny_dir, **tables),
        discover_jobs(),
    )


@pytest.mark.parametrize("name", sorted(load_statements()))
def test_job_matches_reference_sql_with_nulls_and_duplicates(
    odd_outcomes, odd_dir, name
):
    assert_same_rows(
        odd_outcomes[name].result(), connect_duckdb(odd_dir)(load_statements()[name])
    )


def test_json_features_round_trip_raw_values(spark, odd_dir):
    packed_rows = index_by("reading_id", rows(pack_sensor_rows(spark, odd_dir)))
    readings = connect_duckdb(odd_dir)("FROM {{timed_readings}}")
    assert len(packed_rows) == len(readings)
    for reading in readings:
        row = packed_rows[reading["reading_id"]]
        measures = {
            name: reading[name] if math.isfinite(reading[name] or 0) else None
            for name in MEASURES
        }
        text_fields = {
            name: reading[name]
            for name in ("sensor_id", "udi", "product_id", "product_type")
        }
        assert json.loads(row["features"]) == text_fields | measures and row[
            "stored_measures"
        ] == list(measures.values())
        assert (row["upload_id"], row["ts"]) == (reading["upload_id"], reading["ts"])

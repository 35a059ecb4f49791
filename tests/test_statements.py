"""Compare every job that can be expressed in SQL with its reference query."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millgauge.catalog import discover_jobs
from millgauge.statements import load_statements
from tests.helpers import assert_same_rows, connect_duckdb, run_jobs, rows

JOBS_THAT_SPLIT_GROUPS = [
    "best_threshold_metrics",
    "coerce_timestamps",
    "knn_impute",
    "production_log_append",
    "roc_auc",
    "sensor_limits",
    "violation_counts",
]


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    return run_jobs(spark, data_dir, load_statements())


@pytest.mark.parametrize("name", sorted(load_statements()))
def test_job_matches_reference_sql(outcomes, sql, name):
    expected = sql(load_statements()[name])
    assert expected
    assert_same_rows(outcomes[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_GROUPS)
def test_splitting_large_groups_preserves_results(
    spark, data_dir, sql, small_blocks, name
):
    assert_same_rows(
        rows(discover_jobs()[name](spark, data_dir)), sql(load_statements()[name])
    )


def write_interleaved_files(tables, output_dir):
    """Write each table as four Parquet files, distributing rows round-robin."""
    for name, table in tables.items():
        (output_dir / name).mkdir()
        for part in range(4):
            pq.write_table(table[part::4], output_dir / name / f"{part}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outcomes_from_four_files(spark, data_dir, tmp_path_factory):
    tables = {
        path.name: pq.read_table(path) for path in Path(data_dir).glob("*.parquet")
    }
    return run_jobs(
        spark,
        write_interleaved_files(tables, tmp_path_factory.mktemp("dealt")),
        load_statements(),
    )


@pytest.mark.parametrize("name", sorted(load_statements()))
def test_results_are_independent_of_input_file_count(
    outcomes, outcomes_from_four_files, name
):
    assert_same_rows(outcomes_from_four_files[name].result(), outcomes[name].result())


@pytest.mark.parametrize(
    "name, torque",
    [
        ("standardize", 30.3),
        ("apply_scaler", 41.7),
        ("prepare_training_table", 30.3),
        ("regression_metrics", 30.3),
    ],
)
def test_constant_column_is_detected_across_files(
    spark, data_dir, tmp_path, name, torque
):
    tables = {
        path.name: pq.read_table(path)
        for path in Path(data_dir).glob("sensor_*.parquet")
    }
    readings = tables["sensor_readings.parquet"]
    column_index = readings.schema.get_field_index("torque_nm")
    constant_column = pa.repeat(torque, len(readings))
    tables["sensor_readings.parquet"] = readings.set_column(
        column_index, "torque_nm", constant_column
    )
    input_dir = write_interleaved_files(tables, tmp_path)
    assert_same_rows(
        rows(discover_jobs()[name](spark, input_dir)),
        connect_duckdb(input_dir)(load_statements()[name]),
    )

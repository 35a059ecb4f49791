"""Tests for warehouse table consistency after job failures and reruns."""

from datetime import datetime
from pathlib import Path

import pytest

from millgauge import session
from millgauge.catalog import discover_jobs
from millgauge.plans import csv_ingest, dashboard, ingest, results, stored_tables
from millgauge.sources.filesystem import glob_paths
from millgauge.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    group_by,
    rows,
    run_in_threads,
    write_tables,
)

JOBS_THAT_ADD_ROWS = [
    "append_results",
    "attach_predictions",
    "csv_upload_ingest_job",
    "dashboard_metrics",
    "dataset_settings_upsert",
    "explain_sensor_predictions",
    "image_inspection_job",
    "image_upload_ingest_job",
    "next_failure_forecast",
    "pack_sensor_rows",
    "pack_targets",
    "production_log_append",
    "register_uploads",
    "route_images",
    "score_sensor_rows",
    "sensor_batch_job",
    "untimed_sensor_load_job",
    "upload_image_training_job",
]


def get_table_row_counts(warehouse):
    return {
        table.name: warehouse.read(table.name).count()
        for table in Path(warehouse.root).iterdir()
    }


@pytest.fixture(scope="module")
def two_runs(spark, tiny_dir, tmp_path_factory):
    """Run each job twice, capturing its output rows and table row counts after each run."""
    root = tmp_path_factory.mktemp("reruns")

    def run_twice(job_name):
        warehouse = Warehouse(spark, str(root / job_name))
        return [
            (
                rows(discover_jobs()[job_name](spark, tiny_dir, warehouse)),
                get_table_row_counts(warehouse),
            )
            for _ in range(2)
        ]

    return run_in_threads(run_twice, reversed(JOBS_THAT_ADD_ROWS))


@pytest.mark.parametrize("name", JOBS_THAT_ADD_ROWS)
def test_job_rerun_is_idempotent(two_runs, name):
    (first_rows, first_counts), (second_rows, second_counts) = two_runs[name].result()
    assert_same_rows(second_rows, first_rows)
    assert first_rows and second_counts == first_counts


@pytest.mark.parametrize(
    "name", ["pack_sensor_rows", "pack_targets", "production_log_append"]
)
def test_rerun_after_partial_upload_stores_all_rows(
    spark, tiny_dir, tmp_path, warehouse, name
):
    sql = connect_duckdb(tiny_dir)
    job = discover_jobs()[name]
    partial_readings = sql(
        "FROM sensor_readings QUALIFY ntile(2) OVER (PARTITION BY upload_id ORDER BY reading_id) = 1"
    )
    job(
        spark,
        write_tables(
            tmp_path, tiny_dir, sensor_readings=partial_readings, production_log=[]
        ),
        warehouse,
    )
    assert_same_rows(rows(job(spark, tiny_dir, warehouse)), rows(job(spark, tiny_dir)))


def test_second_batch_preserves_first_batch_rows(
    spark, data_dir, sql, tmp_path, warehouse
):
    tables = [
        "upload_limits",
        "upload_scalers",
        "feature_lineage",
        "model_registry",
        "upload_kpis",
    ]
    first_snapshot = None
    for parity in (0, 1):
        input_tables = {
            name: sql(f"FROM {name}")
            for name in ("upload_requests", "dataset_settings", "repair_log")
        }
        readings = sql(f"FROM sensor_readings WHERE upload_id % 2 = {parity}")
        batch_dir = write_tables(
            tmp_path / f"batch{parity}",
            data_dir,
            sensor_readings=readings,
            **input_tables,
        )
        output_rows = rows(
            discover_jobs()["sensor_batch_job"](spark, batch_dir, warehouse)
        )
        assert sorted(row["upload_id"] for row in output_rows) == sorted(
            group_by("upload_id", readings)
        )
        snapshot = {table: rows(warehouse.read(table)) for table in tables}
        first_snapshot = first_snapshot or snapshot
    for table in tables:
        assert 0 < len(first_snapshot[table]) < len(snapshot[table]) and set(
            map(repr, first_snapshot[table])
        ) < set(map(repr, snapshot[table]))
    assert any(row["company_id"] for row in snapshot["model_registry"])


def test_streaming_after_batch_does_not_duplicate_images(spark, tiny_dir, warehouse):
    job_names = [
        "image_inspection_job",
        "stream_image_ingest",
        "stream_image_scoring",
        "append_results",
    ]
    for job_name in job_names:
        assert_same_rows(
            rows(discover_jobs()[job_name](spark, tiny_dir, warehouse)),
            rows(discover_jobs()[job_name](spark, tiny_dir)),
        )
    for table in (
        stored_tables.IMAGES_TABLE,
        results.IMAGE_PREDICTIONS_TABLE,
        results.RESULT_LOG_TABLE,
        results.SORTED_PHOTOS_TABLE,
    ):
        image_counts_df = (
            warehouse.read(table)
            .filter("image_id IS NOT NULL")
            .groupBy("image_id")
            .count()
        )
        assert {row["count"] for row in image_counts_df.collect()} == {
            2 if table == results.SORTED_PHOTOS_TABLE else 1
        }


def test_append_poll_bounds_number_of_directories_read(spark, warehouse, monkeypatch):
    monkeypatch.setattr("millgauge.sources.warehouse._POLLS_PER_FOLDER", 3)
    warehouse.append(
        "numbers",
        spark.range(-1, 0).selectExpr("id", "id % 2 AS odd"),
        "batch",
        ["odd"],
    )
    for batch_id in range(29):
        batch_df = spark.range(batch_id, batch_id + (batch_id != 4), 1, 1).selectExpr(
            "id", "id % 2 AS odd"
        )
        for _ in range(1 + (batch_id % 9 == 8)):
            warehouse.append_poll("numbers", batch_df, "counter", batch_id, ["odd"])
        load_dirs = {
            Path(file).parents[1]
            for file in warehouse.read("numbers", batch_df.schema).inputFiles()
        }
        assert len(load_dirs) <= 7
    assert len(load_dirs) == 4
    assert sorted(row.id for row in warehouse.read("numbers").collect()) == [
        n for n in range(-1, 29) if n != 4
    ]


def test_preview_returns_first_stored_records(spark, tiny_dir):
    loaded_df = csv_ingest.csv_upload_ingest_job(spark, tiny_dir).filter("row_no < 5")
    expected_df = loaded_df.selectExpr(
        "string(upload_id)", "row_no AS row_id", "machine_failure", "failure_modes"
    )
    assert_same_rows(
        rows(
            discover_jobs()["preview_stored_uploads"](spark, tiny_dir).select(
                *expected_df.columns
            )
        ),
        rows(expected_df),
    )


def test_empty_machine_id_is_distinct_from_null(warehouse, tmp_path):
    (tmp_path / "repairs.csv").write_text(
        'id,failed,resolved,origin\n"",2025-05-01 08:00:00,,a\n,,,b\n'
    )
    loaded_rows = ingest.load_repair_files(
        [str(tmp_path / "repairs.csv")], warehouse
    ).collect()
    assert {(row.sensor_id, row.failure_timestamp) for row in loaded_rows} == {
        ("", datetime(2025, 5, 1, 8)),
        (None, None),
    }


def test_upload_is_not_visible_until_committed(spark, tiny_dir, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stored_tables, "save_uploads", lambda *_: 1 / 0)
        csv_ingest.csv_upload_ingest_job(spark, tiny_dir, warehouse)
    assert warehouse.exists(stored_tables.READINGS_TABLE)
    assert (
        stored_tables.read_committed_rows(
            warehouse, stored_tables.READINGS_TABLE
        ).count()
        == 0
    )
    record_count = csv_ingest.csv_upload_ingest_job(spark, tiny_dir, warehouse).count()
    assert (
        stored_tables.read_committed_rows(
            warehouse, stored_tables.READINGS_TABLE
        ).count()
        == record_count
        > 0
    )


def test_failed_writes_leave_table_unchanged(spark, warehouse):
    failing_df = spark.range(10, 20, 1, 4).selectExpr(
        "if(id < 19, id, raise_error('stop')) AS id"
    )
    warehouse.replace("numbers", spark.range(3))
    for write, *args in [
        (warehouse.replace,),
        (warehouse.merge, ["id"]),
        (warehouse.append, "second"),
    ]:
        with pytest.raises(Exception, match="stop"):
            write("numbers", failing_df, *args)
    assert warehouse.read("numbers").count() == 3
    warehouse.append("numbers", spark.range(3, 5), "second")
    assert warehouse.read("numbers").count() == 5


def test_append_is_idempotent_after_table_overwrite(spark, warehouse):
    warehouse.append("numbers", spark.range(3), "first")
    warehouse.replace("numbers", warehouse.read("numbers"))
    warehouse.append("numbers", spark.range(3), "first")
    assert warehouse.read("numbers").count() == 3


def test_reading_missing_tables_and_models(warehouse):
    assert warehouse.read("absent", "id long").count() == 0
    for read in (warehouse.read, warehouse.load_model):
        with pytest.raises(FileNotFoundError):
            read("absent")


def test_dashboard_retains_earlier_snapshots(spark, tiny_dir, warehouse):
    row_counts = [
        dashboard.dashboard_metrics(
            spark, tiny_dir, warehouse, datetime(2025, 7, day)
        ).count()
        for day in (1, 2)
    ]
    assert warehouse.read("dashboard").count() == sum(row_counts) == 2 * row_counts[0]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        Warehouse.scratch(spark).root.startswith(checkpoint_dir)
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = session.stored(spark.range(3))
    output_dir = session.create_scratch_folder(spark)
    with session.scratch_scope():
        scoped_df = session.stored(outer_df)
        scoped_files = scoped_df.inputFiles()
        result_df = session.stored(scoped_df, output_dir)
    assert scoped_files and not any(glob_paths(spark, file) for file in scoped_files)
    assert outer_df.count() == result_df.count() == 3


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)

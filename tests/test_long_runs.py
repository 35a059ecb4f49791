"""Test incremental runs on a persistent warehouse: polls and batches process only new data and update the results."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millgauge.catalog import discover_jobs
from millgauge.models import registry
from millgauge.operators.groups import measured
from millgauge.plans.results import (
    IMAGE_PREDICTIONS_TABLE,
    RESULT_LOG_TABLE,
    SORTED_PHOTOS_PARTITION_COLUMNS,
    SORTED_PHOTOS_TABLE,
)
from millgauge.plans.stored_tables import IMAGES_TABLE, REJECTED_FILES_TABLE
from millgauge.sources.tables import read_table, create_small_table, stream_table
from millgauge.streaming import cameras, live_feed
from millgauge.streaming.polling import Poll
from tests.helpers import (
    index_by,
    connect_duckdb,
    group_by,
    select_fields,
    rows,
    write_tables,
)


@pytest.fixture
def camera(tiny_dir, tmp_path):
    """Return an input directory and a function that adds copies of one photo to it under the given image IDs."""
    sql = connect_duckdb(tiny_dir)
    (photo,) = sql(
        "SELECT content FROM image_files WHERE hex(content) LIKE '%49454E44AE426082' LIMIT 1"
    )
    input_dir = write_tables(
        tmp_path / "input", tiny_dir, model_registry=sql("FROM model_registry")
    )
    landing_dir = Path(input_dir, "image_files.parquet")
    landing_dir.mkdir()

    def add_photos(*image_ids):
        files = [
            photo | {"image_id": image_id, "path": f"input/{image_id}.png"}
            for image_id in image_ids
        ]
        staged_table = pq.read_table(
            f"{write_tables(tmp_path / 'staged', tiny_dir, image_files=files)}/image_files.parquet"
        )
        pq.write_table(
            staged_table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )

    return input_dir, add_photos


def count_rows_scanned(df):
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def count_rows_written(warehouse, table_name):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root, table_name).glob("**/*.parquet")
    )


def test_rows_scanned_per_poll_do_not_grow_with_history(
    spark, camera, warehouse, monkeypatch
):
    (input_dir, add_photos), scan_counts = camera, []

    def spy_measured(lookup_df):
        scan_counts.append(count_rows_scanned(lookup_df))
        return measured(lookup_df)

    monkeypatch.setattr("millgauge.streaming.polling.measured", spy_measured)
    monkeypatch.setattr("millgauge.sources.warehouse._POLLS_PER_FOLDER", 2)
    for poll, history_size in enumerate([3_000, 300_000]):
        # Hash the IDs, as watched folders do, so that min/max statistics cannot be used to skip files.
        history_df = spark.range(history_size).selectExpr(
            f"xxhash64(id, {poll}) image_id", "'camera_ingest-0' upload_id"
        )
        for table_name in (
            IMAGES_TABLE,
            REJECTED_FILES_TABLE,
            RESULT_LOG_TABLE,
            IMAGE_PREDICTIONS_TABLE,
        ):
            warehouse.append_poll(table_name, history_df, "earlier", poll)
        sorted_photos_df = history_df.withColumns(
            dict.fromkeys(SORTED_PHOTOS_PARTITION_COLUMNS, F.lit("x"))
        )
        warehouse.append(
            SORTED_PHOTOS_TABLE,
            sorted_photos_df,
            f"batch{poll}",
            SORTED_PHOTOS_PARTITION_COLUMNS,
        )
        add_photos(*range(20 * poll, 20 * poll + 20))
        assert (
            discover_jobs()["stream_image_scoring"](spark, input_dir, warehouse)
            .filter("p_ok >= 0")
            .count()
            == 20 * poll + 20
        )
    assert len(scan_counts) == 11 and sum(scan_counts) == 0

    add_photos(3, 40)
    assert (
        discover_jobs()["stream_image_scoring"](spark, input_dir, warehouse)
        .filter("p_ok >= 0")
        .count()
        == 41
    )
    assert (
        0 < sum(scan_counts) <= 200
        and count_rows_written(warehouse, f"{SORTED_PHOTOS_TABLE}/polls") == 2 * 41
    )


def test_new_model_applies_to_next_poll_but_not_replayed_poll(
    spark, camera, warehouse, monkeypatch
):
    (input_dir, add_photos), job = camera, discover_jobs()["stream_image_scoring"]
    registry_df = read_table(spark, input_dir, "model_registry")
    old_model = registry.get_serving_image_model(registry_df)
    add_photos(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Poll, "narrowed_to", lambda *_: 1 / 0)
        job(spark, input_dir, warehouse)
    parameter_cols = registry.build_image_parameter_columns(
        old_model._replace(weights=-old_model.weights)
    )
    new_model_df = create_small_table(
        spark, [("opposite",)], "run_id string"
    ).withColumns(parameter_cols)
    registry.register_models(
        warehouse,
        new_model_df,
        "opposite",
        "image",
        "image_ok",
        datetime(2000, 1, 1),
        registry_df,
    )
    (new_model_id,) = new_model_df.select(registry.model_id()).first()
    add_photos(2)

    predictions = index_by("image_id", rows(job(spark, input_dir, warehouse)))
    assert (predictions[1]["model_id"], predictions[2]["model_id"]) == (
        old_model.model_id,
        new_model_id,
    )
    assert predictions[1]["p_ok"] != predictions[2]["p_ok"]
    model_id_by_poll = dict(
        warehouse.read(cameras.POLL_MODELS).select("poll", "model_id").collect()
    )
    assert model_id_by_poll == {0: old_model.model_id, 1: new_model_id}
    assert (
        warehouse.read(SORTED_PHOTOS_TABLE)
        .filter("kind = 'gradcam'")
        .select("content")
        .distinct()
        .count()
        == 2
    )


def test_sensor_trend_keeps_only_deduplication_state(spark, tiny_dir, warehouse):
    query = live_feed.start_sensor_trend(
        stream_table(spark, tiny_dir, "sensor_feed"), warehouse, every=None
    )
    query.awaitTermination()
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["dedupe"]
    assert (
        live_feed.sensor_trend(warehouse)
        .select(F.to_date("period_start"))
        .distinct()
        .count()
        > 1
    )


def test_upsert_is_atomic_and_replaces_only_given_keys(spark, warehouse):
    def upsert(records, *deleted_keys):
        updates_df = create_small_table(spark, records, "key int, value string")
        warehouse.upsert(
            "facts",
            updates_df,
            updates_df.select("key").union(
                create_small_table(spark, zip(deleted_keys), "key int")
            ),
        )
        return set(warehouse.read("facts").collect())

    upsert([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")])
    assert upsert([(1, "f"), (None, "g")], 2) == {(1, "f"), (None, "g"), (3, "e")}
    failing_df = spark.range(1).selectExpr(
        "3 AS key", "string(raise_error('stop')) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.upsert("facts", failing_df, failing_df.select("key"))
    assert upsert([]) == {(1, "f"), (None, "g"), (3, "e")}
    assert upsert([(2, "h")], 1) == {(2, "h"), (None, "g"), (3, "e")}


def test_second_feature_batch_does_not_rewrite_first_batch(
    spark, tiny_dir, tmp_path, warehouse
):
    sql, lineage_count = connect_duckdb(tiny_dir), 0
    base_tables = {
        name: sql(f"FROM {name}") for name in ("upload_requests", "dataset_settings")
    }
    for parity in (0, 1):
        readings = sql(f"FROM sensor_readings WHERE upload_id % 2 = {parity}")
        input_dir = write_tables(
            tmp_path / str(parity), tiny_dir, sensor_readings=readings, **base_tables
        )
        uploads, features = group_by("upload_id", readings), rows(
            discover_jobs()["engineer_features"](spark, input_dir, warehouse)
        )
        lineage_count += sum(row["upload_id"] in uploads for row in features)
    for table_name, expected_count in {
        "engineered_readings": len(sql("FROM sensor_readings")),
        "feature_lineage": lineage_count,
    }.items():
        assert warehouse.read(table_name).count() == expected_count
        assert count_rows_written(warehouse, table_name) == expected_count + len(
            uploads
        )


@pytest.fixture
def shorter_uploads(tiny_dir, tmp_path):
    sql = connect_duckdb(tiny_dir)
    table_names = (
        "upload_requests",
        "dataset_settings",
        "repair_log",
        "model_registry",
    )
    readings = sql(
        "FROM sensor_readings QUALIFY ntile(4) OVER (PARTITION BY upload_id ORDER BY reading_id) < 4"
    )
    return write_tables(
        tmp_path,
        tiny_dir,
        sensor_readings=readings,
        **{name: sql(f"FROM {name}") for name in table_names},
    )


def test_appended_readings_refresh_kpis_and_retrain_models_with_matching_lineage(
    spark, tiny_dir, shorter_uploads, warehouse
):
    trained_count = 0
    for input_dir in (shorter_uploads, tiny_dir):
        actual = rows(discover_jobs()["sensor_batch_job"](spark, input_dir, warehouse))
        assert (
            sum(row["prod_count"] for row in actual)
            == read_table(spark, input_dir, "sensor_readings").count()
        )
        trained_count += sum(row["trained"] for row in actual)
    lineage = group_by("run_id", rows(warehouse.read("feature_lineage")))
    registered_runs_df = warehouse.read(registry.REGISTRY_TABLE).select("run_id")
    models = rows(
        warehouse.read("upload_failure_models").join(registered_runs_df, "run_id")
    )
    assert len(models) == trained_count > len(group_by("upload_id", models))
    for model in models:
        logged_features = sorted(
            select_fields(lineage[model["run_id"]], "feature_name", "formula"),
            key=lambda row: row["feature_name"],
        )
        assert (model["features"] or []) == logged_features and len(
            model["coefficients"]
        ) == 9 + len(logged_features)

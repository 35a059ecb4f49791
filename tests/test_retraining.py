"""Test training and registering models, then serving or explaining the persisted versions."""

import json
from datetime import datetime

import numpy as np
import pytest

from millgauge.models import registry
from millgauge.plans import company_models, inspection, photo_models, tree_explanations
from millgauge.plans.scoring import READING_ATTRIBUTIONS_TABLE
from millgauge.plans.stored_tables import REJECTED_FILES_TABLE
from millgauge.sources.tables import read_table
from millgauge.vocabulary import CORE_MEASURES, MEASURES
from tests.helpers import (
    assert_same_rows,
    pairwise_auc,
    index_by,
    connect_duckdb,
    group_by,
    to_matrix,
    select_fields,
    rows,
    write_tables,
)

OWNED_READINGS_SQL = f"""
SELECT *, coalesce(isfinite({" + ".join(CORE_MEASURES)}), false) AS complete, created_at < '2025-06-01' AS earlier
FROM sensor_readings JOIN upload_requests USING (upload_id)
"""
MINUTES_TO_FAILURE_SQL = """
WITH timed AS (FROM {{timed_readings}} WHERE ts IS NOT NULL AND sensor_id IS NOT NULL),
pairs AS (
    SELECT a.reading_id, b.machine_failure, (epoch_us(b.ts) - epoch_us(a.ts)) / 6e7 AS minutes
    FROM timed a JOIN timed b USING (upload_id, sensor_id))
SELECT reading_id, coalesce(min(least(minutes, 100)) FILTER (machine_failure = 1 AND minutes > 0),
                            max(100::DOUBLE) FILTER (machine_failure = 0 AND minutes >= 100)) AS actual_minutes
FROM pairs GROUP BY reading_id
"""


def get_active_model_row(sql, target):
    return sql(
        f"FROM model_registry WHERE is_active AND target = '{target}' ORDER BY created_at, model_id"
    )[-1]


def get_new_registry_rows(warehouse, sql):
    """Return the rows added to the registry, asserting that the original rows are unchanged."""
    original_rows = sql("FROM model_registry")
    rows_by_id = index_by("model_id", rows(warehouse.read(registry.REGISTRY_TABLE)))
    assert (
        select_fields(
            [rows_by_id.pop(row["model_id"]) for row in original_rows],
            *original_rows[0],
        )
        == original_rows
    )
    return list(rows_by_id.values())


def test_each_company_is_served_by_its_own_model_or_the_fallback(
    spark, data_dir, sql, tmp_path, warehouse
):
    actual = index_by(
        "reading_id",
        rows(company_models.sensor_retrain_and_serve_job(spark, data_dir, warehouse)),
    )
    readings = [row | actual[row["reading_id"]] for row in sql(OWNED_READINGS_SQL)]
    models_by_company = index_by("company_id", get_new_registry_rows(warehouse, sql))
    fallback = get_active_model_row(sql, "machine_failure")
    untrained = index_by("company_id", rows(warehouse.read(company_models.UNTRAINED)))
    for company_id, company_readings in group_by("company_id", readings).items():
        train_labels = [
            row["machine_failure"]
            for row in company_readings
            if row["earlier"] and row["complete"]
        ]
        assert (company_id in models_by_company) == (
            company_id is not None
            and min(train_labels.count(0), train_labels.count(1)) >= 10
        )
        assert (company_id in untrained) == (
            company_id is not None and company_id not in models_by_company
        )
        expected = (
            models_by_company.get(company_id, fallback)["model_id"],
            company_id in models_by_company,
        )
        assert {(row["model_id"], row["retrained"]) for row in company_readings} == {
            expected
        }
    complete = group_by("complete", readings)[True]
    incomplete = group_by("complete", readings)[False]
    assert {
        (row["failure_score"], row["predicted_failure"], row["anomaly_score"])
        for row in incomplete
    } == {(None,) * 3}
    for row in group_by("retrained", complete)[False]:
        terms = [
            term["weight"] * (row[term["measure"]] - term["center"]) / term["spread"]
            for term in fallback["terms"]
        ]
        assert row["failure_score"] == pytest.approx(
            np.exp(-np.logaddexp(0, -fallback["intercept"] - sum(terms)))
        )
    held_out = [
        row
        for row in complete
        if row["retrained"]
        and not row["earlier"]
        and row["machine_failure"] is not None
    ]
    assert (
        pairwise_auc(*to_matrix(held_out, ["failure_score", "machine_failure"]).T) > 0.8
    )
    features = to_matrix(complete, CORE_MEASURES)
    anomaly_scores = to_matrix(complete, ["anomaly_score"])
    is_outlier = (
        np.abs(features - features.mean(axis=0)) > 6 * features.std(axis=0)
    ).any(axis=1)
    assert anomaly_scores[is_outlier].mean() > np.percentile(anomaly_scores, 80)

    # A batch with no historical readings skips training and is scored with the models saved by the first run.
    source_tables = {
        name: sql(f"FROM {name}") for name in ("upload_requests", "model_registry")
    }
    recent_dir = write_tables(
        tmp_path,
        data_dir,
        sensor_readings=group_by("earlier", readings)[False],
        **source_tables,
    )
    for input_dir in (recent_dir, data_dir):
        rerun_rows = rows(
            company_models.sensor_retrain_and_serve_job(
                spark, input_dir, warehouse, datetime(2025, 8, 1)
            )
        )
        assert rerun_rows and all(
            row == actual[row["reading_id"]] for row in rerun_rows
        )
    expected_counts = {
        company_models.PREDICTIONS_TABLE: len(complete),
        company_models.UNSCORED: len(incomplete),
    }
    assert {
        table: warehouse.read(table).count() for table in expected_counts
    } == expected_counts
    assert (
        warehouse.read(company_models.MODELS_TABLE).count()
        == len(get_new_registry_rows(warehouse, sql))
        == len(models_by_company)
    )


def test_inspection_uses_retrained_image_model_until_deactivated(
    spark, data_dir, sql, warehouse, monkeypatch
):
    actual = rows(photo_models.image_retrain_and_serve_job(spark, data_dir, warehouse))
    (new_model,), rejected = (
        get_new_registry_rows(warehouse, sql),
        group_by("verdict", actual)["rejected"],
    )
    scored = index_by("image_id", [row for row in actual if row not in rejected])
    assert {(row["retrained"], row["model_id"]) for row in scored.values()} == {
        (True, new_model["model_id"])
    }
    assert {(row["model_id"], row["p_ok"]) for row in rejected} == {(None, None)}
    assert (
        index_by("image_id", rejected).keys()
        <= index_by("image_id", rows(warehouse.read(REJECTED_FILES_TABLE))).keys()
    )
    assert not any(row["path"].startswith("dataset/train/") for row in actual)
    held_out = [
        row
        for row in scored.values()
        if row["path"].startswith(("dataset/test/ok/", "dataset/test/defect/"))
    ]
    held_out_auc = pairwise_auc(
        to_matrix(held_out, ["p_ok"])[:, 0].round(9),
        [row["path"].split("/")[2] == "ok" for row in held_out],
    )
    assert new_model["auc_score"] == pytest.approx(held_out_auc) and held_out_auc > 0.8

    inspected = rows(inspection.image_inspection_job(spark, data_dir, warehouse))
    assert_same_rows(
        select_fields(
            [row for row in inspected if row["image_id"] in scored],
            "image_id",
            "model_id",
            "p_ok",
        ),
        select_fields(scored.values(), "image_id", "model_id", "p_ok"),
    )
    assert (
        inspection.gradcam_heatmaps(spark, data_dir, warehouse).first().model_id
        == new_model["model_id"]
    )
    monkeypatch.setattr(photo_models, "fit_tile_model", lambda *_: 1 / 0)
    assert_same_rows(
        rows(photo_models.image_retrain_and_serve_job(spark, data_dir, warehouse)),
        actual,
        tolerance=0,
    )
    assert warehouse.read(photo_models.PHOTO_SCORES_TABLE).count() == len(scored)

    registry.set_model_active(
        warehouse,
        read_table(spark, data_dir, "model_registry"),
        new_model["model_id"],
        active=False,
    )
    rolled_back = inspection.score_images(spark, data_dir, warehouse).first()
    assert rolled_back.model_id == get_active_model_row(sql, "image_ok")["model_id"]


def test_existing_image_model_is_kept_when_a_class_is_missing(
    spark, tiny_dir, tmp_path, warehouse
):
    sql = connect_duckdb(tiny_dir)
    files = sql("FROM image_files WHERE path NOT LIKE 'dataset/train/defect/%'")
    # Add a synthetic corrupt file.
    files.append(
        {"image_id": -1, "path": "dataset/train/defect/broken.png", "content": b"junk"}
    )
    input_dir = write_tables(
        tmp_path, tiny_dir, image_files=files, model_registry=sql("FROM model_registry")
    )
    actual_df = (
        photo_models.image_retrain_and_serve_job(spark, input_dir, warehouse)
        .dropna()
        .select("retrained", "model_id")
    )
    assert set(actual_df.collect()) == {
        (False, get_active_model_row(sql, "image_ok")["model_id"])
    }
    assert not warehouse.exists(registry.REGISTRY_TABLE)


def test_tree_attributions_are_additive_and_identify_predictive_features(
    spark, data_dir, warehouse, monkeypatch
):
    actual = rows(
        tree_explanations.tree_model_explanation_job(
            spark, data_dir, warehouse
        ).orderBy("reading_id")
    )
    labels, outputs, base_values = to_matrix(
        actual, ["machine_failure", "model_output", "base_value"]
    ).T
    attributions = np.array([row["attributions"] for row in actual])
    labelled = ~np.isnan(labels)
    assert np.abs(base_values + attributions.sum(axis=1) - outputs).max() < 1e-9
    assert (
        np.abs(base_values - outputs[labelled].mean()).max() < 1e-9
        and pairwise_auc(outputs[labelled], labels[labelled]) > 0.85
    )
    importances = dict(zip(MEASURES, np.abs(attributions).mean(axis=0)))
    assert min(importances["torque_nm"], importances["tool_wear_min"]) > 2 * max(
        importances["pressure_bar"], importances["humidity_pct"]
    )

    monkeypatch.setattr(tree_explanations, "fit_ensembles", lambda *_: 1 / 0)
    assert (
        rows(
            tree_explanations.tree_model_explanation_job(
                spark, data_dir, warehouse
            ).orderBy("reading_id")
        )
        == actual
    )
    stored_attributions = [
        json.loads(row["attributions"])
        for row in rows(
            warehouse.read(READING_ATTRIBUTIONS_TABLE).orderBy("reading_id")
        )
    ]
    assert stored_attributions == [
        dict(zip(MEASURES, row["attributions"])) for row in actual
    ]

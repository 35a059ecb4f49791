"""Test model training and previews for stored files with arbitrary schemas."""

import csv
import io
import re
from datetime import datetime

import numpy as np
import pytest

from millgauge.models import registry
from millgauge.plans import csv_models, stored_tables, stored_uploads
from millgauge.plans.csv_ingest import csv_upload_ingest_job
from millgauge.plans.photos import image_upload_ingest_job
from millgauge.session import stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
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

WIDE, SPELT = 900_001, 900_002
WIDE_POINTS = np.random.default_rng(31).uniform(1, 3, (260, 200)).round(3)
WIDE_LABELS = WIDE_POINTS[:, 7] * WIDE_POINTS[:, 150] > 4.5

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
REQUESTED_FILES_SQL = """
FROM upload_requests JOIN csv_files ON file_key = path LEFT JOIN (
    FROM dataset_settings WHERE kind = 'target'
    QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY saved_at DESC, setting_id DESC) = 1) USING (file_key)
"""


@pytest.fixture(scope="module")
def learnt(spark, data_dir, sql, tmp_path_factory):
    """Train on the sample files plus two synthetic ones: a wide file and one with unusual value formats."""
    wide_rows = [
        [*(f"c{i}" for i in range(200)), "Leak"],
        *np.column_stack([WIDE_POINTS, WIDE_LABELS]).tolist(),
    ]
    mixed_format_rows = [
        ["UDI", "Flag", "x", "half", "sparse", "words", "Machine failure"]
    ]
    for i, flag in enumerate(["0", "-0.0", "0.5", "2", "1e0", "+1", "", "yes"] * 3):
        x = ["1e1", "inf", ".5", "NA"][i % 4]
        mixed_format_rows.append(
            [i, flag, x, "1" * (i % 2), "1" * (i < 11), i or "none", 1]
        )
    tables = {
        name: sql(f"FROM {name}")
        for name in ("csv_files", "upload_requests", "dataset_settings")
    }
    for upload_id, lines in {WIDE: wide_rows, SPELT: mixed_format_rows}.items():
        path = f"{upload_id}.csv"
        content = "\n".join(",".join(map(str, line)) for line in lines)
        request = {
            "file_type": "sensor_csv",
            "binary_target_column": "Leak",
            "company_id": "plant",
        }
        tables["csv_files"].append(
            {"path": path, "modified_at": datetime(2025, 5, 1), "content": content}
        )
        tables["upload_requests"].append(
            request | {"upload_id": upload_id, "file_key": path}
        )
    tables["dataset_settings"].append(
        {
            "file_key": f"{SPELT}.csv",
            "kind": "target",
            "entries": ["flag", None, "Flag"],
        }
    )
    root = tmp_path_factory.mktemp("files")
    input_dir = write_tables(root, data_dir, **tables)
    warehouse = Warehouse(spark, str(root / "warehouse"))
    return (
        input_dir,
        warehouse,
        rows(
            csv_models.csv_to_model_job(spark, input_dir, warehouse).orderBy(
                "upload_id", "row_no"
            )
        ),
    )


def reference_training_data(request):
    """Return the expected target column, labels and input column names for a file."""
    buffer = io.StringIO(
        request["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
    )
    header, *records = filter(None, csv.reader(buffer))
    columns = {
        name: [(record[i:] or [""])[0] for record in records]
        for i, name in enumerate(header)
    }
    target_candidates = [*(request["entries"] or []), request["binary_target_column"]]
    target_candidates += request["multilabel_target_columns"] or []
    target = next((name for name in target_candidates if name in header), None)
    cells = columns.get(target, [""] * len(records))
    labels = [
        float(cell) != 0 if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell) else None
        for cell in cells
    ]
    inputs = []
    for name, cells in columns.items():
        non_null = [cell for cell in cells if cell not in ("", "NA", "NaN", "null")]
        if 2 * len(non_null) >= len(cells) and all(
            NUMBER_PATTERN.fullmatch(cell) or cell in ("inf", "-inf")
            for cell in non_null
        ):
            inputs.append(name)
    excluded = [
        *target_candidates,
        "UDI",
        "Machine failure",
        "TWF",
        "HDF",
        "PWF",
        "OSF",
        "RNF",
    ]
    return target, labels, [name for name in inputs if name not in excluded]


def test_targets_inputs_and_splits_are_derived_per_file(learnt):
    input_dir, warehouse, predictions = learnt
    requests = index_by("upload_id", connect_duckdb(input_dir)(REQUESTED_FILES_SQL))
    auc_by_upload = {}
    untrained = index_by("upload_id", rows(warehouse.read(csv_models.UNTRAINED)))
    for upload_id, records in group_by("upload_id", predictions).items():
        target, labels, inputs = reference_training_data(requests[upload_id])
        assert [(row["row_no"], row["label"]) for row in records] == list(
            enumerate(labels)
        )
        assert all(
            (row["target_column"], row["input_names"]) == (target, inputs)
            for row in records
        )
        is_trainable = (
            bool(inputs) and min(labels.count(True), labels.count(False)) >= 5
        )
        assert (
            {row["score"] is not None for row in records}
            == {is_trainable}
            == {upload_id not in untrained}
        )
        assert all(
            (row["split"] is not None) == (is_trainable and row["label"] is not None)
            for row in records
        )
        if is_trainable:
            splits = group_by("split", records)
            assert len(splits["test"]) == -(-(len(labels) - labels.count(None)) // 5)
            auc_by_upload[upload_id] = pairwise_auc(
                *to_matrix(splits["test"], ["score", "label"]).round(9).T
            )
    registered = index_by(
        "trained_on_upload_id", rows(warehouse.read(registry.REGISTRY_TABLE))
    )
    assert {
        upload_id: row["auc_score"] for upload_id, row in registered.items()
    } == pytest.approx(auc_by_upload)
    assert (
        reference_training_data(requests[SPELT])[::2] == ("Flag", ["x", "half"])
        and registered[SPELT]["target"] == "Flag"
    )
    assert auc_by_upload[WIDE] > 0.95 and len(auc_by_upload) > 4


def test_wide_file_features_match_exhaustive_pairwise_search(learnt):
    _, warehouse, predictions = learnt
    train_mask = np.array(
        [row["split"] == "train" for row in group_by("upload_id", predictions)[WIDE]]
    )
    (first, second), points, labels = (
        np.triu_indices(200, 1),
        WIDE_POINTS[train_mask].T,
        WIDE_LABELS[train_mask],
    )
    a, b = points[first], points[second]
    candidates = np.stack([a * b, a / (b + 1e-6), a - b], axis=1).reshape(
        -1, len(labels)
    )
    scores = (
        np.abs(candidates @ (labels - labels.mean()))
        / candidates.std(axis=1)
        / labels.std()
        / len(labels)
    )
    top_indices = np.argsort(-scores)[:20]
    selected_indices = top_indices[
        ~np.tril(np.abs(np.corrcoef(candidates[top_indices])) > 0.9, -1).any(axis=1)
    ]
    expected = {
        f"c{first[i // 3]}_{['x', 'div', 'minus'][i % 3]}_c{second[i // 3]}": scores[i]
        for i in selected_indices
    }
    formulas = index_by(
        "feature_name",
        rows(warehouse.read(csv_models.FORMULAS_TABLE).filter(f"upload_id = {WIDE}")),
    )
    assert {name: row["score"] for name, row in formulas.items()} == pytest.approx(
        expected
    )
    assert formulas["c7_x_c150"]["formula"] == "$7 * $150"
    feature_counts = {
        row["upload_id"]: len(row["coefficients"])
        for row in rows(warehouse.read(csv_models.MODELS_TABLE))
    }
    assert feature_counts.pop(WIDE) == 220 and max(feature_counts.values()) < 40


def test_limits_scalers_and_models_are_saved_for_reuse(learnt):
    _, warehouse, predictions = learnt
    limits = index_by(
        "input_name",
        rows(warehouse.read(csv_models.LIMITS).filter(f"upload_id = {WIDE}")),
    )
    bounds = to_matrix(
        [limits[f"c{i}"] for i in range(200)], ["min_value", "max_value"]
    )
    assert bounds == pytest.approx(np.percentile(WIDE_POINTS, [5, 95], axis=0).T)
    (scaler,) = rows(warehouse.read(csv_models.SCALERS).filter(f"upload_id = {WIDE}"))
    assert scaler["spreads"] == pytest.approx(WIDE_POINTS.std(axis=0))
    records_df = warehouse.read(stored_tables.RAW_RECORDS_TABLE).filter(
        f"upload_id = '{WIDE}'"
    )
    models_df = warehouse.read(csv_models.MODELS_TABLE)
    rescored = rows(
        csv_models.with_scores(
            csv_models.with_feature_vectors(records_df, models_df), models_df
        ).orderBy("row_id")
    )
    assert select_fields(rescored, "score") == select_fields(
        group_by("upload_id", predictions)[WIDE], "score"
    )


def test_rerun_is_idempotent_and_skips_training(spark, learnt, monkeypatch):
    input_dir, warehouse, predictions = learnt
    tables = [
        registry.REGISTRY_TABLE,
        stored_tables.RAW_RECORDS_TABLE,
        csv_models.LIMITS,
        csv_models.CHOICES,
        csv_models.UNTRAINED,
    ]
    row_counts = [warehouse.read(table).count() for table in tables]
    monkeypatch.setattr(csv_models, "with_filled_points", lambda *_: 1 / 0)
    rerun_df = csv_models.csv_to_model_job(
        spark, input_dir, warehouse, datetime(2025, 8, 1)
    )
    assert rows(rerun_df.orderBy("upload_id", "row_no")) == predictions
    assert [warehouse.read(table).count() for table in tables] == row_counts


def test_preview_shows_first_items_of_completed_loads_only(
    spark, data_dir, sql, warehouse, monkeypatch
):
    requests_df = read_table(spark, data_dir, "upload_requests")
    with monkeypatch.context() as patch:
        patch.setattr(stored_tables, "save_uploads", lambda *_: None)
        records = rows(
            csv_upload_ingest_job(spark, data_dir, warehouse).orderBy("row_no")
        )
        photos = rows(
            image_upload_ingest_job(spark, data_dir, warehouse)
            .dropna()
            .orderBy("image_id")
        )
    assert stored_uploads.get_first_stored_items(requests_df, warehouse).isEmpty()

    def get_preview_fields(item):
        if "image_id" in item:
            image_metadata = [
                item[name] for name in ("path", "width", "height", "format")
            ]
            return None, None, *image_metadata, "defect" if item["is_defect"] else "ok"
        cells = dict(sorted(zip(item["feature_names"], item["feature_values"])))
        numeric_values = [
            float(cell) if NUMBER_PATTERN.fullmatch(cell or "") else None
            for cell in cells.values()
        ]
        return (
            list(cells),
            numeric_values,
            *[None] * 4,
            {True: "failure", False: "ok"}.get(item["machine_failure"]),
        )

    preview_df = stored_uploads.stored_upload_preview(spark, data_dir, warehouse)
    upload_metadata = {
        row["upload_id"]: (row["company_id"], row["file_type"])
        for row in sql("FROM upload_requests")
    }
    expected = [
        dict(
            zip(
                preview_df.columns,
                (
                    upload_id,
                    position,
                    *upload_metadata[upload_id],
                    len(items),
                    *get_preview_fields(item),
                ),
            )
        )
        for upload_id, items in group_by("upload_id", records + photos).items()
        for position, item in enumerate(items[:5], 1)
    ]
    assert_same_rows(rows(preview_df), expected, tolerance=0)

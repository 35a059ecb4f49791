"""Test the image jobs against Spark's image data source and naive NumPy reference implementations."""

import hashlib
import re
from pathlib import Path

import numpy as np
import pytest

from millgauge.operators.photos import image_files, score_with_network
from millgauge.plans import (
    evaluation,
    image_training,
    inspection,
    photos,
    results,
    serving,
)
from millgauge.plans.stored_tables import (
    IMAGES_TABLE,
    REJECTED_FILES_TABLE,
    UPLOADS_TABLE,
)
from millgauge.sources.tables import read_table
from millgauge.streaming import cameras
from tests.helpers import (
    assert_same_rows,
    pairwise_auc,
    index_by,
    group_by,
    select_fields,
    read_image,
    to_rgb_pixels,
    rows,
    write_tables,
)


@pytest.fixture(scope="module")
def store(spark, sql, tmp_path_factory):
    """Return image files by ID, with dimensions, format and preprocessed ``image`` (all None if unreadable)."""
    image_dir = tmp_path_factory.mktemp("photos")
    files = index_by("image_id", sql("FROM {{photos}}"))
    for image_id, file in files.items():
        file.update(width=None, height=None, format=None, image=None)
        if file["content"].endswith((b"IEND\xaeB`\x82", b"\xff\xd9")):
            (image_dir / str(image_id)).write_bytes(file["content"])
    for (image,) in (
        spark.read.format("image").load(str(image_dir), dropInvalid=True).collect()
    ):
        file = files[int(image.origin.rsplit("/", 1)[1])]
        nearest_indices = [
            [(2 * i + 1) * size // 600 for i in range(300)]
            for size in (image.height, image.width)
        ]
        image_format = "png" if b"PNG" in file["content"][:4] else "jpeg"
        file.update(
            width=image.width,
            height=image.height,
            format=image_format,
            image=to_rgb_pixels(image)[np.ix_(*nearest_indices)],
        )
    assert {file["format"] for file in files.values()} == {"png", "jpeg", None}
    return files


@pytest.fixture(scope="module")
def models(sql):
    """Return the registered image models, with the serving model first."""
    return sql(
        "FROM model_registry WHERE target = 'image_ok' ORDER BY is_active DESC, created_at DESC, model_id DESC"
    )


def list_files_under(store, prefix="", readable=True):
    return [
        f
        for f in store.values()
        if f["path"].startswith(prefix) and (f["format"] or not readable)
    ]


def tile_values(file, model):
    tiles = file["image"].reshape(30, 10, 30, 10, 3) / 255
    values = np.zeros((30, 30))
    for conv_filter in model["filters"]:
        response = np.einsum(
            "yrxck,rck->yx", tiles, np.reshape(conv_filter["kernel"], (10, 10, 3))
        )
        values += conv_filter["weight"] * np.maximum(0, conv_filter["bias"] + response)
    return values


def p_ok(file, model):
    return float(
        1 / (1 + np.exp(-model["intercept"] - tile_values(file, model).mean()))
    )


def heat(file, model):
    positive = tile_values(file, model).clip(min=0)
    return positive / (positive.max() or 1)


def test_image_metadata(spark, data_dir, store):
    actual = rows(photos.image_metadata(spark, data_dir))
    columns = ["image_id", "path", "width", "height", "format"]
    assert_same_rows(
        select_fields(actual, *columns), select_fields(store.values(), *columns)
    )
    assert {row["ending_matches"] for row in actual if row["readable"]} == {True, False}


def test_image_folder_scan(spark, data_dir, store):
    expected = []
    for file in list_files_under(store, "dataset/", readable=False):
        _, split, class_name, *rest = file["path"].split("/") + [None]
        if rest[1:]:
            expected.append(
                file
                | {
                    "split": split,
                    "class_name": class_name,
                    "class_index": ["defect", "ok"].index(class_name),
                }
            )
    actual_df = photos.image_folder_scan(spark, data_dir)
    assert_same_rows(rows(actual_df), select_fields(expected, *actual_df.columns))


def test_image_upload_ingest(spark, data_dir, sql, store, warehouse):
    expected = []
    for requested in sql("FROM {{requested_photos}}"):
        file = store[requested["image_id"]]
        status, label = (
            ("stored", requested["is_defect"]) if file["format"] else ("rejected", None)
        )
        expected.append(file | {"status": status, "is_defect": label})
    actual_df = photos.image_upload_ingest_job(spark, data_dir, warehouse)
    assert_same_rows(rows(actual_df), select_fields(expected, *actual_df.columns))
    assert warehouse.read(IMAGES_TABLE).count() + warehouse.read(
        REJECTED_FILES_TABLE
    ).count() == len(expected)
    requests = sql("FROM upload_requests WHERE file_type = 'image'")
    assert warehouse.read(UPLOADS_TABLE).filter("has_target").count() == len(requests)


def test_prepare_images(spark, data_dir, store, warehouse, tmp_path):
    expected = [
        file
        | dict(
            zip(
                ["mean_red", "mean_green", "mean_blue"],
                (file["image"].mean(axis=(0, 1)) / 255).tolist(),
            )
        )
        | {
            "pixel_md5": (
                hashlib.md5(file["image"].tobytes()).hexdigest()
                if file["format"] == "png"
                else None
            )
        }
        for file in list_files_under(store)
    ]
    actual_df = photos.prepare_images(spark, data_dir, warehouse)
    assert_same_rows(rows(actual_df), select_fields(expected, *actual_df.columns))
    assert warehouse.read(REJECTED_FILES_TABLE).count() == len(store) - len(expected)
    for row in rows(warehouse.read("prepared_images")):
        (tmp_path / f"{row['image_id']}.png").write_bytes(row["pixels"])
    images = [
        image
        for (image,) in spark.read.format("image").load(f"{tmp_path}/*.png").collect()
    ]
    assert len(images) == len(expected)
    assert all(
        (to_rgb_pixels(image) == store[int(Path(image.origin).stem)]["image"]).all()
        for image in images
    )


def test_scores_and_heatmaps(spark, data_dir, store, models):
    scores = {
        row["image_id"]: row["p_ok"]
        for row in rows(inspection.score_images(spark, data_dir))
    }
    assert scores == pytest.approx(
        {file["image_id"]: p_ok(file, models[0]) for file in list_files_under(store)},
        abs=1e-12,
    )
    heatmaps = {
        file["image_id"]: heat(file, models[0])
        for file in list_files_under(store, "input/")
    }
    expected = [
        {
            "image_id": image_id,
            "model_id": models[0]["model_id"],
            "heatmap": heatmap.ravel().tolist(),
            "mean_heat": heatmap.mean(),
        }
        for image_id, heatmap in heatmaps.items()
    ]
    assert_same_rows(rows(inspection.gradcam_heatmaps(spark, data_dir)), expected)


def test_scoring_with_custom_network(spark, data_dir, store):
    files_df = image_files(read_table(spark, data_dir, "image_files"))
    scored_df = score_with_network(
        files_df, lambda: lambda batch: batch[..., 0].mean(axis=(1, 2)), ["image_id"]
    )
    for row in rows(results.with_verdicts(scored_df)):
        image = store[row["image_id"]]["image"]
        assert row["p_ok"] == (
            None
            if image is None
            else pytest.approx(image[..., 0].mean() / 255, abs=1e-4)
        )


def test_overlays(spark, data_dir, store, models, warehouse, tmp_path):
    actual = index_by(
        "image_id", rows(inspection.overlay_heatmaps(spark, data_dir, warehouse))
    )
    stored = index_by("image_id", rows(warehouse.read("heatmap_overlays")))
    assert len(actual) == len(list_files_under(store, "input/"))
    for file in list_files_under(store, "input/"):
        heatmap = heat(file, models[0])
        for _ in range(2):
            heatmap = np.array(
                [
                    np.interp((np.arange(300) + 0.5) / 10 - 0.5, range(30), values)
                    for values in heatmap
                ]
            ).T
        intensity = np.floor(255 * heatmap) / 255
        colours = np.stack(
            [np.clip(1.5 - abs(4 * intensity - peak), 0, 1) for peak in (3, 2, 1)],
            axis=2,
        )
        expected = np.round(0.6 * file["image"] + 0.4 * 255 * colours)
        row = actual[file["image_id"]]
        assert (
            np.abs(
                read_image(spark, tmp_path, stored[file["image_id"]]["overlay"])
                - expected
            ).max()
            <= 2
        )
        assert row["channel_means"] == pytest.approx(
            expected.mean(axis=(0, 1)), abs=0.1
        )
        assert row["diagonal_rgb"] == pytest.approx(
            expected[range(0, 300, 10), range(0, 300, 10)].ravel(), abs=2
        )


def test_attributions(spark, data_dir, store, models):
    background_files = sorted(
        list_files_under(store, "dataset/train/"), key=lambda file: file["path"]
    )[:50]
    background = np.mean(
        [tile_values(file, models[0]) for file in background_files], axis=0
    )
    intercept = models[0]["intercept"]
    expected = [
        {
            "image_id": file["image_id"],
            "base_value": intercept + background.mean(),
            "margin": intercept + tile_values(file, models[0]).mean(),
            "attributions": ((tile_values(file, models[0]) - background) / 900)
            .ravel()
            .tolist(),
        }
        for file in list_files_under(store, "input/")
    ]
    assert_same_rows(
        rows(inspection.explain_image_predictions(spark, data_dir)), expected
    )


def test_background_sample_skips_unreadable_files(
    spark, data_dir, store, models, tmp_path
):
    photo = list_files_under(store, "input/")[0]
    # Synthetic corrupt files that sort before the only valid training image.
    corrupt_files = [
        photo | {"image_id": -n, "path": f"dataset/train/a{n}.png", "content": b"junk"}
        for n in range(1, 150)
    ]
    training_copy = photo | {"image_id": -999, "path": "dataset/train/z.png"}
    no_background_dir = write_tables(
        tmp_path / "lacking",
        data_dir,
        image_files=[photo, *corrupt_files],
        model_registry=models,
    )
    assert inspection.explain_image_predictions(spark, no_background_dir).count() == 0
    background_dir = write_tables(
        tmp_path / "having",
        data_dir,
        image_files=[photo, training_copy, *corrupt_files],
        model_registry=models,
    )
    assert (
        inspection.explain_image_predictions(spark, background_dir).first().attributions
        == [0.0] * 900
    )


def test_inspection_writes_all_output_tables(spark, data_dir, store, models, warehouse):
    actual = index_by(
        "image_id", rows(inspection.image_inspection_job(spark, data_dir, warehouse))
    )
    copies = rows(warehouse.read(results.SORTED_PHOTOS_TABLE))
    copies_by_path = {
        "{verdict}/{kind}/{saved_filename}".format(**row): row for row in copies
    }
    predictions = index_by(
        "image_id", rows(warehouse.read(results.IMAGE_PREDICTIONS_TABLE))
    )
    assert (
        len(actual)
        == len(list_files_under(store))
        == len(copies_by_path) / 2
        == warehouse.read(results.RESULT_LOG_TABLE).count()
    )
    assert warehouse.read(REJECTED_FILES_TABLE).count() == len(store) - len(actual)
    for file in list_files_under(store):
        row, score = actual[file["image_id"]], p_ok(file, models[0])
        assert row["p_ok"] == pytest.approx(score, abs=1e-12)
        assert (row["is_defect"], row["prediction"]) == (
            (True, "불량") if score < 0.5 else (False, "정상")
        )
        assert re.fullmatch(
            rf"20250701_000000_[0-9a-f]{{6,}}\.{file['path'].split('.')[-1]}",
            row["saved_filename"],
        )
        assert (
            copies_by_path[f"{row['original_folder']}/{row['saved_filename']}"][
                "content"
            ]
            == file["content"]
        )
        gradcam_path = predictions[file["image_id"]]["gradcam_path"]
        assert (
            gradcam_path.startswith(f"{row['gradcam_folder']}/cam_")
            and copies_by_path[gradcam_path]["image_id"] == file["image_id"]
        )


def test_model_evaluation(spark, data_dir, store, models):
    held_out = list_files_under(store, ("dataset/test/ok/", "dataset/test/defect/"))
    is_ok = np.array([file["path"].startswith("dataset/test/ok/") for file in held_out])
    expected = []
    for model in models:
        scores = np.array([p_ok(file, model) for file in held_out])
        predicted_ok = scores >= 0.5
        f1 = 2 * (predicted_ok & is_ok).sum() / (predicted_ok.sum() + is_ok.sum())
        metrics = (
            (predicted_ok == is_ok).mean(),
            f1,
            pairwise_auc(scores.round(9), is_ok),
        )
        expected.append((model["model_id"], len(held_out), *metrics))
    actual_df = evaluation.image_model_evaluation_job(spark, data_dir)
    assert_same_rows(
        rows(actual_df), [dict(zip(actual_df.columns, values)) for values in expected]
    )


def test_streaming_image_ingest_and_scoring(spark, data_dir, store, models, warehouse):
    input_files = list_files_under(store, "input/", readable=False)
    columns = ["image_id", "path", "width", "height", "format"]
    ingested = rows(cameras.stream_image_ingest(spark, data_dir, warehouse))
    assert_same_rows(
        select_fields(ingested, *columns), select_fields(input_files, *columns)
    )
    (upload,) = rows(warehouse.read(UPLOADS_TABLE))
    assert (upload["file_key"], upload["label_type"]) == ("input/", "binary")
    outcomes = {(row["status"], row["poll_upload_id"]) for row in ingested}
    assert outcomes == {("stored", upload["upload_id"]), ("rejected", None)}

    expected = []
    for file in input_files:
        prediction = None, None, None, "rejected"
        if file["format"]:
            score = p_ok(file, models[0])
            prediction = (
                models[0]["model_id"],
                score,
                1 - score,
                "ok" if score >= 0.5 else "defect",
            )
        expected.append((file["image_id"], file["path"], *prediction))
    actual_df = cameras.stream_image_scoring(spark, data_dir)
    assert_same_rows(
        rows(actual_df), [dict(zip(actual_df.columns, values)) for values in expected]
    )


def test_classifier_trained_on_folders_ranks_held_out_images(
    spark, large_dir, warehouse
):
    scored = rows(image_training.folder_image_training_job(spark, large_dir, warehouse))
    held_out_auc = pairwise_auc(
        [row["p_ok"] for row in scored], [row["class_index"] for row in scored]
    )
    assert held_out_auc > 0.9
    assert warehouse.read("photo_model_metrics").first().auc_score == pytest.approx(
        held_out_auc, abs=1e-3
    )
    assert (
        warehouse.read("photo_model_leaderboard").count() == 5
        and warehouse.load_model("photo_model").stages
    )

    served = index_by(
        "image_id", rows(serving.serve_photo_model(spark, large_dir, warehouse))
    )
    (registered,) = rows(warehouse.read("model_registry"))
    assert {row["model_id"] for row in served.values()} == {
        registered["model_id"]
    } and len(served) > len(scored)
    assert all(served[row["image_id"]]["p_ok"] == row["p_ok"] for row in scored)


def test_trains_one_classifier_per_upload(spark, data_dir, sql, store, warehouse):
    requested = sql("FROM {{requested_photos}} WHERE label_type = 'binary'")
    labelled = [row for row in requested if store[row["image_id"]]["format"]]
    images_by_label = group_by("is_defect", labelled)
    expected = []
    for upload_id, upload_images in group_by("upload_id", labelled).items():
        class_counts = [
            len(group_by("is_defect", upload_images)[label]) for label in (False, True)
        ]
        backfilled_counts = [
            count or min(5, len(images_by_label[label]))
            for count, label in zip(class_counts, (False, True))
        ]
        trained = min(backfilled_counts) >= 2
        expected.append(
            (
                upload_id,
                *class_counts,
                sum(backfilled_counts) - sum(class_counts),
                trained,
                trained * sum(-(-n // 5) for n in backfilled_counts),
            )
        )
    actual = rows(image_training.upload_image_training_job(spark, data_dir, warehouse))
    assert sorted(tuple(row.values())[:6] for row in actual) == sorted(expected)
    trained = [row for row in actual if row["trained"]]
    assert np.mean([row["auc_score"] for row in trained]) > 0.8
    assert all((row["accuracy"] is None) != row["trained"] for row in actual)
    registered = rows(
        warehouse.read("model_registry").filter(
            "version = 'v20250701_000000' AND is_active"
        )
    )
    assert sorted(row["trained_on_upload_id"] for row in registered) == sorted(
        row["upload_id"] for row in trained
    )
    company_by_upload = {
        row["upload_id"]: row["company_id"] for row in sql("FROM upload_requests")
    }
    assert all(
        row["company_id"] == company_by_upload[row["trained_on_upload_id"]]
        for row in registered
    )

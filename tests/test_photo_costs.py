"""Check that photo jobs avoid transferring and storing large pixel data unnecessarily, using synthetic images."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from millgauge.images.pixels import overlays
from millgauge.images.tiles import TileModel, split_into_tiles, compute_grad_cam
from millgauge.operators.photos import COMPACT_PNG, QUICK_PNG, render_overlay_png
from millgauge.plans import inspection
from millgauge.plans.photos import prepare_images
from millgauge.sources.tables import create_small_table
from tests.helpers import index_by, resize_nearest_neighbour, read_image, rows
from tests.test_image_formats import make_image, png_file

IMAGES = {
    1: make_image(21, 34),
    2: make_image(320, 310),
    3: np.zeros((8, 8, 3), np.uint8),
}


@pytest.fixture
def files(spark):
    """Return a DataFrame of the test images as PNG camera files, plus one file that is not an image."""
    contents = {4: b"no image"}
    for image_id, image in IMAGES.items():
        scanlines = b"".join(b"\0" + scanline.tobytes() for scanline in image)
        contents[image_id] = png_file(image.shape[1], image.shape[0], 8, 2, scanlines)
    records = [
        (image_id, 1, f"input/{image_id}.png", content)
        for image_id, content in contents.items()
    ]
    return create_small_table(
        spark, records, "image_id long, upload_id long, path string, content binary"
    )


@pytest.fixture
def model():
    kernels = np.random.default_rng(3).normal(0, 0.1, (300, 4))
    return TileModel(
        7, 0.1, kernels, np.array([0, -0.1, 0, 0.2]), np.array([1, 0.5, 2, -0.3])
    )


@pytest.fixture
def inspected(files, model):
    return inspection.run_inspection(
        files.withColumn("tested_at", F.localtimestamp()), model
    )


def test_prepare_images_does_not_send_pixels_to_python(
    spark, files, warehouse, tmp_path, monkeypatch
):
    files.write.parquet(str(tmp_path / "image_files.parquet"))
    monkeypatch.setattr(
        type(files), "mapInArrow", lambda *_: pytest.fail("Pixels were sent to Python.")
    )
    prepared = index_by(
        "image_id", rows(prepare_images(spark, str(tmp_path), warehouse))
    )
    assert prepared.keys() == IMAGES.keys()
    for image_id, row in prepared.items():
        expected = resize_nearest_neighbour(IMAGES[image_id])
        assert [row["mean_red"], row["mean_green"], row["mean_blue"]] == list(
            expected.mean(axis=(0, 1)) / 255
        )
        assert row["pixel_md5"] == hashlib.md5(expected.tobytes()).hexdigest()


def test_overlays_are_rendered_only_when_content_is_selected(inspected, model, capsys):
    assert [name for name, dtype in inspected.dtypes if dtype == "binary"] == [
        "content"
    ]
    for columns, should_render in [(["image_id", "kind"], False), (["content"], True)]:
        inspection.build_sorted_photo_rows(inspected, model).select(columns).explain()
        assert ("paintheatmap" in capsys.readouterr().out) == should_render


def test_sorted_photo_overlays_match_reference_blend(spark, inspected, model, tmp_path):
    overlay_rows = index_by(
        "image_id",
        rows(
            inspection.build_sorted_photo_rows(inspected, model).filter(
                "kind = 'gradcam'"
            )
        ),
    )
    assert overlay_rows.keys() == IMAGES.keys()
    for image_id, row in overlay_rows.items():
        images = resize_nearest_neighbour(IMAGES[image_id])[None]
        (expected,) = overlays(
            images, compute_grad_cam(model.tile_values(split_into_tiles(images)))
        )
        assert (read_image(spark, tmp_path, row["content"]) == expected).all()


def test_compact_overlays_are_smaller_and_lossless(spark, files, model, tmp_path):
    overlay_cols = [
        render_overlay_png(spark, model, level) for level in (QUICK_PNG, COMPACT_PNG)
    ]
    quick_png, compact_png = files.filter("image_id = 1").select(overlay_cols).first()
    assert len(compact_png) < 0.9 * len(quick_png)
    assert (
        read_image(spark, tmp_path, compact_png)
        == read_image(spark, tmp_path, quick_png)
    ).all()

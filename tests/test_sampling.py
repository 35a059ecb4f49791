"""Test that samples and splits are correctly sized, unbiased and independent of row order."""

import math

import numpy as np
import pytest

from millgauge.plans import sampling
from tests.helpers import (
    assert_same_rows,
    index_by,
    connect_duckdb,
    group_by,
    rows,
    write_tables,
)

LABELLED_PHOTOS_SQL = (
    "FROM {{requested_photos}} WHERE label_type = 'binary' ORDER BY image_id"
)


def test_bounded_sample(spark, large_dir):
    samples = group_by("upload_id", rows(sampling.bounded_sample(spark, large_dir)))
    percentile_ranks = []
    uploads = group_by(
        "upload_id",
        connect_duckdb(large_dir)(
            "FROM {{photos}} WHERE upload_id IS NOT NULL ORDER BY image_id"
        ),
    )
    assert samples.keys() == uploads.keys()
    for upload_id, files in uploads.items():
        ids, sample = [file["image_id"] for file in files], index_by(
            "image_id", samples[upload_id]
        )
        assert sorted(row["draw_no"] for row in sample.values()) == list(
            range(1, min(15, len(ids)) + 1)
        )
        assert {row["population"] for row in sample.values()} == {len(ids)}
        percentile_ranks += [
            (ids.index(image_id) + 0.5) / len(ids)
            for image_id in sample
            if len(ids) > 20
        ]
    assert np.mean(percentile_ranks) == pytest.approx(0.5, abs=0.06)


def test_train_test_split_is_deterministic_per_upload(
    spark, data_dir, sql, tmp_path, request
):
    actual = rows(sampling.train_test_split(spark, data_dir))
    assert len(actual) == len(sql("FROM sensor_readings"))
    for upload_rows in group_by("upload_id", actual).values():
        test_count = sum(row["split"] == "test" for row in upload_rows)
        assert {(row["upload_rows"], row["test_rows"]) for row in upload_rows} == {
            (len(upload_rows), test_count)
        }
        assert test_count == math.ceil(len(upload_rows) / 5)

    request.getfixturevalue("small_blocks")
    shuffled_subset = sql(
        "FROM sensor_readings WHERE upload_id % 2 = 0 ORDER BY hash(reading_id)"
    )
    rerun_rows = rows(
        sampling.train_test_split(
            spark, write_tables(tmp_path, data_dir, sensor_readings=shuffled_subset)
        )
    )
    assert_same_rows(rerun_rows, [row for row in actual if row["upload_id"] % 2 == 0])


def test_stratified_image_split(spark, large_dir, warehouse):
    actual = rows(sampling.stratified_image_split(spark, large_dir, warehouse))
    labels = {
        row["image_id"]: row["is_defect"]
        for row in connect_duckdb(large_dir)(LABELLED_PHOTOS_SQL)
    }
    assert {row["image_id"]: row["is_defect"] for row in actual} == labels
    unsplit = index_by("upload_id", rows(warehouse.read("unsplit_uploads")))
    for upload_id, upload_rows in group_by("upload_id", actual).items():
        classes = group_by("is_defect", upload_rows)
        assert (
            (upload_id in unsplit)
            == (len(classes) == 1)
            == all(row["split"] is None for row in upload_rows)
        )
        for class_rows in classes.values():
            test_count = round(len(class_rows) / 5) if len(classes) == 2 else None
            assert {(row["class_rows"], row["test_rows"]) for row in class_rows} == {
                (len(class_rows), test_count)
            }
            assert sum(row["split"] == "test" for row in class_rows) == (
                test_count or 0
            )


def test_backfill_missing_class(spark, large_dir, any_blocks):
    labelled = connect_duckdb(large_dir)(LABELLED_PHOTOS_SQL)
    images_by_id = index_by("image_id", labelled)
    actual = group_by(
        "upload_id", rows(sampling.backfill_missing_class(spark, large_dir))
    )
    backfilled_ids = set()
    for upload_id, original_rows in group_by("upload_id", labelled).items():
        output_rows = sorted(
            index_by("image_id", actual[upload_id]).values(),
            key=lambda row: row["member_no"],
        )
        backfill_count = 5 * (len(group_by("is_defect", original_rows)) == 1)
        assert [row["member_no"] for row in output_rows] == list(
            range(1, len(original_rows) + backfill_count + 1)
        )
        assert [row["borrowed"] for row in output_rows] == [False] * len(
            original_rows
        ) + [True] * backfill_count
        assert [row["image_id"] for row in output_rows[: len(original_rows)]] == [
            row["image_id"] for row in original_rows
        ]
        for row in output_rows[len(original_rows) :]:
            source = images_by_id[row["image_id"]]
            assert (
                row["is_defect"] == source["is_defect"] != original_rows[0]["is_defect"]
            )
            assert row["source_upload_id"] == source["upload_id"]
            backfilled_ids.add(row["image_id"])
    assert len(backfilled_ids) > 20

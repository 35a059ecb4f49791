"""Compare nearest-neighbour search, KNN imputation and SMOTE oversampling with brute-force results."""

import numpy as np
import pytest
from millgauge.plans import cleaning, sampling
from millgauge.vocabulary import CORE_MEASURES, LABELS
from tests.helpers import (
    assert_same_rows,
    index_by,
    connect_duckdb,
    group_by,
    to_matrix,
    select_fields,
    rows,
)


def distances_from(point, points):
    squared_diffs = (points - point) ** 2
    with np.errstate(invalid="ignore"):
        return np.sqrt(
            np.nansum(squared_diffs, axis=1) / (~np.isnan(squared_diffs)).sum(axis=1)
        )


def test_knn_imputation_preserves_text_and_label_columns(spark, tiny_dir, warehouse):
    imputations = rows(cleaning.knn_impute(spark, tiny_dir, warehouse))
    stored_rows, passthrough_cols = rows(warehouse.read("filled_readings")), [
        "reading_id",
        "product_id",
        "time_text",
        *LABELS,
    ]
    assert_same_rows(
        select_fields(stored_rows, *passthrough_cols),
        select_fields(
            connect_duckdb(tiny_dir)("FROM sensor_readings"), *passthrough_cols
        ),
    )
    stored_rows = index_by("reading_id", stored_rows)
    assert imputations and all(
        stored_rows[row["reading_id"]][row["measure"]] == row["filled_value"]
        for row in imputations
    )


def test_approximate_knn_donor_distances_are_close_to_exact(spark, large_dir):
    units = connect_duckdb(large_dir)("FROM station_measurements ORDER BY unit_id")
    unit_ids = np.array([unit["unit_id"] for unit in units])
    feature_cols = [
        name
        for name in units[0]
        if name[1].isdigit() and np.isnan(to_matrix(units, [name])).mean() <= 0.5
    ]
    points = to_matrix(units, feature_cols)
    imputations = rows(cleaning.knn_impute_approx(spark, large_dir))
    assert len(imputations) == np.isnan(points).sum()

    within_tolerance = []
    for i in np.random.default_rng(4).choice(len(imputations), 1000, replace=False):
        row = imputations[i]
        values = points[:, feature_cols.index(row["column_name"])]
        donor_indices = np.searchsorted(unit_ids, row["donor_ids"])
        distances = (
            distances_from(points[np.searchsorted(unit_ids, row["unit_id"])], points)
            + 0 * values
        )
        candidate_distances = np.sort(distances[~np.isnan(distances)])
        assert (
            row["donor_count"]
            == len(set(donor_indices))
            == min(5, len(candidate_distances))
        )
        assert row["filled_value"] == pytest.approx(
            values[donor_indices].mean() if len(donor_indices) else np.nanmean(values)
        )
        if len(donor_indices):
            within_tolerance.append(
                distances[donor_indices].mean()
                <= 0.75 * candidate_distances[:5].mean()
                + 0.25 * np.median(candidate_distances)
            )
    assert np.mean(within_tolerance) >= 0.95


def test_smote_interpolates_between_nearest_neighbours(
    spark, data_dir, sql, warehouse, any_blocks
):
    synthetic_rows = rows(sampling.smote_balance(spark, data_dir, warehouse))
    valid_readings = sql(
        f"FROM sensor_readings WHERE isfinite({' + '.join(CORE_MEASURES)}) AND machine_failure IN (0, 1)"
    )
    assert warehouse.read("balanced_readings").filter("NOT synthetic").count() == len(
        valid_readings
    )
    assert np.histogram([row["gap"] for row in synthetic_rows], 4, (0, 1))[
        0
    ] == pytest.approx(len(synthetic_rows) / 4, rel=0.1)
    synthetic_rows, neighbour_ranks = group_by("upload_id", synthetic_rows), set()
    for upload_id, readings in group_by("upload_id", valid_readings).items():
        classes = group_by("machine_failure", readings)
        minority, majority = sorted([classes[0], classes[1]], key=len)
        expected_count = len(majority) // 2 - len(minority) if len(minority) >= 2 else 0
        assert sorted(row["synthetic_no"] for row in synthetic_rows[upload_id]) == list(
            range(1, expected_count + 1)
        )
        reading_ids = [row["reading_id"] for row in minority]
        points = to_matrix(minority, CORE_MEASURES)
        for row in synthetic_rows[upload_id]:
            base_idx = reading_ids.index(row["base_id"])
            neighbour_idx = reading_ids.index(row["neighbour_id"])
            distances = distances_from(points[base_idx], points)
            neighbour_ranks.add(
                (np.delete(distances, base_idx) < distances[neighbour_idx] - 1e-9).sum()
            )
            assert (
                base_idx != neighbour_idx
                and row["machine_failure"] == minority[0]["machine_failure"]
            )
            assert np.allclose(
                to_matrix([row], CORE_MEASURES),
                points[base_idx]
                + row["gap"] * (points[neighbour_idx] - points[base_idx]),
            )
    assert neighbour_ranks == {0, 1, 2, 3, 4}

"""Test approximate sensor limits and outlier detection."""

import numpy as np
from millgauge.plans import monitoring
from millgauge.statements import load_statements
from millgauge.vocabulary import CORE_MEASURES
from tests.helpers import (
    assert_same_rows,
    index_by,
    connect_duckdb,
    group_by,
    to_matrix,
    select_fields,
    rows,
    write_tables,
)


def test_approximate_limits_are_within_rank_error_tolerance(spark, large_dir):
    series = (
        "SELECT sensor_id, measure, list(x) AS x FROM {{reading_cells}} "
        "WHERE x IS NOT NULL AND sensor_id IS NOT NULL GROUP BY ALL"
    )
    series = {
        (row["sensor_id"], row["measure"]): np.array(row["x"])
        for row in connect_duckdb(large_dir)(series)
    }
    actual = rows(monitoring.sensor_limits_approx(spark, large_dir))
    assert len(actual) == len(series)
    for row in actual:
        values = series[row["sensor_id"], row["measure"]]
        assert row["value_count"] == len(values)
        for quantile, estimate in ((0.05, row["min_value"]), (0.95, row["max_value"])):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_global_isolation_forest_scores_are_independent_of_row_order(
    spark, large_dir, tmp_path
):
    readings = connect_duckdb(large_dir)(
        "FROM sensor_readings ORDER BY hash(reading_id)"
    )
    actual = index_by(
        "reading_id", rows(monitoring.isolation_outliers(spark, large_dir))
    )
    shuffled_dir = write_tables(tmp_path, large_dir, sensor_readings=readings)
    assert (
        index_by("reading_id", rows(monitoring.isolation_outliers(spark, shuffled_dir)))
        == actual
    )

    points = to_matrix(readings, CORE_MEASURES)
    scores, outlier_flags = to_matrix(
        [actual[row["reading_id"]] for row in readings], ["anomaly_score", "is_outlier"]
    ).T
    is_complete = ~np.isnan(points).any(axis=1)
    assert (np.isnan(scores) != is_complete).all() and (
        outlier_flags == (scores > np.nanquantile(scores, 0.99))
    ).all()
    points = points[is_complete]
    scores = scores[is_complete]
    assert len(np.unique(np.column_stack([points, scores]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    is_extreme = (np.abs(points - points.mean(axis=0)) > 6 * points.std(axis=0)).any(
        axis=1
    )
    assert (
        0 < scores.min()
        and scores.max() < 1
        and scores[is_extreme].mean() > np.quantile(scores, 0.8)
    )


def test_quality_monitor(spark, data_dir, sql, warehouse):
    actual = rows(monitoring.quality_monitor_job(spark, data_dir, warehouse))
    manual_outlier_cols = ["reading_id", "is_manual_outlier"]
    violations = sql(load_statements()["flag_limit_violations"])
    assert_same_rows(
        select_fields(actual, *manual_outlier_cols),
        select_fields(violations, *manual_outlier_cols),
    )
    infinite_counts = sql(
        "SELECT reading_id, count(*) FILTER (isinf(given)) infinite_cells FROM {{reading_cells}} GROUP BY 1"
    )
    assert_same_rows(
        select_fields(actual, "reading_id", "infinite_cells"), infinite_counts
    )
    checks = index_by("upload_id", rows(warehouse.read("upload_checks")))
    monitored_by_upload = group_by(
        "upload_id", rows(warehouse.read("monitored_readings"))
    )
    for upload_id, upload_rows in group_by("upload_id", actual).items():
        screened_count = sum(row["screened"] for row in upload_rows)
        scores = [
            row["anomaly_score"]
            for row in monitored_by_upload[upload_id]
            if row["screened"]
        ]
        assert (
            checks[upload_id]["outliers"]
            == (scores > np.quantile(scores or 0, 0.99)).sum()
        )
        assert checks[upload_id]["screening_skipped"] == (screened_count < 10)
    readings = sql("FROM sensor_readings")
    assert_same_rows(
        select_fields(rows(warehouse.read("monitored_readings")), *readings[0]),
        readings,
        tolerance=0,
    )
    violation_count = sum(
        row["violations"] for row in rows(warehouse.read("limit_checks"))
    )
    assert violation_count == sum(len(row["violated_measures"]) for row in violations)

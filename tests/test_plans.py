"""Test query plan properties that matter at scale, such as pruning, shuffles and broadcast joins."""

import re

import pytest
from pyspark.sql import functions as F

from millgauge.catalog import discover_jobs
from millgauge.operators import groups
from millgauge.plans import ingest
from millgauge.sources.tables import read_table, create_small_table, spread


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name, columns",
    [
        ("batch_span", {"upload_id", "time_text"}),
        ("train_test_split", {"upload_id", "reading_id"}),
        ("sensor_average", {"upload_id", "message_id", "features"}),
        (
            "classification_metrics",
            {"reading_id", "machine_failure", "model_id", "failure_score"},
        ),
        ("bounded_sample", {"image_id", "path", "upload_id"}),
        (
            "unprocessed_files",
            {"image_id", "path", "modified_at", "image_path", "scores", "tested_at"},
        ),
    ],
)
def test_reports_prune_columns_and_run_in_the_jvm(
    spark, tiny_dir, capsys, name, columns
):
    plan = get_explain_output(discover_jobs()[name](spark, tiny_dir), capsys)
    assert get_scanned_columns(plan) == columns
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    ["pairwise_features", "label_predictions", "flag_limit_violations", "standardize"],
)
def test_row_wise_jobs_do_not_shuffle(spark, tiny_dir, capsys, name):
    assert not re.search(
        r"\bExchange",
        get_explain_output(discover_jobs()[name](spark, tiny_dir), capsys),
    )


@pytest.mark.parametrize(
    "name",
    ["unpack_features", "feature_key_discovery", "sensor_average", "apply_scaler"],
)
def test_feature_json_is_parsed_once(spark, tiny_dir, capsys, name):
    assert (
        get_explain_output(discover_jobs()[name](spark, tiny_dir), capsys).count(
            "from_json("
        )
        == 1
    )


def test_path_filter_is_pushed_down_and_images_are_decoded_once(
    spark, tiny_dir, capsys
):
    plan = get_explain_output(
        discover_jobs()["gradcam_heatmaps"](spark, tiny_dir), capsys
    )
    assert (
        "StringStartsWith(path,input/)" in plan
        and len(re.findall(r"\) MapInArrow", plan)) == 1
    )
    assert plan.count("decodephoto(") == 1


@pytest.mark.parametrize(
    "name", ["formula_features", "image_metadata", "image_folder_scan"]
)
def test_formulas_and_decoding_avoid_python_udfs(spark, tiny_dir, capsys, name):
    assert not re.search(
        "Python|Arrow",
        get_explain_output(discover_jobs()[name](spark, tiny_dir), capsys),
    )


def test_multi_file_scans_are_not_repartitioned_for_decoding(spark, tmp_path):
    spark.range(0, 100, 1, 8).write.parquet(str(tmp_path / "many files"))
    scan_df = spark.read.parquet(str(tmp_path / "many files"))
    assert spread(scan_df) is scan_df
    spark.range(0, 100, 1, 1).write.parquet(str(tmp_path / "one file"))
    assert (
        spread(spark.read.parquet(str(tmp_path / "one file")))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 4
    )


def test_fetching_one_upload_prunes_partitions_and_row_groups(
    spark, tiny_dir, warehouse, capsys
):
    bucketed_df = ingest.write_bucketed_readings(
        read_table(spark, tiny_dir, "sensor_readings"), warehouse
    )
    plan = get_explain_output(
        ingest.fetch_uploads(
            bucketed_df, create_small_table(spark, [(3,)], "upload_id long")
        ),
        capsys,
    )
    assert (
        re.search(r"PartitionFilters: .*bucket#\d+ = 3", plan)
        and "EqualTo(upload_id,3)" in plan
    )


def test_fetching_thousands_of_uploads_prunes_partitions(spark, warehouse, capsys):
    ingest.write_bucketed_readings(
        spark.range(80_000).selectExpr("id AS upload_id", "id AS reading_id"),
        warehouse,
        buckets=40,
    )
    upload_ids_df = spark.range(7, 80_000, 40).toDF("upload_id")
    fetched_df = ingest.fetch_uploads(
        warehouse.read("readings_by_upload"), upload_ids_df
    )
    assert (
        re.search(
            r"PartitionFilters: .*bucket#\d+ = 7",
            get_explain_output(fetched_df, capsys),
        )
        and fetched_df.count() == 2000
    )


def test_lookup_is_materialized_and_sized_across_partitions_in_one_job(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 8000)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    for row_count, expect_broadcast in [(1000, True), (1001, False)]:
        jobs_before = scheduler.numTotalJobs()
        lookup = groups.measured(spark.range(0, row_count, 1, 7))
        assert scheduler.numTotalJobs() == jobs_before + 1
        assert (
            "BroadcastHashJoin"
            in get_explain_output(
                groups.join_lookup(spark.range(100), lookup, ["id"]), capsys
            )
        ) == expect_broadcast


def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 10_000)
    for string_length, expect_broadcast in [(10, True), (10_000, False)]:
        payload_expr = f"array(named_struct('texts', array(repeat('x', {string_length})))) AS facts"
        lookup_df = spark.range(3).selectExpr("id", payload_expr)
        plan = get_explain_output(
            groups.join_lookup(spark.range(100), groups.measured(lookup_df), ["id"]),
            capsys,
        )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast

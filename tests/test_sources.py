"""Test the file readers and the CLI, using synthetic files on disk."""

import pytest
from pyspark.errors import AnalysisException

from millgauge.__main__ import main
from millgauge.plans.ingest import load_repair_files
from millgauge.sources import folders
from tests.helpers import INF, rows

REPAIR_HEADER = "sensor_id,failure_timestamp,resolved_timestamp,source\n"


def test_repair_file_load_is_idempotent_and_keeps_duplicate_rows(tmp_path, warehouse):
    negative_duration_line = "A,2025-05-02 10:00:30.000000,2025-05-02 10:00:00,manual\n"
    (tmp_path / "may.csv").write_text(REPAIR_HEADER + 2 * negative_duration_line)
    (tmp_path / "june.csv").write_text(
        REPAIR_HEADER + negative_duration_line + ",2025-06-01 08:00:00,,\n"
    )
    may_path, june_path, missing_path = (
        str(tmp_path / f"{name}.csv") for name in ("may", "june", "absent")
    )
    assert load_repair_files([missing_path], warehouse).count() == 0
    assert load_repair_files([may_path, missing_path], warehouse).count() == 2
    loaded = rows(
        load_repair_files([may_path, june_path], warehouse, source="archive").orderBy(
            "source", "sensor_id"
        )
    )
    actual = [(row["source"], row["repair_duration_minutes"]) for row in loaded]
    assert actual == [("S3", -0.5), ("S3", -0.5), ("archive", None), ("archive", -0.5)]


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "run.csv").write_text(
        '\ufeffUDI,Torque [Nm],Note\n1,inf,"a ""b"""\n2,NA,\n3,,c\n4,1.5,d\n', "utf-8"
    )
    df = folders.read_csv(spark, str(tmp_path / "run.csv"))
    assert df.dtypes == [("UDI", "int"), ("Torque [Nm]", "double"), ("Note", "string")]
    assert list(map(tuple, df.collect())) == [
        (1, INF, 'a "b"'),
        (2, None, None),
        (3, None, "c"),
        (4, 1.5, "d"),
    ]
    with pytest.raises(AnalysisException):
        folders.read_csv(spark, str(tmp_path / "absent.csv"))


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, warehouse, capsys):
    main([])
    assert "knn_impute" in capsys.readouterr().out
    main(
        [
            "latest_results",
            "--data",
            tiny_dir,
            "--set",
            "count=3",
            "--output",
            str(tmp_path / "newest"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "newest")).count() == 3
    main(
        [
            "dashboard_metrics",
            "--data",
            tiny_dir,
            "--warehouse",
            warehouse.root,
            "--run-time",
            "2025-08-09",
        ]
    )
    assert "2025-08-09" in capsys.readouterr().out and warehouse.exists("dashboard")


@pytest.mark.parametrize(
    "arguments",
    [["unknown"], ["roc_auc"], ["roc_auc", "--data", ".", "--set", "bins=3"]],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)

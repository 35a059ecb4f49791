"""Test the CSV ingestion jobs against Python's built-in CSV reader."""

import csv
import io
import json
import math
import re
from datetime import datetime, timedelta

import pytest

from millgauge.plans import csv_ingest
from millgauge.plans.stored_tables import (
    READINGS_TABLE,
    REJECTED_FILES_TABLE,
    TARGETS_TABLE,
    UPLOADS_TABLE,
)
from millgauge.streaming.sensor_files import stream_csv_ingest
from millgauge.vocabulary import IDENTIFIER_HEADERS, FAILURE_MODE_HEADERS
from tests.helpers import assert_same_rows, connect_duckdb, rows, write_tables

LABEL_HEADERS = ["Machine failure", *FAILURE_MODE_HEADERS]

# Synthetic test files, many of them deliberately malformed.
EDGE_CASE_FILES = {
    "quoted.csv": '\ufeff"a,1",Note,TWF\r\n1,"two\r\n\r\nlines, ""quoted""",+1\r\n\r\n"","NA",1.0\n2,5" pipe,007',
    "short.CSV": "\n\nTorque [Nm],b,Machine failure\n1e2\n.5,inf,0.00\n1e999,-inf,-0.1\n 4, ,1e0\n,,\n",
    "half.csv": "a,b,c\n1,,\n2,null,NaN\n3,3,\n4,4,4\n",
    "long.csv": "a,Note\n"
    + "".join(f"{i},x\n" for i in range(1024))
    + '7,"'
    + 'say ""a"",\n' * 9000
    + '"',
    "exact.csv": "a\n" + "1\n" * 512,
    "header only.csv": "a,b",
    "all sparse.csv": 'a\n""\nNA\n',
    "empty.csv": "",
    "blank.csv": "\ufeff\r\n\n",
    "twice.csv": "a,a\n1,2\n",
    "wide.csv": "a,b\n1,2\n1,2,\n",
    "open.csv": 'a,b\n1,"2""\n3,4\n',
    "notes.csv.txt": "a,b\n1,2\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, data_dir, sql):
    now = datetime(2025, 5, 1)
    files = [
        {"path": path, "content": content, "modified_at": now}
        for path, content in EDGE_CASE_FILES.items()
    ]
    target_config = {
        "binary_target_column": "Machine failure",
        "multilabel_target_columns": ["TWF", None, "twf", "TWF"],
    }
    requests = [
        {
            "upload_id": -i,
            "file_key": path,
            "file_type": "sensor_csv",
            "created_at": now,
        }
        | target_config
        for i, path in enumerate([*EDGE_CASE_FILES, *["quoted.csv"] * 150, "gone.csv"])
    ]
    tables = {
        "csv_files": sql("FROM csv_files") + files,
        "upload_requests": sql("FROM upload_requests") + requests,
    }
    return write_tables(tmp_path_factory.mktemp("csv"), data_dir, **tables)


@pytest.fixture(scope="module")
def parsed(folder):
    """Return the header, records and modification time of each well-formed file, keyed by path."""
    files = {}
    for file in connect_duckdb(folder)("FROM csv_files"):
        buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        try:
            header, *lines = filter(None, csv.reader(buffer, strict=True))
        except (csv.Error, ValueError):
            continue
        if len(set(header)) == len(header) and all(
            len(line) <= len(header) for line in lines
        ):
            non_null_cells = [
                {
                    h: c
                    for h, c in zip(header, line)
                    if c not in ("", "NA", "NaN", "null")
                }
                for line in lines
            ]
            files[file["path"]] = (
                header,
                [dict.fromkeys(header) | cells for cells in non_null_cells],
                file["modified_at"],
            )
    return files


def filter_csv_files(parsed):
    return [
        (path, *file) for path, file in parsed.items() if path.lower().endswith(".csv")
    ]


def parse_cell(convert, pattern, cell):
    return convert(cell) if cell and re.fullmatch(pattern, cell) else None


def integer(cell):
    return parse_cell(int, r"[+-]?\d+", cell)


def number(cell):
    return parse_cell(float, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf", cell)


def flag(cell):
    return parse_cell(lambda text: float(text) != 0, r"-?\d+(\.\d+)?", cell)


def compare(df, expected):
    assert_same_rows(
        rows(df), [dict(zip(df.columns, row, strict=True)) for row in expected]
    )


def test_csv_scan(spark, folder, parsed, warehouse):
    expected = []
    for path, header, records, _ in filter_csv_files(parsed):
        for position, name in enumerate(header):
            cells = [record[name] for record in records if record[name]]
            all_integers = None not in map(integer, cells)
            all_floats = None not in map(number, cells)
            type_matches = {
                "empty": not cells,
                "integer": all_integers,
                "float": all_floats,
            }
            inferred_type = next(
                (type_name for type_name in type_matches if type_matches[type_name]),
                "text",
            )
            expected.append(
                (
                    path,
                    position,
                    name,
                    inferred_type,
                    len(records) - len(cells),
                    len(records),
                    len(header),
                )
            )
    compare(csv_ingest.csv_scan(spark, folder, warehouse), expected)
    rejection_reasons = dict(
        warehouse.read(REJECTED_FILES_TABLE).select("path", "problem").collect()
    )
    assert {
        path: rejection_reasons[path]
        for path in rejection_reasons.keys() & EDGE_CASE_FILES
    } == {
        "empty.csv": "no header",
        "blank.csv": "no header",
        "twice.csv": "repeated column name",
        "wide.csv": "record longer than the header",
        "open.csv": "unclosed quote",
    }


def test_csv_scan_raises_on_missing_path(spark, folder):
    assert csv_ingest.csv_scan(spark, folder, path="half.csv").count() == 3
    with pytest.raises(FileNotFoundError):
        csv_ingest.csv_scan(spark, folder, path="gone.csv")


def test_ingests_requested_uploads(spark, folder, parsed, warehouse):
    requests = connect_duckdb(folder)(
        "FROM upload_requests WHERE file_type = 'sensor_csv'"
    )
    expected = []
    valid_requests = [request for request in requests if request["file_key"] in parsed]
    for request in valid_requests:
        binary_column, multilabel_columns = (
            request["binary_target_column"],
            request["multilabel_target_columns"] or [],
        )
        for row_no, record in enumerate(parsed[request["file_key"]][1]):
            features = {
                name: cell
                for name, cell in record.items()
                if name != binary_column and name not in multilabel_columns
            }
            labels = {
                name: integer(cell)
                for name, cell in record.items()
                if name in multilabel_columns
            }
            labels_json = json.dumps(labels, separators=(",", ":")) if labels else None
            failed = flag(record.get(binary_column))
            expected.append(
                (
                    request["upload_id"],
                    row_no,
                    list(features),
                    list(features.values()),
                    failed,
                    labels_json,
                )
            )
    compare(csv_ingest.csv_upload_ingest_job(spark, folder, warehouse), expected)
    assert warehouse.read(UPLOADS_TABLE).count() == len(valid_requests)
    assert warehouse.read(REJECTED_FILES_TABLE).count() == len(requests) - len(
        valid_requests
    )
    assert warehouse.read(READINGS_TABLE).count() == len(expected)
    stored_df = (
        warehouse.read(READINGS_TABLE)
        .join(warehouse.read(TARGETS_TABLE), ["upload_id", "row_id"])
        .filter("upload_id = '0'")
    )
    assert [
        json.loads(row.features) for row in stored_df.orderBy("row_id").collect()
    ] == [
        {"a,1": 1, "Note": 'two\r\n\r\nlines, "quoted"'},
        {"a,1": None, "Note": None},
        {"a,1": 2, "Note": '5" pipe'},
    ]


def test_loads_files_without_timestamps(spark, folder, parsed, warehouse, any_blocks):
    expected = []
    untimed_files = [
        file for file in filter_csv_files(parsed) if "Timestamp" not in file[1]
    ]
    for path, header, records, _ in untimed_files:
        dense_columns = [
            name
            for name in header
            if 2 * sum(not record[name] for record in records) <= len(records)
        ]
        feature_names = [
            name
            for name in dense_columns
            if name not in IDENTIFIER_HEADERS + LABEL_HEADERS
        ]
        complete_records = [
            (row_no, record)
            for row_no, record in enumerate(records)
            if all(map(record.get, dense_columns))
        ]
        for position, (row_no, record) in enumerate(complete_records):
            ts = datetime(2025, 5, 20, 9) + timedelta(minutes=3 * position)
            failed = (
                flag(record["Machine failure"])
                if "Machine failure" in dense_columns
                else None
            )
            expected.append(
                (
                    path,
                    row_no,
                    ts,
                    feature_names,
                    list(map(record.get, feature_names)),
                    failed,
                )
            )
    compare(csv_ingest.untimed_sensor_load_job(spark, folder, warehouse), expected)
    assert warehouse.read(UPLOADS_TABLE).count() == len(untimed_files)


def test_stream_csv_ingest(spark, folder, parsed):
    def parse_timestamp(text):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y/%m/%d %H:%M"):
            try:
                return datetime.strptime((text or "").strip().replace("T", " "), fmt)
            except ValueError:
                continue
        return None

    expected = []
    for path, header, records, modified_at in filter_csv_files(parsed):
        feature_count = len(set(header) - {"Timestamp", *LABEL_HEADERS})
        for row_no, record in enumerate(records):
            torque = number(record.get("Torque [Nm]"))
            ts = parse_timestamp(record.get("Timestamp")) or modified_at
            torque = torque if torque is not None and math.isfinite(torque) else None
            expected.append(
                (
                    path,
                    row_no,
                    ts,
                    feature_count,
                    torque,
                    flag(record.get("Machine failure")),
                )
            )
    compare(stream_csv_ingest(spark, folder), expected)

"""Test helpers for reading, building and comparing rows."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from millgauge.catalog import discover_jobs
from millgauge.statements import expand_sql_fragments

NAN, INF = float("nan"), float("inf")


def connect_duckdb(data_dir):
    """Return a function that runs DuckDB SQL over the tables in ``data_dir`` and returns the rows as dicts."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return lambda query: pa.table(
        connection.sql(expand_sql_fragments(query))
    ).to_pylist()


def rows(df):
    return df.toArrow().to_pylist()


def run_in_threads(func, names):
    """Return the completed future of ``func(name)`` for each name. Small jobs mostly wait, so threads save minutes."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def run_jobs(spark, data_dir, job_names):
    return run_in_threads(
        lambda name: rows(discover_jobs()[name](spark, data_dir)), job_names
    )


def index_by(key, records):
    """Index the records by ``key``, asserting that it is unique."""
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def group_by(key, records):
    groups = defaultdict(list)
    for record in records:
        groups[record[key]].append(record)
    return groups


def select_fields(records, *field_names):
    return [{name: record[name] for name in field_names} for record in records]


def to_matrix(records, columns):
    """Return the columns as a float matrix, with non-finite values replaced by NaN."""
    values = np.array(
        [[record[name] for name in columns] for record in records], float
    ).reshape(-1, len(columns))
    return np.where(np.isfinite(values), values, np.nan)


def write_tables(output_dir, reference_dir, **tables):
    """Write synthetic rows as input tables, using the schemas in ``reference_dir``. Missing fields are null."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        schema = pa.schema(
            [
                field.with_nullable(True)
                for field in pq.read_schema(f"{reference_dir}/{name}.parquet")
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def to_rgb_pixels(image):
    """Convert a greyscale, BGR or BGRA row from Spark's image data source to RGB pixels."""
    pixels = np.frombuffer(image.data, np.uint8).reshape(image.height, image.width, -1)
    return pixels.repeat(3, axis=2) if image.nChannels == 1 else pixels[..., 2::-1]


def read_image(spark, tmp_dir, content):
    """Decode image bytes to RGB pixels using Spark's image data source."""
    (tmp_dir / "image").write_bytes(content)
    return to_rgb_pixels(
        spark.read.format("image").load(str(tmp_dir / "image")).first().image
    )


def resize_nearest_neighbour(pixels, target_size=300):
    return pixels[
        np.ix_(
            *(
                (2 * np.arange(target_size) + 1) * size // (2 * target_size)
                for size in pixels.shape[:2]
            )
        )
    ]


def pairwise_auc(scores, labels):
    """Compute ROC AUC by brute force, as the fraction of (positive, negative) pairs that are ranked correctly."""
    scores = np.array(scores, float)
    labels = np.array(labels, bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def same(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and same(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            same(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that both results have the same columns and rows, ignoring row order."""

    def sort_key(record):
        exact_values = [
            repr(value)
            for value in record.values()
            if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value:.4f}" for value in record.values() if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert same(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"

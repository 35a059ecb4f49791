"""Parse and profile DataFrames of CSV files, where each file has its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions import csv_text
from millgauge.operators.cleaning import is_dense
from millgauge.operators.groups import join_lookup, measured
from millgauge.session import materialize, get_compute_partition_count

_LINES_PER_SLICE = 512


def parse_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` and ``lines``, and report the error of each malformed file in ``problem``."""
    text_df = files.withColumn("content", csv_text.strip_bom(F.col("content")))
    lines_df = text_df.withColumn("lines", csv_text.split_lines(F.col("content")))
    parsed_df = lines_df.withColumns(
        {
            "header": csv_text.split_cells(F.get("lines", 0)),
            "lines": F.slice("lines", 2, F.size("lines")),
        }
    )
    has_extra_cells = F.exists(
        "lines", lambda line: F.size(csv_text.split_cells(line)) > F.size("header")
    )
    parse_error = (
        F.when(~csv_text.has_balanced_quotes(F.col("content")), "unclosed quote")
        .when(F.col("header").isNull(), "no header")
        .when(
            F.size(F.array_distinct("header")) < F.size("header"),
            "repeated column name",
        )
        .when(has_extra_cells, "record longer than the header")
    )
    return materialize(parsed_df.withColumn("problem", parse_error).drop("content"))


def records(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode well-formed files into records with a zero-based ``row_no`` and a ``cells`` map in header order.

    Missing cells are null. Files are sliced and repartitioned so that a large file is spread across many tasks.
    """
    offsets = F.sequence(F.lit(0), F.size("lines"), F.lit(_LINES_PER_SLICE))
    slices = F.transform(
        offsets, lambda offset: F.slice("lines", offset + 1, _LINES_PER_SLICE)
    )
    slices_df = (
        parsed_df.filter("problem IS NULL")
        .select(*keep, "header", F.posexplode(slices).alias("slice_no", "lines"))
        .repartition(
            get_compute_partition_count(parsed_df.sparkSession), *keep, "slice_no"
        )
    )
    lines_df = slices_df.select(
        *keep, "header", "slice_no", F.posexplode("lines").alias("line_no", "line")
    )
    cells = F.zip_with(
        "header",
        csv_text.split_cells(F.col("line")),
        lambda _, cell: csv_text.null_if_missing(cell),
    )
    return lines_df.select(
        *keep,
        (F.col("slice_no").cast("long") * _LINES_PER_SLICE + F.col("line_no")).alias(
            "row_no"
        ),
        F.map_from_arrays("header", cells).alias("cells"),
    )


def cell(col_name: Column | str) -> Column:
    """Return the record's value for ``col_name``, or null if it is missing or the file has no such column."""
    return F.try_element_at("cells", F.lit(col_name))


def has_any_column(col_names: Column) -> Column:
    """Check whether the record's file has any of ``col_names``. Never returns null."""
    return F.coalesce(F.arrays_overlap(F.map_keys("cells"), col_names), F.lit(False))


def select_cells(col_names: Column) -> Column:
    """Filter the record's ``cells`` to the columns in ``col_names``."""
    return F.map_filter("cells", lambda name, _: F.array_position(col_names, name) > 0)


def exclude_cells(col_names: Column) -> Column:
    """Remove the columns in ``col_names`` from the record's ``cells``. A null list removes nothing."""
    remaining_cells = F.map_filter(
        "cells", lambda name, _: F.array_position(col_names, name) == 0
    )
    return F.when(col_names.isNull(), F.col("cells")).otherwise(remaining_cells)


def profile_columns(parsed_df: DataFrame) -> DataFrame:
    """Return the inferred type, missing value count and file dimensions for each column of the well-formed files."""
    cells_df = records(parsed_df, ["path"]).select(
        "path", F.posexplode(F.map_values("cells")).alias("column_no", "cell")
    )
    stats_df = cells_df.groupBy("path", "column_no").agg(
        F.count("cell").alias("filled"),
        F.bool_and(csv_text.is_integer(F.col("cell"))).alias("integers"),
        F.bool_and(csv_text.is_float(F.col("cell"))).alias("floats"),
    )
    columns_df = parsed_df.filter("problem IS NULL").select(
        "path",
        "header",
        F.size("lines").cast("long").alias("row_count"),
        F.size("header").alias("column_count"),
    )
    columns_df = columns_df.select(
        "*", F.posexplode("header").alias("column_no", "column_name")
    )
    non_null_count = F.coalesce("filled", F.lit(0))
    data_type = (
        F.when(non_null_count == 0, "empty")
        .when(F.col("integers"), "integer")
        .when(F.col("floats"), "float")
    )
    return columns_df.join(stats_df, ["path", "column_no"], "left").select(
        "path",
        "column_no",
        "column_name",
        data_type.otherwise("text").alias("data_type"),
        (F.col("row_count") - non_null_count).alias("missing_cells"),
        "row_count",
        "column_count",
    )


def filter_complete_records(records_df: DataFrame) -> DataFrame:
    """Drop each file's sparse columns, then drop records that still have a missing value."""
    cells_df = records_df.select("path", F.explode("cells").alias("heading", "cell"))
    density_df = cells_df.groupBy("path", "heading").agg(
        is_dense(F.col("cell")).alias("dense")
    )
    sparse_cols_df = measured(
        density_df.filter("NOT dense")
        .groupBy("path")
        .agg(F.collect_list("heading").alias("sparse"))
    )
    pruned_df = (
        join_lookup(records_df, sparse_cols_df, ["path"])
        .withColumn("cells", exclude_cells(F.col("sparse")))
        .drop("sparse")
    )
    return pruned_df.filter(
        F.forall(F.map_values("cells"), lambda value: value.isNotNull())
    )

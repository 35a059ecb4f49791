"""Helpers for parsing object keys such as ``input/cam 1/part.PNG``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_image(path: Column) -> Column:
    """Return whether the path ends in .jpg, .jpeg or .png (case-insensitive)."""
    return path.rlike(r"(?i)\.(?:jpg|jpeg|png)\z")


def is_csv(path: Column) -> Column:
    """Return whether the path ends in .csv (case-insensitive)."""
    return path.rlike(r"(?i)\.csv\z")


def file_name(path: Column) -> Column:
    """Return the last path segment, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def get_top_folder(path: Column) -> Column:
    """Return the first path segment, or null if the path has no slash."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def get_extension(path: Column) -> Column:
    """Return the last file extension including the dot, or an empty string if there is none."""
    return F.regexp_extract(path, r"\.[^./]*\z", 0)

"""Parsing of CSV content stored in a string column, for files that each have their own header.

Spark's CSV reader requires one schema for all files, so these files are parsed with regular expressions.
The patterns never backtrack, so they run in linear time on cells of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgauge.functions.numeric import PLAIN_DECIMAL_PATTERN

NULL_VALUES = ("", "NA", "NaN", "null")

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_bom(content: Column) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(content, r"\A\uFEFF", "")


def has_balanced_quotes(content: Column) -> Column:
    """Return whether every cell that starts with a quote has a closing quote."""
    return ~content.contains('"') | content.rlike(
        rf"\A{_CELL_PATTERN}(?:(?:,|\r?\n){_CELL_PATTERN})*+\z"
    )


def split_lines(content: Column) -> Column:
    """Split CSV content into header and record strings, preserving quoted line breaks and dropping empty lines."""
    quote_aware_lines = F.regexp_extract_all(
        content, F.lit(rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)")
    )
    plain_lines = F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.array_remove(
        F.when(content.contains('"'), quote_aware_lines).otherwise(plain_lines), ""
    )


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells without trimming whitespace."""
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def null_if_missing(cell: Column) -> Column:
    """Replace the missing-value markers in ``NULL_VALUES`` with null."""
    return F.when(~cell.isin(*NULL_VALUES), cell)


def is_integer(cell: Column) -> Column:
    """Return whether the cell consists of digits with an optional sign."""
    return cell.rlike(_INTEGER_PATTERN)


def is_float(cell: Column) -> Column:
    """Return whether the cell is a decimal number with optional sign and exponent, ``inf`` or ``-inf``."""
    return cell.rlike(_DECIMAL_PATTERN) | cell.isin("inf", "-inf")


def parse_integer(cell: Column) -> Column:
    """Parse the cell as an integer, or return null."""
    return F.when(is_integer(cell), cell.try_cast("decimal(38,0)"))


def as_finite_number(cell: Column) -> Column:
    """Parse the cell as a finite double, or return null."""
    number = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_flag(cell: Column) -> Column:
    """Return whether the cell is non-zero, or null if it is not a plain decimal."""
    return F.when(cell.rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z"), cell.rlike("[1-9]"))


def cells_to_json(cells: Column) -> Column:
    """Serialize a map of cell strings as a JSON object, with numeric cells as numbers and missing cells as null."""

    def to_typed_variant(_: Column, cell: Column) -> Column:
        return F.coalesce(
            *(
                value.cast("variant")
                for value in (parse_integer(cell), as_finite_number(cell), cell)
            )
        )

    return F.to_json(F.transform_values(cells, to_typed_variant))

"""Numeric helpers for sensor data that may contain nulls, NaN and infinities.

The helpers take column names and generate SQL strings, which keeps plan construction fast for hundreds of columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that names such as ``Torque [Nm]`` or ``fw.version`` are safe."""
    return "`" + name.replace("`", "``") + "`"


def _finite_sql(name: str) -> str:
    value_sql = f"double({quoted(name)})"
    return f"if(abs({value_sql}) < double('inf'), {value_sql}, NULL)"


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(_finite_sql(name))


def present(name: str) -> Column:
    """Cast the column to double, replacing NaN with null. Infinities are preserved."""
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def finite_columns(names: Iterable[str]) -> list[Column]:
    """Apply ``finite`` to each column, preserving its name."""
    return [finite(name).alias(name) for name in names]


def finite_array(names: Iterable[str]) -> Column:
    """Apply ``finite`` to each column and combine the results into an array."""
    return F.expr(f"CAST(array({', '.join(map(_finite_sql, names))}) AS array<double>)")


def all_finite(names: Iterable[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite. Never returns null."""
    conditions = [f"abs(double({quoted(name)})) < double('inf')" for name in names]
    return F.expr(f"coalesce({' AND '.join(['true', *conditions])}, false)")


def count_matching_cells(names: Iterable[str], *values: float) -> Column:
    """Count, per row, how many of the columns equal one of ``values``."""
    # A sum with one term per column generates a method too large for the JVM to JIT-compile.
    cell_exprs = [f"double({quoted(name)})" for name in names]
    unmatched = F.expr(f"CAST(array({', '.join(cell_exprs)}) AS array<double>)")
    for value in values:
        unmatched = F.array_remove(unmatched, float(value))
    return len(cell_exprs) - F.size(unmatched)


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows where ``condition`` is true. Nulls count in the denominator only."""
    return F.coalesce(F.try_divide(F.count_if(condition), F.count("*")), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def fast_round(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places in floating point. Spark's ``round`` converts via decimal strings and is slow."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals + 0.0


def names_where_true(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Unlike filtering with a lambda, this supports code generation.
    names_or_empty = F.array(
        *(
            F.when(condition, name).otherwise("")
            for name, condition in conditions.items()
        )
    )
    return F.array_remove(names_or_empty.cast("array<string>"), "")

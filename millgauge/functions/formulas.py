"""User-defined arithmetic formulas over indexed columns, such as ``($1 - $0) / $2``.

Each file can define its own formulas, so constants and column indices are passed as data. Spark compiles only a
formula's *shape*, a template such as ``(#-#)/#`` that many formulas share.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement for each operator in feature names.
OPERATOR_NAMES = {"*": "_mul_", "/": "_div_", "+": "_plus_", "-": "_minus_"}

_OPERAND_PATTERN = r"\$?[0-9.]+"

# Spark adds a nesting level per operator or parenthesis, and expands a parenthesized divisor twice. Shapes above these
# limits are therefore compiled to folds over arrays, which are slower but keep the expression tree shallow.
_MAX_PLAIN_OPERANDS = 64
_MAX_PLAIN_BRACKETS = 16
_MAX_PLAIN_DIVISORS = 4
_PRODUCT_SQL = (
    "aggregate(array((false, ",
    ")), 1d, (p, f) -> if(f.col1, try_divide(p, f.col2), p * f.col2))",
)
_FOLD_SQL_BY_SYMBOL = {
    "(": f"aggregate(array({_PRODUCT_SQL[0]}",
    ")": f"{_PRODUCT_SQL[1]}), -(0d), (s, t) -> s + t)",
    "+": f"{_PRODUCT_SQL[1]}, {_PRODUCT_SQL[0]}",
    "*": "), (false, ",
    "/": "), (true, ",
}


def is_valid(formula: Column, column_count: int) -> Column:
    """Validate a formula: plain decimals, in-range ``$n``, ``+ - * /``, unary minus, balanced parentheses, spaces."""
    column_index_pattern = "|".join(map(str, range(column_count)))
    operand_pattern = (
        rf"[-( ]*+(?:[0-9]++(?:\.[0-9]++)?|\$(?:{column_index_pattern})(?![0-9]))[) ]*+"
    )
    depth = F.aggregate(
        F.regexp_extract_all(formula, F.lit("([()])")),
        F.lit(0),
        lambda level, paren: F.when(paren == "(", level + 1).when(level > 0, level - 1),
    )
    return F.coalesce(
        formula.rlike(rf"\A{operand_pattern}(?:[-+*/]{operand_pattern})*+\z")
        & (depth == 0),
        F.lit(False),
    )


def feature_name(formula: Column) -> Column:
    """Build a feature name from a formula by removing spaces and replacing operators with their names."""
    name = F.replace(formula, F.lit(" "))
    for symbol, operator_name in OPERATOR_NAMES.items():
        name = F.replace(name, F.lit(symbol), F.lit(operator_name))
    return name


def shape(formula: Column) -> Column:
    """Normalize a valid formula to a template with a ``#`` placeholder for each operand.

    Spaces, double negations and parentheses around a single operand are removed.
    """
    template = F.regexp_replace(F.replace(formula, F.lit(" ")), _OPERAND_PATTERN, "#")
    template = F.regexp_replace(template, r"(?<![-#)])(?:--)++|(?<=[#)]-)(?:--)++", "")
    for depth in (256, 64, 16, 4, 1):
        for _ in range(3):
            template = F.replace(
                template, F.lit("(" * depth + "#" + ")" * depth), F.lit("#")
            )
    return template


def extract_operands(formula: Column) -> Column:
    """Extract a valid formula's operands in placeholder order, each as a ``column`` index or a ``constant``."""

    def parse_operand(token: Column) -> Column:
        column_index = F.when(
            token.startswith("$"), F.substr(token, F.lit(2)).try_cast("int")
        )
        return F.struct(
            column_index.alias("column"), token.try_cast("double").alias("constant")
        )

    return F.transform(
        F.regexp_extract_all(formula, F.lit(_OPERAND_PATTERN), 0), parse_operand
    )


def evaluate_formulas(
    shapes: Mapping[int, str], formulas_col: str, inputs_col: str
) -> Column:
    """Evaluate each formula in ``formulas_col``, a struct of ``shape_id`` and ``operands``, against ``inputs_col``.

    A result is null if a referenced input is null, a divisor is zero, or the formula's shape is not in ``shapes``.
    """
    when_clauses = "".join(
        f" WHEN {shape_id} THEN {_shape_to_sql(template)}"
        for shape_id, template in shapes.items()
    )
    operands_sql = f"transform(formula.operands, operand -> coalesce(operand.constant, {inputs_col}[operand.column]))"
    result_sql = f"transform(array({operands_sql}), v -> CASE formula.shape_id{when_clauses} END)[0]"
    return F.expr(f"transform({formulas_col}, formula -> {result_sql})")


def _shape_to_sql(template: str) -> str:
    """Compile a shape to a SQL expression over the operand array ``v``."""
    indices = count()
    indexed_expr = re.sub("#", lambda _: f"v[{next(indices)}]", template)
    use_infix = (
        template.count("#") <= _MAX_PLAIN_OPERANDS
        and template.count("(") <= _MAX_PLAIN_BRACKETS
        and len(re.findall(r"/-?\(", template)) <= _MAX_PLAIN_DIVISORS
    )
    return (
        _to_infix_sql(indexed_expr)
        if use_infix
        else _to_flat_sql(indexed_expr, indices)
    ).replace("--", "- -")


def _to_infix_sql(expression: str) -> str:
    parenthesized = re.sub(r"v\[[0-9]+\]", r"(\g<0>)", expression)
    return re.sub(r"/(-?)\(", r"/\1nullifzero(", parenthesized)


def _to_flat_sql(expression: str, free_indices: Iterator[int]) -> str:
    """Compile each parenthesized group, innermost first, to a step that appends to ``v``; the last is the result."""
    steps = []

    def add_step(match: re.Match) -> str:
        fold_sql = (
            match[0].replace("]-", "]+-").translate(str.maketrans(_FOLD_SQL_BY_SYMBOL))
        )
        steps.append(f"WHEN {len(steps)} THEN {fold_sql}")
        return f"v[{next(free_indices)}]"

    remaining = f"({expression})"
    while "(" in remaining:
        remaining = re.sub(r"\([^()]*\)", add_step, remaining)
    append_sql = f"array_append(v, CASE step {' '.join(steps)} END)"
    return f"element_at(aggregate(sequence(0, {len(steps) - 1}), v, (v, step) -> {append_sql}), -1)"

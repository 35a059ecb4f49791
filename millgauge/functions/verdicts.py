"""Conversion of raw image model scores, ``[p_ok]`` or ``[p_defect, p_ok]``, to labels and display values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK_THRESHOLD = 0.5

# Labels shown to operators for good and defective parts.
OK_LABEL = "정상"
DEFECT_LABEL = "불량"


def has_scores(scores: Column) -> Column:
    """Return whether the inference attempt produced any scores. Never returns null."""
    return F.coalesce(F.array_size(scores) > 0, F.lit(False))


def p_ok(scores: Column) -> Column:
    """Return the probability that the part is good, or null if inference failed."""
    return F.try_element_at(scores, F.lit(-1))


def is_defect(scores: Column) -> Column:
    """Return whether a single score is below ``OK_THRESHOLD`` or, given two scores, ``p_defect >= p_ok``."""
    first_score = F.get(scores, 0)
    ok_score = p_ok(scores)
    return F.when(F.array_size(scores) == 1, ok_score < OK_THRESHOLD).otherwise(
        first_score >= ok_score
    )


def verdict(is_defective: Column) -> Column:
    """Map a defect flag to ``ok`` or ``defect``, preserving nulls."""
    return F.when(is_defective, "defect").when(~is_defective, "ok")


def format_verdict(is_defective: Column) -> Column:
    """Map a defect flag to the label shown to operators, preserving nulls."""
    return F.when(is_defective, DEFECT_LABEL).when(~is_defective, OK_LABEL)


def round_probability(probability: Column) -> Column:
    """Round half up to four decimal places. Verdicts are computed before rounding."""
    return F.round(probability, 4)


def format_percent(probability: Column) -> Column:
    """Format the rounded probability as a percentage such as ``50.00%``."""
    return F.concat(
        (round_probability(probability) * 100).try_cast("decimal(18,2)").cast("string"),
        F.lit("%"),
    )

"""Column expressions that score the registered sensor models, for both batch and streaming DataFrames."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from millgauge.functions.numeric import names_where_true, sigmoid
from millgauge.vocabulary import FAILURE_LABEL, FAILURE_MODES

# Maps a model term to its input value in the row being scored, or null if the input is missing.
InputResolver = Callable[[Row], Column]


def term_contribution(term: Row, value: Column) -> Column:
    """Return a term's contribution to the margin. A missing input is imputed with the term's center and contributes 0."""
    return F.coalesce((value - term.center) * (term.weight / term.spread), F.lit(0.0))


def margin(model: Row, resolve_input: InputResolver) -> Column:
    """Return the model's log-odds."""
    return sum(
        (term_contribution(term, resolve_input(term)) for term in model.terms),
        F.lit(model.intercept),
    )


def build_failure_prediction_columns(
    models: Mapping[str, Row], resolve_input: InputResolver
) -> dict[str, Column]:
    """Build columns for the failure score, the failure prediction, and the modes flagged by the per-mode models."""
    failure_margin = margin(models[FAILURE_LABEL], resolve_input)
    return {
        "failure_score": sigmoid(failure_margin),
        "predicted_failure": failure_margin >= 0,
        "predicted_modes": names_where_true(
            {mode: margin(models[mode], resolve_input) >= 0 for mode in FAILURE_MODES}
        ),
    }

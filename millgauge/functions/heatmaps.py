"""Grad-CAM (Selvaraju et al., 2017) for networks whose activations and gradients were exported as columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def gradcam(activations: Column, gradients: Column) -> Column:
    """Compute a heatmap in ``[0, 1]`` from activations and gradients, each indexed by channel and then position.

    Each channel is weighted by its mean gradient. A heatmap with no positive values is all zeros.
    """

    def array_mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)

    def add_elementwise(totals: Column, values: Column) -> Column:
        return F.zip_with(totals, values, lambda total, value: total + value)

    def normalize(totals: Column) -> Column:
        max_values = F.array_repeat(F.array_max(totals), F.size(totals))
        return F.zip_with(
            totals,
            max_values,
            lambda total, max_value: F.when(total > 0, total / max_value).otherwise(
                0.0
            ),
        )

    weighted_activations = F.zip_with(
        activations,
        F.transform(gradients, array_mean),
        lambda channel, weight: F.transform(channel, lambda x: x * weight),
    )
    return F.aggregate(
        weighted_activations,
        F.array_repeat(F.lit(0.0), F.size(activations[0])),
        add_elementwise,
        normalize,
    )

"""Apply the registered failure models to stored readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millgauge.functions.bags import to_json_object
from millgauge.functions.numeric import finite
from millgauge.functions.times import parse_time, time_literal
from millgauge.models.linear_scores import (
    term_contribution,
    build_failure_prediction_columns,
    margin,
)
from millgauge.models.registry import get_serving_models
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import CORE_MEASURES, DEFAULT_RUN_TIME, FAILURE_LABEL, LABELS

READING_PREDICTIONS_TABLE = "reading_predictions"
READING_ATTRIBUTIONS_TABLE = "reading_attributions"


def _resolve_term_measure(term: Row) -> Column:
    return finite(term.measure)


def score_sensor_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Store each reading's failure score, alarm and likely failure modes in ``reading_predictions``, once per model."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = get_serving_models(read_table(spark, data_dir, "model_registry"), LABELS)
    model_id = F.lit(models[FAILURE_LABEL].model_id).cast("long")
    readings = read_table(spark, data_dir, "sensor_readings")
    scored = readings.select(
        "reading_id",
        "upload_id",
        model_id.alias("model_id"),
        *(
            value.alias(name)
            for name, value in build_failure_prediction_columns(
                models, _resolve_term_measure
            ).items()
        ),
        time_literal(run_time).alias("tested_at"),
    )
    stored = warehouse.merge(
        READING_PREDICTIONS_TABLE, scored, ["reading_id", "model_id"]
    )
    return (
        stored.filter(F.col("model_id") == model_id)
        .join(readings, "reading_id", "left_semi")
        .drop("tested_at")
    )


def explain_sensor_predictions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each measure's contribution to each reading's failure margin, relative to the average reading.

    The margin is linear, so these are exact Shapley values. They are stored as JSON in ``reading_attributions``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    model = get_serving_models(
        read_table(spark, data_dir, "model_registry"), [FAILURE_LABEL]
    )[FAILURE_LABEL]
    contributions = dict.fromkeys(CORE_MEASURES, F.lit(0.0))
    contributions |= {
        term.measure: term_contribution(term, _resolve_term_measure(term))
        for term in model.terms
    }
    baseline = (
        readings.agg(
            *(F.avg(value).alias(name) for name, value in contributions.items())
        )
        .fillna(0.0)
        .first()
    )
    attributions = readings.select(
        "reading_id",
        "upload_id",
        F.lit(model.model_id).cast("long").alias("model_id"),
        parse_time(F.col("time_text")).alias("ts"),
        F.lit(model.intercept + sum(baseline)).alias("base_value"),
        *(
            (value - baseline[name]).alias(name)
            for name, value in contributions.items()
        ),
        margin(model, _resolve_term_measure).alias("margin"),
    )
    attributions_json = to_json_object({name: F.col(name) for name in contributions})
    serialized = attributions.withColumn("attributions", attributions_json).drop(
        *contributions
    )
    warehouse.merge(READING_ATTRIBUTIONS_TABLE, serialized, ["reading_id", "model_id"])
    return attributions.drop("upload_id")

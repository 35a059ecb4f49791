"""Scoring, alerts and trends for live sensor messages, plus running production metrics.

Messages are delivered at least once and may be days late; none is dropped for being late. By default, deduplication
keeps every message ID in state. Pass a ``dedup_window`` such as ``"7 days"`` to expire IDs, which bounds all state.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millgauge.functions.bags import get_numeric_field
from millgauge.models.linear_scores import build_failure_prediction_columns
from millgauge.models.registry import get_serving_models
from millgauge.operators import limits
from millgauge.operators.feed import (
    explode_payload_fields,
    deduplicate_messages,
    extract_measure_columns,
)
from millgauge.operators.kpis import production_aggregates
from millgauge.plans.inputs import read_machine_history
from millgauge.session import materialize
from millgauge.sources.tables import read_table, stream_table
from millgauge.sources.warehouse import Warehouse
from millgauge.streaming.polling import (
    FILE_POLL_INTERVAL,
    SCORING_INTERVAL,
    Poll,
    read_latest_revisions,
    start_polling,
    start_upserting,
)
from millgauge.vocabulary import FAILURE_LABEL, LABELS, MEASURES

TREND_PERIOD = "10 minutes"

PREDICTIONS = "message_predictions"
ALERTS = "limit_alerts"
TREND = "sensor_trend"
PRODUCTION = "live_production"
_TREND_KEYS = ["sensor_id", "period_start", "feature_key"]
_SCHEMAS = {
    PREDICTIONS: "message_id long, sensor_id string, ts timestamp_ntz, model_id long, inputs_found int, "
    "failure_score double, predicted_failure boolean, predicted_modes array<string>",
    ALERTS: "message_id long, measure string, sensor_id string, ts timestamp_ntz, observed double, "
    "min_value double, max_value double, side string",
    TREND: "sensor_id string, period_start timestamp_ntz, feature_key string, value_count long, value_sum double, "
    "min_value double, max_value double",
    PRODUCTION: "sensor_id string, prod_count long, first_time_pass_rate double, automation_rate double, "
    "last_ts timestamp_ntz",
}


def score_messages(messages_df: DataFrame, models: Mapping[str, Row]) -> DataFrame:
    """Score each message from its ``bag`` map. Predictions are null if it has none of the failure model's inputs."""
    feed_keys = sorted(
        {term.feed_key for model in models.values() for term in model.terms}
    )
    input_exprs = {
        f"input_{index}": get_numeric_field(F.col("bag"), key)
        for index, key in enumerate(feed_keys)
    }
    input_cols = dict(zip(feed_keys, map(F.col, input_exprs)))
    input_count = sum(
        (
            input_cols[term.feed_key].isNotNull().cast("int")
            for term in models[FAILURE_LABEL].terms
        ),
        F.lit(0),
    )
    prediction_cols = build_failure_prediction_columns(
        models, lambda term: input_cols[term.feed_key]
    )
    return messages_df.withColumns(input_exprs).select(
        "message_id",
        "sensor_id",
        "ts",
        F.lit(models[FAILURE_LABEL].model_id).cast("long").alias("model_id"),
        input_count.alias("inputs_found"),
        *(
            F.when(input_count > 0, column).alias(name)
            for name, column in prediction_cols.items()
        ),
    )


def start_sensor_scoring(
    feed_df: DataFrame,
    models: Mapping[str, Row],
    warehouse: Warehouse,
    every: str | None = SCORING_INTERVAL,
    dedup_window: str | None = None,
) -> StreamingQuery:
    """Predict failures for new messages. Messages with no usable input are also written to ``unscored_messages``."""

    def write_batch(batch_df: DataFrame, poll: Poll) -> None:
        scored_df = materialize(batch_df)
        poll.append(
            "unscored_messages",
            scored_df.filter("inputs_found = 0").select(
                "message_id", "sensor_id", "ts"
            ),
        )
        poll.append(PREDICTIONS, scored_df)

    predictions_df = score_messages(deduplicate_messages(feed_df, dedup_window), models)
    return start_polling(
        predictions_df, warehouse, "sensor_scoring", write_batch, every
    )


def stream_sensor_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the available messages and return all predictions so far."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = get_serving_models(read_table(spark, data_dir, "model_registry"), LABELS)
    start_sensor_scoring(
        stream_table(spark, data_dir, "sensor_feed"), models, warehouse, every=None
    ).awaitTermination()
    return warehouse.read(PREDICTIONS, _SCHEMAS[PREDICTIONS])


def start_limit_alerts(
    feed_df: DataFrame,
    machine_limits_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = FILE_POLL_INTERVAL,
    dedup_window: str | None = None,
) -> StreamingQuery:
    """Emit one alert for each live value outside its machine's limits."""

    def write_alerts(batch_df: DataFrame, poll: Poll) -> None:
        checked_df = limits.check_values_against_limits(
            materialize(batch_df), machine_limits_df, ["sensor_id"], MEASURES
        )
        poll.append(ALERTS, checked_df.filter("side IS NOT NULL").drop(*MEASURES))

    measures_df = deduplicate_messages(feed_df, dedup_window).select(
        "message_id", "sensor_id", "ts", *extract_measure_columns(MEASURES)
    )
    return start_polling(measures_df, warehouse, "limit_alerts", write_alerts, every)


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the available messages against limits from their machine's history and return all alerts so far.

    The limits are fitted on the first run and saved as ``machine_limits``, so a restart uses the same limits.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists("machine_limits"):
        history_df = read_machine_history(spark, data_dir)
        warehouse.replace(
            "machine_limits",
            limits.compute_rounded_limits(history_df, ["sensor_id"], MEASURES),
        )
    feed_df = stream_table(spark, data_dir, "sensor_feed")
    start_limit_alerts(
        feed_df, warehouse.read("machine_limits"), warehouse, every=None
    ).awaitTermination()
    return warehouse.read(ALERTS, _SCHEMAS[ALERTS])


def start_sensor_trend(
    feed_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = FILE_POLL_INTERVAL,
    dedup_window: str | None = None,
) -> StreamingQuery:
    """Maintain statistics of every numeric field per machine and time window; read them with ``sensor_trend``.

    No windows are kept in streaming state. Each micro-batch writes partial aggregates, which rollups and readers merge
    per window, so a late message still updates the window it belongs to.
    """

    def write_batch(batch_df: DataFrame, poll: Poll) -> None:
        poll.append(
            TREND,
            materialize(_merge_partial_aggregates(batch_df)),
            (),
            _merge_partial_aggregates,
        )

    messages_df = deduplicate_messages(
        feed_df.filter("ts IS NOT NULL AND sensor_id IS NOT NULL"), dedup_window
    )
    fields_df = explode_payload_fields(messages_df, "sensor_id", "ts").filter(
        "number IS NOT NULL"
    )
    initial_aggs = {
        "period_start": F.window("ts", TREND_PERIOD)["start"],
        "value_count": F.lit(1),
    }
    initial_aggs |= dict.fromkeys(
        ("value_sum", "min_value", "max_value"), F.col("number")
    )
    return start_polling(
        fields_df.withColumns(initial_aggs), warehouse, TREND, write_batch, every
    )


def sensor_trend(warehouse: Warehouse) -> DataFrame:
    """Return the count, mean, minimum and maximum of every field per machine and time window."""
    totals_df = _merge_partial_aggregates(warehouse.read(TREND, _SCHEMAS[TREND]))
    mean = (F.col("value_sum") / F.col("value_count")).alias("avg_value")
    return totals_df.select(*_TREND_KEYS, "value_count", mean, "min_value", "max_value")


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    agg_fns = {
        "value_count": F.sum,
        "value_sum": F.sum,
        "min_value": F.min,
        "max_value": F.max,
    }
    return parts.groupBy(*_TREND_KEYS).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )


def stream_sensor_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the ten-minute trend table with the available messages and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    start_sensor_trend(
        stream_table(spark, data_dir, "sensor_feed"), warehouse, every=None
    ).awaitTermination()
    return sensor_trend(warehouse)


def start_production_rates(
    log_df: DataFrame, warehouse: Warehouse, every: str | None = FILE_POLL_INTERVAL
) -> StreamingQuery:
    """Maintain each machine's production count, first-pass rate and automation rate."""
    rates_df = log_df.groupBy("sensor_id").agg(
        *production_aggregates(), F.max("ts").alias("last_ts")
    )
    return start_upserting(rates_df, ["sensor_id"], warehouse, PRODUCTION, every)


def stream_production_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the live production metrics with the products logged so far and return them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    start_production_rates(
        stream_table(spark, data_dir, "production_log"), warehouse, every=None
    ).awaitTermination()
    return read_latest_revisions(
        warehouse, PRODUCTION, _SCHEMAS[PRODUCTION], ["sensor_id"]
    )

"""Quality dashboard KPIs, aggregated by arbitrary group keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.bags import get_numeric_field, parse_json_map
from millgauge.functions.numeric import share
from millgauge.functions.times import minutes_between
from millgauge.operators.ordering import with_running_aggregates
from millgauge.sources.tables import spread

# Assumed cost per alarm, and the fixed mean time between failures (MTBF) that snapshots report for every machine.
COST_PER_ALARM = 5.5
NOMINAL_MTBF_MINUTES = 180.0


def compute_field_average(
    feed: DataFrame, keys: Sequence[str], field: str
) -> DataFrame:
    """Count distinct ``messages`` and their numeric ``field`` values, and compute the mean ``avg_value`` (0 if none)."""
    parsed_df = spread(feed).withColumn("bag", parse_json_map(F.col("features")))
    deduplicated_df = parsed_df.select(
        "message_id", *keys, get_numeric_field(F.col("bag"), field).alias("number")
    ).distinct()
    return deduplicated_df.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.count("number").alias("value_count"),
        F.coalesce(F.avg("number"), F.lit(0.0)).alias("avg_value"),
    )


def compute_alarm_counts(
    predictions: DataFrame, keys: Sequence[str], cost_per_alarm: float = COST_PER_ALARM
) -> DataFrame:
    """Compute the prediction count, alarm count and total alarm cost per group."""
    alarm_count = F.count_if("predicted_failure")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("predictions"),
        alarm_count.alias("alarm_count"),
        (alarm_count * cost_per_alarm).alias("q_cost"),
    )


def production_aggregates() -> list[Column]:
    """Return aggregate expressions for the production log: unit count, first-pass rate and automation rate."""
    return [
        F.count("*").alias("prod_count"),
        share(~F.col("anomaly_detected")).alias("first_time_pass_rate"),
        share(F.col("is_automated")).alias("automation_rate"),
    ]


def repair_minutes() -> Column:
    """Return the repair duration in minutes: negative if the timestamps are reversed, null if the repair is still open."""
    return minutes_between(F.col("failure_timestamp"), F.col("resolved_timestamp"))


def compute_repair_stats(repairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean time to repair (0 without repairs) and count the open and negative-duration records that distort it."""
    duration = repair_minutes()
    return repairs.groupBy(*keys).agg(
        F.count(duration).alias("repairs"),
        F.count_if(duration.isNull()).alias("incomplete_repairs"),
        F.count_if(duration < 0).alias("negative_repairs"),
        F.coalesce(F.avg(duration), F.lit(0.0)).alias("mttr_minutes"),
    )


def compute_outage_stats(repairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the outage count, total downtime and mean time between failures per group.

    Overlapping or adjacent repair intervals are merged, so a new outage starts only after all earlier repairs end.
    """
    failed_at = F.col("failure_timestamp")
    resolved_at = F.col("resolved_timestamp")
    intervals_df = repairs.filter(failed_at <= resolved_at).select(
        *keys, failed_at, resolved_at
    )
    running_df = with_running_aggregates(
        intervals_df.distinct(),
        keys,
        [failed_at, resolved_at],
        maxima=["resolved_timestamp"],
    )
    prev_max_end = F.col("resolved_timestamp_before")
    uptime = F.when(failed_at > prev_max_end, minutes_between(prev_max_end, failed_at))
    added_downtime = minutes_between(
        F.greatest(failed_at, prev_max_end), F.greatest(resolved_at, prev_max_end)
    )
    return running_df.groupBy(*keys).agg(
        (F.count(uptime) + 1).alias("outages"),
        F.sum(added_downtime).alias("downtime_minutes"),
        F.avg(uptime).alias("mtbf_minutes"),
    )

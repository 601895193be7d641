"""Reports over readings, windows and alerts.  All are partial aggregations
keyed by device, hour or day, so a hot key costs one small buffer per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import message_speed, utc_day, utc_hour
from fleetpulse.operators.filters import age_ms, is_breach


def stale_reading_report(readings: DataFrame, max_age_ms: int = S.MAX_AGE_MS,
                         key: str = "device_id", arrival_col: str = "arrival_ts",
                         event_col: str = "event_ms") -> DataFrame:
    """Per device: readings with an event time, how many are stale (older than
    ``max_age_ms`` on arrival) or from the future, and the largest age."""
    age = age_ms(arrival_col, event_col)
    return (readings.where(F.col(event_col).isNotNull())
            .groupBy(key).agg(
                F.count(F.lit(1)).alias("readings"),
                F.count(F.when(age > F.lit(max_age_ms), 1)).alias("stale"),
                F.count(F.when(age < 0, 1)).alias("future"),
                F.max(age).alias("max_age_ms")))


def breach_counts(readings: DataFrame, limit: int = S.SPEED_LIMIT, key: str = "device_id",
                  speed: str = "speed_kmph") -> DataFrame:
    """Per device: readings, breaches and top speed."""
    return readings.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(is_breach(limit, speed), 1)).alias("breaches"),
        F.max(speed).alias("max_speed_kmph"))


def top_devices(counts: DataFrame, k: int = 10, key: str = "device_id",
                metric: str = "breaches") -> DataFrame:
    """The ``k`` devices with the largest positive ``metric``; ties by device id
    in binary order.  Spark takes the top k per partition and merges them, so
    only k rows per task move."""
    top = (counts.where(F.col(metric) > 0)
           .orderBy(F.col(metric).desc(), F.col(key).asc()).limit(k))
    # The ranking window sees at most k rows, so one partition is enough.
    rank = F.row_number().over(Window.orderBy(F.col(metric).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, metric)


def suppression_report(cooled: DataFrame, key: str = "device_id") -> DataFrame:
    """Per device: candidate windows, how many the cooldown emitted and muted."""
    return cooled.groupBy(key).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.col("emitted"), 1)).alias("emitted"),
        F.count(F.when(~F.col("emitted"), 1)).alias("suppressed"))


def reject_summary(rejected: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Undecodable records per UTC hour of arrival and reason."""
    return (rejected.groupBy(utc_hour(F.col(time_col)).alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def alert_digest(alerts: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per UTC day, topic and device: alerts and the highest speed reported."""
    return (alerts.groupBy(utc_day(F.col(time_col)).alias("day"), "topic", "device_id")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.max(message_speed(F.col("message"))).alias("max_speed")))

"""Sliding windows over arrival time, for the fleet or per device.

Windows are ``[start, start + size)`` with starts on multiples of ``slide``
since the epoch, so with the defaults every reading falls in exactly two.
Aggregates are built-ins with partial aggregation: Spark expands each reading
into its windows, combines map-side and shuffles one small buffer per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import utc_hour
from fleetpulse.operators.latch import order_key


def _window(time_col: str, size: str, slide: str) -> Column:
    return F.window(F.col(time_col), size, slide)


def window_stats(readings: DataFrame, scope: str = "fleet", size: str = S.WINDOW_SIZE,
                 slide: str = S.WINDOW_SLIDE, key: str = "device_id",
                 time_col: str = "arrival_ts", speed: str = "speed_kmph",
                 event_col: str = "event_ms", order: Sequence[str] = ("seq",),
                 only_when: Column | None = None) -> DataFrame:
    """Per window (and per device in ``device`` scope): ``readings``,
    ``mean_kmph``, ``latest_event_ms`` (never below 0) and, in fleet scope,
    ``device_id`` of the last reading to arrive.

    ``only_when`` restricts the aggregates to rows where it holds while every
    row still forms its windows; on a stream this lets filtered-out readings
    advance the watermark and close windows.  Windows with no such row are
    dropped.
    """
    if scope not in ("fleet", "device"):
        raise ValueError("scope must be 'fleet' or 'device'")
    ok = only_when if only_when is not None else F.lit(True)
    w = _window(time_col, size, slide).alias("window")
    groups = [w] + ([F.col(key)] if scope == "device" else [])
    aggs = [
        F.count(F.when(ok, F.lit(1))).alias("readings"),
        F.avg(F.when(ok, F.col(speed))).alias("mean_kmph"),
        F.greatest(F.max(F.when(ok, F.col(event_col))), F.lit(0)).cast("bigint").alias("latest_event_ms"),
    ]
    if scope == "fleet":
        aggs.append(F.max_by(F.col(key), F.when(ok, order_key(order))).alias(key))
    out = readings.groupBy(*groups).agg(*aggs)
    if only_when is not None:
        out = out.where(F.col("readings") > 0)
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    if scope == "device":
        cols = [F.col(key)] + cols
    rest = ["readings", "mean_kmph", "latest_event_ms"] + ([key] if scope == "fleet" else [])
    return out.select(*cols, *rest)


def windows_over_limit(stats: DataFrame, limit: float = S.SPEED_LIMIT) -> DataFrame:
    """Windows whose mean speed is above ``limit`` (strict)."""
    return stats.where(F.col("mean_kmph") > F.lit(limit))


def hourly_profile(readings: DataFrame, key: str = "device_id", time_col: str = "arrival_ts",
                   speed: str = "speed_kmph") -> DataFrame:
    """Per UTC hour of arrival: readings, mean speed and distinct devices."""
    return (readings.groupBy(utc_hour(F.col(time_col)).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(speed).alias("mean_kmph"),
                 F.count_distinct(key).alias("devices")))

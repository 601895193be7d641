"""Repair of typed readings: device ids, clocks and sensor faults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators import ordered

#: Event times in this range count seconds instead of milliseconds.
SECONDS_FROM, SECONDS_BELOW = 10 ** 8, 10 ** 11
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOUR_MS = 3_600_000


def judge_readings(readings: DataFrame, max_kmph: int = 250) -> DataFrame:
    """``readings`` with ``fixed_id``, ``fixed_ms``, ``repaired`` and ``reason``.

    Ids lose white space at both ends and ASCII capitals; event times in
    seconds become milliseconds.  ``reason`` tells why a reading can't be used
    (``no_device`` or ``bad_speed``) and is null for a good one.
    """
    device = F.translate(F.btrim("device_id", F.lit(" \t\r\n")), UPPER, UPPER.lower())
    in_seconds = (F.col("event_ms") >= SECONDS_FROM) & (F.col("event_ms") < SECONDS_BELOW)
    good_speed = F.coalesce(F.col("speed_kmph").between(0, max_kmph), F.lit(False))
    return (readings.withColumn("fixed_id", device)
            .withColumn("fixed_ms", F.when(in_seconds, F.col("event_ms") * 1000).otherwise(F.col("event_ms")))
            .withColumn("repaired", ~(F.col("fixed_id").eqNullSafe(F.col("device_id"))
                                      & F.col("fixed_ms").eqNullSafe(F.col("event_ms"))))
            .withColumn("reason", F.when(F.coalesce("fixed_id", F.lit("")) == "", "no_device")
                        .when(~good_speed, "bad_speed")))


def repaired_readings(readings: DataFrame, max_kmph: int = 250) -> DataFrame:
    """The usable readings with repaired ids and event times, and whether either was changed."""
    return judge_readings(readings, max_kmph).where("reason is null").select(
        "seq", F.col("fixed_id").alias("device_id"), "speed_kmph", F.col("fixed_ms").alias("event_ms"), "arrival_ts",
        "repaired")


def exposure_by_day(readings: DataFrame, limit: int, gap_ms: int) -> DataFrame:
    """Per device and UTC day of ``event_ms``: time and distance driven, and speeding.

    A reading's speed holds until the device's next reading by its own clock,
    or not at all if that comes more than ``gap_ms`` later.  Of readings at
    one time the fastest counts.  Each reading looks back at the one before,
    within hours, so that a busy device is dealt over many tasks.
    """
    day = lambda ms: F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int"))
    fastest = (readings.where("event_ms is not null").groupBy("device_id", "event_ms")
               .agg(F.max("speed_kmph").alias("speed_kmph"))
               .withColumn("at", F.struct("event_ms", "speed_kmph"))
               .withColumn("hour", F.floor(F.col("event_ms") / HOUR_MS)))
    held = ordered.previous_value(fastest, "device_id", "hour", "event_ms", "at", "before")
    span = F.col("event_ms") - F.col("before.event_ms")
    # The time before a reading belongs to the day of the reading that it follows.
    rows = held.select("device_id", F.explode(F.array(
        F.struct(day(F.col("event_ms")).alias("day"), F.lit(0).cast("bigint").alias("ms"), F.lit(0).cast("bigint").alias("kmph")),
        F.struct(day(F.coalesce("before.event_ms", "event_ms")).alias("day"),
                 F.when(span <= gap_ms, span).otherwise(0).alias("ms"),
                 F.coalesce("before.speed_kmph", F.lit(0)).alias("kmph")))).alias("part")).select("device_id", "part.*")
    total = lambda value, least: F.sum(F.when(F.col("kmph") >= least, value).otherwise(0))
    way = F.col("kmph") * F.col("ms")
    return rows.groupBy("device_id", "day").agg(
        total(F.col("ms"), 1).alias("driven_ms"), total(F.col("ms"), limit).alias("speeding_ms"),
        (total(way, 1) / HOUR_MS).alias("distance_km"), (total(way, limit) / HOUR_MS).alias("speeding_km"))

"""Breaks in ordered histories: trips of a device, and missing log positions.

Both compare each row with the one before it.  They run as bucketed scans (see
``ordered``), so that a device or log partition with a large share of all rows
is dealt over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.operators import ordered
from fleetpulse.operators.filters import is_breach

#: Milliseconds of event time, or log positions, of one bucket.  Both are distinct
#: within a key, so this also bounds a bucket's rows.
BUCKET = 1 << 22


def trips(readings: DataFrame, gap_ms: int = 300_000, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Each device's trips by its own clock: a trip ends where the next event
    time is more than ``gap_ms`` later.

    Readings without a device, speed or event time are skipped, and ``readings``
    holds no copies.  Order of arrival does not matter, so late uploads count in
    the trip that they belong to.
    """
    usable = readings.where("device_id is not null and speed_kmph is not null and event_ms is not null")
    moments = (usable.groupBy("device_id", "event_ms").agg(
        F.count("*").alias("readings"), F.count(F.when(is_breach(limit), 1)).alias("breaches"),
        F.sum(F.col("speed_kmph").cast("decimal(19,0)")).alias("total"), F.max("speed_kmph").alias("max_kmph"))
        .withColumn("_bucket", F.floor(F.col("event_ms") / F.lit(BUCKET))))
    marked = ordered.previous_value(moments, "device_id", "_bucket", "event_ms", "event_ms", "_before")
    starts = F.col("_before").isNull() | (F.col("event_ms") - F.col("_before") > gap_ms)
    marked = marked.withColumn("_start", F.when(starts, F.col("event_ms")))
    marked = ordered.running_max(marked, "device_id", "_bucket", "event_ms", "_start", "start_ms")
    return marked.groupBy("device_id", "start_ms").agg(
        F.max("event_ms").alias("end_ms"), F.sum("readings").alias("readings"), F.sum("breaches").alias("breaches"),
        (F.sum("total").cast("double") / F.sum("readings")).alias("mean_kmph"), F.max("max_kmph").alias("max_kmph"))


def missing_positions(records: DataFrame) -> DataFrame:
    """Runs of offsets that a log lacks between the first and the last record
    of each topic and partition, with the broker times on both sides.

    ``records`` has one row per log position: ``topic, partition, offset, timestamp``.
    """
    log = records.select(F.struct("topic", "partition").alias("_log"), "offset", "timestamp",
                         F.struct("offset", "timestamp").alias("_at"),
                         F.floor(F.col("offset") / F.lit(BUCKET)).alias("_bucket"))
    marked = ordered.previous_value(log, "_log", "_bucket", "offset", "_at", "_before")
    last = F.col("_before.offset")
    return marked.where(F.col("offset") - last > 1).select(
        "_log.topic", "_log.partition", (last + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - last - 1).alias("records"), F.col("_before.timestamp").alias("before_ts"),
        F.col("timestamp").alias("after_ts"))

"""What a device did in the time after each of its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import schemas as S


def responses(alerts: DataFrame, readings: DataFrame, limit: int = S.SPEED_LIMIT,
              within_ms: int = 60_000) -> DataFrame:
    """Per alert, the device's later ``readings`` that arrived at most ``within_ms``
    after it: how many, the lowest speed, and when one was first below ``limit``.

    Time is cut into blocks of ``within_ms``, so what follows an alert is the
    rest of its own block and the start of the next.  Both are running
    aggregates, which an alert reads at its place in each block.  Nothing is
    paired, so the work stays linear, and a busy device is dealt over its blocks.
    """
    width = within_ms * 1000
    at = F.unix_micros("arrival_ts")
    block = at - F.pmod(at, F.lit(width))
    place = lambda time, seq, side: F.struct(time.alias("at"), seq.alias("seq"), F.lit(side).alias("side"))
    none = F.lit(None).cast("bigint")
    rows = readings.select(
        "device_id", block.alias("block"), place(at, F.col("seq"), 0).alias("place"), F.col("speed_kmph").alias("kmph"),
        F.when(F.col("speed_kmph") < limit, at).alias("slow_at"), F.lit(None).cast("struct<seq:bigint,kmph:bigint,at:bigint>").alias("alert"))
    alert = F.struct("seq", F.col("speed_kmph").alias("kmph"), at.alias("at"))
    asked = [alerts.select("device_id", start.alias("block"), spot.alias("place"), none.alias("kmph"), none.alias("slow_at"), alert.alias("alert"))
             for start, spot in ((block, place(at, F.col("seq"), 1)),
                                 (block + width, place(at + width, F.lit((1 << 63) - 1), 1)))]
    blocks = Window.partitionBy("device_id", "block")
    found = lambda w: F.struct(F.count("kmph").over(w).alias("n"), F.min("kmph").over(w).alias("kmph"),
                               F.min("slow_at").over(w).alias("slow_at"))
    upto = lambda order: blocks.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("place.at") == F.col("alert.at")
    return (rows.unionByName(asked[0]).unionByName(asked[1])
            .withColumn("later", found(upto(F.col("place").desc()))).withColumn("sooner", found(upto(F.col("place"))))
            .where("alert is not null").withColumn("found", F.when(own, F.col("later")).otherwise(F.col("sooner")))
            .groupBy("alert", "device_id").agg(F.sum("found.n").alias("followups"), F.min("found.kmph").alias("min_kmph"),
                                               F.min("found.slow_at").alias("slow_at"))
            .select("alert.seq", "device_id", F.col("alert.kmph").alias("speed_kmph"), "followups", "min_kmph",
                    (F.col("min_kmph") < limit).alias("slowed"),
                    F.floor((F.col("slow_at") - F.col("alert.at")) / 1000).alias("slowed_after_ms")))

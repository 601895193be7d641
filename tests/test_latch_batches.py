"""The latch over micro-batches equals the latch over the whole table."""

import os

from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.operators import latch
from fleetpulse.streaming import jobs, latch_batches

DECODED = "topic string, partition int, offset bigint, arrival_ts timestamp, status string, device_id string, speed_kmph bigint, event_ms bigint"


def _readings(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "readings.parquet")).distinct().select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"), "arrival_ts",
        F.lit(S.OK).alias("status"), "device_id", "speed_kmph", "event_ms")


def test_micro_batches_and_a_saved_latch(spark, data_root, scratch):
    rows = _readings(spark, data_root)
    saved = spark.read.parquet(os.path.join(data_root, "sf0.001", "latch_states.parquet"))
    cuts = [-1, *rows.approxQuantile("offset", [0.3, 0.6], 0.01), 1 << 60]
    session = jobs.stream_session(spark)
    for low, high in zip(cuts, cuts[1:]):
        rows.where((F.col("offset") > low) & (F.col("offset") <= high)).write.mode("append").parquet(f"{scratch}/src")
        latch_batches.start_latch(session.readStream.schema(DECODED).parquet(f"{scratch}/src"), scratch,
                                  saved_state=saved).awaitTermination()
    expected = latch.latched_breaches(rows, order=["offset"], unique=None, saved_state=saved)
    got = latch_batches.latched_alerts(spark, scratch)
    assert sorted(r.offset for r in got.collect()) == sorted(r.offset for r in expected.collect())
    key = lambda r: r.device_id
    state = latch_batches.latch_state_before(spark, scratch, saved_state=saved)
    assert sorted(state.collect(), key=key) == sorted(
        latch.merge_latch_state(saved, rows, seq="offset").select(*state.columns).collect(), key=key)
    assert spark.read.parquet(f"{scratch}/latch_states").groupBy("device_id").count().where("count > 2").isEmpty()


def test_a_repeated_micro_batch_adds_nothing(spark, data_root, scratch):
    """A batch that failed after it had stored some alerts runs again from the latch before it."""
    rows = _readings(spark, data_root)
    alerts = latch.latched_breaches(rows, order=["offset"], unique=None)
    left = alerts.select("topic", "partition", "offset").limit(5)
    for _ in range(2):
        latch_batches._append_batch(left, f"{scratch}/part", S.LOG_POSITION, 0)
    latch_batches._append_batch(alerts.select(*left.columns), f"{scratch}/part", S.LOG_POSITION, 0)
    assert spark.read.parquet(f"{scratch}/part").count() == alerts.count()

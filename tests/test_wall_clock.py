"""Wall-clock average alerts fire on an idle stream."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.plans import topic_jobs
from fleetpulse.sources import topic
from fleetpulse.streaming import jobs
from fleetpulse.streaming.wall_clock import Clock, wall_clock_alert_plan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_table_job(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    exp = topic_jobs.average_alert_job(spark, data_dir, out_dir=f"{scratch}/table")
    got = jobs.replayed_average_alerts(spark, data_dir, out_dir=f"{scratch}/replay")
    assert _rows(got) == _rows(exp) and got.columns == exp.columns
    sink = [r.value for r in spark.read.parquet(f"{scratch}/replay/average_sink").collect()]
    assert sorted(sink) == sorted(r.payload for r in exp.collect())
    assert (spark.read.parquet(f"{scratch}/replay/quarantine").count()
            == spark.read.parquet(f"{scratch}/table/quarantine").count() > 0)


def test_replay_goes_on_after_a_stop(spark, data_root, scratch):
    """The clock stands still between two landings, whatever the time in between."""
    data_dir = os.path.join(data_root, "sf0.001")
    stored = spark.read.parquet(f"{data_dir}/speed_payloads.parquet")
    cut = dt.datetime(2026, 11, 3)
    for part in (stored.where(F.col("timestamp") < cut), stored.where(F.col("timestamp") >= cut)):
        part.write.mode("append").parquet(f"{scratch}/src")
        plan = wall_clock_alert_plan(topic.read_topic(spark, f"{scratch}/src", stream=True),
                                     clock=Clock(replay=True, speed=100.0))
        q = jobs.start_to_files(plan, f"{scratch}/out", f"{scratch}/ck", available_now=False, processing_time="1 second")
        jobs.run_until_idle(q, idle_seconds=1)
    exp = topic_jobs.average_alert_job(spark, data_dir, out_dir=f"{scratch}/table")
    assert _rows(spark.read.parquet(f"{scratch}/out")) == _rows(exp)


def test_windows_fire_while_idle(spark, scratch):
    src = os.path.join(scratch, "src")
    now = dt.datetime.now(dt.timezone.utc)
    now_ms = int(now.timestamp() * 1000)
    # Made-up readings for the test, stamped with the current time.
    speeds = [("a", 120), ("b", 130), ("a", 0), ("c", 50), ("b", 140), ("b", 150)]
    recs = [(None, json.dumps({"deviceId": d, "speedInKmph": v, "timestamp": now_ms}).encode(),
             "fleet.telemetry.speed.v2", 0, i, now.replace(tzinfo=None), 1)
            for i, (d, v) in enumerate(speeds)]
    stale = json.dumps({"deviceId": "z", "speedInKmph": 1, "timestamp": now_ms - 3_600_000}).encode()
    recs.append((None, stale, "fleet.telemetry.speed.v2", 0, 99, now.replace(tzinfo=None), 1))
    spark.createDataFrame(recs, S.TOPIC_RECORD).write.parquet(src)
    q = jobs.start_to_files(wall_clock_alert_plan(topic.read_topic(spark, src, stream=True)),
                            f"{scratch}/out", f"{scratch}/ck", available_now=False,
                            processing_time="1 second")
    started = time.monotonic()
    jobs.run_until_idle(q, idle_seconds=16)
    assert time.monotonic() - started < 300
    rows = spark.read.parquet(f"{scratch}/out").collect()
    # Both windows holding the burst fire with the same mean; the cooldown
    # keeps only the first for the named device.
    assert len(rows) == 1
    r = rows[0]
    assert r.device_id == "b"
    assert abs(r.mean_kmph - 118.0) < 1e-9
    assert r.latest_event_ms == now_ms
    assert json.loads(r.payload)["message"].startswith("OVERSPEEDING at 118.0kmph")

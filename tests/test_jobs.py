"""End-to-end jobs over small topic dumps built here, and reruns of the
jobs that write."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.plans import readings_jobs, topic_jobs

BASE = dt.datetime(2026, 11, 2, 0, 0, 0)


def _record(i, payload, seconds, partition=0, key=None):
    value = None if payload is None else (payload if isinstance(payload, str) else json.dumps(payload))
    return (key, None if value is None else value.encode(), "fleet.telemetry.speed.v2", partition, i,
            BASE + dt.timedelta(seconds=seconds), 1)


def _dump(spark, folder, records):
    os.makedirs(folder, exist_ok=True)
    df = spark.createDataFrame(records, S.TOPIC_RECORD)
    df.write.mode("overwrite").parquet(os.path.join(folder, "speed_payloads.parquet"))
    return folder


def _reading(dev, speed, seconds):
    return {"deviceId": dev, "speedInKmph": speed,
            "timestamp": int((BASE + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc)
                             .timestamp() * 1000)}


def _demo(spark, scratch):
    """A small made-up topic dump: three devices, a few deliberately broken
    records and one record landed twice."""
    recs = []
    speeds = {"d_01": [90, 105, 110, 95, 120, 121], "d_02": [101, 80, 102], "d_03": [50, 60, 70]}
    i = 0
    for step in range(6):
        for dev, s in speeds.items():
            if step < len(s):
                recs.append(_record(i, _reading(dev, s[step], 2 * i), 2 * i, partition=i % 2))
                i += 1
    recs.append(_record(i, "{'deviceId':'x'}", 2 * i))            # malformed
    recs.append(_record(i + 1, '{"deviceId":"x","fw":"1"}', 2 * i))  # unknown field
    recs.append(_record(i + 2, None, 2 * i))                      # tombstone
    recs.append(recs[3])                                          # landed twice
    return _dump(spark, os.path.join(scratch, "data"), recs)


def test_instant_job_quarantines_and_alerts(spark, scratch):
    data = _demo(spark, scratch)
    out = os.path.join(scratch, "out")
    alerts = topic_jobs.instant_alert_job(spark, data, out_dir=out)
    got = sorted((r.device_id, r.speed_kmph) for r in alerts.collect())
    assert got == [("d_01", 105), ("d_01", 120), ("d_01", 121), ("d_02", 101), ("d_02", 102)]
    payload = json.loads(alerts.where("speed_kmph = 105").first().payload)
    assert list(payload) == ["deviceId", "message"]
    sink = spark.read.parquet(f"{out}/instant_sink")
    assert sink.columns == ["value"] and sink.count() == 5
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["malformed", "malformed", "unknown_field"]


def test_dual_job_is_both_jobs(spark, scratch):
    data = _demo(spark, scratch)
    dual = topic_jobs.dual_alert_job(spark, data, out_dir=os.path.join(scratch, "dual"))
    inst = topic_jobs.instant_alert_job(spark, data, out_dir=os.path.join(scratch, "i"))
    avg = topic_jobs.average_alert_job(spark, data, out_dir=os.path.join(scratch, "a"))
    exp = sorted([("instant", r.device_id, r.payload) for r in inst.collect()]
                 + [("average", r.device_id, r.payload) for r in avg.collect()])
    assert sorted(tuple(r) for r in dual.collect()) == exp


def test_backfill_rerun_replaces_only_its_days(spark, scratch):
    from fleetpulse.plans.storage import write_days

    data = _demo(spark, scratch)
    out = os.path.join(scratch, "bf")
    first = topic_jobs.alert_backfill_by_day(spark, data, out_dir=out).count()
    other = spark.createDataFrame([(dt.date(2020, 1, 1), "t", 0, 0, "z", "{}")],
                                  "day date, topic string, partition int, offset bigint, "
                                  "device_id string, payload string")
    write_days(other, os.path.join(out, "by_day"))
    again = topic_jobs.alert_backfill_by_day(spark, data, out_dir=out)
    assert again.where("day = date'2026-11-02'").count() == first
    assert again.where("day = date'2020-01-01'").count() == 1
    assert again.count() == first + 1


def test_keyed_sink_sets_aside_null_pairs(spark, scratch):
    folder = os.path.join(scratch, "kd")
    os.makedirs(folder)
    # Made-up outbound pairs for the test.
    pairs = [(" k ", "v"), (None, "v"), ("k", None), ("", ""), ("k", "Grüße – ok"), ("k", "Grüße – ok")]
    spark.createDataFrame(pairs, "key string, value string").write.parquet(f"{folder}/outbound_records.parquet")
    out = os.path.join(scratch, "ko")
    got = sorted((r.topic, bytes(r.key), bytes(r.value))
                 for r in topic_jobs.keyed_sink(spark, folder, out_dir=out).collect())
    t = S.KEYED_TOPIC
    assert got == sorted([(t, b" k ", b"v"), (t, b"", b""), (t, b"k", "Grüße – ok".encode()),
                          (t, b"k", "Grüße – ok".encode())])
    assert spark.read.parquet(f"{out}/set_aside").count() == 2


def test_latch_state_merge_rerun_is_stable(spark, sf001, scratch):
    first = sorted(tuple(r) for r in readings_jobs.latch_state_merge(spark, sf001, out_dir=scratch).collect())
    again = sorted(tuple(r) for r in readings_jobs.latch_state_merge(spark, sf001, out_dir=scratch).collect())
    assert first == again


def test_alert_table_upsert_rerun_adds_nothing(spark, sf001, scratch):
    n = readings_jobs.alert_table_upsert(spark, sf001, out_dir=scratch).count()
    assert readings_jobs.alert_table_upsert(spark, sf001, out_dir=scratch).count() == n
    assert n == readings_jobs.latched_breaches(spark, sf001).count()


def test_average_resume_and_state(spark, sf001, scratch):
    emitted = readings_jobs.average_alert_resume(spark, sf001, out_dir=scratch)
    state = {r.device_id: r.last_emitted_ms for r in spark.read.parquet(f"{scratch}/cooldown_states").collect()}
    last = emitted.groupBy("device_id").agg(F.max_by("latest_event_ms", "window_start").alias("l")).collect()
    for r in last:
        assert state[r.device_id] == r.l


def test_producer_retry_report_matches_brute_force(spark, data_root):
    from collections import defaultdict

    from tests.test_decode import _python_decode

    data_dir = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(data_dir, "speed_payloads.parquet")).collect()
    positions = {}
    for r in rows:
        if r.value is not None:
            positions[(r.topic, r.partition, r.offset)] = (r.topic, bytes(r.value), r.timestamp)
    by_value = defaultdict(list)
    for topic_name, value, ts in positions.values():
        by_value[(topic_name, value)].append(ts)
    exp = defaultdict(lambda: [0, 0, 0])
    for (_, value), stamps in by_value.items():
        if len(stamps) < 2:
            continue
        status, dev, _, _ = _python_decode(value)
        hour = min(stamps).replace(minute=0, second=0, microsecond=0)
        e = exp[(hour, dev if status == "ok" else None)]
        e[0] += 1
        e[1] += len(stamps) - 1
        e[2] = max(e[2], (max(stamps) - min(stamps)) // dt.timedelta(milliseconds=1))
    got = {(r.hour, r.device_id): [r.retried_values, r.extra_copies, r.max_gap_ms]
           for r in topic_jobs.producer_retry_report(spark, data_dir).collect()}
    assert got == dict(exp)


def test_alert_redelivery_report_matches_brute_force(spark, data_root):
    from collections import defaultdict

    data_dir = os.path.join(data_root, "odd")
    rows = {}
    for r in spark.read.parquet(os.path.join(data_dir, "alert_feed.parquet")).collect():
        rows[(r.topic, r.partition, r.offset)] = r
    by_value = defaultdict(list)
    for r in rows.values():
        by_value[(r.topic, bytes(r.value))].append(r)
    decoded = {(r.topic, r.partition, r.offset): r.device_id
               for r in topic_jobs.decode_records(spark, data_dir).collect()}
    exp = defaultdict(lambda: [0, 0])
    for recs in by_value.values():
        recs.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
        for i, r in enumerate(recs):
            again = any((r.timestamp - p.timestamp) <= dt.timedelta(milliseconds=60_000) for p in recs[:i])
            key = (r.timestamp.date(), r.topic, decoded[(r.topic, r.partition, r.offset)])
            exp[key][0] += 1
            exp[key][1] += int(again)
    got = {(r.day, r.topic, r.device_id): [r.alerts, r.repeated]
           for r in topic_jobs.alert_redelivery_report(spark, data_dir).collect()}
    assert got == dict(exp)
    assert sum(v[1] for v in got.values()) > 0

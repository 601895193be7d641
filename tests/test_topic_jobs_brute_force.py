"""The end-to-end jobs over the raw topic equal a plain-Python run of the
same rules over every record of the odd tables."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from fleetpulse.plans import topic_jobs
from tests import models
from tests.test_decode import _python_decode

PREFIX = "OVERSPEEDING at "
SUFFIX = "kmph! You've breached the Speed Limit! Please slow down."


def _payload(device, speed_text):
    return json.dumps({"deviceId": device, "message": PREFIX + speed_text + SUFFIX},
                      separators=(",", ":"), ensure_ascii=False)


def _ms(ts):
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


@pytest.fixture(scope="module")
def readings(spark, data_root):
    """Decoded readings of the odd raw topic, each log position once, in
    arrival order."""
    path = os.path.join(data_root, "odd", "speed_payloads.parquet")
    seen = {}
    for r in spark.read.parquet(path).collect():
        seen[(r.topic, r.partition, r.offset)] = r
    out = []
    for (topic, part, off), r in seen.items():
        status, dev, speed, event = _python_decode(None if r.value is None else bytes(r.value))
        if status == "ok" and dev is not None and speed is not None:
            out.append({"topic": topic, "partition": part, "offset": off, "ts": r.timestamp,
                        "device_id": dev, "speed": speed, "event": event})
    out.sort(key=lambda x: (x["ts"], x["partition"], x["offset"], x["topic"]))
    return out


def test_instant_alert_job(spark, data_root, readings, scratch):
    by_dev = defaultdict(list)
    for r in readings:
        by_dev[r["device_id"]].append(r)
    exp = set()
    for dev, rows in by_dev.items():
        idx, _ = models.latch([r["speed"] for r in rows])
        for i in idx:
            r = rows[i]
            exp.add((r["topic"], r["partition"], r["offset"], dev, r["speed"], _payload(dev, str(r["speed"]))))
    got = topic_jobs.instant_alert_job(spark, os.path.join(data_root, "odd"), out_dir=scratch)
    assert {tuple(r) for r in got.collect()} == exp
    assert got.count() == len(exp)


@pytest.mark.parametrize("scope", ["fleet", "device"])
def test_average_alert_jobs(spark, data_root, readings, scratch, scope):
    ready = [r for r in readings if r["event"] is not None and r["speed"] > 0
             and _ms(r["ts"]) - r["event"] <= 60_000]
    groups = defaultdict(list)
    for order, r in enumerate(ready):
        a = _ms(r["ts"])
        for k in (0, 1):
            start = (a // 5000 - k) * 5000
            key = (start,) if scope == "fleet" else (start, r["device_id"])
            groups[key].append((order, r))
    cands = defaultdict(list)
    for key, rows in groups.items():
        mean = sum(r["speed"] for _, r in rows) / len(rows)
        if mean <= 100:
            continue
        dev = max(rows, key=lambda x: x[0])[1]["device_id"] if scope == "fleet" else key[1]
        latest = max(0, max(r["event"] for _, r in rows))
        cands[dev].append((key[0], mean, latest))
    exp = set()
    for dev, rows in cands.items():
        rows.sort()
        for (start, mean, latest), keep in zip(rows, models.cooldown([x[2] for x in rows])):
            if keep:
                exp.add((start, dev, round(mean, 9), latest, _payload(dev, repr(mean))))
    job = topic_jobs.average_alert_job if scope == "fleet" else topic_jobs.device_average_alert_job
    got = job(spark, os.path.join(data_root, "odd"), out_dir=scratch).collect()
    got_set = {(_ms(r.window_start), r.device_id, round(r.mean_kmph, 9), r.latest_event_ms, r.payload)
               for r in got}
    assert got_set == exp
    assert all(_ms(r.window_end) - _ms(r.window_start) == 10_000 for r in got)

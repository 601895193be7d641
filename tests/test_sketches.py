"""Approximate reports stay within their stated error of the exact answer."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from fleetpulse.plans import readings_jobs, topic_jobs
from tests.compare import duck


def _rank_ok(values, got, q):
    """``got`` is present and its rank lies within 1% of the count of q * n."""
    s = sorted(values)
    n = len(s)
    if got not in s:
        return False
    lo = s.index(got) + 1
    hi = n - s[::-1].index(got)
    target = q * n
    tol = max(1.0, 0.01 * n)
    return lo - tol <= target <= hi + tol


def test_lag_quantiles(spark, sf001):
    got = {r.hour: r for r in readings_jobs.arrival_lag_quantiles(spark, sf001).collect()}
    rows = duck(sf001).sql(
        "select distinct on (seq) to_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600) h, "
        "epoch_us(arrival_ts)//1000 - event_ms lag "
        "from readings where event_ms is not null").fetchall()
    by_hour = defaultdict(list)
    for h, lag in rows:
        by_hour[h.astimezone(dt.timezone.utc).replace(tzinfo=None)].append(lag)
    assert set(got) == set(by_hour)
    for h, lags in by_hour.items():
        r = got[h]
        assert r.readings == len(lags)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(lags, v, q), (h, q)


def test_device_speed_quantiles(spark, sf001):
    got = {r.device_id: r for r in readings_jobs.device_speed_quantiles(spark, sf001).collect()}
    rows = duck(sf001).sql(
        "select distinct on (seq) device_id, speed_kmph from readings "
        "where device_id is not null and speed_kmph > 0").fetchall()
    by_dev = defaultdict(list)
    for d, s in rows:
        by_dev[d].append(s)
    assert set(got) == set(by_dev)
    for d, speeds in by_dev.items():
        assert got[d].readings == len(speeds)
        assert _rank_ok(speeds, got[d].p50_kmph, 0.5)
        assert _rank_ok(speeds, got[d].p95_kmph, 0.95)


def _decoded_readings(spark, data_dir):
    return topic_jobs.drop_null_records(spark, data_dir).where(
        "device_id is not null and speed_kmph is not null").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_active_devices_and_heavy_hitters(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = _decoded_readings(spark, data_dir)
    per_hour = defaultdict(set)
    count_hour = Counter()
    for r in rows:
        h = r.arrival_ts.replace(minute=0, second=0, microsecond=0)
        per_hour[h].add(r.device_id)
        count_hour[h] += 1
    got = {r.hour: r for r in topic_jobs.approx_active_devices(spark, data_dir).collect()}
    assert set(got) == set(per_hour)
    for h, devs in per_hour.items():
        assert got[h].readings == count_hour[h]
        exact = len(devs)
        if exact < 100:
            assert got[h].devices == exact
        else:
            assert abs(got[h].devices - exact) <= 0.05 * exact

    counts = Counter(r.device_id for r in rows)
    n = len(rows)
    hitters = {r.device_id: r.readings_est for r in topic_jobs.frequent_reporters(spark, data_dir).collect()}
    for d, c in counts.items():
        if c > 0.01 * n:
            assert d in hitters
        if c < 0.009 * n:
            assert d not in hitters
    for d, est in hitters.items():
        assert abs(est - counts[d]) <= 0.001 * n

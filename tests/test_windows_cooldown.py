"""Freshness, movement, sliding windows and the cooldown."""

import datetime as dt
import random


from fleetpulse.operators import cooldown, filters, windows
from tests import models

T0 = 1715781420000  # on a window boundary


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_freshness_and_movement(spark):
    # (age_ms, speed, kept)
    cases = [(0, 1, True), (60000, 120, True), (60001, 120, False), (-3600000, 120, True),
             (0, 0, False), (0, -5, False), (None, 120, False), (0, None, False)]
    rows = [(i, "d", s, None if a is None else T0 - a, _ts(T0)) for i, (a, s, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "seq bigint, device_id string, speed_kmph bigint, "
                                     "event_ms bigint, arrival_ts timestamp")
    kept = {r.seq for r in filters.window_readings(df).collect()}
    assert kept == {i for i, c in enumerate(cases) if c[2]}


WINDOW_ROWS = [(1, "a", 120, 1000), (2, "b", 90, 4000), (3, "a", 110, 5000), (4, "b", 90, 9999),
               (5, "a", 0, 9999), (6, "b", 111, 10000), (7, "c", 100, 30000)]


def _window_df(spark, rows):
    return spark.createDataFrame(
        [(s, d, v, T0 + t, _ts(T0 + t)) for s, d, v, t in rows],
        "seq bigint, device_id string, speed_kmph bigint, event_ms bigint, arrival_ts timestamp")


def test_fleet_and_device_windows(spark):
    df = filters.window_readings(_window_df(spark, WINDOW_ROWS))
    fleet = {(int(r.window_start.timestamp() * 1000) - T0): (r.mean_kmph, r.device_id, r.latest_event_ms - T0)
             for r in windows.windows_over_limit(windows.window_stats(df, "fleet")).collect()}
    assert fleet == {-5000: (105.0, "b", 4000), 0: (102.5, "b", 9999),
                     5000: (103.66666666666667, "b", 10000), 10000: (111.0, "b", 10000)}
    dev = {(r.device_id, int(r.window_start.timestamp() * 1000) - T0): (r.mean_kmph, r.latest_event_ms - T0)
           for r in windows.windows_over_limit(windows.window_stats(df, "device")).collect()}
    assert dev == {("a", -5000): (120.0, 1000), ("a", 0): (115.0, 5000), ("a", 5000): (110.0, 5000),
                   ("b", 5000): (100.5, 10000), ("b", 10000): (111.0, 10000)}


def test_windows_match_model(spark):
    rng = random.Random(3)
    rows = [(s, f"d{rng.randrange(5)}", rng.choice([1, 60, 99, 100, 101, 150]), rng.randrange(0, 120000))
            for s in rng.sample(range(1, 100000), 300)]
    df = _window_df(spark, rows)
    got = {int(r.window_start.timestamp() * 1000) - T0: (round(r.mean_kmph, 9), r.device_id,
                                                          r.latest_event_ms - T0)
           for r in windows.window_stats(df, "fleet").collect()}
    exp = {k: (round(m, 9), d, e) for k, (m, d, e) in
           models.windows([(s, d, v, t, t) for s, d, v, t in rows]).items()}
    assert got == exp


def _cooled(spark, rows, saved=None, cooldown_ms=60_000):
    df = spark.createDataFrame([(d, _ts(T0 + w * 5000), v) for d, w, v in rows],
                               "device_id string, window_start timestamp, latest_event_ms bigint")
    seed = None
    if saved is not None:
        seed = spark.createDataFrame(list(saved.items()), "device_id string, last_emitted_ms bigint")
    out = cooldown.apply_cooldown(df, cooldown_ms, saved=seed).collect()
    return {(r.device_id, int(r.window_start.timestamp() * 1000 - T0) // 5000): r.emitted for r in out}


def test_cooldown_fixture(spark):
    latest = [0, 40000, 59999, 60000, 100000, 120000, 120000, 70000]
    expected = [True, False, False, True, False, True, False, False]
    got = _cooled(spark, [("d", i, v) for i, v in enumerate(latest)])
    assert [got[("d", i)] for i in range(len(latest))] == expected


def test_cooldown_matches_fold(spark):
    rng = random.Random(5)
    rows, saved = [], {}
    for d in range(20):
        n = rng.randrange(1, 40)
        t = rng.randrange(0, 100000)
        for w in range(n):
            t += rng.choice([-20000, 0, 10000, 30000, 59999, 60000, 61000, 200000])
            rows.append((f"d{d}", w, t))
        if d % 3 == 0:
            saved[f"d{d}"] = rng.randrange(0, 200000)
    got = _cooled(spark, rows, saved)
    for d in {r[0] for r in rows}:
        mine = sorted((w, v) for dd, w, v in rows if dd == d)
        flags = models.cooldown([v for _, v in mine], seed=saved.get(d))
        assert [got[(d, w)] for w, _ in mine] == flags, d


def test_cooldown_off_emits_all(spark):
    got = _cooled(spark, [("d", 0, 0), ("d", 1, 1)], cooldown_ms=None)
    assert all(got.values())

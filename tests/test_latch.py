"""The instant-alert latch on tables: latched, per-spell and resumed."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetpulse.operators import latch
from tests import models

T0 = 1715781420000

# device: speeds in arrival order, with the expected alerts of both modes
CASES = {
    "a": ([90, 100, 120, 99, 110, 115, 80, 130], [100, 110, 115, 130], [100, 110, 130]),
    "b": ([105, None, 106], [105], [105]),
    "c": ([50, 99], [], []),
    "d": ([80, 101, 102, 103], [101], [101]),
    "e": ([120, 0, 121, 122], [120, 121, 122], [120, 121]),
}


def _rows(event_order="ascending"):
    """Interleave the devices: one reading of each device in turn."""
    rows, seq = [], 0
    longest = max(len(s) for s, _, _ in CASES.values())
    for i in range(longest):
        for dev, (speeds, _, _) in CASES.items():
            if i < len(speeds):
                seq += 1
                ev = {"ascending": T0 + seq, "descending": T0 - seq, "null": None}[event_order]
                rows.append((seq, dev, speeds[i], ev, None))
    return rows


def _readings(spark, rows):
    """Readings whose arrival time is ``seq`` seconds after the epoch."""
    df = spark.createDataFrame(
        [(s, d, v, e) for s, d, v, e, _ in rows],
        "seq bigint, device_id string, speed_kmph bigint, event_ms bigint")
    return df.withColumn("arrival_ts", F.timestamp_seconds("seq"))


def _by_device(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r.seq):
        out.setdefault(r.device_id, []).append(r.speed_kmph)
    return out


def test_latched_and_episode_alerts(spark):
    for order in ("ascending", "descending", "null"):
        df = _readings(spark, _rows(order))
        t1 = _by_device(latch.latched_breaches(df).collect())
        t2 = _by_device(latch.episode_breaches(df, bucket_ms=3_000).collect())
        for dev, (_, exp1, exp2) in CASES.items():
            assert t1.get(dev, []) == exp1, (order, dev)
            assert t2.get(dev, []) == exp2, (order, dev)


def test_alert_message_text(spark):
    df = _readings(spark, [(1, "d_01", 110, 1, None)])
    msg = latch.latched_breaches(df).first().message
    assert msg == "OVERSPEEDING at 110kmph! You've breached the Speed Limit! Please slow down."


def test_device_alert_state(spark):
    df = _readings(spark, _rows())
    got = {r.device_id: (r.speed_values, r.alert_sent) for r in latch.device_alert_state(df).collect()}
    assert got == {"a": ([100], False), "b": ([105], True), "d": ([101], True), "e": ([120], False)}


def _random_rows(rng, devices=12, n=400):
    rows = []
    for seq in rng.sample(range(1, 10 * n), n):
        dev = f"dev-{rng.randrange(devices)}"
        speed = rng.choice([None, 0, 50, 99, 100, 101, 130, 255])
        rows.append((seq, dev, speed, seq * 7, None))
    return rows


def test_latch_matches_row_at_a_time_model(spark):
    rng = random.Random(7)
    rows = _random_rows(rng)
    rows += rows[:40]  # whole-row copies
    df = _readings(spark, rows)
    got1 = {r.seq for r in latch.latched_breaches(df).collect()}
    got2 = {r.seq for r in latch.episode_breaches(df, bucket_ms=60_000).collect()}
    # Tiny buckets: every busy minute of a device is cut into time slices.
    got3 = {r.seq for r in latch.episode_breaches(df, bucket_ms=600_000, bucket_rows=2).collect()}
    exp1, exp2 = set(), set()
    unique = sorted(set(rows))
    for dev in {r[1] for r in unique}:
        mine = [r for r in unique if r[1] == dev]
        idx1, _ = models.latch([r[2] for r in mine])
        idx2, _ = models.latch([r[2] for r in mine], mode="once_per_episode")
        exp1 |= {mine[i][0] for i in idx1}
        exp2 |= {mine[i][0] for i in idx2}
    assert got1 == exp1
    assert got2 == exp2
    assert got3 == exp2


def test_resume_from_saved_latch(spark):
    rng = random.Random(11)
    rows = _random_rows(rng, devices=9, n=300)
    df = _readings(spark, rows)
    saved_rows = [("dev-0", 1, [120], True), ("dev-1", 2, [130], False), ("dev-2", None, [101], True),
                  ("dev-99", 5, [100], True)]
    saved = spark.createDataFrame(saved_rows, "device_id string, first_breach_ms bigint, "
                                              "speed_values array<bigint>, alert_sent boolean")
    got = {r.seq for r in latch.latched_breaches(df, saved_state=saved).collect()}
    start = {d: ("sent" if s else "cleared") for d, _, _, s in saved_rows}
    exp = set()
    for dev in {r[1] for r in rows}:
        mine = sorted(r for r in rows if r[1] == dev)
        idx, _ = models.latch([r[2] for r in mine], state=start.get(dev, "none"))
        exp |= {mine[i][0] for i in idx}
    assert got == exp


def test_spells(spark):
    rows = [(1, "a", 101, 10, None), (2, "a", 120, None, None), (3, "a", 90, 30, None),
            (4, "a", 100, 40, None), (5, "b", 150, 50, None), (6, "a", None, 60, None),
            (7, "a", 130, 70, None)]
    df = _readings(spark, rows)
    expected = [("a", 1, 2, 2, 120, 10, None), ("a", 4, 7, 2, 130, 40, 70), ("b", 5, 5, 1, 150, 50, 50)]
    got = sorted(tuple(r) for r in latch.spells(df, bucket_ms=2_000).collect())
    assert got == expected
    sliced = sorted(tuple(r) for r in latch.spells(df, bucket_ms=10_000, bucket_rows=1).collect())
    assert sliced == expected


def test_latch_spans_blocks_of_the_order(spark, monkeypatch):
    """A device's mute and recovery hold across blocks, and no join is keyed by the device alone."""
    monkeypatch.setattr(latch, "BLOCK_SEQS", 3)
    rng = random.Random(5)
    rows = [(i, rng.choice("aaaab"), rng.choice([90, 99, 100, 120])) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, device_id string, speed_kmph long")
    got = {r.seq for r in latch.latched_breaches(df).collect()}
    want, state = set(), {}
    for seq, device, speed in rows:
        breached, recovered = state.get(device, (False, False))
        if speed >= 100 and (recovered or not breached):
            want.add(seq)
        state[device] = (breached or speed >= 100, recovered or (breached and speed < 100))
    assert got == want


def test_a_busy_device_is_cut_within_an_hour(spark, monkeypatch):
    """The latch over arrival times agrees with that over sequence numbers, however small the parts."""
    monkeypatch.setattr(latch, "BUCKET_ROWS", 4)
    rng = random.Random(6)
    start = dt.datetime(2026, 11, 2, 3)
    rows = [(i, rng.choice("aaaaab"), rng.choice([90, 99, 100, 120]), start + dt.timedelta(seconds=i * 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, device_id string, speed_kmph long, arrival_ts timestamp")
    by_time = latch.latched_breaches(df, order=("arrival_ts", "seq"))
    assert {r.seq for r in by_time.collect()} == {r.seq for r in latch.latched_breaches(df).collect()}
    blocks = latch.with_block(df.where("device_id = 'a'"), "device_id", "arrival_ts").groupBy("_block").count()
    assert blocks.agg({"count": "max"}).first()[0] <= 12

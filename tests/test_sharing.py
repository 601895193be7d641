"""The number of vehicles behind an id, against a search for the largest set
of readings of which no two fit one vehicle."""

import os
import random
from collections import defaultdict
from itertools import combinations

from fleetpulse.operators.sharing import vehicles_per_id
from fleetpulse.plans import topic_jobs


def _fit(a, b):
    return abs(a[1] - b[1]) * 1000 <= 50 * abs(a[0] - b[0])


def _chains(points):
    """Fewest chains that cover the points, by matching each with its successor."""
    points = sorted(set(points))
    after = {i: [j for j in range(i + 1, len(points)) if _fit(points[i], points[j])] for i in range(len(points))}
    taken = {}

    def place(i, seen):
        for j in after[i]:
            if j not in seen:
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return len(points) - sum(place(i, set()) for i in after)


def test_vehicles_of_small_histories(spark):
    rng = random.Random(5)
    rows = [(f"d{d}", 1_790_000_000_000 + rng.randrange(span), rng.choice((0, 20, 21, 90, 100, 250)))
            for d, span in enumerate([1, 900, 4_000, 12_000, 70_000, 200_000] * 6) for _ in range(rng.randrange(1, 40))]
    rows += rows[:50]
    histories = defaultdict(list)
    for device, at, speed in rows:
        histories[device].append((at, speed))
    df = spark.createDataFrame(rows, "device_id string, event_ms long, speed_kmph long")
    expected = {d: (len(points), _chains(points)) for d, points in histories.items()}
    for block in (5_000, 60_000):
        got = {r.device_id: (r.readings, r.vehicles) for r in vehicles_per_id(df, block_ms=block).collect()}
        assert got == expected
    assert vehicles_per_id(df.limit(0)).collect() == []


def test_stored_topic(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        readings = (topic_jobs.drop_null_records(spark, data_dir)
                    .where("device_id is not null and speed_kmph between 0 and 250 and event_ms >= 100000000000").collect())
        histories = defaultdict(list)
        for r in readings:
            histories[r.device_id].append((r.event_ms, r.speed_kmph))
        got = {r.device_id: r for r in topic_jobs.shared_id_report(spark, data_dir).collect()}
        assert {d: r.readings for d, r in got.items()} == {d: len(p) for d, p in histories.items()}
        for device, points in histories.items():
            apart = any(not _fit(a, b) for a, b in combinations(points[:200], 2))
            assert got[device].vehicles >= 1 + apart
            if len(points) < 150:
                assert got[device].vehicles == _chains(points)

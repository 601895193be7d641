"""Corrected alerts are delivered and withdrawn once, also when one holds again."""

import datetime as dt
import os

from fleetpulse.plans.corrections import alert_correction_ledger, correct_alerts


def _count(spark, folder, name):
    return spark.read.schema("seq long").parquet(f"{folder}/{name}").count()


def test_repeating_the_correction_changes_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    first = sorted(alert_correction_ledger(spark, data_dir, scratch).collect())
    files = {name: _count(spark, scratch, name) for name in ("ledger", "instant_sink", "withdrawn")}
    assert sorted(alert_correction_ledger(spark, data_dir, scratch).collect()) == first
    assert files == {name: _count(spark, scratch, name) for name in files}
    assert files["instant_sink"] == len(first)
    assert files["withdrawn"] == sum(r.status == "withdrawn" for r in first) > 0


def test_only_days_with_changes_are_written(spark, scratch):
    rows = [(seq, "a", dt.datetime(2026, 11, day, 12), f"m{seq}") for seq, day in ((1, 2), (2, 2), (3, 3), (4, 4))]
    calls = [rows[:3], rows[1:], rows]
    expected = [{1: "kept", 2: "kept", 3: "kept"}, {1: "withdrawn", 2: "kept", 3: "kept", 4: "added"},
                {1: "added", 2: "kept", 3: "kept", 4: "added"}]
    for alerts, statuses in zip(calls, expected):
        df = spark.createDataFrame(alerts, "seq long, device_id string, arrival_ts timestamp, message string")
        assert {r.seq: r.status for r in correct_alerts(df, scratch).collect()} == statuses
    versions = {d: len(os.listdir(f"{scratch}/ledger/day=2026-11-0{d}")) for d in (2, 3, 4)}
    assert versions == {2: 3, 3: 1, 4: 1}
    assert _count(spark, scratch, "instant_sink") == 5 and _count(spark, scratch, "withdrawn") == 1

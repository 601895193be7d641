"""Alert texts: messages, payloads and the speed an alert reports."""

import json
import random

from pyspark.sql import functions as F

from fleetpulse.functions.alert_text import alert_message, alert_payload, message_speed


def test_mean_prints_shortest_round_trip(spark):
    rng = random.Random(1)
    means = sorted({sum(rng.randint(1, 300) for _ in range(n)) / n
                    for n in range(1, 120) for _ in range(30)})
    df = spark.createDataFrame([(m,) for m in means], "m double")
    got = [(r.m, r.msg) for r in df.select("m", alert_message(F.col("m")).alias("msg")).collect()]
    for m, msg in got:
        assert msg == f"OVERSPEEDING at {m!r}kmph! You've breached the Speed Limit! Please slow down."


def test_payload_is_compact_ordered_json(spark):
    # Made-up device ids and text for the test.
    rows = [("tcu-00ab", "a \"quoted\" Grüße – text"), (None, "m"), (" X ", "tab\there")]
    df = spark.createDataFrame(rows, "d string, m string")
    got = [r.p for r in df.select(alert_payload(F.col("d"), F.col("m")).alias("p")).collect()]
    for (d, m), p in zip(rows, got):
        assert list(json.loads(p).items()) == [("deviceId", d), ("message", m)]
        assert ", " not in p.replace(m, "") and "Grüße" in got[0]


def test_message_speed(spark):
    msgs = ["OVERSPEEDING at 110kmph! You've breached the Speed Limit! Please slow down.",
            "OVERSPEEDING at 103.66666666666667kmph! You've breached the Speed Limit! Please slow down.",
            "something else", None]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r.s for r in df.select(message_speed(F.col("m")).alias("s")).collect()]
    assert got == [110.0, 103.66666666666667, None, None]

"""The live device table equals a plain pass over the whole log, however it is cut."""

import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import decode
from fleetpulse.sources import topic
from fleetpulse.streaming import status


def _expected(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/speed_payloads.parquet", f"{data_dir}/speed_payloads_next.parquet")
    devices = {}
    for r in decode.decoded_readings(decode.decode_readings(topic.drop_copies(records))).withColumn(
            "ms", F.unix_millis("arrival_ts")).collect():
        if None not in (r.device_id, r.speed_kmph, r.event_ms):
            devices.setdefault(r.device_id, []).append(r)
    rows = set()
    for device, readings in devices.items():
        newest = max(readings, key=lambda r: (min(r.event_ms, r.ms), r.ms, r.partition, r.offset))
        rows.add((device, newest.event_ms, newest.speed_kmph, newest.arrival_ts, newest.speed_kmph >= 100,
                  max(r.arrival_ts for r in readings), len(readings)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_of_both_dumps(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    got = status.device_status_stream(spark, data_dir, out_dir=scratch)
    assert got.columns == ["device_id", "event_ms", "speed_kmph", "arrival_ts", "breach", "last_heard_ts", "readings"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(spark, data_dir)
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0

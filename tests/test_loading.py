"""The readings table loaded from both dumps of the raw topic."""

import os

import pytest

from fleetpulse import schemas as S
from fleetpulse.operators import decode, latch
from fleetpulse.plans import loading, topic_jobs
from fleetpulse.plans.numbering import number_rows


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_both_dumps(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    first, second = (spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("speed_payloads", "speed_payloads_next"))
    loading.load_readings(first, f"{scratch}/run")
    after_first = _rows(spark.read.parquet(f"{scratch}/run/readings"), loading.READING_COLS)
    got = loading.readings_load_job(spark, data_dir, out_dir=f"{scratch}/run")  # loads the first dump again
    rows = _rows(got, loading.READING_COLS)
    assert set(after_first) < set(rows)
    assert [r.seq for r in got.orderBy("seq").collect()] == list(range(len(rows)))

    log = f"{scratch}/log"
    first.write.parquet(f"{log}/speed_payloads.parquet")
    rest = second.join(first, S.LOG_POSITION, "left_anti").select(*first.columns)
    rest.write.mode("append").parquet(f"{log}/speed_payloads.parquet")
    whole = topic_jobs.topic.drop_copies(decode.decode_readings(spark.read.parquet(f"{log}/speed_payloads.parquet")))
    cols = [*S.LOG_POSITION, "device_id", "speed_kmph", "event_ms", "arrival_ts"]
    assert _rows(got, cols) == _rows(decode.decoded_readings(whole), cols)
    by_seq = [(r.arrival_ts, r.partition, r.offset) for r in got.orderBy("seq").collect()]
    old = len(after_first)
    assert by_seq[:old] == sorted(by_seq[:old]) and by_seq[old:] == sorted(by_seq[old:])
    assert _rows(spark.read.parquet(f"{scratch}/run/quarantine"), S.LOG_POSITION) == _rows(decode.rejected(whole), S.LOG_POSITION)

    alerts = latch.latched_breaches(got.select("seq", "device_id", "speed_kmph", "event_ms", "arrival_ts"))
    exp = topic_jobs.instant_alert_job(spark, log, out_dir=f"{scratch}/alerts")
    assert _rows(alerts.join(got.select("seq", *S.LOG_POSITION), "seq"), S.LOG_POSITION) == _rows(exp, S.LOG_POSITION)


def test_number_rows(spark, scratch):
    numbers = spark.range(1000).selectExpr("(id * 37) % 1000 as v", "id").repartition(7)
    got = number_rows(numbers, ["v"], f"{scratch}/sorted", "nth").collect()
    assert len(got) == 1000 and all(r.nth == r.v for r in got)
    assert number_rows(numbers.where("v < 0"), ["v"], f"{scratch}/none").collect() == []

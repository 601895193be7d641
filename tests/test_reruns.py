"""Jobs that run again into the same output folder."""

import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import readings_jobs, topic_jobs


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _part(spark, source, folder, where):
    """The tables of ``source`` with only some of the readings."""
    for name in ("readings", "latch_states", "cooldown_states"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        (rows.where(where) if name == "readings" else rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _middle(spark, source):
    return spark.read.parquet(f"{source}/readings.parquet").agg(F.percentile_approx("seq", 0.5)).first()[0]


def test_alerts_reach_their_sink_once(spark, small, scratch):
    want = _rows(readings_jobs.alert_sink(spark, small, out_dir=scratch))
    assert want and _rows(spark.read.parquet(f"{scratch}/sink")) == want
    assert _rows(readings_jobs.alert_sink(spark, small, out_dir=scratch)) == want
    assert _rows(spark.read.parquet(f"{scratch}/sink")) == want


def test_a_stop_between_stage_and_sink_is_made_up_for(spark, small, scratch):
    from fleetpulse.plans.storage import append_new

    alerts = readings_jobs.encode_alerts(spark, small).join(
        readings_jobs.latched_breaches(spark, small).select("seq"), "seq").join(
        spark.read.parquet(f"{small}/readings.parquet").select("seq", F.to_date("arrival_ts").alias("day")).distinct(), "seq")
    append_new(alerts.limit(5), f"{scratch}/staged/sink", ["seq"], "day")
    want = _rows(readings_jobs.alert_sink(spark, small, out_dir=scratch))
    assert _rows(spark.read.parquet(f"{scratch}/sink")) == want


def test_dual_job_writes_alerts_and_rejects_once(spark, small, scratch):
    folders = ("instant_sink", "average_sink", "quarantine")
    topic_jobs.dual_alert_job(spark, small, out_dir=scratch)
    first = [_rows(spark.read.parquet(f"{scratch}/{f}")) for f in folders]
    topic_jobs.dual_alert_job(spark, small, out_dir=scratch)
    assert first == [_rows(spark.read.parquet(f"{scratch}/{f}")) for f in folders]


def test_latch_resumed_over_two_parts_equals_one_run(spark, small, scratch):
    middle = _middle(spark, small)
    parts = [_part(spark, small, f"{scratch}/{i}", w) for i, w in enumerate((f"seq <= {middle}", f"seq > {middle}"))]
    want = readings_jobs.instant_alert_resume(spark, small, out_dir=f"{scratch}/whole")
    got = [_rows(readings_jobs.instant_alert_resume(spark, p, out_dir=f"{scratch}/out")) for p in parts]
    assert sorted(got[0] + got[1]) == _rows(want)
    assert _rows(readings_jobs.instant_alert_resume(spark, small, out_dir=f"{scratch}/whole")) == []
    assert _rows(spark.read.parquet(f"{scratch}/out/alerts")) == _rows(want)


def test_cooldown_goes_on_from_the_state_it_saved(spark, small, scratch):
    assert _rows(readings_jobs.average_alert_resume(spark, small, out_dir=scratch))
    assert _rows(readings_jobs.average_alert_resume(spark, small, out_dir=scratch)) == []
    first = _rows(readings_jobs.cooldown_state_merge(spark, small, out_dir=f"{scratch}/merge"))
    assert _rows(readings_jobs.cooldown_state_merge(spark, small, out_dir=f"{scratch}/merge")) == first


def test_alert_table_retires_alerts_that_no_longer_hold(spark, small, scratch):
    schema = spark.read.parquet(f"{small}/readings.parquet").select("seq", "device_id", "speed_kmph", "event_ms").schema
    readings = spark.createDataFrame([(1, "d", 110, 1), (2, "d", 120, 2), (3, "d", 50, 3), (4, "d", 130, 4)], schema)
    readings.where("seq > 1").write.parquet(f"{scratch}/late/readings.parquet")
    readings.write.parquet(f"{scratch}/all/readings.parquet")

    def merged(part):
        alerts = readings_jobs.alert_table_upsert(spark, f"{scratch}/{part}", out_dir=f"{scratch}/out")
        return sorted(r.seq for r in alerts.collect())

    assert [merged("late"), merged("all"), merged("all")] == [[2, 4], [1, 4], [1, 4]]

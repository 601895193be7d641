"""Table paths stay in the JVM and never funnel rows through one partition."""

import contextlib
import io
import re

import pytest

from fleetpulse.operators import decode
from fleetpulse.plans import readings_jobs, topic_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapGroupsInArrow", "MapInArrow")

READINGS_QUERIES = [
    "fresh_readings", "moving_readings", "speed_breaches", "alert_messages", "encode_alerts",
    "latched_breaches", "episode_breaches", "device_alert_state", "episode_summary",
    "device_breach_summary", "stale_reading_report", "fleet_sliding_windows",
    "device_sliding_windows", "window_mean_speed", "window_last_device", "window_latest_event",
    "windows_over_limit", "alert_cooldown", "alert_suppression_report", "hourly_fleet_mean_speed",
    "arrival_lag_quantiles", "device_speed_quantiles", "alert_delivery_reconcile",
]
TOPIC_QUERIES = ["topic_source", "decode_readings", "drop_null_records", "reject_summary",
                 "decode_records", "alert_digest_daily", "approx_active_devices",
                 "producer_retry_report", "alert_redelivery_report"]


#: The cooldown's fold goes from row to row, which no built-in function does in
#: linear time, so these plans have Arrow passes, and no other Python.
COOLDOWN = ["alert_cooldown", "alert_suppression_report"]


def _python_nodes(plan, but=()) -> list[str]:
    return [n for n in PYTHON_NODES if n in plan and n not in but]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


@pytest.mark.parametrize("name", READINGS_QUERIES + TOPIC_QUERIES)
def test_table_query_plan(spark, sf001, name):
    module = readings_jobs if name in READINGS_QUERIES else topic_jobs
    plan = _plan(getattr(module, name)(spark, sf001))
    assert not _python_nodes(plan, ["MapInArrow"] if name in COOLDOWN else ()), plan
    assert "SinglePartition" not in plan, plan


def test_alert_job_plans(spark, sf001):
    decoded = decode.decode_readings(topic_jobs.speed_records(spark, sf001))
    for df, python in ((topic_jobs.instant_alerts(decoded), ()),
                       (topic_jobs.average_alerts(decoded, "fleet"), ["MapInArrow"]),
                       (topic_jobs.average_alerts(decoded, "device"), ["MapInArrow"])):
        plan = _plan(df)
        assert not _python_nodes(plan, python), plan
        assert "SinglePartition" not in plan, plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(readings_jobs.fresh_readings(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(event_ms\)", plan), plan
    plan = _plan(readings_jobs.latched_breaches(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(speed_kmph,100\)", plan), plan
    assert "ReadSchema: struct<seq:bigint,device_id:string,speed_kmph:bigint>" in plan


def test_spread_only_coarse_inputs(spark):
    from fleetpulse.plans.storage import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert "RoundRobinPartitioning" not in _plan(spread(wide))
    narrow = spark.range(0, 1000, numPartitions=1)
    assert "RoundRobinPartitioning" in _plan(spread(narrow))

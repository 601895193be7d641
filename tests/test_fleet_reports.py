"""The report of candidate limits agrees with the alerts under each limit."""

import os

import pytest

from fleetpulse.plans import readings_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_limits_give_the_alerts_of_each_limit(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.limit_kmph, r.kind): (r.alerts, r.devices)
           for r in readings_jobs.limit_impact_report(spark, data_dir, [90, 100, 100_000]).collect()}
    want = {}
    for limit in (90, 100, 100_000):
        instant = readings_jobs.latched_breaches(spark, data_dir, limit).collect()
        average = readings_jobs.alert_cooldown(spark, data_dir, limit=limit).where("emitted").collect()
        for kind, rows in (("instant", instant), ("average", average)):
            want[limit, kind] = len(rows), len({r.device_id for r in rows})
    assert got == want

"""Correction of delivered alerts, after the readings behind them were repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import alert_payload, utc_day
from fleetpulse.operators import latch
from fleetpulse.plans.delivery import deliver_once
from fleetpulse.plans.readings_jobs import readings, readings_repair_job
from fleetpulse.plans.storage import append_new, materialize, read_days, read_if_exists, write_days
from fleetpulse.session import run_dir, scratch_dir

KEY = ["seq", "device_id"]


def correct_alerts(alerts: DataFrame, folder: str) -> DataFrame:
    """Bring what was delivered from ``folder`` in line with ``alerts``, and return its ledger.

    Alerts that are due go to ``instant_sink``, those that no longer hold to
    ``withdrawn``, each once.  The ledger has a folder per day, and only days
    with a change are written.  An alert is ``kept`` since the first call,
    ``added`` by a later one, or ``withdrawn``; ``changes`` counts how often
    that changed, so an alert that holds again is also delivered again.
    """
    spark = alerts.sparkSession
    now = alerts.select(*KEY, utc_day(F.col("arrival_ts")).alias("day"), "message")
    if read_if_exists(spark, f"{folder}/ledger") is None:
        rows = now.select("*", F.lit("kept").alias("status"), F.lit(0).alias("changes"), F.lit(True).alias("changed"))
    else:
        held = read_days(spark, f"{folder}/ledger").select(
            *KEY, F.col("day").alias("old_day"), F.col("message").alias("old_message"), "status", "changes")
        holds = F.col("message").isNotNull()
        held_before = F.coalesce(F.col("status") != "withdrawn", F.lit(False))
        rows = (held.join(now, KEY, "full").withColumn("changed", holds != held_before)
                .select(*KEY, F.coalesce("day", "old_day").alias("day"), F.coalesce("message", "old_message").alias("message"),
                        F.when(~F.col("changed"), F.col("status")).when(holds, "added").otherwise("withdrawn").alias("status"),
                        (F.coalesce("changes", F.lit(0)) + F.col("changed").cast("int")).alias("changes"), "changed"))
    rows = materialize(rows, f"{scratch_dir(spark, 'correct_alerts')}/ledger")
    changed = rows.where("changed").drop("changed")
    due = (changed.where("status != 'withdrawn'").withColumn("payload", alert_payload(F.col("device_id"), F.col("message")))
           .withColumn("midnight", F.timestamp_seconds(F.unix_date("day") * 86_400)))
    deliver_once(due, folder, "instant_sink", [*KEY, "changes"], "midnight")
    append_new(changed.where("status = 'withdrawn'"), f"{folder}/withdrawn", [*KEY, "changes"], "day")
    write_days(rows.drop("changed").join(changed.select("day").distinct(), "day", "left_semi"), f"{folder}/ledger")
    return rows.drop("changed")


def alert_correction_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Deliver the instant alerts of the readings as stored, then correct them by the repaired readings.

    A further run into the same ``out_dir`` only corrects.
    """
    run = run_dir(spark, "alert_correction_ledger", out_dir)
    if read_if_exists(spark, f"{run}/ledger") is None:
        correct_alerts(latch.latched_breaches(readings(spark, data_dir), limit), run)
    repaired = readings_repair_job(spark, data_dir, f"{run}/repair")
    ledger = correct_alerts(latch.latched_breaches(repaired, limit), run)
    return ledger.select(*KEY, "day", "message", "status")

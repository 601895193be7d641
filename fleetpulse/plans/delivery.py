"""Delivery of alerts to sinks that hold payloads only, each alert once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.alert_text import utc_day
from fleetpulse.plans.storage import append_new
from fleetpulse.streaming.jobs import start_to_topic


def deliver_once(alerts: DataFrame, folder: str, sink: str, key: Sequence[str], time: str) -> None:
    """Append the ``payload`` of each alert to ``folder/sink`` once, however
    often its job runs or stops half way.

    Alerts with a new ``key`` are staged in a table with a folder per UTC day
    of their ``time``, of which a rerun reads only the days that it has alerts
    for.  A stream then moves what is new there to the sink, and its
    checkpoint keeps what was delivered.
    """
    spark, staged = alerts.sparkSession, f"{folder}/staged/{sink}"
    rows = alerts.select(*key, "payload", utc_day(F.col(time)).alias("day"))
    append_new(rows, staged, key, "day")
    new = spark.readStream.schema(rows.schema).parquet(staged)
    start_to_topic(new, f"{folder}/_checkpoints/{sink}", "parquet", {"path": f"{folder}/{sink}"},
                   available_now=True).awaitTermination()

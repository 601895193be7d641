"""A live table of each device's latest speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.operators import decode, filters
from fleetpulse.plans.storage import VERSION, append, read_current
from fleetpulse.session import run_dir
from fleetpulse.streaming.ingest import RECORD_ORDER
from fleetpulse.streaming.jobs import stream_session
from fleetpulse.streaming.services import landed_dumps, start_sink, store_once


def latest_status(readings: DataFrame, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Per device its newest reading, when it was last heard, and its number of readings.

    A reading is as old as its event time says, but never newer than its
    arrival: trips uploaded late don't replace newer readings, and a clock
    that runs ahead doesn't hold them off.
    """
    time = F.least("event_ms", F.unix_millis("arrival_ts"))
    newest = F.max_by(F.struct("event_ms", "speed_kmph", "arrival_ts"), F.struct(time.alias("time"), *RECORD_ORDER))
    return (filters.usable_readings(readings).where("event_ms is not null").groupBy("device_id")
            .agg(newest.alias("newest"), F.max("arrival_ts").alias("last_heard_ts"), F.count("*").alias("readings"))
            .select("device_id", "newest.*", filters.is_breach(limit, "newest.speed_kmph").alias("breach"),
                    "last_heard_ts", "readings"))


def keep_status(records: DataFrame, folder: str, limit: int = S.SPEED_LIMIT) -> None:
    """Bring the table ``folder/status`` up to date with all records landed by now.

    Each micro-batch appends the devices that it changed; the newest row of a
    device counts (``storage.read_current``).  Undecodable records go to
    ``folder/quarantine``.
    """
    stored = store_once(records, folder)
    start_sink(decode.rejected(stored), folder, "quarantine")()

    def save(changed: DataFrame, batch: int) -> None:
        append(changed.withColumn(VERSION, F.lit(batch).cast("bigint")), f"{folder}/status")

    (latest_status(decode.decoded_readings(stored), limit).writeStream.outputMode("update").foreachBatch(save)
     .option("checkpointLocation", f"{folder}/_checkpoints/status").trigger(availableNow=True).start().awaitTermination())


def device_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Each device's latest speed, kept up to date over the raw speed topic.

    The stream reads the first dump to its end and stops, then goes on with the second.
    """
    run = run_dir(spark, "device_status_stream", out_dir)
    session = stream_session(spark, state_partitions)
    for dumps in ("speed_payload[s].parquet", "speed_payloads{,_next}.parquet"):
        keep_status(landed_dumps(session, data_dir, dumps, max_files_per_trigger), run)
    return read_current(spark, f"{run}/status", ["device_id"])

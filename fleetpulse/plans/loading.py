"""Loading dumps of the raw speed topic into the typed readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.operators import decode
from fleetpulse.plans.numbering import number_rows
from fleetpulse.plans.storage import append, append_new, materialize, read_if_exists, spread, table
from fleetpulse.session import run_dir, scratch_dir
from fleetpulse.sources import topic

READING_COLS = ["seq", *S.LOG_POSITION, "device_id", "speed_kmph", "event_ms", "arrival_ts"]


def load_readings(records: DataFrame, folder: str) -> None:
    """Add a dump's records to ``folder/readings``, and undecodable ones to
    ``folder/quarantine``, each log position once.

    New readings are numbered in their order of arrival, after all that the
    table holds.  So dumps must be loaded in the order in which they arrived.
    Loading a dump again adds nothing.
    """
    spark = records.sparkSession
    scratch = scratch_dir(spark, "load_readings")
    decoded = materialize(topic.drop_copies(decode.decode_readings(spread(records))), f"{scratch}/decoded")
    new, next_seq = decode.decoded_readings(decoded), 0
    held = read_if_exists(spark, f"{folder}/readings")
    if held is not None:
        next_seq = (held.agg(F.max("seq")).first()[0] or 0) + 1
        # Copies of a record share its arrival time, so older readings need no look.
        oldest = decoded.agg(F.min("arrival_ts")).first()[0]
        new = new.join(held.where(F.col("arrival_ts") >= F.lit(oldest)).select(*S.LOG_POSITION), S.LOG_POSITION, "left_anti")
    numbered = number_rows(new, [*S.ARRIVAL_ORDER, "topic"], f"{scratch}/sorted")
    append(numbered.withColumn("seq", F.col("seq") + next_seq).select(*READING_COLS), f"{folder}/readings")
    append_new(decode.rejected(decoded), f"{folder}/quarantine", S.LOG_POSITION)


def readings_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load both dumps of the raw speed topic, each in a run of its own, into
    the readings table that the alert queries work on."""
    run = run_dir(spark, "readings_load_job", out_dir)
    for dump in ("speed_payloads", "speed_payloads_next"):
        load_readings(table(spark, data_dir, dump), run)
    return spark.read.parquet(f"{run}/readings")

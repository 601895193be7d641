"""The instant-alert latch over a stream, one distributed step per micro-batch.

A state processor gets all new readings of a device in one worker.  Here each
micro-batch runs the latch for tables instead: first breaches and recoveries
are summarised per task, and a busy device is dealt over many tasks.  What
the latch remembers is a table of its own.  A device changes there at most
twice, from never breached to muted to recovered, so the table stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import alert_payload
from fleetpulse.operators import decode, filters, latch
from fleetpulse.plans.storage import append, read_if_exists
from fleetpulse.session import scratch_dir
from fleetpulse.streaming.ingest import HEARTBEAT_TOPIC, RECORD_ORDER

STATE = ["device_id", "first_breach_ms", "speed_values", "alert_sent"]
ALERTS = ("topic string, partition int, offset bigint, arrival_ts timestamp, device_id string, "
          "speed_kmph bigint, event_ms bigint, payload string, batch int")


def latch_state_before(spark: SparkSession, folder: str, batch_id: int | None = None,
                       saved_state: DataFrame | None = None) -> DataFrame:
    """The latch of each device that has breached, as it was before the
    micro-batch ``batch_id``, or as it is now; ``saved_state`` is where the stream began."""
    parts = [] if saved_state is None else [saved_state.select(*STATE, F.lit(-1).alias("batch"))]
    log = read_if_exists(spark, f"{folder}/latch_states")
    if log is not None:
        parts.append(log.select(*STATE, "batch") if batch_id is None
                     else log.where(F.col("batch") < batch_id).select(*STATE, "batch"))
    if not parts:
        return spark.createDataFrame([], S.LATCH_STATE)
    states = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = states.groupBy("device_id").agg(F.max_by(F.struct(*STATE[1:]), "batch").alias("state"))
    return newest.select("device_id", "state.*")


def _append_batch(rows: DataFrame, path: str, key: Sequence[str], batch_id: int) -> None:
    """Append the rows of a micro-batch, but for those that an attempt that failed has left."""
    held = read_if_exists(rows.sparkSession, f"{path}/batch={batch_id}")
    if held is not None:
        rows = rows.join(held.select(*key), list(key), "left_anti").select(*rows.columns)
    append(rows.withColumn("batch", F.lit(batch_id)), path, "batch")


def start_latch(decoded: DataFrame, folder: str, limit: int = S.SPEED_LIMIT,
                saved_state: DataFrame | None = None) -> StreamingQuery:
    """Run the latch over all that a stream of decoded records holds by now.

    Each log position must come once.  Alerts go to the table
    ``folder/instant_alerts``, once each, also if a micro-batch is repeated
    after a failure: it starts again from the latch before it.
    """
    spark = decoded.sparkSession
    if read_if_exists(spark, f"{folder}/instant_alerts") is None:
        # Streams can follow the table before it has its first alert.
        append(spark.createDataFrame([], ALERTS), f"{folder}/instant_alerts", "batch")

    def step(batch: DataFrame, batch_id: int) -> None:
        path = f"{scratch_dir(spark, 'latch')}/readings"
        usable = filters.usable_readings(decode.decoded_readings(batch.where(F.col("topic") != HEARTBEAT_TOPIC)))
        usable.write.parquet(path)
        readings = spark.read.schema(usable.schema).parquet(path)
        before = latch_state_before(spark, folder, batch_id, saved_state)
        alerts = latch.latched_breaches(readings, limit, order=RECORD_ORDER, unique=None, saved_state=before)
        alerts = alerts.withColumn("payload", alert_payload(F.col("device_id"), F.col("message"))).drop("message")
        _append_batch(alerts, f"{folder}/instant_alerts", S.LOG_POSITION, batch_id)
        after = latch.merge_latch_state(before, readings, limit, order=RECORD_ORDER)
        _append_batch(after.subtract(before), f"{folder}/latch_states", ["device_id"], batch_id)

    return (decoded.writeStream.foreachBatch(step).option("checkpointLocation", f"{folder}/_checkpoints/latch")
            .trigger(availableNow=True).start())


def latched_alerts(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The alerts that the latch has stored in ``folder``, as a table or a stream."""
    if stream:
        return spark.readStream.schema(ALERTS).parquet(f"{folder}/instant_alerts").drop("batch")
    held = read_if_exists(spark, f"{folder}/instant_alerts")
    return (spark.createDataFrame([], ALERTS) if held is None else held).drop("batch")

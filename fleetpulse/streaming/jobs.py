"""Streaming alert jobs over a topic-shaped source.

Each job is a streaming DataFrame plan plus a runner that writes it to a file
sink with its own checkpoint; the file sink commits each micro-batch exactly
once, so a stopped query resumes from its checkpoint with the same final
alerts.  With the Kafka connector, pass a ``read_kafka`` stream instead of
the file stream and ``format="kafka"`` to the sink.

Copies landed twice share their log position and broker time, so a
watermark on broker time bounds the de-duplication state.  Average windows
close by the same watermark; readings filtered out as stale or parked still
pass through the aggregate (they are excluded inside it), so they advance
time and close windows like any other.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import alert_message, alert_payload
from fleetpulse.operators import decode, filters, windows
from fleetpulse.session import run_dir, use_rocksdb_state
from fleetpulse.sources import topic
from fleetpulse.streaming.ingest import (DEFAULT_WATERMARK, HEARTBEAT_TOPIC, RECORD_ORDER,
                                         decoded_stream, quarantine_stream, real_records,
                                         write_heartbeat)
from fleetpulse.streaming.latch_batches import latched_alerts, start_latch
from fleetpulse.streaming.processors import CooldownProcessor, LatchProcessor
from fleetpulse.streaming.wall_clock import Clock, wall_clock_alert_plan

INSTANT_OUT = ["topic", "partition", "offset", "arrival_ts", "device_id", "speed_kmph", "event_ms"]

def instant_alert_stream_plan(records: DataFrame, limit: int = S.SPEED_LIMIT,
                              mode: str = "repeat_after_recovery",
                              watermark: str = DEFAULT_WATERMARK,
                              saved_state: DataFrame | None = None) -> DataFrame:
    """Instant alerts of a topic stream: the latch runs per device in
    ``transformWithStateInPandas`` and keeps its state in the state store."""
    return instant_alerts_of_decoded(decoded_stream(real_records(records), watermark), limit, mode,
                                     saved_state)


def instant_alerts_of_decoded(decoded: DataFrame, limit: int = S.SPEED_LIMIT,
                              mode: str = "repeat_after_recovery",
                              saved_state: DataFrame | None = None) -> DataFrame:
    """Instant alerts of a stream of decoded, de-duplicated records."""
    use_rocksdb_state(decoded.sparkSession)
    decoded = decoded.where(F.col("topic") != HEARTBEAT_TOPIC)
    ok = filters.usable_readings(decode.decoded_readings(decoded))
    out_schema = T.StructType([ok.schema[c] for c in INSTANT_OUT])
    initial = None
    if saved_state is not None:
        initial = saved_state.groupBy("device_id")
    latched = ok.groupBy("device_id").transformWithStateInPandas(
        statefulProcessor=LatchProcessor(limit, mode, RECORD_ORDER, out_cols=INSTANT_OUT),
        outputStructType=out_schema, outputMode="Append", timeMode="None",
        initialState=initial)
    return latched.withColumn("payload", alert_payload(
        F.col("device_id"), alert_message(F.col("speed_kmph"))))


def average_alert_stream_plan(records: DataFrame, scope: str = "fleet",
                              limit: float = S.SPEED_LIMIT, cooldown_ms: int | None = S.COOLDOWN_MS,
                              size: str = S.WINDOW_SIZE, slide: str = S.WINDOW_SLIDE,
                              watermark: str = DEFAULT_WATERMARK,
                              max_age_ms: int = S.MAX_AGE_MS, min_speed: int = S.MIN_SPEED,
                              saved_state: DataFrame | None = None) -> DataFrame:
    """Average alerts of a topic stream: sliding windows by broker time closed
    by the watermark, then the per-device cooldown in a state processor."""
    return average_alerts_of_decoded(decoded_stream(records, watermark), scope, limit,
                                     cooldown_ms, size, slide, max_age_ms, min_speed,
                                     saved_state)


def average_alerts_of_decoded(d: DataFrame, scope: str = "fleet", limit: float = S.SPEED_LIMIT,
                              cooldown_ms: int | None = S.COOLDOWN_MS, size: str = S.WINDOW_SIZE,
                              slide: str = S.WINDOW_SLIDE, max_age_ms: int = S.MAX_AGE_MS,
                              min_speed: int = S.MIN_SPEED,
                              saved_state: DataFrame | None = None) -> DataFrame:
    """Average alerts of a stream of decoded, de-duplicated records that
    carries a watermark on ``arrival_ts``."""
    use_rocksdb_state(d.sparkSession)
    ready = ((F.col("status") == S.OK) & F.col("device_id").isNotNull()
             & filters.is_fresh(max_age_ms) & filters.is_moving(min_speed))
    stats = windows.window_stats(d, scope, size, slide, order=RECORD_ORDER,
                                 only_when=F.coalesce(ready, F.lit(False)))
    cand = windows.windows_over_limit(stats, limit).select(
        "window_start", "window_end", "device_id", "mean_kmph", "latest_event_ms")
    initial = saved_state.groupBy("device_id") if saved_state is not None else None
    cooled = cand.groupBy("device_id").transformWithStateInPandas(
        statefulProcessor=CooldownProcessor(cooldown_ms, out_cols=cand.columns),
        outputStructType=cand.schema, outputMode="Append", timeMode="None",
        initialState=initial)
    return cooled.withColumn("payload", alert_payload(
        F.col("device_id"), alert_message(F.col("mean_kmph"))))


def latch_state_of_stream(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latch state an instant alert stream keeps, read from its
    checkpoint: one row per device that ever breached."""
    state = spark.read.format("statestore").option("stateVarName", "latch").load(checkpoint)
    return state.select("key.device_id", "value.first_breach_ms", "value.speed_values",
                        "value.alert_sent")


def start_to_topic(alerts: DataFrame, checkpoint: str, format: str = "kafka",
                   options: dict[str, str] | None = None, available_now: bool = False) -> StreamingQuery:
    """Start a stream of alerts into a topic, one unkeyed ``value`` per payload.

    ``options`` are those of the sink: for ``kafka`` the servers and the topic,
    for a file format the ``path``.
    """
    w = (alerts.select(F.col("payload").alias("value")).writeStream.format(format)
         .options(**(options or {})).option("checkpointLocation", checkpoint).outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_to_files(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` into a Parquet file sink with its own checkpoint."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start(path)


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for one streaming job, sharing the caller's Spark context.

    A stateful query keeps the number of shuffle partitions it starts with
    for the life of its checkpoint, and adaptive execution does not coalesce
    them, so it is set here on purpose: ``state_partitions``, by default the
    cluster's parallelism.  The settings stay in this session and leave the
    caller's untouched.
    """
    session = spark.newSession()
    n = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(n))
    session.conf.set("spark.sql.session.timeZone", "UTC")
    use_rocksdb_state(session)
    return session


def _source(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The stored raw topic as a file stream, plus a heartbeat folder of the run."""
    data = topic.read_topic(spark, f"{data_dir}/speed_payloads.parquet", stream=True)
    beats =topic.read_topic(spark, f"{run}/heartbeat", stream=True)
    return data.unionByName(beats)


def _run(spark: SparkSession, plans: dict[str, DataFrame], run: str) -> None:
    queries = [start_to_files(df, f"{run}/{name}", f"{run}/_checkpoints/{name}", None)
               for name, df in plans.items()]
    for q in queries:
        q.awaitTermination()


def _prime(spark: SparkSession, run: str) -> None:
    # The heartbeat folder must exist before a stream can list it.
    write_heartbeat(spark, f"{run}/heartbeat", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))


def _closing_time(spark: SparkSession, data_dir: str, watermark: str) -> dt.datetime | None:
    """The earliest broker time that closes every window of the stored records,
    so that as few later records as possible count as late."""
    last = F.max("timestamp")
    for span in (watermark, S.WINDOW_SIZE, "1 second"):
        last = last + F.expr(f"INTERVAL {span}")
    return spark.read.parquet(f"{data_dir}/speed_payloads.parquet").agg(last).first()[0]


def topic_source_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        watermark: str = DEFAULT_WATERMARK,
                        state_partitions: int | None = None) -> DataFrame:
    """The stored raw speed topic read as a stream with a fixed schema, each
    log position once, written to a file sink; rerunning resumes from the
    checkpoint and adds only records it has not read."""
    run = run_dir(spark, "topic_source_stream", out_dir)
    session = stream_session(spark, state_partitions)
    data = topic.read_topic(session, f"{data_dir}/speed_payloads.parquet", stream=True)
    records =topic.topic_records(topic.dedup_log_positions(data, watermark))
    _run(session, {"records": records}, run)
    return spark.read.parquet(f"{run}/records")


def instant_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         limit: int = S.SPEED_LIMIT, state_partitions: int | None = None) -> DataFrame:
    """Instant alerts as a stream over the stored raw topic, run until every
    record is read; quarantine and alerts are separate queries."""
    run = run_dir(spark, "instant_alert_stream", out_dir)
    session = stream_session(spark, state_partitions)
    _prime(session, run)
    src = _source(session, data_dir, run)
    latching = start_latch(decoded_stream(real_records(src)), run, limit)
    _run(session, {"quarantine": quarantine_stream(src)}, run)
    latching.awaitTermination()
    start_to_topic(latched_alerts(session, run, stream=True), f"{run}/_checkpoints/instant_sink", "parquet",
                   {"path": f"{run}/instant_sink"}, available_now=True).awaitTermination()
    return latched_alerts(spark, run).select("topic", "partition", "offset", "device_id", "speed_kmph", "payload")


def _average_stream(spark: SparkSession, data_dir: str, scope: str, job: str,
                    out_dir: str | None, state_partitions: int | None = None) -> DataFrame:
    run = run_dir(spark, job, out_dir)
    session = stream_session(spark, state_partitions)
    _prime(session, run)
    src = _source(session, data_dir, run)
    plans = {"quarantine": quarantine_stream(src),
             "alerts": average_alert_stream_plan(src, scope)}
    _run(session, plans, run)
    # Every record is read: one heartbeat closes the last windows.
    end = _closing_time(spark, data_dir, DEFAULT_WATERMARK)
    if end is not None:
        write_heartbeat(session, f"{run}/heartbeat", end)
        _run(session, {"alerts": average_alert_stream_plan(src, scope)}, run)
    return spark.read.parquet(f"{run}/alerts").select(
        "window_start", "window_end", "device_id", "mean_kmph", "latest_event_ms", "payload")


def average_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    """Fleet average alerts as a stream over the stored raw topic."""
    return _average_stream(spark, data_dir, "fleet", "average_alert_stream", out_dir,
                           state_partitions)


def device_average_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                state_partitions: int | None = None) -> DataFrame:
    """Per-device average alerts as a stream over the stored raw topic."""
    return _average_stream(spark, data_dir, "device", "device_average_alert_stream", out_dir,
                           state_partitions)


def run_until_idle(query: StreamingQuery, idle_seconds: float, timeout_seconds: float = 600.0) -> None:
    """Let a processing-time query read what is available, run idle for
    ``idle_seconds`` (so that its timers fire), then stop it.

    ``processAllAvailable`` does not suit a query with pending timers: every
    trigger runs a batch for them, so the query is never idle.
    """
    def wait(done: Callable[[], bool]) -> None:
        while time.monotonic() < deadline and not done():
            if query.exception() is not None:
                raise query.exception()
            time.sleep(0.2)

    def batches() -> int:
        return query.lastProgress["batchId"] if query.lastProgress else -1

    deadline = time.monotonic() + timeout_seconds
    wait(lambda: query.lastProgress is not None and not query.status["isDataAvailable"])
    time.sleep(idle_seconds)
    # Timers that are due by now fire in a batch that starts from here on.
    reached = batches()
    wait(lambda: batches() > reached + 1 or not query.status["isTriggerActive"])
    query.stop()


def wall_clock_average_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              clock: Clock = Clock(), size_ms: int = 10_000) -> DataFrame:
    """Fleet average alerts on the processing clock over the stored raw topic.

    By the wall clock the stored records arrive as one burst and are judged
    by the present time, so those stored long ago are all stale and raise no
    alert.  A replay ``clock`` shows their own arrival times instead.  The
    query reads everything there is, runs idle until the timers have fired
    every window, and stops.  Undecodable records are quarantined, and
    payloads go to the folder ``average_sink``.
    """
    run = run_dir(spark, "wall_clock_average_alerts", out_dir)
    session = stream_session(spark)
    src = topic.read_topic(session, f"{data_dir}/speed_payloads.parquet", stream=True)
    _run(session, {"quarantine": quarantine_stream(src)}, run)
    q = start_to_files(wall_clock_alert_plan(src, size_ms=size_ms, clock=clock), f"{run}/alerts",
                       f"{run}/_checkpoints/alerts", available_now=False, processing_time="1 second")
    run_until_idle(q, size_ms / 1000 / clock.speed)
    alerts = session.readStream.schema(AVERAGE_SCHEMA).parquet(f"{run}/alerts")
    start_to_topic(alerts, f"{run}/_checkpoints/average_sink", "parquet", {"path": f"{run}/average_sink"},
                   available_now=True).awaitTermination()
    return spark.read.schema(AVERAGE_SCHEMA).parquet(f"{run}/alerts")


def replayed_average_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fleet average alerts of the stored raw topic as the processing clock
    would have given them when the records arrived."""
    return wall_clock_average_alerts(spark, data_dir, out_dir, Clock(replay=True, speed=10.0))


AVERAGE_SCHEMA = ("window_start timestamp, window_end timestamp, device_id string, mean_kmph double, "
                  "latest_event_ms bigint, payload string")
DECODED_SCHEMA = ("topic string, partition int, offset bigint, arrival_ts timestamp, status string, "
                  "device_id string, speed_kmph bigint, event_ms bigint, value_text string")


def dual_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      watermark: str = DEFAULT_WATERMARK,
                      state_partitions: int | None = None) -> DataFrame:
    """Instant and fleet average alerts as streams from one read and decode.

    A first query reads the raw topic once, drops landed copies and decodes
    every record into a narrow ``decoded`` folder (exactly once, through the
    file sink).  The quarantine, the instant latch and the average windows
    are three queries reading that folder, each writing its own sink with its
    own checkpoint, so every stage restarts where it stopped.
    """
    run = run_dir(spark, "dual_alert_stream", out_dir)
    session = stream_session(spark, state_partitions)
    _prime(session, run)
    src = _source(session, data_dir, run)

    def stage_one() -> None:
        _run(session, {"decoded": decoded_stream(src, watermark)}, run)

    def stage_two(names: tuple[str, ...]) -> None:
        decoded = (session.readStream.schema(DECODED_SCHEMA).format("parquet")
                   .load(f"{run}/decoded").withWatermark("arrival_ts", watermark))
        plans = {"quarantine": decode.rejected(decoded.where(F.col("topic") != HEARTBEAT_TOPIC)),
                 "average_sink": average_alerts_of_decoded(decoded, "fleet").select("payload", "device_id")}
        _run(session, {n: plans[n] for n in names}, run)

    stage_one()
    latching = start_latch(session.readStream.schema(DECODED_SCHEMA).parquet(f"{run}/decoded"), run)
    stage_two(("quarantine", "average_sink"))
    latching.awaitTermination()
    _run(session, {"instant_sink": latched_alerts(session, run, stream=True).select("payload", "device_id")}, run)
    end = _closing_time(spark, data_dir, watermark)
    if end is not None:
        write_heartbeat(session, f"{run}/heartbeat", end)
        stage_one()
        stage_two(("average_sink",))
    instant = spark.read.parquet(f"{run}/instant_sink")
    average = spark.read.parquet(f"{run}/average_sink")
    return (instant.select(F.lit("instant").alias("kind"), "device_id", "payload")
            .unionByName(average.select(F.lit("average").alias("kind"), "device_id", "payload")))

"""Jobs over topic dumps: the raw speed topic, the alert topics and keyed
records waiting to be produced.

The end-to-end alert jobs decode the raw topic once into a narrow typed table
written to the run folder; the quarantine and the alert branches read it from
there.  Only the decoded columns travel through shuffles, never the JSON
text of good records.  Landed copies of a record share its log position: the
latch's per-device minimums are blind to them, so only its alerts are
de-duplicated, while the window averages drop copies before they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import alert_message, alert_payload, utc_day, utc_hour
from fleetpulse.operators import cooldown, decode, filters, gaps, latch, reports, sharing, sketches, windows
from fleetpulse.operators.repair import SECONDS_BELOW
from fleetpulse.plans.delivery import deliver_once
from fleetpulse.plans.storage import append, append_new, materialize, read_days, spread, table, write_days
from fleetpulse.session import run_dir, scratch_dir
from fleetpulse.sources import sinks, topic

#: Arrival order of topic records; topic last only to make it total.
RECORD_ORDER = ["arrival_ts", "partition", "offset", "topic"]

INSTANT_COLS = ["topic", "partition", "offset", "device_id", "speed_kmph", "payload"]
AVERAGE_COLS = ["window_start", "window_end", "device_id", "mean_kmph", "latest_event_ms", "payload"]


def speed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw speed topic, spread over the cores for decoding."""
    return spread(table(spark, data_dir, "speed_payloads"))


# -- decoding ---------------------------------------------------------------

def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw speed topic as text records, each log position once."""
    return topic.topic_records(topic.dedup_log_positions(table(spark, data_dir, "speed_payloads")))


def payload_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw speed topic with records landed twice removed, as a new
    table ``records`` in ``out_dir``."""
    run = run_dir(spark, "payload_dedup", out_dir)
    return materialize(topic.dedup_log_positions(table(spark, data_dir, "speed_payloads")),
                       f"{run}/records")


def alert_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert topics with records landed twice removed."""
    return topic.dedup_log_positions(table(spark, data_dir, "alert_feed"))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.drop_copies(decode.decode_readings(speed_records(spark, data_dir)))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw speed record typed by the reading schema, with its status."""
    return _decoded(spark, data_dir).select(
        "topic", "partition", "offset", "arrival_ts", "status", "device_id", "speed_kmph", "event_ms")


def drop_null_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that decoded; records with null fields pass."""
    return decode.decoded_readings(_decoded(spark, data_dir))


def rejected_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every undecodable raw speed record with its text and cause, written to
    a quarantine folder."""
    run = run_dir(spark, "rejected_payloads", out_dir)
    rej = decode.rejected(decode.decode_readings(speed_records(spark, data_dir)))
    found = materialize(topic.drop_copies(rej), f"{scratch_dir(spark, 'rejected_payloads')}/rejected")
    append_new(found, f"{run}/quarantine", S.LOG_POSITION)
    return found


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable raw speed records per hour of arrival and reason."""
    rej = decode.rejected(decode.decode_readings(speed_records(spark, data_dir)))
    return reports.reject_summary(topic.drop_copies(rej))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert topics typed by the alert schema, with each record's status."""
    feed = topic.dedup_log_positions(table(spark, data_dir, "alert_feed"))
    return decode.decode_alerts(feed).select(
        "topic", "partition", "offset", "status", "device_id", "message")


def alert_digest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, topic and device: alerts and the highest speed reported."""
    feed = topic.dedup_log_positions(table(spark, data_dir, "alert_feed"))
    ok = decode.decode_alerts(feed).where(F.col("status") == S.OK)
    return reports.alert_digest(ok)


def keyed_sink(spark: SparkSession, data_dir: str, topic_name: str = S.KEYED_TOPIC,
               out_dir: str | None = None, format: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Produce outbound key/value pairs to ``topic_name`` as bytes; pairs with a
    null key or value are set aside in their own folder.  ``format`` and
    ``options`` choose the sink, such as ``kafka`` with its servers."""
    run = run_dir(spark, "keyed_sink", out_dir)
    records, set_aside = sinks.keyed_records(table(spark, data_dir, "outbound_records"), topic_name)
    append(set_aside, f"{run}/set_aside")
    written = materialize(records, f"{scratch_dir(spark, 'keyed_sink')}/records")
    sinks.write_records(written, f"{run}/sink", format=format, options=options)
    return written


# -- alerts from the raw topic ------------------------------------------------

def instant_alerts(decoded: DataFrame, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Instant alerts from decoded records, in arrival order per device."""
    ok = decode.decoded_readings(decoded)
    alerts = latch.latched_breaches(ok, limit, order=RECORD_ORDER, unique=decode.POSITION_COLS)
    return alerts.withColumn("payload", alert_payload(F.col("device_id"), F.col("message")))


def average_alerts(decoded: DataFrame, scope: str = "fleet", limit: float = S.SPEED_LIMIT,
                   cooldown_ms: int | None = S.COOLDOWN_MS, size: str = S.WINDOW_SIZE,
                   slide: str = S.WINDOW_SLIDE, saved: DataFrame | None = None) -> DataFrame:
    """Average alerts from decoded records: fresh, moving readings averaged in
    sliding arrival-time windows (for the fleet or per device), windows over
    the limit, then the per-device cooldown, seeded from ``saved``
    (device_id, last_emitted_ms) when given."""
    ready = topic.drop_copies(filters.window_readings(decode.decoded_readings(decoded)))
    stats = windows.window_stats(ready, scope, size, slide, order=RECORD_ORDER)
    cand = windows.windows_over_limit(stats, limit)
    cooled = cooldown.apply_cooldown(cand, cooldown_ms, saved=saved)
    return (cooled.where("emitted")
            .withColumn("payload", alert_payload(F.col("device_id"), alert_message(F.col("mean_kmph"))))
            .select(*AVERAGE_COLS))


def _decode_once(spark: SparkSession, data_dir: str, run: str, scratch: str) -> DataFrame:
    """Decode the raw topic once into the run's scratch folder and
    quarantine the records that did not decode."""
    decoded = materialize(decode.decode_readings(speed_records(spark, data_dir)), f"{scratch}/decoded")
    append_new(topic.drop_copies(decode.rejected(decoded)), f"{run}/quarantine", S.LOG_POSITION)
    return decoded


def instant_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Raw topic to instant alerts: decode, quarantine, latch, write payloads."""
    run = run_dir(spark, "instant_alert_job", out_dir)
    scratch = scratch_dir(spark, "instant_alert_job")
    decoded = _decode_once(spark, data_dir, run, scratch)
    alerts = materialize(instant_alerts(decoded, limit).select(*INSTANT_COLS, "arrival_ts"), f"{scratch}/alerts")
    deliver_once(alerts, run, "instant_sink", S.LOG_POSITION, "arrival_ts")
    return alerts.select(*INSTANT_COLS)


def _average_job(spark: SparkSession, data_dir: str, scope: str, job: str,
                 out_dir: str | None, **kw) -> DataFrame:
    run = run_dir(spark, job, out_dir)
    scratch = scratch_dir(spark, job)
    decoded = _decode_once(spark, data_dir, run, scratch)
    alerts = materialize(average_alerts(decoded, scope, **kw), f"{scratch}/alerts")
    deliver_once(alerts, run, "average_sink", ["window_start", "device_id"], "window_start")
    return alerts


def average_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      **kw) -> DataFrame:
    """Raw topic to fleet average alerts, named after each window's last
    reporting device and cooled down per device."""
    return _average_job(spark, data_dir, "fleet", "average_alert_job", out_dir, **kw)


def device_average_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             **kw) -> DataFrame:
    """Raw topic to per-device average alerts, cooled down per device."""
    return _average_job(spark, data_dir, "device", "device_average_alert_job", out_dir, **kw)


def dual_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Instant and fleet average alerts from one read and decode of the raw
    topic, each written to its own sink."""
    run = run_dir(spark, "dual_alert_job", out_dir)
    scratch = scratch_dir(spark, "dual_alert_job")
    decoded = _decode_once(spark, data_dir, run, scratch)
    instant = materialize(instant_alerts(decoded).select(*INSTANT_COLS, "arrival_ts"),
                          f"{scratch}/instant_alerts")
    average = materialize(average_alerts(decoded, "fleet"), f"{scratch}/average_alerts")
    deliver_once(instant, run, "instant_sink", S.LOG_POSITION, "arrival_ts")
    deliver_once(average, run, "average_sink", ["window_start", "device_id"], "window_start")
    return (instant.select(F.lit("instant").alias("kind"), "device_id", "payload")
            .unionByName(average.select(F.lit("average").alias("kind"), "device_id", "payload")))


def alert_backfill_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute instant alerts over the stored raw topic and write them in
    one folder per day of arrival; a rerun replaces only the days it writes."""
    run = run_dir(spark, "alert_backfill_by_day", out_dir)
    decoded = _decode_once(spark, data_dir, run, scratch_dir(spark, "alert_backfill_by_day"))
    alerts = (instant_alerts(decoded)
              .select(utc_day(F.col("arrival_ts")).alias("day"), "topic", "partition", "offset",
                      "device_id", "payload"))
    write_days(alerts, f"{run}/by_day")
    return read_days(spark, f"{run}/by_day").select(
        "day", "topic", "partition", "offset", "device_id", "payload")


# -- sketches over the raw topic ----------------------------------------------

def _readings_once(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = decode.decoded_readings(decode.decode_readings(speed_records(spark, data_dir), keep_text=False))
    return topic.drop_copies(filters.usable_readings(ok))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: readings and an estimate of the distinct reporting devices."""
    return sketches.active_devices_by_hour(_readings_once(spark, data_dir))


def frequent_reporters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Devices sending more than ``share`` of all readings, such as shared
    default ids."""
    return sketches.heavy_hitters(_readings_once(spark, data_dir), share)


# -- data quality -------------------------------------------------------------

def producer_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a producer sent more than once: the same value bytes landed
    under several log positions (retries), per hour of first arrival and
    device.

    The alert jobs count such retries as separate readings, so this report
    shows how much they inflate the input.  Values are grouped as bytes with
    partial aggregation; only one copy of each retried value is decoded, to
    name its device.
    """
    records = topic.drop_copies(table(spark, data_dir, "speed_payloads")).where(F.col("value").isNotNull())
    values = records.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
    retried = values.where(F.col("copies") > 1)
    named = decode.decode_topic(
        retried.select("topic", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                       F.col("first_arrival").alias("timestamp"), "value", "copies", "last_arrival"),
        S.READING_FIELDS, keep_text=False, keep=["copies", "last_arrival"])
    return (named.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "device_id")
            .agg(F.count(F.lit(1)).alias("retried_values"),
                 F.sum(F.col("copies") - 1).alias("extra_copies"),
                 F.max(F.unix_millis("last_arrival") - F.unix_millis("arrival_ts")).alias("max_gap_ms")))


def alert_redelivery_report(spark: SparkSession, data_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Per UTC day, topic and device: alert records, and how many of them repeat
    bytes that landed on the same topic, under another log position, at most
    ``gap_ms`` before.

    At-least-once producers resend an alert under a new offset shortly after
    the first copy.  Two alerts of one device at the same speed have equal
    bytes too, so ``repeated`` is an upper bound of the redeliveries.  Records are bucketed by ``gap_ms`` of
    broker time: an earlier copy in the same bucket is found by its row
    number, one in the previous bucket through that bucket's latest time.
    A group is one payload within one bucket, so no group grows with the
    data and no pair of records is formed.
    """
    feed = topic.drop_copies(table(spark, data_dir, "alert_feed"))
    recs = decode.decode_topic(feed, S.ALERT_FIELDS, keep_text=False, keep=["timestamp", "value"])
    ms = F.unix_millis(F.col("timestamp"))
    recs = recs.withColumn("_ms", ms).withColumn("_b", F.floor(ms / F.lit(gap_ms)).cast("bigint"))
    group = ["topic", "value", "_b"]
    order = Window.partitionBy(*group).orderBy("timestamp", "partition", "offset")
    prev = (recs.groupBy(*group).agg(F.max("_ms").alias("_prev_max"))
            .withColumn("_b", F.col("_b") + 1))
    marked = (recs.withColumn("_rn", F.row_number().over(order))
              .join(prev, group, "left")
              .withColumn("_again", (F.col("_rn") > 1)
                          | F.coalesce(F.col("_ms") - F.col("_prev_max") <= gap_ms, F.lit(False))))
    return (marked.groupBy(utc_day(F.col("timestamp")).alias("day"), "topic", "device_id")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count(F.when(F.col("_again"), 1)).alias("repeated")))


def topic_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions that neither dump of the raw speed topic holds, and when
    they were lost.  Lost readings change later alerts, since the latch and the
    windows depend on every reading."""
    dumps = [table(spark, data_dir, name).select(*S.LOG_POSITION, "timestamp", F.lit(i).alias("dump"))
             for i, name in enumerate(("speed_payloads", "speed_payloads_next"))]
    records = (dumps[0].unionByName(dumps[1]).groupBy(*S.LOG_POSITION)
               .agg(F.min(F.struct("dump", "timestamp"))["timestamp"].alias("timestamp")))
    return gaps.missing_positions(records)


def shared_id_report(spark: SparkSession, data_dir: str, max_change: int = 50, max_kmph: int = 250) -> DataFrame:
    """Device ids with the fewest vehicles that can have sent their readings.

    Vehicles that share an id mute each other's alerts.  Sensor faults and
    event times in seconds are left out.
    """
    known = _readings_once(spark, data_dir).where(
        F.col("speed_kmph").between(0, max_kmph) & (F.col("event_ms") >= SECONDS_BELOW))
    return sharing.vehicles_per_id(known, max_change, max_kmph)

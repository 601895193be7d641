"""Jobs over the typed ``readings`` table and the saved alert states.

Each job takes ``data_dir``, the folder holding ``readings.parquet``,
``latch_states.parquet`` and ``cooldown_states.parquet``.  Jobs that write
take ``out_dir`` (default: a new folder under the session's shared folder).

Readings may repeat whole (same ``seq``).  Filters run before the copies are
dropped, so the de-duplicating shuffle carries only the rows a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import alert_message, alert_payload
from fleetpulse.operators import cooldown, decode, filters, gaps, latch, repair, reports, response, sketches, windows
from fleetpulse.plans.delivery import deliver_once
from fleetpulse.plans.storage import append, append_new, materialize, read_current, table, upsert
from fleetpulse.session import run_dir, scratch_dir
from fleetpulse.sources.topic import drop_copies

ALERT_COLS = ["seq", "device_id", "speed_kmph", "event_ms", "message"]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "readings")


def _once(df: DataFrame) -> DataFrame:
    """One row per seq: rows sharing a seq are whole copies."""
    return drop_copies(df)


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return _once(filters.usable_readings(readings(spark, data_dir)))


def _window_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    return _once(filters.window_readings(readings(spark, data_dir)))


# -- filters and texts ------------------------------------------------------

def readings_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the readings table with repeated rows removed, one row per seq,
    as a new table ``readings`` in ``out_dir``."""
    run = run_dir(spark, "readings_dedup", out_dir)
    return materialize(_once(readings(spark, data_dir)), f"{run}/readings")


def fresh_readings(spark: SparkSession, data_dir: str, max_age_ms: int = S.MAX_AGE_MS) -> DataFrame:
    """Readings that arrived at most ``max_age_ms`` after their event time."""
    return _once(filters.fresh_readings(readings(spark, data_dir), max_age_ms))


def moving_readings(spark: SparkSession, data_dir: str, min_speed: int = S.MIN_SPEED) -> DataFrame:
    """Readings of vehicles in motion (speed above ``min_speed``)."""
    return _once(filters.moving_readings(readings(spark, data_dir), min_speed))


def speed_breaches(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Each reading with a speed, marked ``breach`` at or above ``limit``."""
    r = _once(readings(spark, data_dir).where(F.col("speed_kmph").isNotNull()))
    return filters.speed_breaches(r, limit).select("seq", "device_id", "speed_kmph", "breach")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert message each usable reading would carry."""
    return _usable(spark, data_dir).select(
        "seq", "device_id", alert_message(F.col("speed_kmph")).alias("message"))


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON payload each usable reading's alert would carry."""
    return alert_messages(spark, data_dir).select(
        "seq", alert_payload(F.col("device_id"), F.col("message")).alias("payload"))


# -- the latch --------------------------------------------------------------

def latched_breaches(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Instant alerts of the latch: first breach, then every breach after the
    first recovery."""
    return latch.latched_breaches(readings(spark, data_dir), limit).select(*ALERT_COLS)


def episode_breaches(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """One instant alert per speeding spell."""
    return latch.episode_breaches(readings(spark, data_dir), limit).select(*ALERT_COLS)


def device_alert_state(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """The latch state of each device that ever breached."""
    return latch.device_alert_state(readings(spark, data_dir), limit)


def episode_summary(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Each device's speeding spells with their span and top speed."""
    return latch.spells(readings(spark, data_dir), limit)


def device_breach_summary(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Per device: readings, breaches, alerts under both latch modes, top speed."""
    r = readings(spark, data_dir)
    counts = reports.breach_counts(_usable(spark, data_dir), limit)
    latched = latch.latched_breaches(r, limit).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("latched_alerts"))
    episodes = latch.episode_breaches(r, limit).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("episode_alerts"))
    return (counts.join(latched, "device_id", "left").join(episodes, "device_id", "left")
            .select("device_id", "readings", "breaches",
                    F.coalesce("latched_alerts", F.lit(0)).cast("bigint").alias("latched_alerts"),
                    F.coalesce("episode_alerts", F.lit(0)).cast("bigint").alias("episode_alerts"),
                    "max_speed_kmph"))


def top_speeding_devices(spark: SparkSession, data_dir: str, k: int = 10,
                         limit: int = S.SPEED_LIMIT) -> DataFrame:
    """The ``k`` devices with the most breaching readings."""
    counts = reports.breach_counts(_usable(spark, data_dir), limit)
    return reports.top_devices(counts, k)


def stale_reading_report(spark: SparkSession, data_dir: str, max_age_ms: int = S.MAX_AGE_MS) -> DataFrame:
    """Per device: readings, stale and future readings, largest lateness."""
    return reports.stale_reading_report(_usable(spark, data_dir), max_age_ms)


def instant_alert_resume(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT,
                         out_dir: str | None = None) -> DataFrame:
    """Resume instant alerts from the saved latch, and save the updated latch
    to ``latch_states`` in ``out_dir``.

    A further run into the same ``out_dir`` starts from the latch saved there
    and returns the alerts of the readings that came since.
    """
    run = run_dir(spark, "instant_alert_resume", out_dir)
    r = readings(spark, data_dir)
    saved = table(spark, data_dir, "latch_states")
    start, pending = _since_saved(saved, read_current(spark, f"{run}/latch_states", ["device_id"]), r)
    alerts = latch.latched_breaches(pending, limit, saved_state=start).select(*ALERT_COLS)
    result = materialize(alerts, f"{scratch_dir(spark, 'instant_alert_resume')}/alerts")
    append_new(result, f"{run}/alerts", ["seq"])
    upsert_latch_state(spark, saved, r, f"{run}/latch_states", limit)
    return result


def _since_saved(seed: DataFrame, current: DataFrame | None,
                 new_readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latch state to go on from, and the usable readings not yet applied to it."""
    usable = filters.usable_readings(new_readings)
    if current is None:
        return seed.withColumn("applied_seq", F.lit(None).cast("bigint")), usable
    pending = (usable.join(current.select("device_id", "applied_seq"), "device_id", "left")
               .where(F.col("applied_seq").isNull() | (F.col("seq") > F.col("applied_seq")))
               .drop("applied_seq"))
    return current, pending


def upsert_latch_state(spark: SparkSession, seed: DataFrame, new_readings: DataFrame,
                       state_path: str, limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Upsert the latch state table at ``state_path`` with ``new_readings``;
    returns the current state.

    The table starts from ``seed``.  Next to each device's state it keeps the
    largest ``seq`` already applied, so a rerun on the same input changes
    nothing.  The table is an append-only log (see ``storage.upsert``).
    """
    current = read_current(spark, state_path, ["device_id"])
    start, pending = _since_saved(seed, current, new_readings)
    merged = latch.merge_latch_state(start.drop("applied_seq"), pending, limit)
    applied = pending.groupBy("device_id").agg(F.max("seq").alias("_max_seq"))
    prior = start.select("device_id", F.col("applied_seq").alias("_prior"))
    state = (merged.join(applied, "device_id", "left").join(prior, "device_id", "left")
             .withColumn("applied_seq", F.greatest("_max_seq", "_prior"))
             .drop("_max_seq", "_prior"))
    upsert(spark, state_path, state, current, f"{scratch_dir(spark, 'latch_state')}/changed")
    return read_current(spark, state_path, ["device_id"])


def latch_state_merge(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT,
                      out_dir: str | None = None) -> DataFrame:
    """Upsert the saved latch state with the readings, keyed by device, into
    ``latch_states`` in ``out_dir``."""
    run = run_dir(spark, "latch_state_merge", out_dir)
    state = upsert_latch_state(spark, table(spark, data_dir, "latch_states"),
                               readings(spark, data_dir), f"{run}/latch_states", limit)
    return state.select("device_id", "first_breach_ms", "speed_values", "alert_sent")


def alert_table_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       limit: int = S.SPEED_LIMIT) -> DataFrame:
    """Merge instant alerts into an alert table keyed by seq.

    Reruns add nothing twice.  An alert is retired when its reading no longer
    raises one, as when earlier readings of the device arrive after it.
    """
    path = f"{run_dir(spark, 'alert_table_upsert', out_dir)}/alerts"
    current = read_current(spark, path, ["seq"])
    rows = latched_breaches(spark, data_dir, limit).withColumn("holds", F.lit(True))
    if current is not None:
        rows = materialize(rows, f"{scratch_dir(spark, 'alert_table_upsert')}/alerts")
        retired = (current.where("holds").join(rows, "seq", "left_anti")
                   .join(readings(spark, data_dir), "seq", "left_semi").withColumn("holds", F.lit(False)))
        rows = rows.unionByName(retired)
    upsert(spark, path, rows, current, f"{scratch_dir(spark, 'alert_table_upsert')}/changed")
    return read_current(spark, path, ["seq"]).where("holds").select(*ALERT_COLS)


def keyed_alert_export(spark: SparkSession, data_dir: str, topic: str = S.KEYED_TOPIC,
                       out_dir: str | None = None) -> DataFrame:
    """Instant alerts as keyed topic records, keyed by device so that a
    device's alerts stay in order in one partition."""
    alerts = latch.latched_breaches(readings(spark, data_dir)).select(
        "seq", "device_id", alert_payload(F.col("device_id"), F.col("message")).alias("payload"))
    out = alerts.select("seq", F.lit(topic).alias("topic"),
                        F.encode("device_id", "UTF-8").alias("key"),
                        F.encode("payload", "UTF-8").alias("value"))
    run = run_dir(spark, "keyed_alert_export", out_dir)
    result = materialize(out, f"{scratch_dir(spark, 'keyed_alert_export')}/records")
    append(result.select("topic", "key", "value"), f"{run}/keyed_sink")
    return result


def alert_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append instant alert payloads as unkeyed values to a sink folder, each
    alert once however often the job runs."""
    alerts = latch.latched_breaches(readings(spark, data_dir)).withColumn(
        "payload", alert_payload(F.col("device_id"), F.col("message")))
    run = run_dir(spark, "alert_sink", out_dir)
    written = materialize(alerts.select("seq", "payload", "arrival_ts"), f"{scratch_dir(spark, 'alert_sink')}/alerts")
    deliver_once(written, run, "sink", ["seq"], "arrival_ts")
    return written.select(F.col("payload").alias("value"))


# -- windows and the cooldown -----------------------------------------------

def fleet_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh, moving readings of all devices in 10 s windows sliding by 5 s."""
    return windows.window_stats(_window_ready(spark, data_dir), "fleet").select(
        "window_start", "window_end", "readings")


def device_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's fresh, moving readings in 10 s windows sliding by 5 s."""
    return windows.window_stats(_window_ready(spark, data_dir), "device").select(
        "device_id", "window_start", "window_end", "readings")


def _fleet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_stats(_window_ready(spark, data_dir), "fleet")


def window_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed of each fleet window."""
    return _fleet_stats(spark, data_dir).select("window_start", "window_end", "mean_kmph")


def window_last_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device of the last reading to arrive in each fleet window."""
    return _fleet_stats(spark, data_dir).select("window_start", "device_id")


def window_latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event time in each fleet window, never below zero."""
    return _fleet_stats(spark, data_dir).select("window_start", "latest_event_ms")


def windows_over_limit(spark: SparkSession, data_dir: str, limit: float = S.SPEED_LIMIT) -> DataFrame:
    """Fleet windows whose mean speed is above ``limit``."""
    return windows.windows_over_limit(_fleet_stats(spark, data_dir), limit).select(
        "window_start", "window_end", "mean_kmph", "device_id", "latest_event_ms")


def _device_candidates(spark: SparkSession, data_dir: str, limit: float) -> DataFrame:
    return windows.windows_over_limit(
        windows.window_stats(_window_ready(spark, data_dir), "device"), limit)


def alert_cooldown(spark: SparkSession, data_dir: str, cooldown_ms: int = S.COOLDOWN_MS,
                   limit: float = S.SPEED_LIMIT) -> DataFrame:
    """Each device's over-limit windows, marked emitted or muted by the cooldown."""
    cand = _device_candidates(spark, data_dir, limit).select(
        "device_id", "window_start", "latest_event_ms")
    return cooldown.apply_cooldown(cand, cooldown_ms)


def alert_suppression_report(spark: SparkSession, data_dir: str,
                             cooldown_ms: int = S.COOLDOWN_MS) -> DataFrame:
    """Per device: over-limit windows emitted and muted by the cooldown."""
    return reports.suppression_report(alert_cooldown(spark, data_dir, cooldown_ms))


def _saved_cooldown(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The cooldown state that an earlier run left at ``path``, else the given table."""
    current = read_current(spark, path, ["device_id"])
    return table(spark, data_dir, "cooldown_states") if current is None else current


def _resumed_average(spark: SparkSession, data_dir: str, cooldown_ms: int,
                     limit: float, saved: DataFrame) -> DataFrame:
    cand = _device_candidates(spark, data_dir, limit).select(
        "device_id", "window_start", "mean_kmph", "latest_event_ms")
    cooled = cooldown.apply_cooldown(cand, cooldown_ms, saved=saved)
    return cooled.where("emitted").select(
        "device_id", "window_start", "mean_kmph", "latest_event_ms",
        alert_message(F.col("mean_kmph")).alias("message"))


def average_alert_resume(spark: SparkSession, data_dir: str, cooldown_ms: int = S.COOLDOWN_MS,
                         limit: float = S.SPEED_LIMIT, out_dir: str | None = None) -> DataFrame:
    """Resume per-device average alerts from the saved cooldown state, and
    save the updated state.  A further run into the same ``out_dir`` goes on
    from the state saved there."""
    run = run_dir(spark, "average_alert_resume", out_dir)
    scratch = scratch_dir(spark, "average_alert_resume")
    saved = _saved_cooldown(spark, data_dir, f"{run}/cooldown_states")
    emitted = materialize(_resumed_average(spark, data_dir, cooldown_ms, limit, saved), f"{scratch}/alerts")
    append_new(emitted, f"{run}/alerts", ["device_id", "window_start"])
    _upsert_cooldown(spark, saved, emitted,
                     f"{run}/cooldown_states", f"{scratch}/changed")
    return emitted


def _upsert_cooldown(spark: SparkSession, saved: DataFrame, emitted: DataFrame, path: str,
                     scratch: str) -> DataFrame:
    current = read_current(spark, path, ["device_id"])
    base = current if current is not None else saved.select("device_id", "last_emitted_ms")
    upsert(spark, path, cooldown.merge_cooldown_state(base, emitted), current, scratch)
    return read_current(spark, path, ["device_id"])


def cooldown_state_merge(spark: SparkSession, data_dir: str, cooldown_ms: int = S.COOLDOWN_MS,
                         limit: float = S.SPEED_LIMIT, out_dir: str | None = None) -> DataFrame:
    """Upsert the saved cooldown state with each device's last emitted alert."""
    run = run_dir(spark, "cooldown_state_merge", out_dir)
    saved = _saved_cooldown(spark, data_dir, f"{run}/cooldown_states")
    emitted = _resumed_average(spark, data_dir, cooldown_ms, limit, saved)
    return _upsert_cooldown(spark, saved, emitted, f"{run}/cooldown_states",
                            f"{scratch_dir(spark, 'cooldown_state_merge')}/changed")


def hourly_fleet_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: fresh, moving readings, their mean speed and
    distinct devices."""
    return windows.hourly_profile(_window_ready(spark, data_dir))


# -- sketches ---------------------------------------------------------------

def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per hour of arrival."""
    r = _once(readings(spark, data_dir).where(F.col("event_ms").isNotNull()))
    return sketches.lag_quantiles_by_hour(r)


def device_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each device's moving speed."""
    r = _once(filters.usable_readings(readings(spark, data_dir)).where(F.col("speed_kmph") > 0))
    return sketches.speed_quantiles_by_device(r)


# -- delivery -----------------------------------------------------------------

def alert_delivery_reconcile(spark: SparkSession, data_dir: str,
                             topic_name: str = S.INSTANT_TOPIC) -> DataFrame:
    """Per device, instant alerts recomputed from the readings against the
    alert records landed on ``topic_name``: expected, landed (each log
    position once), missing (expected but not landed) and extra (landed more
    often than expected, such as at-least-once redeliveries, or never
    expected).

    Alerts are compared as (device, message) multisets: both sides are
    counted per pair with partial aggregation and joined on the pair.
    """
    expected = (latch.latched_breaches(readings(spark, data_dir))
                .groupBy("device_id", "message").agg(F.count(F.lit(1)).alias("expected")))
    feed = drop_copies(table(spark, data_dir, "alert_feed").where(F.col("topic") == topic_name))
    landed = (decode.decode_alerts(feed).where(F.col("status") == S.OK)
              .groupBy("device_id", "message").agg(F.count(F.lit(1)).alias("landed")))
    pairs = expected.join(landed, [expected.device_id.eqNullSafe(landed.device_id),
                                   expected.message.eqNullSafe(landed.message)], "full")
    e = F.coalesce(F.col("expected"), F.lit(0))
    n = F.coalesce(F.col("landed"), F.lit(0))
    return (pairs.select(F.coalesce(expected.device_id, landed.device_id).alias("device_id"),
                         e.alias("e"), n.alias("n"))
            .groupBy("device_id").agg(
                F.sum("e").alias("expected"), F.sum("n").alias("landed"),
                F.sum(F.greatest(F.col("e") - F.col("n"), F.lit(0))).alias("missing"),
                F.sum(F.greatest(F.col("n") - F.col("e"), F.lit(0))).alias("extra")))


# -- fleet reports ----------------------------------------------------------

def trip_summary(spark: SparkSession, data_dir: str, gap_ms: int = 300_000) -> DataFrame:
    """Each device's trips by its own clock, with speeds and breaches."""
    return gaps.trips(_usable(spark, data_dir), gap_ms)


def limit_impact_report(spark: SparkSession, data_dir: str,
                        limits: Sequence[int] = (80, 90, 100, 110, 120, 130)) -> DataFrame:
    """Alerts and alerted devices that each candidate speed limit would give.

    All limits share one pass: a device under one limit is a key of its own for
    the latch and the cooldown.
    """
    each = F.explode(F.array(*[F.lit(x).cast("long") for x in limits]))
    key = F.struct("device_id", "limit_kmph").alias("key")
    over = (F.col("speed_kmph") >= F.col("limit_kmph")).cast("long").alias("over")
    judged = (filters.usable_readings(readings(spark, data_dir)).select("seq", "device_id", "speed_kmph", each.alias("limit_kmph"))
              .select("seq", key, over))
    instant = latch.latched_breaches(judged, limit=1, key="key", speed="over").select("key", F.lit("instant").alias("kind"))
    windows_over = (_device_candidates(spark, data_dir, min(limits))
                    .select("device_id", "window_start", "latest_event_ms", "mean_kmph", each.alias("limit_kmph"))
                    .where("mean_kmph > limit_kmph").select(key, "window_start", "latest_event_ms"))
    average = (cooldown.apply_cooldown(windows_over, key="key").where("emitted")
               .select("key", F.lit("average").alias("kind")))
    counts = (instant.unionByName(average).groupBy("key", "kind").count()
              .groupBy(F.col("key.limit_kmph").alias("limit_kmph"), "kind")
              .agg(F.sum("count").alias("alerts"), F.count("*").alias("devices")))
    rows = spark.createDataFrame([(x, kind) for x in limits for kind in ("instant", "average")],
                                 "limit_kmph long, kind string")
    return rows.join(counts, ["limit_kmph", "kind"], "left").fillna(0, ["alerts", "devices"])


def readings_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_kmph: int = 250) -> DataFrame:
    """Repair device ids and clocks of the readings, as a new table
    ``readings``, and quarantine those without a device or with a speed that
    no vehicle has, as stored and each once."""
    run = run_dir(spark, "readings_repair_job", out_dir)
    once = _once(readings(spark, data_dir))
    rejected = repair.judge_readings(once, max_kmph).where("reason is not null").select(*once.columns, "reason")
    append_new(rejected, f"{run}/quarantine", ["seq"])
    repaired = materialize(repair.repaired_readings(once, max_kmph), f"{scratch_dir(spark, 'readings_repair_job')}/readings")
    append_new(repaired, f"{run}/readings", ["seq"])
    return repaired


def speeding_exposure_daily(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT,
                            gap_ms: int = 300_000) -> DataFrame:
    """Per device and day, time and distance driven and how much of both was
    above the limit, whatever rate the device reports at."""
    return repair.exposure_by_day(repair.repaired_readings(_once(readings(spark, data_dir))), limit, gap_ms)


def alert_response_report(spark: SparkSession, data_dir: str, limit: int = S.SPEED_LIMIT,
                          within_ms: int = 60_000) -> DataFrame:
    """Whether drivers slow down after an instant alert, and how soon.

    Only fresh readings count, since later alerts reach nobody at the wheel.
    """
    stored = readings(spark, data_dir)
    alerts = filters.fresh_readings(latch.latched_breaches(stored, limit))
    followups = _once(filters.fresh_readings(filters.usable_readings(stored)))
    return response.responses(alerts, followups, limit, within_ms)

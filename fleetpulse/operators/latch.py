"""The instant-alert latch, per device in arrival order.

A breach is a speed at or above the limit.  The latch alerts on a device's
first breach ever, mutes the rest of that spell, and, because it is never set
again after the device first slows down, alerts on *every* breach after that
first recovery (``latched_breaches``).  ``episode_breaches`` is the one alert
per spell that the latch was meant to give.

``latched_breaches`` needs no ordered scan at all: with ``f`` the device's
first breach and ``g`` its first non-breach after ``f``, the alerts are ``f``
and every breach after ``g``.  Both are minimums.  They are taken per device
and block of the arrival order, then over a device's few blocks, and readings
look them up by device and block, so a device that holds a large share of all
readings is dealt over many tasks.  Spells need the previous row, which runs
as a bucketed two-level scan (see ``ordered``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import alert_message
from fleetpulse.operators import ordered
from fleetpulse.operators.filters import is_breach, usable_readings

HOUR_MS = 3_600_000

#: Rows per (device, bucket) above which a bucket is cut into time slices.
BUCKET_ROWS = 2_000_000

#: Sequence numbers of one block, and so the most readings that a device has in it.
BLOCK_SEQS = 1 << 24


def order_key(order: Sequence[str]) -> Column:
    """One sortable column for a list of order columns."""
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c) for c in order])


def with_block(readings: DataFrame, key: str, column: str) -> DataFrame:
    """``readings`` with the ``_block`` of the arrival order that each is in: a
    span of sequence numbers, or of time, which is an hour or, where a device
    has many readings in one, a part of it."""
    if dict(readings.dtypes)[column].startswith("timestamp"):
        return ordered.balanced_bucket(readings, key, column, HOUR_MS, BUCKET_ROWS, out="_block")
    return readings.withColumn("_block", F.floor(F.col(column) / F.lit(BLOCK_SEQS)))


def _prepare(readings: DataFrame, key: str, speed: str, order: Sequence[str],
             limit: int) -> DataFrame:
    return (usable_readings(readings, key, speed)
            .withColumn("_o", order_key(order))
            .withColumn("_breach", is_breach(limit, speed)))


def latched_breaches(readings: DataFrame, limit: int = S.SPEED_LIMIT,
                     key: str = "device_id", speed: str = "speed_kmph",
                     order: Sequence[str] = ("seq",),
                     unique: Sequence[str] | None = ("seq",),
                     saved_state: DataFrame | None = None) -> DataFrame:
    """Breaching readings that raise an instant alert, with their ``message``.

    Rows with a null device or speed are skipped.  ``order`` gives arrival
    order; ``unique`` names the columns that identify a reading, so landed
    copies give one alert.  ``saved_state`` (device_id, alert_sent) resumes
    devices from a saved latch: ``alert_sent`` false alerts on every breach;
    true mutes breaches until the device's first non-breach.
    """
    r = with_block(_prepare(readings, key, speed, order, limit), key, order[0])
    device, block = Window.partitionBy(key), [key, "_block"]
    firsts = (r.groupBy(*block).agg(F.min(F.when(F.col("_breach"), F.col("_o"))).alias("_f"))
              .withColumn("_f", F.min("_f").over(device)))
    if saved_state is not None:
        firsts = firsts.join(saved_state.select(key, F.col("alert_sent").alias("_sent")), key, "left")
    else:
        firsts = firsts.withColumn("_sent", F.lit(None).cast("boolean"))
    unsaved = F.col("_sent").isNull()
    # The mute ends at the first non-breach after the mute began: after the
    # first breach for a fresh device, from the start for a saved muted one.
    ends_mute = (~F.col("_breach")) & ((unsaved & (F.col("_o") > F.col("_f")))
                                       | F.coalesce(F.col("_sent"), F.lit(False)))
    latches = (r.select(*block, "_o", "_breach").join(firsts.where("_f is not null"), block)
               .groupBy(*block, "_f", "_sent").agg(F.min(F.when(ends_mute, F.col("_o"))).alias("_g"))
               .withColumn("_g", F.min("_g").over(device)))
    after_recovery = F.col("_g").isNotNull() & (F.col("_o") > F.col("_g"))
    alerts = (r.where("_breach").join(latches, block)
              .where(F.when(unsaved, (F.col("_o") == F.col("_f")) | after_recovery)
                     .when(~F.col("_sent"), F.lit(True))
                     .otherwise(after_recovery)))
    out = alerts.select(*readings.columns)
    if unique:
        # Rows sharing ``unique`` are whole copies; see sources.topic.drop_copies.
        out = out.distinct()
    return out.withColumn("message", alert_message(F.col(speed)))


def spell_starts(readings: DataFrame, limit: int = S.SPEED_LIMIT, key: str = "device_id",
                 speed: str = "speed_kmph", seq: str = "seq", time_col: str = "arrival_ts",
                 bucket_ms: int = HOUR_MS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Usable readings, one per ``seq``, with ``_breach`` and ``_start``: a breach
    whose previous reading of the device is not a breach or does not exist.

    ``time_col`` must not decrease along ``seq``; it buckets each device's
    history (``bucket_ms`` spans, cut further where a device has more than
    ``bucket_rows`` rows in one) so that no task sorts a whole device.
    """
    r = (usable_readings(readings, key, speed)
         .withColumn("_breach", is_breach(limit, speed)))
    r = ordered.balanced_bucket(r, key, time_col, bucket_ms, bucket_rows)
    r = ordered.previous_value(r, key, "_bucket", seq, "_breach", "_prev_breach", unique=[seq])
    return r.withColumn("_start", F.col("_breach") & ~F.coalesce(F.col("_prev_breach"), F.lit(False)))


def episode_breaches(readings: DataFrame, limit: int = S.SPEED_LIMIT,
                     key: str = "device_id", speed: str = "speed_kmph", seq: str = "seq",
                     time_col: str = "arrival_ts", bucket_ms: int = HOUR_MS,
                     bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One instant alert per spell: every breach that follows a non-breach or
    starts a device's history."""
    cols = readings.columns
    s = spell_starts(readings, limit, key, speed, seq, time_col, bucket_ms, bucket_rows)
    return (s.where("_start").select(*cols)
            .withColumn("message", alert_message(F.col(speed))))


def spells(readings: DataFrame, limit: int = S.SPEED_LIMIT, key: str = "device_id",
           speed: str = "speed_kmph", seq: str = "seq", time_col: str = "arrival_ts",
           event_col: str = "event_ms", bucket_ms: int = HOUR_MS,
           bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Each device's speeding spells: maximal runs of consecutive breaches.

    Every breach belongs to the spell of the latest spell start at or before
    it, a running maximum; the spell is then an ordinary aggregate.
    """
    s = spell_starts(readings, limit, key, speed, seq, time_col, bucket_ms, bucket_rows)
    s = s.withColumn("_start_seq", F.when(F.col("_start"), F.col(seq)))
    s = ordered.running_max(s, key, "_bucket", seq, "_start_seq", "_spell")
    return (s.where("_breach").groupBy(key, "_spell").agg(
        F.min(seq).alias("start_seq"),
        F.max(seq).alias("end_seq"),
        F.count(F.lit(1)).alias("readings"),
        F.max(speed).alias("max_speed_kmph"),
        F.min_by(event_col, seq).alias("start_event_ms"),
        F.max_by(event_col, seq).alias("end_event_ms"),
    ).select(key, "start_seq", "end_seq", "readings", "max_speed_kmph",
             "start_event_ms", "end_event_ms"))


def device_alert_state(readings: DataFrame, limit: int = S.SPEED_LIMIT,
                       key: str = "device_id", speed: str = "speed_kmph",
                       seq: str = "seq", event_col: str = "event_ms",
                       order: Sequence[str] | None = None) -> DataFrame:
    """The latch state per device that ever breached: first breach time and
    speed (a one-item list), and ``alert_sent``, true while the device has not
    slowed below the limit since that breach.  ``order`` (default ``seq``)
    gives arrival order."""
    r = _prepare(readings, key, speed, list(order or [seq]), limit)
    breach = F.when(F.col("_breach"), F.col("_o"))
    devices = r.groupBy(key).agg(
        F.min(breach).alias("_f"),
        F.min_by(event_col, breach).alias("first_breach_ms"),
        F.min_by(speed, breach).alias("_first_speed"),
        F.max(F.when(~F.col("_breach"), F.col("_o"))).alias("_slow"))
    return devices.where("_f is not null").select(
        key, "first_breach_ms",
        F.array(F.col("_first_speed")).alias("speed_values"),
        (~F.coalesce(F.col("_slow") > F.col("_f"), F.lit(False))).alias("alert_sent"))


def merge_latch_state(saved: DataFrame, readings: DataFrame, limit: int = S.SPEED_LIMIT,
                      key: str = "device_id", speed: str = "speed_kmph",
                      seq: str = "seq", event_col: str = "event_ms",
                      order: Sequence[str] | None = None) -> DataFrame:
    """Upsert the saved latch state with what new readings changed.

    A saved device keeps its first breach; it is no longer muted once any new
    reading is below the limit.  A device without a saved row takes its state
    from the new readings alone.
    """
    r = usable_readings(readings, key, speed)
    slowed = (r.where(~is_breach(limit, speed)).select(key).distinct()
              .withColumn("_slowed", F.lit(True)))
    kept = (saved.join(slowed, key, "left").select(
        key, "first_breach_ms", "speed_values",
        (F.col("alert_sent") & F.col("_slowed").isNull()).alias("alert_sent")))
    fresh = device_alert_state(readings, limit, key, speed, seq, event_col, order)
    new = fresh.join(saved.select(key), key, "left_anti")
    return kept.unionByName(new)

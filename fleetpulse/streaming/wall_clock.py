"""Fleet average alerts on the processing clock.

Windows and freshness are taken from a clock when a record is processed, as a
processing-time sliding window does, and a window fires when the clock passes
its end, even if no record arrives after it.  The clock is the wall clock, or
one that replays stored records at the times at which they arrived.

The fleet is one key, so records never reach the stateful step one by one.
Each task, and then one task per slot of time, merges them to one row per
slot, the stretch by which windows slide.  The stateful step holds the few
slots of open windows and a cooldown time per alerted device, and its timers
fire the windows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetpulse import schemas as S
from fleetpulse.functions.alert_text import alert_message, alert_payload
from fleetpulse.operators import decode, filters
from fleetpulse.session import use_rocksdb_state
from fleetpulse.streaming.ingest import decoded_stream, real_records

#: What is known of a slot: the clock at its last record, the sums, and the last record to arrive.
SLOT = ("shown_ms bigint, readings bigint, speed_sum double, latest_event_ms bigint, "
        "last_us bigint, last_partition int, last_offset bigint, last_device string")
SLOT_FIELDS = [field.split()[0] for field in SLOT.split(", ")]
WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, device_id string, "
                 "mean_kmph double, latest_event_ms bigint")


@dataclass(frozen=True)
class Clock:
    """The time that records are processed at.

    The wall clock by default.  With ``replay`` the clock shows each record's
    arrival time while that record is processed, and goes on by itself after
    the last one, ``speed`` times as fast as real time, until every window has
    fired.  Records must then be read in the order of their arrival: each
    micro-batch may hold any number of them, but none from before the last.
    """

    replay: bool = False
    speed: float = 1.0

    def shown_ms(self) -> Column:
        return F.unix_millis(F.col("arrival_ts") if self.replay else F.current_timestamp())


def merge_rows(rows: pd.DataFrame, by: str) -> pd.DataFrame:
    """One row per value of ``by``, a slot or a window."""
    order = ["last_us", "last_partition", "last_offset"]
    merged = rows.sort_values(order, kind="stable").groupby(by, as_index=False).agg(
        {"shown_ms": "max", "readings": "sum", "speed_sum": "sum", "latest_event_ms": "max",
         **{c: "last" for c in [*order, "last_device"]}})
    return merged[[by, *SLOT_FIELDS]]


def merge_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per slot of a partition."""
    held = None
    for rows in batches:
        if len(rows):
            held = merge_rows(rows if held is None else pd.concat([held, rows]), "slot_ms")
    if held is not None:
        yield held


class ClockWindows(StatefulProcessor):
    """Sliding windows of the fleet on a clock, fired by timers, then the
    per-device cooldown."""

    def __init__(self, size_ms: int, slide_ms: int, limit: float, cooldown_ms: int | None, speed: float) -> None:
        self.size_ms, self.slide_ms = size_ms, slide_ms
        self.limit, self.cooldown_ms, self.speed = limit, cooldown_ms, speed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.clock = handle.getValueState("clock", "shown_ms bigint, at_ms bigint")
        self.slots = handle.getMapState("slots", "slot_ms bigint", SLOT)
        self.cooldown = handle.getMapState("cooldown", "device string", "last_ms bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._advance(list(rows), timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance([], timerValues.getCurrentProcessingTimeInMs())

    def _advance(self, new: list[pd.DataFrame], at_ms: int) -> Iterator[pd.DataFrame]:
        """Take in ``new`` slots and fire the windows whose end the clock has passed."""
        held = pd.DataFrame([(*k, *v) for k, v in self.slots.iterator()], columns=["slot_ms", *SLOT_FIELDS])
        fired_ms = now_ms = 0
        if self.clock.exists():
            fired_ms, since_ms = self.clock.get()
            now_ms = fired_ms
            if len(held):  # the clock stands still once every window has fired
                gone = fired_ms + int((at_ms - since_ms) * self.speed)
                now_ms = max(fired_ms, min(gone, int(held["slot_ms"].max()) + self.size_ms))
        new = [rows for rows in new if len(rows)]
        if new:
            arrived = pd.concat(new)
            # The clock never goes back: what comes too late counts to the present.
            arrived["slot_ms"] = arrived["slot_ms"].clip(lower=now_ms // self.slide_ms * self.slide_ms)
            now_ms = max(now_ms, int(arrived["shown_ms"].max()))
            held = merge_rows(pd.concat([held, arrived]) if len(held) else arrived, "slot_ms")
        if len(held):
            yield from self._fire(held, fired_ms, now_ms)
        self.slots.clear()
        ends = set()
        for slot in held[held["slot_ms"] + self.size_ms > now_ms].itertuples(index=False):
            self.slots.updateValue((int(slot.slot_ms),), tuple(slot)[1:])
            ends.update(range(int(slot.slot_ms) + self.slide_ms, int(slot.slot_ms) + self.size_ms + 1, self.slide_ms))
        self.clock.update((now_ms, at_ms))
        for end in ends:
            if end > now_ms:
                self.handle.registerTimer(at_ms + math.ceil((end - now_ms) / self.speed))

    def _fire(self, slots: pd.DataFrame, after_ms: int, until_ms: int) -> Iterator[pd.DataFrame]:
        """Alerts of the windows that end after ``after_ms`` and not after ``until_ms``."""
        windows = pd.concat([slots.assign(start_ms=slots["slot_ms"] - back)
                             for back in range(0, self.size_ms, self.slide_ms)])
        end = windows["start_ms"] + self.size_ms
        windows = merge_rows(windows[(end > after_ms) & (end <= until_ms)], "start_ms")
        windows["mean_kmph"] = windows["speed_sum"] / windows["readings"]
        alerts, last = [], {}
        for w in windows[windows["mean_kmph"] > self.limit].itertuples(index=False):
            device, latest = w.last_device, max(0, int(w.latest_event_ms))
            if device not in last:
                saved = self.cooldown.getValue((device,))
                last[device] = None if saved is None else saved[0]
            if self.cooldown_ms is None or last[device] is None or latest - last[device] >= self.cooldown_ms:
                last[device] = latest
                self.cooldown.updateValue((device,), (latest,))
                alerts.append((pd.Timestamp(w.start_ms, unit="ms", tz="UTC"),
                               pd.Timestamp(w.start_ms + self.size_ms, unit="ms", tz="UTC"), device, w.mean_kmph, latest))
        if alerts:
            yield pd.DataFrame(alerts, columns=["window_start", "window_end", "device_id", "mean_kmph", "latest_event_ms"])

    def close(self) -> None:
        pass


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def wall_clock_alert_plan(records: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000,
                          limit: float = S.SPEED_LIMIT, cooldown_ms: int | None = S.COOLDOWN_MS,
                          max_age_ms: int = S.MAX_AGE_MS, min_speed: int = S.MIN_SPEED,
                          watermark: str = "2 minutes", clock: Clock = Clock()) -> DataFrame:
    """Fleet average alerts of a topic stream on the processing clock, or on a replay ``clock``."""
    use_rocksdb_state(records.sparkSession)
    d = decode.decoded_readings(decoded_stream(real_records(records), watermark))
    d = d.withColumn("shown_ms", clock.shown_ms())
    ready = d.where(F.col("device_id").isNotNull() & filters.is_moving(min_speed)
                    & F.col("event_ms").isNotNull() & (F.col("shown_ms") - F.col("event_ms") <= max_age_ms))
    slot = F.floor(F.col("shown_ms") / slide_ms) * slide_ms
    schema = f"slot_ms bigint, {SLOT}"
    slots = ready.select(
        slot.alias("slot_ms"), "shown_ms", F.lit(1).cast("bigint").alias("readings"),
        F.col("speed_kmph").cast("double").alias("speed_sum"), F.col("event_ms").alias("latest_event_ms"),
        F.unix_micros("arrival_ts").alias("last_us"), F.col("partition").alias("last_partition"),
        F.col("offset").alias("last_offset"), F.col("device_id").alias("last_device"))
    slots = slots.mapInPandas(merge_slots, schema).repartition("slot_ms").mapInPandas(merge_slots, schema)
    fired = slots.withColumn("fleet", F.lit("fleet")).groupBy("fleet").transformWithStateInPandas(
        statefulProcessor=ClockWindows(size_ms, slide_ms, limit, cooldown_ms, clock.speed),
        outputStructType=WINDOW_SCHEMA, outputMode="Append", timeMode="ProcessingTime")
    return fired.withColumn("payload", alert_payload(F.col("device_id"), alert_message(F.col("mean_kmph"))))

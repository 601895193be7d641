"""Stateful processors for ``transformWithStateInPandas``.

Within a micro-batch a device's rows arrive unordered and in several Arrow
chunks; the processors join the chunks and sort them before applying the
rule.  Across micro-batches the order is the order of arrival.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

LATCH_STATE_SCHEMA = "first_breach_ms bigint, speed_values array<bigint>, alert_sent boolean"


def _frame(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [p for p in rows if len(p)]
    if not parts:
        return pd.DataFrame()
    return pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]


def latch_step(breach: np.ndarray, state: str, mode: str) -> tuple[np.ndarray, str]:
    """Alerts of one device's ordered breach flags, from latch ``state``.

    ``state`` is ``none`` (never breached), ``sent`` (muted in a spell) or
    ``cleared`` (slowed down since).  Returns the alert mask and the state
    after the last row.
    """
    n = len(breach)
    alert = np.zeros(n, dtype=bool)
    if n == 0:
        return alert, state
    idx = np.arange(n)
    if mode == "once_per_episode":
        prev = np.empty(n, dtype=bool)
        prev[0] = state == "sent"
        prev[1:] = breach[:-1]
        alert = breach & ~prev
        if state == "none" and not breach.any():
            return alert, state
        return alert, ("sent" if breach[-1] else "cleared")
    if state == "cleared":
        return breach.copy(), "cleared"
    start = -1
    if state == "none":
        hits = np.flatnonzero(breach)
        if len(hits) == 0:
            return alert, "none"
        start = hits[0]
        alert[start] = True
    slow = np.flatnonzero(~breach & (idx > start))
    if len(slow) == 0:
        return alert, "sent"
    alert |= breach & (idx > slow[0])
    return alert, "cleared"


class LatchProcessor(StatefulProcessor):
    """The instant-alert latch per device (the grouping key)."""

    def __init__(self, limit: int = 100, mode: str = "repeat_after_recovery",
                 order: Sequence[str] = ("arrival_ts", "partition", "offset", "topic"),
                 speed: str = "speed_kmph", event: str = "event_ms",
                 out_cols: Sequence[str] = ()) -> None:
        self.limit = limit
        self.mode = mode
        self.order = list(order)
        self.speed = speed
        self.event = event
        self.out_cols = list(out_cols)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("latch", LATCH_STATE_SCHEMA)

    def _load(self) -> tuple[str, tuple | None]:
        if not self.state.exists():
            return "none", None
        first_ms, speeds, sent = self.state.get()
        return ("sent" if sent else "cleared"), (first_ms, speeds)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _frame(rows)
        if pdf.empty:
            return
        pdf = pdf.sort_values(self.order, kind="stable").reset_index(drop=True)
        breach = (pdf[self.speed] >= self.limit).to_numpy(dtype=bool)
        state, saved = self._load()
        alert, after = latch_step(breach, state, self.mode)
        if after != "none":
            if saved is None:
                first = int(np.flatnonzero(breach)[0])
                ev = pdf[self.event].iloc[first]
                saved = (None if pd.isna(ev) else int(ev), [int(pdf[self.speed].iloc[first])])
            self.state.update((saved[0], list(saved[1]), after == "sent"))
        out = pdf.loc[alert, self.out_cols]
        if len(out):
            yield out

    def handleInitialState(self, key, initialState, timerValues) -> None:
        row = initialState.iloc[0]
        first = row["first_breach_ms"]
        self.state.update((None if pd.isna(first) else int(first),
                           [int(x) for x in row["speed_values"]], bool(row["alert_sent"])))

    def close(self) -> None:
        pass


def cooldown_step(latest: np.ndarray, last: int | None,
                  cooldown_ms: int | None) -> tuple[np.ndarray, int | None]:
    """Emitted flags of one device's candidates in window order, from the
    last emitted time ``last``; returns the flags and the new last time."""
    keep = np.zeros(len(latest), dtype=bool)
    for i, value in enumerate(latest):
        if cooldown_ms is None or last is None or value - last >= cooldown_ms:
            keep[i] = True
            last = int(value)
    return keep, last


class CooldownProcessor(StatefulProcessor):
    """The per-device cooldown over window alerts (the grouping key is the
    device).  Candidates of a device come in window order across batches."""

    def __init__(self, cooldown_ms: int | None = 60_000, order: str = "window_start",
                 latest: str = "latest_event_ms", out_cols: Sequence[str] = ()) -> None:
        self.cooldown_ms = cooldown_ms
        self.order = order
        self.latest = latest
        self.out_cols = list(out_cols)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_emitted", "last_emitted_ms bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _frame(rows)
        if pdf.empty:
            return
        pdf = pdf.sort_values(self.order, kind="stable").reset_index(drop=True)
        last = self.last.get()[0] if self.last.exists() else None
        keep, last = cooldown_step(pdf[self.latest].to_numpy(dtype=np.int64), last, self.cooldown_ms)
        if last is not None:
            self.last.update((int(last),))
        out = pdf.loc[keep, self.out_cols]
        if len(out):
            yield out

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.last.update((int(initialState.iloc[0]["last_emitted_ms"]),))

    def close(self) -> None:
        pass


# Ship these classes to Python workers by value, so that executors need no
# copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Plain-Python statements of the alert rules, one row at a time, used to
check the distributed operators on small inputs."""

from __future__ import annotations

LIMIT = 100


def latch(speeds, mode="repeat_after_recovery", state="none", limit=LIMIT):
    """Indexes of alerting readings for one device's speeds in arrival order.
    ``state`` is none, sent or cleared; null speeds are skipped."""
    out = []
    for i, s in enumerate(speeds):
        if s is None:
            continue
        if s >= limit:
            if state == "none":
                out.append(i)
                state = "sent"
            elif state == "cleared":
                out.append(i)
                if mode == "once_per_episode":
                    state = "sent"
        elif state != "none":
            state = "cleared"
    return out, state


def cooldown(latest_values, cooldown_ms=60_000, seed=None):
    """Emitted flags of one device's candidates in window order."""
    last = seed
    flags = []
    for v in latest_values:
        go = last is None or v - last >= cooldown_ms
        flags.append(go)
        if go:
            last = v
    return flags


def windows(rows, size_ms=10_000, slide_ms=5_000):
    """Fleet windows of (seq, device, speed, event_ms, arrival_ms) rows:
    {start_ms: (mean, last_device, latest_event)}."""
    out = {}
    for start in sorted({(a // slide_ms - k) * slide_ms for *_, a in rows for k in range(size_ms // slide_ms)}):
        inside = [r for r in rows if start <= r[4] < start + size_ms]
        if not inside:
            continue
        mean = sum(r[2] for r in inside) / len(inside)
        last = max(inside, key=lambda r: r[0])[1]
        latest = max(0, max(r[3] for r in inside))
        out[start] = (mean, last, latest)
    return out

"""Properties of the per-batch rules used by the stream processors: they
agree with the row-at-a-time models whatever the micro-batch boundaries."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.streaming.processors import cooldown_step, latch_step
from tests import models

speeds = st.lists(st.sampled_from([0, 50, 99, 100, 101, 150]), max_size=60)
cuts = st.lists(st.integers(min_value=0, max_value=60), max_size=6)


def _chunks(n, points):
    edges = sorted({0, n, *[p for p in points if p <= n]})
    return list(zip(edges[:-1], edges[1:]))


def _run_latch(values, points, mode, state="none"):
    breach = np.array([v >= 100 for v in values], dtype=bool)
    alerts = []
    for lo, hi in _chunks(len(values), points):
        mask, state = latch_step(breach[lo:hi], state, mode)
        alerts += [lo + i for i in np.flatnonzero(mask)]
    return alerts, state


@settings(max_examples=300, deadline=None)
@given(speeds, cuts, st.sampled_from(["none", "sent", "cleared"]))
def test_latch_batches_match_model(values, points, start):
    for mode in ("repeat_after_recovery", "once_per_episode"):
        got, end = _run_latch(values, points, mode, start)
        exp, exp_end = models.latch(values, mode=mode, state=start)
        assert got == exp
        assert end == exp_end


@settings(max_examples=300, deadline=None)
@given(speeds, cuts)
def test_spells_within_latch_within_breaches(values, points):
    latched, _ = _run_latch(values, points, "repeat_after_recovery")
    spells, _ = _run_latch(values, points, "once_per_episode")
    breaches = [i for i, v in enumerate(values) if v >= 100]
    assert set(spells) <= set(latched) <= set(breaches)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(min_value=-100_000, max_value=400_000), max_size=50), cuts,
       st.one_of(st.none(), st.integers(min_value=0, max_value=200_000)))
def test_cooldown_batches_match_fold(latest, points, seed):
    arr = np.array(latest, dtype=np.int64)
    flags, last = [], seed
    for lo, hi in _chunks(len(latest), points):
        keep, last = cooldown_step(arr[lo:hi], last, 60_000)
        flags += list(keep)
    assert flags == models.cooldown(latest, seed=seed)
    emitted = [v for v, f in zip(latest, flags) if f]
    assert all(b - a >= 60_000 for a, b in zip(emitted, emitted[1:]))

"""The alert cooldown: per device, mute window alerts that come too soon
after the device's last *emitted* alert.

Take a device's candidates in window order.  The first is emitted; a later one
is emitted when its ``latest_event_ms`` is at least ``cooldown_ms`` after that
of the last emitted one (a negative gap mutes); muted ones change nothing.
This is a fold, not a ``lag``: the reference point is the last emission.

Candidates are partitioned by device and sorted, and one pass over each
partition carries a single value from row to row.  The cost is linear and no
device's rows are gathered, so a device that is over the limit for months is
no harder than many that are for minutes.  A device has at most two candidates
per slide of its time span, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse import schemas as S


def apply_cooldown(candidates: DataFrame, cooldown_ms: int | None = S.COOLDOWN_MS,
                   key: str = "device_id", order: str = "window_start",
                   latest: str = "latest_event_ms",
                   saved: DataFrame | None = None, saved_col: str = "last_emitted_ms") -> DataFrame:
    """Add ``emitted`` to each candidate row.

    ``saved`` (key, ``saved_col``) seeds a device's last emitted time, as after
    a restart.  ``cooldown_ms=None`` emits every candidate.
    """
    if cooldown_ms is None:
        return candidates.withColumn("emitted", F.lit(True))
    cols = candidates.columns
    if saved is None:
        seeded = candidates.withColumn("_seed", F.lit(None).cast("bigint"))
    else:
        seeded = candidates.join(saved.select(key, F.col(saved_col).cast("bigint").alias("_seed")), key, "left")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        device, last, started = None, None, False
        for batch in batches:
            emitted = []
            for d, at, seed in zip(*(batch[c].to_pylist() for c in (key, latest, "_seed"))):
                if not started or d != device:
                    device, last, started = d, seed, True
                go = last is None or (at is not None and at - last >= cooldown_ms)
                if go:
                    last = at
                emitted.append(go)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in cols), pa.array(emitted, pa.bool_())], [*cols, "emitted"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in candidates.dtypes)
    return (seeded.repartition(key).sortWithinPartitions(key, order)
            .mapInArrow(fold, f"{schema}, emitted boolean"))


def last_emitted(emitted: DataFrame, key: str = "device_id", order: str = "window_start",
                 latest: str = "latest_event_ms") -> DataFrame:
    """Per device, ``last_emitted_ms`` of its last emitted window."""
    return emitted.groupBy(key).agg(F.max_by(latest, order).alias("last_emitted_ms"))


def merge_cooldown_state(saved: DataFrame, emitted: DataFrame, key: str = "device_id",
                         order: str = "window_start", latest: str = "latest_event_ms") -> DataFrame:
    """Upsert saved cooldown state with each device's last emitted alert."""
    new = last_emitted(emitted, key, order, latest)
    kept = saved.select(key, "last_emitted_ms").join(new.select(key), key, "left_anti")
    return new.unionByName(kept)

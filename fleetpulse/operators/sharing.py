"""How many vehicles report under one device id.

Two readings fit one vehicle if it could change its speed that much in the
time between them.  The fewest vehicles that explain a device's readings are
as many as the largest set of readings of which no two fit.  Such readings are
close in time, so each short block of a device's history is judged by itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUT = "device_id string, readings bigint, vehicles bigint"


def _judge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sorted block: its readings, and its largest set that no two of which fit.

    With time and speed turned into ``up`` and ``down``, two readings fit if neither
    falls from the one to the other.  So the set is the longest fall of ``down``.
    """
    block, readings, longest = None, 0, []
    for batch in batches:
        done = []
        for device, start, down, n in zip(*(batch[c].to_pylist() for c in ("device_id", "block", "down", "n"))):
            if (device, start) != block:
                if block is not None:
                    done.append((block[0], readings, len(longest)))
                block, readings, longest = (device, start), 0, []
            readings += n
            i = bisect_left(longest, -down)
            longest[i:i + 1] = [-down]
        yield _rows(done)
    if block is not None:
        yield _rows([(block[0], readings, len(longest))])


def _rows(done: list[tuple[str, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                      ["device_id", "readings", "vehicles"])


def vehicles_per_id(readings: DataFrame, max_change: int = 50, max_kmph: int = 250, block_ms: int = 60_000) -> DataFrame:
    """Per device id, its readings and the fewest vehicles that can have sent them.

    ``readings`` have whole speeds from 0 to ``max_kmph``; a vehicle changes its
    speed by at most ``max_change`` km/h per second of ``event_ms``.
    """
    reach = -(-max_kmph * 1000 // max_change)  # readings this far apart always fit
    block_ms = max(block_ms, reach)
    into = F.pmod("event_ms", F.lit(block_ms))
    # Readings soon after the start of a block are also judged with the block before, but counted once.
    places = F.array(F.struct((F.col("event_ms") - into).alias("block"), into.alias("at"), F.col("n")),
                     F.when(into < reach, F.struct((F.col("event_ms") - into - block_ms).alias("block"),
                                                   (into + block_ms).alias("at"), F.lit(0).cast("bigint").alias("n"))))
    way, speed = F.col("place.at") * max_change, F.col("speed_kmph") * 1000
    return (readings.groupBy("device_id", "event_ms", "speed_kmph").agg(F.count("*").alias("n"))
            .select("device_id", "speed_kmph", F.explode(F.array_compact(places)).alias("place"))
            .select("device_id", "place.block", (way + speed).alias("up"), (way - speed).alias("down"), "place.n")
            .repartition("device_id", "block").sortWithinPartitions("device_id", "block", "up", "down")
            .mapInArrow(_judge_blocks, OUT)
            .groupBy("device_id").agg(F.sum("readings").alias("readings"), F.max("vehicles").alias("vehicles")))

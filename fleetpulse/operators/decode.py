"""Decoding topic records into typed readings or alert records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.functions.json_records import decode_records

POSITION_COLS = ["topic", "partition", "offset"]


def decode_topic(records: DataFrame, fields: Sequence[tuple[str, str, str]],
                 keep_text: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each topic record's value by ``fields``.

    Returns topic, partition, offset, arrival_ts (broker time), ``keep``
    columns, status, one column per field and, with ``keep_text``,
    ``value_text`` for records that did not decode (null for decoded ones,
    so the text of good records is not carried further).
    """
    renamed = records.withColumnRenamed("timestamp", "arrival_ts") if "timestamp" not in keep \
        else records.withColumn("arrival_ts", F.col("timestamp"))
    return decode_records(renamed, fields, keep=[*POSITION_COLS, "arrival_ts", *keep],
                          keep_text=keep_text)


def decode_readings(records: DataFrame, keep_text: bool = True) -> DataFrame:
    """Speed records typed by the reading schema: status, device_id,
    speed_kmph, event_ms."""
    return decode_topic(records, S.READING_FIELDS, keep_text)


def decode_alerts(records: DataFrame) -> DataFrame:
    """Alert records typed by the alert schema: status, device_id, message."""
    return decode_topic(records, S.ALERT_FIELDS, keep_text=False, keep=["timestamp"])


def rejected(decoded: DataFrame) -> DataFrame:
    """Records that did not decode, with their text and the cause."""
    return (decoded.where(F.col("status") != S.OK)
            .select(*POSITION_COLS, "arrival_ts", "value_text", F.col("status").alias("reason")))


def decoded_readings(decoded: DataFrame) -> DataFrame:
    """Decoded records only; null fields pass."""
    return (decoded.where(F.col("status") == S.OK)
            .select(*POSITION_COLS, "arrival_ts", "device_id", "speed_kmph", "event_ms"))

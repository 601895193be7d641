"""Texts of an alert: its message and the JSON payload the alert topics carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse import schemas as S


def alert_message(speed: Column) -> Column:
    """``OVERSPEEDING at <speed>kmph! ...``.

    A BIGINT prints as a plain integer; a DOUBLE mean prints as the shortest
    decimal that reads back exactly, always with a fractional digit (105.0,
    103.66666666666667), which is what a cast to string gives.
    """
    return F.concat(F.lit(S.MESSAGE_PREFIX), speed.cast("string"), F.lit(S.MESSAGE_SUFFIX))


def alert_payload(device_id: Column, message: Column) -> Column:
    """Compact JSON ``{"deviceId":...,"message":...}``; both keys always
    written, in that order, non-ASCII kept as is."""
    return F.to_json(F.struct(device_id.alias("deviceId"), message.alias("message")),
                     {"ignoreNullFields": "false"})


def message_speed(message: Column) -> Column:
    """The speed an alert message reports: the number between the message's
    opening words and ``kmph!``, as DOUBLE; null for any other message."""
    pattern = r"^OVERSPEEDING at (.*?)kmph!"
    raw = F.regexp_extract(message, pattern, 1)
    return F.when(message.rlike(pattern), raw.try_cast("double"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))

"""Row filters and predicates over typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse import schemas as S


def age_ms(arrival_col: str = "arrival_ts", event_col: str = "event_ms") -> Column:
    """Arrival time in epoch milliseconds minus the device's event time."""
    return F.unix_millis(F.col(arrival_col)) - F.col(event_col)


def is_fresh(max_age_ms: int = S.MAX_AGE_MS, arrival_col: str = "arrival_ts",
             event_col: str = "event_ms") -> Column:
    """Arrived at most ``max_age_ms`` after its event time (inclusive); future
    event times pass; a null event time fails."""
    return F.col(event_col).isNotNull() & (age_ms(arrival_col, event_col) <= F.lit(max_age_ms))


def is_moving(min_speed: int = S.MIN_SPEED, speed_col: str = "speed_kmph") -> Column:
    """Speed strictly above ``min_speed``; a null speed fails."""
    return F.col(speed_col).isNotNull() & (F.col(speed_col) > F.lit(min_speed))


def is_breach(limit: int = S.SPEED_LIMIT, speed_col: str = "speed_kmph") -> Column:
    """Speed at or above ``limit`` (inclusive)."""
    return F.col(speed_col) >= F.lit(limit)


def fresh_readings(readings: DataFrame, max_age_ms: int = S.MAX_AGE_MS,
                   arrival_col: str = "arrival_ts", event_col: str = "event_ms") -> DataFrame:
    """Keep readings that arrived at most ``max_age_ms`` after their event."""
    return readings.where(is_fresh(max_age_ms, arrival_col, event_col))


def moving_readings(readings: DataFrame, min_speed: int = S.MIN_SPEED,
                    speed_col: str = "speed_kmph") -> DataFrame:
    """Keep readings of vehicles in motion."""
    return readings.where(is_moving(min_speed, speed_col))


def speed_breaches(readings: DataFrame, limit: int = S.SPEED_LIMIT,
                   speed_col: str = "speed_kmph") -> DataFrame:
    """Mark each reading with a speed as ``breach`` (speed >= limit)."""
    return (readings.where(F.col(speed_col).isNotNull())
            .withColumn("breach", is_breach(limit, speed_col)))


def usable_readings(readings: DataFrame, key_col: str = "device_id",
                    speed_col: str = "speed_kmph") -> DataFrame:
    """Readings the alert rules can key and judge: device and speed present."""
    return readings.where(F.col(key_col).isNotNull() & F.col(speed_col).isNotNull())


def window_readings(readings: DataFrame, max_age_ms: int = S.MAX_AGE_MS,
                    min_speed: int = S.MIN_SPEED, key_col: str = "device_id",
                    speed_col: str = "speed_kmph", arrival_col: str = "arrival_ts",
                    event_col: str = "event_ms") -> DataFrame:
    """Readings that enter the average: keyed, fresh and moving."""
    return readings.where(
        F.col(key_col).isNotNull()
        & is_fresh(max_age_ms, arrival_col, event_col)
        & is_moving(min_speed, speed_col))


def drop_null_records(decoded: DataFrame, status_col: str = "status") -> DataFrame:
    """Keep decoded records; records with null fields pass, only a record that
    failed to decode as a whole is dropped."""
    return decoded.where(F.col(status_col) == S.OK).drop(status_col)

"""Mergeable sketches: approximate quantiles, distinct counts and heavy
hitters.  Each is a built-in aggregate with a map-side partial state, so the
shuffle carries one fixed-size sketch per group and task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.alert_text import utc_hour

#: Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000

#: HLL sketch size (log2 of buckets): about 0.8% standard error, and exact
#: coupon counting while a group holds few distinct values.
HLL_LG_K = 14


def quantiles(values: Column, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Approximate quantiles; each result is a value present in the group."""
    return F.percentile_approx(values, list(qs), accuracy)


def approx_distinct(values: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct count from an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k))


def lag_quantiles_by_hour(readings: DataFrame, qs: Sequence[float] = (0.5, 0.95, 0.99),
                          names: Sequence[str] = ("p50_ms", "p95_ms", "p99_ms"),
                          arrival_col: str = "arrival_ts", event_col: str = "event_ms") -> DataFrame:
    """Per UTC hour of arrival: readings and approximate arrival-lag quantiles."""
    lag = F.unix_millis(F.col(arrival_col)) - F.col(event_col)
    q = (readings.where(F.col(event_col).isNotNull())
         .groupBy(utc_hour(F.col(arrival_col)).alias("hour"))
         .agg(F.count(F.lit(1)).alias("readings"), quantiles(lag, qs).alias("_q")))
    return q.select("hour", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def speed_quantiles_by_device(readings: DataFrame, qs: Sequence[float] = (0.5, 0.95),
                              names: Sequence[str] = ("p50_kmph", "p95_kmph"),
                              key: str = "device_id", speed: str = "speed_kmph") -> DataFrame:
    """Per device: readings and approximate speed quantiles."""
    q = readings.groupBy(key).agg(F.count(F.lit(1)).alias("readings"),
                                  quantiles(F.col(speed), qs).alias("_q"))
    return q.select(key, "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def active_devices_by_hour(readings: DataFrame, key: str = "device_id",
                           time_col: str = "arrival_ts") -> DataFrame:
    """Per UTC hour: exact readings and estimated distinct devices."""
    return (readings.groupBy(utc_hour(F.col(time_col)).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 approx_distinct(F.col(key)).alias("devices")))


def heavy_hitters(readings: DataFrame, share: float = 0.01, key: str = "device_id") -> DataFrame:
    """Devices sending more than ``share`` of all readings, with their counts.

    Counts are a partial aggregation per device; the total is their sum, a
    scalar subquery over the same counts (whose exchange Spark reuses), so
    the input is read once and no row is paired with another.
    """
    counts = readings.groupBy(key).agg(F.count(F.lit(1)).alias("readings_est"))
    total = counts.select(F.sum("readings_est")).scalar()
    return counts.where(F.col("readings_est") > F.lit(share) * total)

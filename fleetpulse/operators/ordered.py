"""Per-key ordered scans that stay balanced when one key is hot.

A window over ``partitionBy(key).orderBy(order)`` sorts all of a key's rows
in one task, so a shared default device id holding a third of the data would
run in a single task.  These helpers split each key's rows into contiguous
buckets of the order (for example the hour of arrival), run the window inside
each (key, bucket), and carry what a bucket needs from its predecessors
through a small per-bucket summary: a two-level prefix scan.  The summary has
one row per non-empty (key, bucket), so its per-key window is bounded by the
number of buckets, not by the key's rows.

The bucket must never decrease along the order within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cluster_by(df: DataFrame, cols: Sequence[str], unique: Sequence[str] | None = None) -> DataFrame:
    """Hash-partition rows by ``cols`` once, optionally dropping the whole-row
    copies that share ``unique``.  Later windows and aggregates keyed by a
    superset of ``cols`` (a distinct is keyed by every column) reuse this
    partitioning, so the copies go away without a shuffle of their own."""
    out = df.repartition(*cols)
    if unique:
        out = out.distinct()
    return out


def previous_value(df: DataFrame, key: str, bucket: str, order: str, value: str,
                   out: str, unique: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` clustered by (key, bucket), copies sharing ``unique``
    dropped, with ``out``: ``value`` of the previous row of the same key in
    ``order`` (null for a key's first row).

    ``value`` must be a function of ``order`` so that copies agree.  The
    per-bucket summary is a partial aggregate of the unshuffled input: each
    map task sends one row per (key, bucket) it holds.
    """
    last = df.groupBy(key, bucket).agg(F.max_by(value, order).alias("_bucket_last"))
    carry = (last.withColumn("_carry", F.lag("_bucket_last").over(
        Window.partitionBy(key).orderBy(bucket))).drop("_bucket_last"))
    inner = Window.partitionBy(key, bucket).orderBy(order)
    marked = (cluster_by(df, [key, bucket], unique)
              .withColumn(out, F.lag(value).over(inner))
              .withColumn("_first_in_bucket", F.row_number().over(inner) == 1))
    return (marked.join(carry, [key, bucket], "left")
            .withColumn(out, F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_first_in_bucket", "_carry"))


def running_max(df: DataFrame, key: str, bucket: str, order: str, value: str,
                out: str) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` over the key's rows up to and
    including this one in ``order``."""
    inner = Window.partitionBy(key, bucket).orderBy(order)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = (df.withColumn(out, F.max(value).over(upto))
              .withColumn("_first_in_bucket", F.row_number().over(inner) == 1)
              .withColumn("_bucket_max", F.max(value).over(whole)))
    carry = (within.where("_first_in_bucket").select(key, bucket, "_bucket_max")
             .withColumn("_carry", F.max("_bucket_max").over(
                 Window.partitionBy(key).orderBy(bucket)
                 .rowsBetween(Window.unboundedPreceding, -1)))
             .select(key, bucket, "_carry"))
    return (within.join(carry, [key, bucket], "left")
            .withColumn(out, F.greatest(F.col(out), F.col("_carry")))
            .drop("_first_in_bucket", "_bucket_max", "_carry"))


def time_bucket(ts: Column, bucket_ms: int) -> Column:
    """Bucket number of a timestamp: whole ``bucket_ms`` spans since the epoch."""
    return F.floor(F.unix_millis(ts) / F.lit(bucket_ms)).cast("bigint")


#: Most slices a hot bucket is cut into (a slice is then a few milliseconds).
MAX_SLICES = 1 << 20


def balanced_bucket(df: DataFrame, key: str, time_col: str, bucket_ms: int,
                    target_rows: int, out: str = "_bucket") -> DataFrame:
    """Add ``out``: a time bucket of each key's rows that holds about
    ``target_rows`` rows at most.

    Buckets are ``bucket_ms`` spans, and a span where one key has more than
    ``target_rows`` rows is cut into equal time slices, enough of them for
    the rows to fit.  Buckets never decrease along time within a key.  The
    hot spans are found with a partial count and are broadcast: there are
    fewer of them than the rows divided by ``target_rows``, so their size is
    bounded by construction.
    """
    ms = F.unix_millis(F.col(time_col))
    span = F.floor(ms / F.lit(bucket_ms)).cast("bigint")
    hot = (df.select(key, span.alias("_span")).groupBy(key, "_span").count()
           .where(F.col("count") > target_rows)
           .select(key, "_span", F.least(F.ceil(F.col("count") / F.lit(target_rows)),
                                         F.lit(MAX_SLICES)).cast("bigint").alias("_slices")))
    offset = ms - F.col("_span") * F.lit(bucket_ms)
    slice_no = F.coalesce(F.floor(offset * F.col("_slices") / F.lit(bucket_ms)), F.lit(0))
    return (df.withColumn("_span", span).join(F.broadcast(hot), [key, "_span"], "left")
            .withColumn(out, (F.col("_span") * F.lit(MAX_SLICES) + slice_no).cast("bigint"))
            .drop("_span", "_slices"))

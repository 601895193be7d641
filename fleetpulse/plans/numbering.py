"""Rising row numbers over a whole table, given out in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.plans.storage import materialize

#: ``monotonically_increasing_id`` holds the partition above these bits and the row below.
ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str], path: str, name: str = "seq") -> DataFrame:
    """``df`` with its rows numbered from 0 without gaps in the order of ``order``.

    Rows are sorted over ranges of about equal size.  Each range numbers its
    own rows, and starts after the sum of the counts of the ranges before it,
    a table with one row per range.  The sorted rows are stored at the new
    ``path``, so that a repeated task can't number them anew.  ``order`` should
    tell all rows apart; rows that it doesn't come in any order.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    row = F.col("_at").bitwiseAND((1 << ROW_BITS) - 1)
    return (stored.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + row).drop("_part", "_start", "_at"))

"""Joins whose keys may be very uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one part in so many of all rows is joined by broadcast.
SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size: str) -> DataFrame:
    """Join each row with its group, of which ``groups`` has one row with the
    number of its members in ``size``.

    At most ``SHARE`` groups can hold more than one row in ``SHARE`` each, so
    those are broadcast, and no key that is left is large for one task.
    ``groups`` is read several times, so it should be a stored table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * SHARE > total))
    small = groups.where(F.col(size) * SHARE <= total)
    rest = rows.join(large.select(on), on, "left_anti")
    return rows.join(large, on).unionByName(rest.join(small, on))


#: Bits of a filter of keys, 16 MB whatever the number of keys, and those of one of its rows.
FILTER_BITS, ROW_BITS = 1 << 27, 1 << 15


def likely_in(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """All rows whose ``on`` is in ``keys``, and some others.

    Each key sets one bit of a filter, which is broadcast.  A join with
    ``keys`` after it gives the exact rows and needs to shuffle few others,
    as long as there are far fewer keys than bits.
    """
    slot = F.pmod(F.xxhash64(on), F.lit(FILTER_BITS))
    row, bit = F.floor(slot / ROW_BITS), F.pmod(slot, F.lit(ROW_BITS))
    bits = keys.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_row", row).join(F.broadcast(bits), "_row")
            .where(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).drop("_row", "_bits"))

"""Sinks for topic records.

File sinks stand in for topic producers where no broker is at hand; the
``format`` argument takes ``kafka`` (with its options) on a cluster that has
the connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_records(records: DataFrame, path: str, mode: str = "append", format: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Append topic records (``value``, and ``key`` and ``topic`` if there) to a
    folder, or with the format ``kafka`` to a broker that ``options`` name."""
    w = records.write.mode(mode).format(format).options(**(options or {}))
    if format == "kafka":
        w.save()
    else:
        w.save(path)


def keyed_records(pairs: DataFrame, topic: str, key_col: str = "key",
                  value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split key/value text pairs into records for ``topic`` and set-asides.

    Returns (records, set_aside).  Records carry topic plus the UTF-8 bytes of
    key and value, unchanged (no trimming; empty text gives empty bytes).
    Pairs with a null key or value cannot be produced and are set aside.
    """
    usable = F.col(key_col).isNotNull() & F.col(value_col).isNotNull()
    records = pairs.where(usable).select(
        F.lit(topic).alias("topic"),
        F.encode(F.col(key_col), "UTF-8").alias("key"),
        F.encode(F.col(value_col), "UTF-8").alias("value"),
    )
    set_aside = pairs.where(~usable)
    return records, set_aside

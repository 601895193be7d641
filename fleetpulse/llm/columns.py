"""Columns of functions that map Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_of(df: DataFrame, **more: str) -> str:
    """The columns of ``df`` and their types.  ``more`` names further ones, or
    gives a column another type."""
    return ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in (dict(df.dtypes) | more).items())


def fold_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``text`` under those names, and all other columns in one
    named ``row``, where their names can't clash with those of new columns."""
    others = [F.col(f"`{c}`").alias(c) for c in df.columns if c != text]
    return df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.struct(*others).alias("row"))


def unfold_rows(folded: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The columns that ``fold_rows`` was given, in their order."""
    return folded.select(*[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c)
                           for c in columns])

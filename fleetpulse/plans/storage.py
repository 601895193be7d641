"""Reading input tables and writing job outputs without deleting anything.

Jobs never remove or overwrite files: intermediate results go to a fresh
scratch folder of the run, sinks and outputs are appended, and tables that
are updated in place (saved states, day folders) are append-only logs whose
readers take the latest version of each key.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Version column of append-only tables: the write time of the run.
VERSION = "_version"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarse input over the session's cores before CPU-heavy work.

    A dump stored as a few large row groups scans as a few tasks, so per-row
    parsing would use only that many cores.  Such an input is dealt out
    round-robin first.  An input that already has at least as many splits as
    the session has cores (any large table) is left as it is, with no
    shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back.

    Used where several outputs share one expensive input: the work runs once,
    its result sits in the shared folder, and a lost executor costs a re-read
    instead of a recomputation from the source.  The path must not exist.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, day: str | None = None) -> None:
    """Append ``df`` to the Parquet folder at ``path``, in one folder per value
    of its column ``day`` if that is given."""
    writer = df.write.mode("append")
    (writer.partitionBy(day) if day else writer).parquet(path)


def append_new(df: DataFrame, path: str, key: Sequence[str], day: str | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` lacks, so
    that a rerun, also after a stop half way, adds no row twice.

    Rows of a table in folders by ``day`` are looked up only in the folders
    from the first to the last day of ``df``.
    """
    held = read_if_exists(df.sparkSession, path)
    if held is not None:
        if day:
            first, last = df.agg(F.min(day), F.max(day)).first()
            held = held.where(F.col(day).between(F.lit(first), F.lit(last)))
        df = df.join(held.select(*key), list(key), "left_anti").select(*df.columns)
    append(df, path, day)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def run_version() -> int:
    """A version number for this run's writes; later runs get larger ones."""
    return time.time_ns()


def latest(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The current rows of an append-only log: per key, the newest version."""
    newest = Window.partitionBy(*key).orderBy(F.col(VERSION).desc())
    return (log.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).drop("_rank", VERSION))


def read_current(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame | None:
    """The current rows of the append-only table at ``path``, if any."""
    log = read_if_exists(spark, path)
    return None if log is None else latest(log, key)


def upsert(spark: SparkSession, path: str, rows: DataFrame, current: DataFrame | None,
           scratch: str) -> DataFrame:
    """Make ``rows`` the current rows of the append-only table at ``path``.

    ``current`` is what the table held (None when it is new).  Only rows that
    differ from it are appended, under this run's version, so a rerun that
    computes the same rows leaves the table as it was.  The rows are first
    written to ``scratch``, cutting their lineage before the append.
    """
    changed = rows if current is None else rows.subtract(current.select(*rows.columns))
    staged = materialize(changed.withColumn(VERSION, F.lit(run_version())), scratch)
    append(staged, path)
    return staged.drop(VERSION)


def write_days(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Append rows in one folder per day, under this run's version."""
    (df.withColumn(VERSION, F.lit(run_version())).write.mode("append")
     .partitionBy(day_col, VERSION).parquet(path))


def read_days(spark: SparkSession, path: str, day_col: str = "day") -> DataFrame:
    """Rows of the newest run of each day: a rerun replaces the days it
    writes and leaves the others."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(day_col).agg(F.max(VERSION).alias(VERSION))
    return rows.join(newest, [day_col, VERSION]).drop(VERSION)

"""Topic-shaped sources.

A topic dump or a live topic has the columns of a topic source: ``key`` and
``value`` bytes plus the record's log position (topic, partition, offset) and
broker time.  The same functions serve a stored table and a stream: pass
``stream=True`` to read the folder as a file stream, or read a real topic with
``read_kafka`` when the connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas as S


def read_topic(spark: SparkSession, path: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read topic records stored as Parquet files at ``path``.

    As a stream the schema is fixed up front (no inference) and new files are
    picked up as they land; progress lives in the query's checkpoint, so a
    restarted query resumes where it stopped without skipping records.
    ``path`` may be a folder of part files or a single file.
    """
    if not stream:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(S.TOPIC_RECORD).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream refuses the plain path of a single file, but a pattern may match either.
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               stream: bool = True, starting_offsets: str = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a live topic; needs the Kafka connector on the classpath.

    The result has the same columns as :func:`read_topic`, so every operator
    here works on it unchanged.
    """
    src = spark.readStream if stream else spark.read
    reader = (src.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_records(records: DataFrame) -> DataFrame:
    """Records as text with their coordinates: topic, partition, offset,
    arrival_ts (broker time) and value_text (null for a tombstone)."""
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value_text"),
    )


def dedup_log_positions(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per log position (topic, partition, offset).

    Rows landed twice are whole copies, so any copy is the row.  On a stream
    the broker time joins the key and a watermark bounds the state: copies of
    a record share its broker time, so they meet before it is evicted.
    Producer retries carry new offsets and stay.
    """
    if records.isStreaming:
        return (records.withWatermark("timestamp", watermark or "2 minutes")
                .dropDuplicates(S.LOG_POSITION + ["timestamp"]))
    return drop_copies(records)


def drop_copies(df: DataFrame) -> DataFrame:
    """Drop whole-row copies.

    The stored tables promise that rows sharing a key (a log position, a
    seq) are identical, so removing exact copies keeps one row per key.  A
    distinct over the whole row runs as a hash aggregate; de-duplicating by
    key alone would carry the other columns through ``first()``, which for
    text forces a sort-based aggregate.
    """
    return df.distinct()

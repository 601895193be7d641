"""Spark session settings and the shared work folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  UTC keeps hour and day buckets stable, AQE
#: re-plans joins and skewed partitions at run time from measured sizes, and
#: RocksDB keeps streaming state off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetpulse",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect.

    ``checkpoint_dir`` is a folder that all executors share; jobs keep their
    intermediate results and default outputs there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    prepare_session(spark)
    return spark


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", DEFAULT_CONF["spark.sql.session.timeZone"])
    use_rocksdb_state(spark)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which per-device state processors
    need; a query records the provider in its checkpoint when it first runs."""
    if spark.conf.get(STATE_STORE, "") != DEFAULT_CONF[STATE_STORE]:
        spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the context's checkpoint folder, which ``spark.checkpoint.dir``
    sets.  Only a local-mode session without one gets a fresh private folder;
    a cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        sc.setCheckpointDir(found or tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of ``job``: ``out_dir`` if given, else a new folder under
    the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return scratch_dir(spark, job)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder under the shared folder for one run's
    intermediate results.  The first write into it creates it."""
    return f"{shared_dir(spark)}/fleetpulse/{job}/{uuid.uuid4().hex}"

"""Streams over tables that are stored as folders of part files, and sinks by format."""

import os
import tempfile

from fleetpulse.plans import topic_jobs
from fleetpulse.sources import sinks
from fleetpulse.streaming import jobs as stream_jobs


def test_stream_reads_a_table_of_part_files(spark, data_root):
    single = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="parts-")
    (spark.read.parquet(f"{single}/speed_payloads.parquet").repartition(5)
     .write.parquet(f"{folder}/speed_payloads.parquet"))
    columns = ["topic", "partition", "offset", "payload"]
    want = {tuple(r) for r in topic_jobs.instant_alert_job(spark, single).select(columns).collect()}
    got = [tuple(r) for r in stream_jobs.instant_alert_stream(spark, folder).select(columns).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_alert_stream_into_a_topic_shaped_sink(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    spark.createDataFrame([("a", 1), ("b", 2)], "payload string, n int").write.parquet(f"{folder}/alerts")
    alerts = spark.readStream.schema("payload string, n int").parquet(f"{folder}/alerts")
    stream_jobs.start_to_topic(alerts, f"{folder}/checkpoint", "json", {"path": f"{folder}/out"},
                               available_now=True).awaitTermination()
    assert sorted(r.value for r in spark.read.json(f"{folder}/out").collect()) == ["a", "b"]


def test_keyed_records_by_format(spark):
    folder = tempfile.mkdtemp(prefix="keyed-")
    pairs = spark.createDataFrame([("k", "v"), (None, "v")], "key string, value string")
    records, _ = sinks.keyed_records(pairs, "some.topic")
    sinks.write_records(records, f"{folder}/out", format="orc", options={"compression": "none"})
    assert [(r.topic, bytes(r.key), bytes(r.value)) for r in spark.read.orc(f"{folder}/out").collect()] == [
        ("some.topic", b"k", b"v")]

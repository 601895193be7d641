"""Streams equal the table jobs, across micro-batches and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetpulse import schemas as S
from fleetpulse.plans import topic_jobs
from fleetpulse.streaming import jobs


def _split(spark, source, folder, parts):
    """Cut the stored topic into ``parts`` files by broker time."""
    df = spark.read.parquet(source)
    lo, hi = df.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / parts
    bounds = [lo + step * i for i in range(parts)] + [hi + dt.timedelta(seconds=1)]
    return [df.where((F.col("timestamp") >= bounds[i]) & (F.col("timestamp") < bounds[i + 1]))
            for i in range(parts)]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_instant_stream_resumes_across_files(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001", "speed_payloads.parquet")
    chunks = _split(spark, source, scratch, 3)
    src_dir = os.path.join(scratch, "src")
    run = os.path.join(scratch, "run")
    for i, chunk in enumerate(chunks):
        chunk.write.mode("append").parquet(src_dir)
        stream = jobs.instant_alert_stream_plan(topic_jobs.topic.read_topic(spark, src_dir, stream=True))
        q = jobs.start_to_files(stream, f"{run}/alerts", f"{run}/ckpt")
        q.awaitTermination()
    got = spark.read.parquet(f"{run}/alerts")
    table_dir = os.path.join(data_root, "sf0.001")
    exp = topic_jobs.instant_alert_job(spark, table_dir, out_dir=os.path.join(scratch, "table"))
    cols = ["topic", "partition", "offset", "device_id", "speed_kmph", "payload"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_average_stream_closes_windows_with_heartbeat(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    for stream_fn, table_fn in ((jobs.average_alert_stream, topic_jobs.average_alert_job),
                                (jobs.device_average_alert_stream, topic_jobs.device_average_alert_job)):
        got = stream_fn(spark, data_dir, out_dir=os.path.join(scratch, stream_fn.__name__))
        exp = table_fn(spark, data_dir, out_dir=os.path.join(scratch, table_fn.__name__))
        assert _rows(got, exp.columns) == _rows(exp, exp.columns)


def test_heartbeat_rows_are_never_quarantined(spark, scratch):
    folder = os.path.join(scratch, "hb")
    jobs.write_heartbeat(spark, folder, dt.datetime(2030, 1, 1))
    q = jobs.start_to_files(jobs.quarantine_stream(topic_jobs.topic.read_topic(spark, folder, stream=True)),
                            f"{scratch}/q", f"{scratch}/qc")
    q.awaitTermination()
    assert spark.read.schema("topic string").parquet(f"{scratch}/q").count() == 0
    assert S.TOPIC_RECORD.names == spark.read.parquet(folder).columns


def test_topic_source_stream_equals_table_and_resumes(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    got = jobs.topic_source_stream(spark, data_dir, out_dir=scratch)
    again = jobs.topic_source_stream(spark, data_dir, out_dir=scratch)
    exp = topic_jobs.topic_source(spark, data_dir)
    cols = exp.columns
    assert _rows(got, cols) == _rows(exp, cols)
    assert again.count() == got.count()


def test_stream_latch_state_equals_table_state(spark, data_root, scratch):
    from fleetpulse.operators import decode, latch

    data_dir = os.path.join(data_root, "sf0.001")
    src = (spark.readStream.schema(S.TOPIC_RECORD).format("parquet")
           .option("pathGlobFilter", "speed_payloads.parquet").load(data_dir))
    q = jobs.start_to_files(jobs.instant_alert_stream_plan(src), f"{scratch}/a", f"{scratch}/ck")
    q.awaitTermination()
    got = jobs.latch_state_of_stream(spark, f"{scratch}/ck")
    decoded = decode.decoded_readings(decode.decode_readings(
        spark.read.parquet(os.path.join(data_dir, "speed_payloads.parquet"))))
    exp = latch.device_alert_state(decoded, order=jobs.RECORD_ORDER)
    cols = ["device_id", "first_breach_ms", "speed_values", "alert_sent"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_dual_stream_equals_dual_job(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    got = jobs.dual_alert_stream(spark, data_dir, out_dir=os.path.join(scratch, "s"))
    exp = topic_jobs.dual_alert_job(spark, data_dir, out_dir=os.path.join(scratch, "t"))
    cols = ["kind", "device_id", "payload"]
    assert _rows(got, cols) == _rows(exp, cols)
    q = spark.read.parquet(os.path.join(scratch, "s", "quarantine"))
    assert q.count() == spark.read.parquet(os.path.join(scratch, "t", "quarantine")).count()


def test_streams_resume_from_saved_state(spark, data_root, scratch):
    from fleetpulse.operators import decode, latch

    data_dir = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(os.path.join(data_dir, "speed_payloads.parquet"))
    saved_latch = spark.read.parquet(os.path.join(data_dir, "latch_states.parquet"))
    saved_cool = spark.read.parquet(os.path.join(data_dir, "cooldown_states.parquet"))

    def src():
        return (spark.readStream.schema(S.TOPIC_RECORD).format("parquet")
                .option("pathGlobFilter", "speed_payloads.parquet").load(data_dir))

    q = jobs.start_to_files(jobs.instant_alert_stream_plan(src(), saved_state=saved_latch),
                            f"{scratch}/i", f"{scratch}/ick")
    q.awaitTermination()
    decoded = decode.decode_readings(raw)
    exp = latch.latched_breaches(decode.decoded_readings(decoded), order=jobs.RECORD_ORDER,
                                 unique=decode.POSITION_COLS, saved_state=saved_latch)
    cols = ["topic", "partition", "offset", "device_id", "speed_kmph"]
    assert _rows(spark.read.parquet(f"{scratch}/i"), cols) == _rows(exp, cols)

    jobs.write_heartbeat(spark, f"{scratch}/hb", dt.datetime(2027, 1, 1))
    beats = topic_jobs.topic.read_topic(spark, f"{scratch}/hb", stream=True)
    plan = jobs.average_alert_stream_plan(src().unionByName(beats), "device", saved_state=saved_cool)
    q = jobs.start_to_files(plan, f"{scratch}/a", f"{scratch}/ack")
    q.awaitTermination()
    exp = topic_jobs.average_alerts(decoded, "device", saved=saved_cool)
    cols = ["window_start", "device_id", "mean_kmph", "latest_event_ms", "payload"]
    assert _rows(spark.read.parquet(f"{scratch}/a"), cols) == _rows(exp, cols)


def test_average_streams_resume_across_files(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    source = os.path.join(data_dir, "speed_payloads.parquet")
    chunks = _split(spark, source, scratch, 3)
    last = spark.read.parquet(source).agg(F.max("timestamp")).first()[0]
    for scope, table_fn in (("fleet", topic_jobs.average_alert_job),
                            ("device", topic_jobs.device_average_alert_job)):
        src_dir = os.path.join(scratch, scope, "src")
        run = os.path.join(scratch, scope, "run")
        for chunk in chunks:
            chunk.write.mode("append").parquet(src_dir)
            plan = jobs.average_alert_stream_plan(topic_jobs.topic.read_topic(spark, src_dir, stream=True), scope)
            jobs.start_to_files(plan, f"{run}/alerts", f"{run}/ckpt").awaitTermination()
        jobs.write_heartbeat(spark, src_dir, last + dt.timedelta(days=1))
        plan = jobs.average_alert_stream_plan(topic_jobs.topic.read_topic(spark, src_dir, stream=True), scope)
        jobs.start_to_files(plan, f"{run}/alerts", f"{run}/ckpt").awaitTermination()
        exp = table_fn(spark, data_dir, out_dir=os.path.join(scratch, scope, "table"))
        got = spark.read.parquet(f"{run}/alerts")
        assert _rows(got, exp.columns) == _rows(exp, exp.columns), scope

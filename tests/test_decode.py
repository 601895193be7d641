"""Decoding JSON speed and alert records by field name."""

import pytest

from fleetpulse import schemas as S
from fleetpulse.functions.json_records import decode_records

# (payload, status, device_id, speed_kmph).  Made-up payloads for the test;
# many are deliberately malformed or mistyped.
READING_CASES = [
    ('{"deviceId":"a","speedInKmph":10,"timestamp":1}', "ok", "a", 10),
    ('{"deviceId":"a","speedInKmph":120}', "ok", "a", 120),
    ("{}", "ok", None, None),
    ('{"deviceId":"a","speedInKmph":"120","timestamp":1}', "ok", "a", 120),
    ('{"deviceId":"a","speedInKmph":99.9,"timestamp":1}', "ok", "a", 99),
    ('{"deviceId":"a","speedInKmph":-99.9,"timestamp":1}', "ok", "a", -99),
    ('{"deviceId":7,"speedInKmph":120,"timestamp":1}', "ok", "7", 120),
    ('{"deviceId":"a","speedInKmph":1,"speedInKmph":120,"timestamp":1}', "ok", "a", 120),
    ('{"deviceId":"a","speedInKmph":120,"timestamp":1} tail', "ok", "a", 120),
    ('{\n  "timestamp": 1,\n  "speedInKmph": 120,\n  "deviceId": " A"\n}', "ok", " A", 120),
    ('{"deviceId":"a","speedInKmph":null,"timestamp":null}', "ok", "a", None),
    ('{"deviceId":"a","speedInKmph":99.9999999,"timestamp":1}', "ok", "a", 99),
    ('{"deviceId":"a","speedInKmph":-0.9999999,"timestamp":1}', "ok", "a", 0),
    ('{"deviceId":"a","speedInKmph":"99.9999999999999999999","timestamp":1}', "ok", "a", 99),
    ('\n\t{"deviceId":"a","speedInKmph":120,"timestamp":1}', "ok", "a", 120),
    ('{"deviceId":7.10,"speedInKmph":1E2}', "ok", "7.10", 100),
    ('{"deviceId":"a","speedInKmph":99.99999999999999999999}', "ok", "a", 99),
    ('{"deviceId" : 1E5,"speedInKmph":"1e2"}', "ok", "1E5", 100),
    ('{"speedInKmph":5,"deviceId":-0}', "ok", "-0", 5),
    ('{"deviceId":12345678901234567890123.450}', "ok", "12345678901234567890123.450", None),
    ('{"deviceId":1,"deviceId":2.50} "deviceId":3.70', "ok", "2.50", None),
    ('{"deviceId":2.50,"deviceId":"2.5"}', "ok", "2.5", None),
    ('{"deviceId":"7.10"}', "ok", "7.10", None),
    ('{"deviceId":"{a"}', "ok", "{a", None),
    ('{"deviceId":"\\"deviceId\\":[1.50"}', "ok", '"deviceId":[1.50', None),
    ('{"deviceId":true}', "ok", "true", None),
    ('{"deviceId":{"a":1,"a":2},"speedInKmph":120}', "bad_type", None, None),
    ('{"deviceId":[{"a":1,"a":2}],"speedInKmph":120}', "bad_type", None, None),
    ('{"deviceId":"a","speedInKmph":{"a":1,"a":2}}', "bad_type", None, None),
    ('{"deviceId":"a","speedInKmph":NaN}', "malformed", None, None),
    ("", "malformed", None, None),
    (None, "malformed", None, None),
    ("null", "malformed", None, None),
    ("not json", "malformed", None, None),
    ('{"deviceId":"a","speedInKmph":120', "malformed", None, None),
    ("{'deviceId':'a','speedInKmph':120,'timestamp':1}", "malformed", None, None),
    ('[{"deviceId":"a","speedInKmph":120,"timestamp":1}]', "malformed", None, None),
    ('{"deviceId":"a","speedInKmph":120,"timestamp":1,"x":1}', "unknown_field", None, None),
    ('{"DeviceId":"a","speedInKmph":120,"timestamp":1}', "unknown_field", None, None),
    ('{"deviceId":"a","speedInKmph":"fast","timestamp":1}', "bad_type", None, None),
    ('{"deviceId":"a","speedInKmph":true,"timestamp":1}', "bad_type", None, None),
    ('{"deviceId":{"k":1},"speedInKmph":120,"timestamp":1}', "bad_type", None, None),
    ('{"deviceId":["a"],"speedInKmph":120,"timestamp":1}', "bad_type", None, None),
    ('{"deviceId":"a","speedInKmph":120,"timestamp":"soon"}', "bad_type", None, None),
]


def test_reading_decode_rules(spark):
    df = spark.createDataFrame([(i, p) for i, (p, *_) in enumerate(READING_CASES)], "i int, text string")
    got = {r.i: r for r in decode_records(df, S.READING_FIELDS, "text", keep=["i"]).collect()}
    for i, (payload, status, device, speed) in enumerate(READING_CASES):
        row = got[i]
        assert (row.status, row.device_id, row.speed_kmph) == (status, device, speed), payload


def test_timestamp_is_typed(spark):
    df = spark.createDataFrame([('{"deviceId":"a","speedInKmph":1,"timestamp":"1715781422000"}',),
                                ('{"deviceId":"a","speedInKmph":1,"timestamp":1715781422.9}',)], "text string")
    got = [r.event_ms for r in decode_records(df, S.READING_FIELDS, "text").collect()]
    assert got == [1715781422000, 1715781422]


@pytest.mark.parametrize("payload,status,device,message", [
    ('{"deviceId":"d","message":"OVERSPEEDING at 1kmph"}', "ok", "d", "OVERSPEEDING at 1kmph"),
    ('{"deviceId":null,"message":"Tempo überschritten – bitte bremsen"}', "ok", None,
     "Tempo überschritten – bitte bremsen"),
    ('{"deviceId":12,"message":"m"}', "ok", "12", "m"),
    ('{"deviceId":"d","message":"m","extra":1}', "unknown_field", None, None),
    ('{"deviceId":"d","message":{"a":1}}', "bad_type", None, None),
    ('oops', "malformed", None, None),
])
def test_alert_decode_rules(spark, payload, status, device, message):
    df = spark.createDataFrame([(payload,)], "text string")
    row = decode_records(df, S.ALERT_FIELDS, "text").first()
    assert (row.status, row.device_id, row.message) == (status, device, message)


def _python_decode(value: bytes | None):
    """Row-at-a-time statement of the decode rules, for checking."""
    import json
    import math
    from decimal import Decimal, InvalidOperation

    if value is None:
        return ("malformed", None, None, None)
    text = value.decode("utf-8", errors="replace")
    stripped = text.lstrip()
    if not stripped.startswith("{"):
        return ("malformed", None, None, None)
    try:
        obj, _ = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))
                                  ).raw_decode(stripped)
    except ValueError:
        return ("malformed", None, None, None)
    if not isinstance(obj, dict):
        return ("malformed", None, None, None)
    if set(obj) - {"deviceId", "speedInKmph", "timestamp"}:
        return ("unknown_field", None, None, None)

    def number(v):
        if v is None:
            return True, None
        if isinstance(v, bool) or isinstance(v, (dict, list)):
            return False, None
        if isinstance(v, int):
            return True, v
        if isinstance(v, float):
            return (not math.isnan(v) and not math.isinf(v)), (int(v) if math.isfinite(v) else None)
        try:
            return True, int(Decimal(v.strip()))
        except (InvalidOperation, ValueError):
            return False, None

    dev = obj.get("deviceId")
    if isinstance(dev, (dict, list)):
        return ("bad_type", None, None, None)
    ok_s, speed = number(obj.get("speedInKmph"))
    ok_t, ts = number(obj.get("timestamp"))
    if not (ok_s and ok_t):
        return ("bad_type", None, None, None)
    if isinstance(dev, bool):
        dev = "true" if dev else "false"
    elif dev is not None and not isinstance(dev, str):
        dev = json.dumps(dev)
    return ("ok", dev, speed, ts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_rules(spark, data_root, folder):
    import os

    from fleetpulse.operators.decode import decode_readings

    path = os.path.join(data_root, folder, "speed_payloads.parquet")
    raw = spark.read.parquet(path)
    got = {(r.partition, r.offset): (r.status, r.device_id, r.speed_kmph, r.event_ms)
           for r in decode_readings(raw, keep_text=False).collect()}
    mismatches = []
    for r in raw.select("partition", "offset", "value").collect():
        exp = _python_decode(None if r.value is None else bytes(r.value))
        if got[(r.partition, r.offset)] != exp:
            mismatches.append((bytes(r.value or b"")[:120], got[(r.partition, r.offset)], exp))
    assert not mismatches, mismatches[:5]


def test_each_record_is_parsed_once(spark, data_root):
    """A filter by status must not parse the text again."""
    from fleetpulse.plans import topic_jobs

    for job in (topic_jobs.drop_null_records, topic_jobs.reject_summary, topic_jobs.approx_active_devices):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1, job.__name__

"""Column names, schemas and the fixed texts of the alert payload."""

from pyspark.sql import types as T

#: Layout of a topic record as a topic source delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: A log position: the columns that identify one landed topic record.
LOG_POSITION = ["topic", "partition", "offset"]

#: Arrival order of topic records: broker time, then partition, then offset.
ARRIVAL_ORDER = ["arrival_ts", "partition", "offset"]

#: Typed readings table.
READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("speed_kmph", T.LongType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

#: Saved latch state of the instant alert, one row per device.
LATCH_STATE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("first_breach_ms", T.LongType()),
    T.StructField("speed_values", T.ArrayType(T.LongType())),
    T.StructField("alert_sent", T.BooleanType()),
])

#: Saved cooldown state of the average alert, one row per device.
COOLDOWN_STATE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("last_emitted_ms", T.LongType()),
])

#: Wire fields of a speed reading, with their column names and kinds.
#: ``text`` fields take any scalar as text; ``long`` fields take numbers and
#: numeric strings, truncating decimals toward zero.
READING_FIELDS = [
    ("deviceId", "device_id", "text"),
    ("speedInKmph", "speed_kmph", "long"),
    ("timestamp", "event_ms", "long"),
]

#: Wire fields of an alert record.
ALERT_FIELDS = [
    ("deviceId", "device_id", "text"),
    ("message", "message", "text"),
]

#: The alert message reads MESSAGE_PREFIX + speed + MESSAGE_SUFFIX.
MESSAGE_PREFIX = "OVERSPEEDING at "
MESSAGE_SUFFIX = "kmph! You've breached the Speed Limit! Please slow down."

#: Decode outcomes.
OK, MALFORMED, UNKNOWN_FIELD, BAD_TYPE = "ok", "malformed", "unknown_field", "bad_type"

#: Default parameters of the alert rules.
SPEED_LIMIT = 100
MIN_SPEED = 0
MAX_AGE_MS = 60_000
WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "5 seconds"
COOLDOWN_MS = 60_000

#: Default topics.
INSTANT_TOPIC = "fleet.alerts.instant.v2"
AVERAGE_TOPIC = "fleet.alerts.average.v2"
KEYED_TOPIC = "fleet.alerts.keyed.v2"

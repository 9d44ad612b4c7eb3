"""Wire layouts of the three monitoring feeds and of message topics.

Field names and their order are those of the feeds as they arrive: the
order matters when records are written back out as JSON.
"""

from __future__ import annotations

from pyspark.sql import types as T

ZABBIX = "zabbix"
TCI = "tci"
NQA = "nqa"
FEEDS = (ZABBIX, TCI, NQA)
ALARM_FEEDS = (ZABBIX, TCI)

# Logical kinds used by the JSON type checks.
STRING = "string"
BIGINT = "bigint"
BOOLEAN = "boolean"
TAG_MAP = "tag_map"
TAG_ARRAY = "tag_array"

TAG_ENTRY = T.StructType([T.StructField("tag", T.StringType()),
                          T.StructField("value", T.StringType())])

_SPARK_TYPES = {
    STRING: T.StringType(),
    BIGINT: T.LongType(),
    BOOLEAN: T.BooleanType(),
    TAG_MAP: T.MapType(T.StringType(), T.StringType()),
    TAG_ARRAY: T.ArrayType(TAG_ENTRY),
}

# Monitoring alarms: 19 fields in wire order.
ZABBIX_FIELDS = (
    ("event_url", STRING), ("zabbix_environment", STRING), ("zabbix_site", STRING),
    ("zabbix_action", STRING), ("host_in_maintenance", BOOLEAN), ("host_name", STRING),
    ("host_ip", STRING), ("trigger_id", BIGINT), ("trigger_name", STRING),
    ("trigger_description", STRING), ("event_id", BIGINT), ("event_tags", TAG_MAP),
    ("event_datetime", STRING), ("event_nseverity", BIGINT), ("event_update_datetime", STRING),
    ("event_update_message", STRING), ("event_update_action", STRING),
    ("event_recovery_datetime", STRING), ("action_datetime", STRING),
)

# Cloud-infrastructure alarms: 18 fields in wire order.
TCI_FIELDS = (
    ("zabbix_environment", STRING), ("event_url", STRING), ("zabbix_action", STRING),
    ("zabbix_site", STRING), ("host_in_maintenance", BOOLEAN), ("trigger_id", BIGINT),
    ("trigger_name", STRING), ("trigger_description", STRING), ("event_nseverity", BIGINT),
    ("event_id", BIGINT), ("event_update_message", STRING), ("event_update_action", STRING),
    ("event_tags", TAG_ARRAY), ("event_datetime", STRING), ("event_update_datetime", STRING),
    ("event_recovery_datetime", STRING), ("host_name", STRING), ("host_ip", STRING),
)

# Network probe samples: 10 fields in wire order.
NQA_FIELDS = (
    ("interval", BIGINT), ("metrictype", STRING), ("metric", STRING), ("tenantId", STRING),
    ("destination_ip", STRING), ("vrf", STRING), ("source_ip", STRING), ("dc", STRING),
    ("timestamp", BIGINT), ("value", BIGINT),
)

FEED_FIELDS = {ZABBIX: ZABBIX_FIELDS, TCI: TCI_FIELDS, NQA: NQA_FIELDS}

# Table names under which the feeds are stored.
FEED_TABLES = {ZABBIX: "zabbix_events", TCI: "tci_events", NQA: "nqa_raw"}

# The probe path identifies one measured connection.
PROBE_PATH = ("tenantId", "vrf", "source_ip", "destination_ip")


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def feed_schema(feed: str) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(k)) for n, k in FEED_FIELDS[feed]])


# Kafka source layout of a topic, as Spark's Kafka source returns it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One row of the unified event table.
EVENT_COLUMNS = (
    ("feed", T.StringType()), ("event_time", T.TimestampType()), ("site", T.StringType()),
    ("entity", T.StringType()), ("event_id", T.LongType()), ("trigger_id", T.LongType()),
    ("trigger_name", T.StringType()), ("zabbix_action", T.StringType()),
    ("event_nseverity", T.LongType()), ("host_in_maintenance", T.BooleanType()),
    ("tags", T.MapType(T.StringType(), T.StringType())), ("metrictype", T.StringType()),
    ("value", T.LongType()),
)
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_COLUMNS])

"""Jobs over topic records and event builders over the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster.operators import events as E
from secmaster.operators import landing as L
from secmaster.plans.landing import DEFAULT_RUN_DATE
from secmaster.sources import topics
from secmaster.sources.tables import read_table

# Announcement time and source id stamped on events built without explicit values.
DEFAULT_RUN_TS = "2024-06-30T12:00:00Z"
DEFAULT_SOURCE_UUID = "00000000-0000-4000-a000-000000000001"
# Topics read by the topic reader when none are given.
DEFAULT_TOPICS = ("refdata.control", "refdata.errors")

# Fragments shared by the SQL statements over topic records: the value is a JSON object; one row per
# record position; ready announcements with their snapshot path and time.
VALID_OBJECT_SQL = "coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)"
DISTINCT_RECORDS_SQL = ('SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset") AS _rn '
             'FROM topic_records) WHERE _rn = 1')

DECODE_EVENTS_SQL = f"""
SELECT topic, partition, "offset", valid,
       json_extract_string(v, '$.kind') AS kind,
       json_extract_string(v, '$.event_type') AS event_type,
       json_extract_string(v, '$.message') AS message,
       json_extract_string(v, '$.source.source_uuid') AS source_uuid,
       CASE WHEN valid THEN CAST(coalesce(len(json_keys(CASE WHEN json_type(v, '$.properties') = 'OBJECT'
            THEN v END, '$.properties')), 0) AS INTEGER) END AS n_properties
FROM (SELECT *, {VALID_OBJECT_SQL} AS valid, CASE WHEN {VALID_OBJECT_SQL} THEN value END AS v FROM topic_records)
"""

BAD_EVENT_RECORDS_SQL = f"""
SELECT topic, partition, "offset", CASE WHEN value IS NULL THEN 'null_value' ELSE 'unparsable' END AS reason
FROM ({DISTINCT_RECORDS_SQL}) WHERE NOT {VALID_OBJECT_SQL}
"""

TOPIC_REDELIVERIES_SQL = """
SELECT topic, partition, "offset", count(*) AS copies FROM topic_records
GROUP BY ALL HAVING count(*) > 1
"""

LATE_EVENT_RECORDS_SQL = f"""
WITH w AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e FROM ({DISTINCT_RECORDS_SQL}))
SELECT topic, partition, "offset", timestamp,
       CAST(floor((epoch_us(e) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE e > timestamp
"""

_SNAP = r"(^|/)[^/]+-([0-9]{8})-([0-9]{6})\.parquet$"
READY_ANNOUNCEMENTS_SQL = f"""
SELECT topic, partition, "offset", timestamp, location,
       timezone('UTC', try_strptime(regexp_extract(location, '{_SNAP}', 2)
                || regexp_extract(location, '{_SNAP}', 3), '%Y%m%d%H%M%S')) AS snapshot_time
FROM (SELECT *, coalesce(json_extract_string(v, '$.properties."sp-message"'),
                         json_extract_string(v, '$.message')) AS location
      FROM (SELECT *, CASE WHEN {VALID_OBJECT_SQL} THEN value END AS v FROM ({DISTINCT_RECORDS_SQL}))
      WHERE json_extract_string(v, '$.event_type') = 'ready')
WHERE regexp_matches(location, '{_SNAP}')
"""

LATEST_READY_SNAPSHOT_SQL = f"""
WITH a AS ({READY_ANNOUNCEMENTS_SQL}) SELECT location, snapshot_time, count(*) AS announcements
FROM a WHERE snapshot_time IS NOT NULL GROUP BY location, snapshot_time
ORDER BY snapshot_time DESC, location DESC LIMIT 1
"""

REFRESH_ON_READY_SQL = f"""
WITH a AS ({READY_ANNOUNCEMENTS_SQL}),
o AS (SELECT *, max(snapshot_time) OVER (ORDER BY timestamp, partition, "offset", topic
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cur
      FROM a WHERE snapshot_time IS NOT NULL)
SELECT topic, partition, "offset", location, snapshot_time FROM o
WHERE cur IS NULL OR snapshot_time > cur
"""

READ_TOPIC_SQL = "SELECT * FROM topic_records WHERE topic IN ('refdata.control', 'refdata.errors')"


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder's topic records."""
    return read_table(spark, base_dir, "topic_records")


def decoded_events_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record with its envelope fields decoded and a validity flag."""
    return E.decode_events(records(spark, base_dir))


def ready_properties_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready events of every topic with their normalised properties."""
    return E.ready_only(records(spark, base_dir))


def normalized_properties_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct record and property key, with normalised text values."""
    return E.normalize_properties(records(spark, base_dir))


def bad_event_records_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records whose value is NULL or not a JSON object."""
    return E.bad_event_records(records(spark, base_dir))


def topic_redeliveries_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record positions delivered more than once, with their copy counts."""
    return E.topic_redeliveries(records(spark, base_dir))


def late_event_records_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records older than some record at a smaller offset of their topic partition."""
    return E.late_event_records(records(spark, base_dir))


def latest_ready_snapshot_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The announced snapshot that should be live now."""
    return E.latest_ready_snapshot(records(spark, base_dir))


def refresh_switches_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of the switches that applying every ready event in record order makes."""
    return E.refresh_switches(records(spark, base_dir))


def topic_records_read(spark: SparkSession, base_dir: str, topic_list=DEFAULT_TOPICS) -> DataFrame:
    """Records of the chosen topics from the folder's topic table, as a batch."""
    return topics.read_topic(spark, list(topic_list), "parquet", f"{base_dir.rstrip('/')}/topic_records.parquet")


def control_events_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """A control event per landing file: message = path, properties table and (for markers) sp-eventType."""
    files = read_table(spark, base_dir, "landing_files")
    name = F.col("name")
    props = F.map_concat(
        F.create_map(F.lit("table"), F.substring_index(name, "_", 1)),
        F.when(name.endswith("txt"), F.create_map(F.lit("sp-eventType"), F.lit("ready")))
        .otherwise(E.empty_properties()))
    return E.control_events(files, F.col("path"), props).select("path", "kind", "event_type", "message",
                                                                 "properties")


def ready_events_of(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS,
                    source_uuid: str = DEFAULT_SOURCE_UUID) -> DataFrame:
    """Ready events announcing every archive path of the listing."""
    files = read_table(spark, base_dir, "landing_files").filter(F.col("path").endswith("zip"))
    return E.ready_events(files, F.col("path"), run_ts, source_uuid).select("message", "kind", "event_type",
                                                                             "properties")


def data_events_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """A data event per landing file carrying its name and size."""
    files = read_table(spark, base_dir, "landing_files")
    props = F.create_map(F.lit("name"), F.col("name"), F.lit("size"), F.col("size").cast("string"))
    return E.data_events(files, props).select("path", "kind", "event_type", "message", "properties")


def error_events_of(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE, run_ts=DEFAULT_RUN_TS,
                    source_uuid: str = DEFAULT_SOURCE_UUID) -> DataFrame:
    """Error events for the core tables missing on ``run_date``."""
    missing = L.missing_deliveries(read_table(spark, base_dir, "landing_files"), run_date)
    message = F.concat(F.lit("missing "), F.col("table_name"))
    return E.error_events(missing, message, None, run_ts, source_uuid).select(
        "folder", "table_name", "kind", "event_type", "message", "properties")

_PROP = "json_extract(v, '$.properties.\"' || prop_key || '\"')"
_AS_DOUBLE = f"CAST({_PROP} AS DOUBLE)"

NORMALIZE_PROPERTIES_SQL = f"""
WITH d AS (SELECT topic, partition, "offset", CASE WHEN {VALID_OBJECT_SQL} THEN value END AS v FROM ({DISTINCT_RECORDS_SQL})),
k AS (SELECT topic, partition, "offset", v, unnest(json_keys(v, '$.properties')) AS prop_key
      FROM d WHERE json_type(v, '$.properties') = 'OBJECT')
SELECT topic, partition, "offset", prop_key,
       CASE json_type({_PROP})
         WHEN 'NULL' THEN NULL
         WHEN 'VARCHAR' THEN json_extract_string({_PROP}, '$')
         WHEN 'ARRAY' THEN array_to_string(json_extract_string({_PROP}, '$[*]'), ',')
         WHEN 'DOUBLE' THEN CASE WHEN {_AS_DOUBLE} = floor({_AS_DOUBLE})
                                 THEN CAST(CAST({_AS_DOUBLE} AS HUGEINT) AS VARCHAR)
                                 ELSE CAST({_AS_DOUBLE} AS VARCHAR) END
         ELSE CAST({_PROP} AS VARCHAR) END AS prop_value
FROM k
"""

_UUID = DEFAULT_SOURCE_UUID

CONTROL_EVENTS_SQL = """
SELECT path, 'control' AS kind, CASE WHEN ends_with(name, 'txt') THEN 'ready' END AS event_type, path AS message,
       CASE WHEN ends_with(name, 'txt') THEN MAP {'table': split_part(name, '_', 1), 'sp-eventType': 'ready'}
            ELSE MAP {'table': split_part(name, '_', 1)} END AS properties
FROM landing_files
"""

DATA_EVENTS_SQL = """
SELECT path, 'data' AS kind, CAST(NULL AS VARCHAR) AS event_type, CAST(NULL AS VARCHAR) AS message,
       MAP {'name': name, 'size': CAST(size AS VARCHAR)} AS properties
FROM landing_files
"""

READY_EVENTS_SQL = f"""
SELECT path AS message, 'control' AS kind, 'ready' AS event_type,
       MAP {{'eventSchemaVersion': '4.0', 'timestamp': '2024-06-30T12:00:00Z', 'sp-eventSourceUUID': '{_UUID}',
            'sp-eventSeverity': 'ok', 'sp-eventType': 'ready', 'sp-message': path}} AS properties
FROM landing_files WHERE ends_with(path, 'zip')
"""


def _error_events_sql() -> str:
    from secmaster.plans.landing import MISSING_DELIVERIES_SQL
    return f"""
SELECT folder, table_name, 'error' AS kind, 'reply' AS event_type, 'missing ' || table_name AS message,
       MAP {{'timestamp': '2024-06-30T12:00:00Z', 'sp-eventType': 'reply', 'sp-eventSourceUUID': '{_UUID}',
            'sp-eventSchemaVersion': '4.0', 'sp-message': 'missing ' || table_name}} AS properties
FROM ({MISSING_DELIVERIES_SQL})
"""


ERROR_EVENTS_SQL = _error_events_sql()

_NORMALISED = f"""
CASE json_type({_PROP})
  WHEN 'NULL' THEN NULL
  WHEN 'VARCHAR' THEN json_extract_string({_PROP}, '$')
  WHEN 'ARRAY' THEN array_to_string(json_extract_string({_PROP}, '$[*]'), ',')
  WHEN 'DOUBLE' THEN CASE WHEN {_AS_DOUBLE} = floor({_AS_DOUBLE}) THEN CAST(CAST({_AS_DOUBLE} AS HUGEINT) AS VARCHAR)
                          ELSE CAST({_AS_DOUBLE} AS VARCHAR) END
  ELSE CAST({_PROP} AS VARCHAR) END
"""

READY_ONLY_SQL = f"""
WITH r AS (SELECT topic, partition, "offset", CASE WHEN {VALID_OBJECT_SQL} THEN value END AS v FROM topic_records),
ready AS (SELECT * FROM r WHERE json_extract_string(v, '$.event_type') = 'ready'),
k AS (SELECT v, unnest(json_keys(v, '$.properties')) AS prop_key
      FROM (SELECT DISTINCT v FROM ready) WHERE json_type(v, '$.properties') = 'OBJECT'),
kv AS (SELECT v, map_from_entries(list({{'key': prop_key, 'value': {_NORMALISED}}} ORDER BY prop_key)) AS m
       FROM k GROUP BY v)
SELECT topic, partition, "offset", coalesce(kv.m, CAST(MAP {{}} AS MAP(VARCHAR, VARCHAR))) AS properties
FROM ready LEFT JOIN kv USING (v)
"""

"""Streaming jobs run over a data folder's tables, drained once.

Each job reads its table as a file stream, runs to the end of the available
input (``availableNow``) with a fresh checkpoint under the shared checkpoint
folder, and returns the sink's final contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secmaster import schemas
from secmaster.plans.events import READY_ANNOUNCEMENTS_SQL, DISTINCT_RECORDS_SQL, VALID_OBJECT_SQL
from secmaster.session import scratch_dir
from secmaster.sources import topics
from secmaster.sources.keyed import read_rows
from secmaster.streaming import events as S
from secmaster.streaming import landing as LS


def record_stream(spark: SparkSession, base_dir: str, topic_names=None) -> DataFrame:
    """The folder's topic records as a file stream."""
    return topics.read_topic(spark, topic_names, "parquet", f"{base_dir.rstrip('/')}/topic_records*.parquet",
                             streaming=True)


def landing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder's landing listing as a file stream."""
    return (spark.readStream.schema(schemas.LANDING_SCHEMA)
            .parquet(f"{base_dir.rstrip('/')}/landing_files*.parquet"))


def _drain(query) -> None:
    query.awaitTermination()


def event_archive_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic drained into the decoded event archive; one row per record."""
    work = scratch_dir(spark, "event-archive")
    _drain(S.event_topic_archive(record_stream(spark, base_dir), f"{work}/archive", f"{work}/checkpoint"))
    archive = spark.read.schema("topic string, partition int, offset bigint, key string, timestamp timestamp, kind string, "
                                "event_type string, message string, valid boolean")
    return archive.parquet(f"{work}/archive")


def ready_event_stream_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready announcements streamed once each."""
    work = scratch_dir(spark, "ready-stream")
    _drain(S.ready_event_stream(record_stream(spark, base_dir), f"{work}/ready", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/ready")


def event_volume_by_hour_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events per topic, kind and hour, as the streaming aggregate's final state."""
    work = scratch_dir(spark, "event-volume")
    out = f"{work}/volume"

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/version={batch_id}")

    _drain(S.event_volume_by_hour(record_stream(spark, base_dir), f"{work}/checkpoint", save))
    latest = S.latest_version(spark, out)
    if latest is None:
        return spark.createDataFrame([], "topic string, kind string, hour timestamp, events bigint, bad bigint")
    return latest


def snapshot_registry_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry of announced snapshots after merging the whole control stream."""
    work = scratch_dir(spark, "registry")
    _drain(S.snapshot_registry_upsert(record_stream(spark, base_dir), f"{work}/registry", f"{work}/checkpoint"))
    latest = read_rows(spark, f"{work}/registry")
    if latest is None:
        return spark.createDataFrame([], "location string, snapshot_time timestamp, first_seen timestamp, "
                                         "last_seen timestamp, announcements bigint")
    return latest.select("location", "snapshot_time", "first_seen", "last_seen", "announcements")


def landing_ready_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries emitted by the landing watcher, one row per ready folder, table and day."""
    work = scratch_dir(spark, "landing-ready")
    _drain(LS.landing_ready_stream(landing_stream(spark, base_dir), f"{work}/ready", f"{work}/checkpoint"))
    return LS.latest_emissions(spark.read.parquet(f"{work}/ready"))


EVENT_TOPIC_ARCHIVE_SQL = f"""
SELECT topic, partition, "offset", key, timestamp, json_extract_string(v, '$.kind') AS kind,
       json_extract_string(v, '$.event_type') AS event_type, json_extract_string(v, '$.message') AS message,
       valid
FROM (SELECT *, {VALID_OBJECT_SQL} AS valid, CASE WHEN {VALID_OBJECT_SQL} THEN value END AS v FROM ({DISTINCT_RECORDS_SQL}))
"""

READY_EVENT_STREAM_SQL = f"""
SELECT topic, partition, "offset", location, snapshot_time, timestamp FROM ({READY_ANNOUNCEMENTS_SQL})
WHERE snapshot_time IS NOT NULL
"""

SNAPSHOT_REGISTRY_UPSERT_SQL = f"""
SELECT location, max(snapshot_time) AS snapshot_time, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, count(*) AS announcements
FROM ({READY_ANNOUNCEMENTS_SQL}) WHERE snapshot_time IS NOT NULL GROUP BY location
"""

EVENT_VOLUME_BY_HOUR_SQL = f"""
SELECT topic, json_extract_string(v, '$.kind') AS kind,
       timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS hour,
       count(*) AS events, count(*) FILTER (WHERE NOT valid) AS bad
FROM (SELECT *, {VALID_OBJECT_SQL} AS valid, CASE WHEN {VALID_OBJECT_SQL} THEN value END AS v FROM ({DISTINCT_RECORDS_SQL}))
GROUP BY ALL
"""

LANDING_READY_STREAM_SQL = """
SELECT folder, regexp_extract(name, '^(.*?)_([0-9]{8})_', 1) AS table_name,
       try_strptime(regexp_extract(name, '^(.*?)_([0-9]{8})_', 2), '%Y%m%d')::DATE AS run_date,
       min(CASE WHEN ends_with(name, 'zip') THEN name END) AS archive
FROM landing_files
WHERE regexp_matches(name, '^(.*?)_([0-9]{8})_')
  AND try_strptime(regexp_extract(name, '^(.*?)_([0-9]{8})_', 2), '%Y%m%d') IS NOT NULL
GROUP BY ALL HAVING bool_or(ends_with(name, 'txt')) AND archive IS NOT NULL
"""

"""Structured Streaming jobs over topic records.

Each job takes a streaming DataFrame of topic records, writes to a sink with
its own checkpoint and returns the started query. Redelivered records (same
topic, partition and offset) are dropped with Spark's streaming
deduplication, whose state lives in the checkpoint, so a restart neither
re-emits nor double counts. The dedup state holds one key per record;
``session.build_session`` keeps it in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from secmaster.session import path_exists
from secmaster.functions.time import utc_hour
from secmaster.operators import events as E
from secmaster.sources.keyed import merge_rows


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) across the whole stream."""
    return records.dropDuplicates(E.RECORD_KEY)


def decoded_archive_rows(records: DataFrame) -> DataFrame:
    """Decoded envelope columns with key and timestamp, for one record each."""
    env = E.with_envelope(records)
    v, valid = F.col("_v"), F.col("valid")
    return env.select(
        *E.RECORD_KEY, "key", "timestamp",
        F.when(valid, F.try_variant_get(v, "$.kind", "string")).alias("kind"),
        F.when(valid, F.try_variant_get(v, "$.event_type", "string")).alias("event_type"),
        F.when(valid, F.try_variant_get(v, "$.message", "string")).alias("message"),
        "valid")


def _start(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool, mode: str = "append",
           partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def event_topic_archive(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Drain every topic into a decoded event table, once per record, partitioned by topic.

    Undecodable records are kept with ``valid`` false. A restart appends only
    records not seen before.
    """
    rows = decoded_archive_rows(dedup_records(records))
    return _start(rows, out_dir, checkpoint, available_now, partition_by=["topic"])


def ready_event_stream(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                       snapshot_name: str | None = None) -> StreamingQuery:
    """Stream each ready announcement once: position, snapshot path, snapshot time and record time."""
    ann = E.ready_announcements(dedup_records(records), snapshot_name)
    return _start(ann.select(*E.RECORD_KEY, "location", "snapshot_time", "timestamp"), out_dir, checkpoint,
                  available_now)


def event_volume_by_hour(records: DataFrame, checkpoint: str, on_batch, available_now: bool = True) -> StreamingQuery:
    """Running count of distinct records per topic, envelope kind and UTC hour of record time.

    ``bad`` counts records whose value is NULL or not a JSON object; late
    records count in their own hour. The full result after each micro-batch is
    handed to ``on_batch(df, batch_id)``; state grows by one row per topic, kind
    and hour.
    """
    env = E.with_envelope(dedup_records(records))
    v, valid = F.col("_v"), F.col("valid")
    kind = F.when(valid, F.try_variant_get(v, "$.kind", "string")).alias("kind")
    grouped = (env.select("topic", kind, utc_hour(F.col("timestamp")).alias("hour"), valid)
               .groupBy("topic", "kind", "hour")
               .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(~F.col("valid"), True)).alias("bad")))
    writer = grouped.writeStream.outputMode("complete")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def snapshot_registry_upsert(records: DataFrame, registry_dir: str, checkpoint: str,
                             available_now: bool = True,
                             snapshot_name: str | None = None) -> StreamingQuery:
    """Keep a registry of announced snapshots, one row per path, merged by location.

    The streaming aggregate (update mode) yields the new totals of every
    location touched by a micro-batch; they replace the location's old row.
    Only the buckets of touched locations are rewritten, and a replayed batch
    repeats its own merge. Read the registry with ``sources.keyed.read_rows``.
    """
    ann = E.ready_announcements(dedup_records(records), snapshot_name)
    totals = ann.groupBy("location").agg(
        F.max("snapshot_time").alias("snapshot_time"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("announcements"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_rows(batch, registry_dir, ["location"], batch_id)
        finally:
            batch.unpersist()

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_version(spark, folder: str) -> DataFrame | None:
    """The newest ``version=<n>`` folder under ``folder``, or None."""
    if not path_exists(spark, folder):
        return None
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return versions.filter(F.col("version") == newest).drop("version")

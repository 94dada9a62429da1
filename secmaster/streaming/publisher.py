"""The publishing job: keep the catalog table on the newest announced snapshot.

Control-topic records are read as a stream. Each micro-batch finds its ready
announcements and the switches they make, in record order, relative to the
snapshot the table points at now; the table is repointed (metadata only) to
the last switch and the switches are appended to an audit table. The table's
own location is the state: a replayed batch, a redelivered record or a late
announcement of an older snapshot can never move it backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from secmaster.functions.names import snapshot_time_of_path
from secmaster.operators import events as E
from secmaster.sources import catalog
from secmaster.sources.files import without_missing


def announced_path(location: str, prefix: str = "") -> str:
    """The announced path behind a published location (scheme and ``prefix`` removed)."""
    if location.startswith("file:") and not prefix.startswith("file:"):
        location = location[len("file:"):]
    return location[len(prefix):] if prefix and location.startswith(prefix) else location


def current_snapshot(spark: SparkSession, db: str, table: str, prefix: str = ""):
    """(snapshot time, announced path) of the table's current location, or None."""
    location = catalog.table_location(spark, db, table)
    if location is None:
        return None
    path = announced_path(location, prefix)
    row = spark.range(1).select(snapshot_time_of_path(F.lit(path)).alias("t")).first()
    return row["t"], path


def publish_on_ready(records: DataFrame, db: str, table: str, checkpoint: str, audit_dir: str,
                     snapshot_name: str = catalog.DEFAULT_SNAPSHOT_NAME,
                     location_prefix: str = "", db_location: str | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``db.table`` on the newest announced snapshot.

    The newest is the greatest snapshot time, ties broken by the greater
    path. ``location_prefix`` is put before announced paths to find the
    folders. Paths containing a quote or not existing are rejected and the
    next older candidate of the batch is tried, down to the oldest. Executors look for the
    folders, so a batch may announce any number of missing ones.
    The stream refreshes the table's cached metadata in its own session;
    another session that has read the table should call
    ``spark.catalog.refreshTable`` to see a switch.
    """
    ann = E.ready_announcements(records, snapshot_name)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = current_snapshot(spark, db, table, location_prefix)
        announced = fresh = batch.dropDuplicates().persist()  # redelivered copies are identical
        if current is not None and current[0] is not None:
            key = F.struct("snapshot_time", "location")
            fresh = fresh.filter(key > F.struct(F.lit(current[0]).alias("snapshot_time"),
                                                F.lit(current[1]).alias("location")))
        # Newest first, a partition at a time: mostly the first path is good and no other is fetched.
        paths = fresh.select("location", "snapshot_time", F.concat(F.lit(location_prefix), "location").alias("path"))
        candidates = (without_missing(paths.distinct())
                      .orderBy(F.desc("snapshot_time"), F.desc("location")).toLocalIterator())
        switches = E.refresh_switches_from(fresh)
        for row in candidates:
            target = location_prefix + row["location"]
            try:
                catalog.validate_snapshot(spark, target)
            except catalog.InvalidSnapshotPath:
                continue
            if catalog.table_location(spark, db, table) is None:
                catalog.publish_table(spark, db, table, target, db_location)
            else:
                catalog.repoint_table(spark, db, table, target)
            applied = switches.filter(F.struct("snapshot_time", "location")
                                      <= F.struct(F.lit(row["snapshot_time"]).alias("snapshot_time"),
                                                  F.lit(row["location"]).alias("location")))
            (applied.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .parquet(f"{audit_dir.rstrip('/')}/batch={batch_id}"))
            break
        announced.unpersist()

    writer = ann.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def table_of_feed(feed: str) -> str:
    """Name of the table that publishes a feed's tickers."""
    return f"tickers_{feed}"


def publish_feeds_on_ready(records: DataFrame, db: str, checkpoint: str, db_location: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the table of every feed on its newest announced snapshot.

    A snapshot's path ends in ``feed=<name>/snapshot=<stamped name>`` and belongs to the table
    ``tickers_<name>``. Tables only move to later snapshots (by stamp), and only to ones that can be read; of several in a
    batch the newest such is taken.
    """
    announced = E.ready_announcements(records).withColumn("feed", F.regexp_extract("location", "/feed=([A-Za-z0-9_]+)/snapshot=[^/]+$", 1))

    def stamp(location: str) -> str:
        return location[-len("yyyyMMdd-HHmmss.parquet"):]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, settled = batch.sparkSession, set()
        newest_first = (batch.where("feed <> ''").select("feed", "location", "snapshot_time").distinct()
                        .orderBy("feed", F.desc("snapshot_time"), F.desc("location")))
        for row in newest_first.toLocalIterator():
            if row["feed"] in settled:
                continue
            table = table_of_feed(row["feed"])
            current = catalog.table_location(spark, db, table)
            if current is None or stamp(row["location"]) > stamp(current):
                try:
                    if current is None:
                        catalog.publish_table(spark, db, table, row["location"], db_location)
                    else:
                        catalog.repoint_table(spark, db, table, row["location"])
                except catalog.InvalidSnapshotPath:
                    continue  # the next older one may do
            settled.add(row["feed"])

    writer = announced.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer).start()

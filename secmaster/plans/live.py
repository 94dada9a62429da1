"""From landing folders to live tables: one published ticker table per feed, kept on its newest delivery.

Each landing folder is a feed. Its complete deliveries that are not in the ledger yet are built in
one job, each into a snapshot folder of its own, and announced by ready events. The publishing stream
reads the events and switches the feeds' tables. The ledger (``<work_dir>/ledger``) records what was built,
announced or failed, so a run after a crash takes up where the last one stopped and a run without news changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.operators import events as E
from secmaster.operators import landing as L
from secmaster.plans import daily
from secmaster.plans.daily import DELIVERY
from secmaster.session import path_exists, reliable_checkpoint, scratch_dir
from secmaster.sources import catalog, files, topics
from secmaster.streaming import publisher

LEDGER = "folder string, run_date date, state string, detail string"
BUILT, ANNOUNCED, FAILED = "built", "announced", "failed"


def feed_of(folder: Column) -> Column:
    """A plain name for a landing folder, usable in table names and paths; distinct folders get distinct names."""
    plain = F.trim(F.lit("_"), F.regexp_replace(folder, "[^A-Za-z0-9]+", "_"))
    return F.concat_ws("_", F.lower(plain), F.substring(F.sha2(folder, 256), 1, 10))


def snapshot_of_day(run_date: Column) -> Column:
    """``TICKERDATA-<yyyyMMdd>-<noon>.parquet``: snapshots of a feed sort by their delivery day."""
    return F.concat(F.lit(f"{catalog.DEFAULT_SNAPSHOT_NAME}-"), F.date_format(run_date, "yyyyMMdd"),
                    F.lit(f"-{daily.AS_OF_HOUR:02d}0000.parquet"))


def read_ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    """What happened to each delivery: built and announced (``detail`` is the snapshot's path), or failed (the table)."""
    path = f"{work_dir}/ledger"
    return spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)


def _record(entries: DataFrame, work_dir: str, state: str) -> None:
    entries.select(*DELIVERY, F.lit(state).alias("state"), "detail").coalesce(1).write.mode("append").parquet(f"{work_dir}/ledger")


def _ready_members(listing: DataFrame) -> DataFrame:
    """The members of all folder-days whose core tables are all ready, with or without text."""
    members = daily.delivery_members(L.ready_deliveries(listing, schemas.CORE_TABLES))
    whole = members.groupBy(*DELIVERY).agg(F.count_distinct("table_name").alias("n")).where(F.col("n") == len(schemas.CORE_TABLES))
    return members.join(whole.select(*DELIVERY), DELIVERY, "left_semi")


def open_deliveries(listing: DataFrame, work_dir: str) -> DataFrame:
    """Members of the complete deliveries that have not been built."""
    built = read_ledger(listing.sparkSession, work_dir).where(F.col("state") == BUILT).select(*DELIVERY)
    return _ready_members(listing).join(built, DELIVERY, "left_anti")


def _placed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"feed": feed_of(F.col("folder")), "snapshot": snapshot_of_day(F.col("run_date"))})


def _write(rows: DataFrame, path: str) -> None:
    """Write each delivery's rows to its own folder; what an interrupted run left there is replaced."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "snapshot").parquet(path)


def build_snapshots(lines: DataFrame, members: DataFrame, work_dir: str) -> None:
    """Build the deliveries of ``members`` from their text, each into its own snapshot.

    All deliveries share one plan. Records of the wrong width go to ``<work_dir>/quarantine`` with their file and
    line. A delivery without ticker rows gets an empty snapshot.
    """
    tables, quarantined = daily.parse_deliveries(lines, members)
    _write(_placed(quarantined).drop(*DELIVERY), f"{work_dir}/quarantine")
    deliveries = _placed(members.select(*DELIVERY).distinct())
    snapshots = f"{work_dir}/snapshots"
    folders = deliveries.select(F.concat(F.lit(f"{snapshots}/feed="), "feed", F.lit("/snapshot="), "snapshot").alias("path"))
    _write(_placed(daily.build_tickers(tables)).drop(*DELIVERY), snapshots)
    files.write_empty_tables(folders, schemas.TICKER_SCHEMA)
    _record(deliveries.withColumn("detail", F.concat(F.lit(f"{snapshots}/feed="), "feed", F.lit("/snapshot="), "snapshot")), work_dir, BUILT)


def refresh_live_tables(spark: SparkSession, listing: DataFrame, lines: DataFrame, db: str, work_dir: str, run_ts,
                        topic_format: str = "parquet", topic_path: str | None = None, topic_options: dict[str, str] | None = None,
                        source_uuid: str = "", db_location: str | None = None) -> DataFrame:
    """Build all new complete deliveries of ``listing`` from ``lines``, announce them, and let the events switch the tables.

    A delivery with an archive whose extract is not in ``lines`` fails: it gets no snapshot, and one
    error event per such archive is sent, once. Its table stays as it was, and the delivery is built when its text has come.
    Returns the rows of all live tables (see :func:`live_rows`).
    """
    work_dir = work_dir.rstrip("/")
    topic_path = topic_path or (f"{work_dir}/topics" if topic_format != "kafka" else None)
    sink = dict(fmt=topic_format, path=topic_path, options=topic_options, class_name="LiveTables", service="etl",
                application="tickers", source_uuid=source_uuid)
    members = reliable_checkpoint(open_deliveries(listing, work_dir))
    absent = members.join(lines.select("archive", "member").distinct(), ["archive", "member"], "left_anti")
    known = read_ledger(spark, work_dir).where(F.col("state") == FAILED).select(*DELIVERY, F.col("detail").alias("archive"))
    failed = reliable_checkpoint(absent)
    news = reliable_checkpoint(failed.join(known, [*DELIVERY, "archive"], "left_anti"))
    if not news.isEmpty():
        message = F.concat(F.lit("no tickers of "), F.col("folder"), F.lit(" on "), F.col("run_date").cast("string"),
                           F.lit(": no readable extract in "), F.col("archive"))
        topics.write_topic(E.error_events(news, message, None, run_ts, source_uuid), daily.ERROR_TOPIC, **sink)
        _record(news.withColumn("detail", F.col("archive")), work_dir, FAILED)
    sound = reliable_checkpoint(members.join(failed.select(*DELIVERY).distinct(), DELIVERY, "left_anti"))
    if not sound.isEmpty():
        build_snapshots(lines, sound, work_dir)
    ledger = read_ledger(spark, work_dir)
    told = ledger.where(F.col("state") == ANNOUNCED).select("detail")
    untold = reliable_checkpoint(ledger.where(F.col("state") == BUILT).join(told, "detail", "left_anti").distinct())
    if not untold.isEmpty():
        topics.write_topic(E.ready_events(untold, F.col("detail"), run_ts, source_uuid), daily.CONTROL_TOPIC, **sink)
        _record(untold, work_dir, ANNOUNCED)
    if topic_format == "kafka" or path_exists(spark, topic_path):
        stream = topics.read_topic(spark, [daily.CONTROL_TOPIC], topic_format, topic_path, topic_options, streaming=True)
        publisher.publish_feeds_on_ready(stream, db, f"{work_dir}/publisher", db_location).awaitTermination()
    return live_rows(spark, db, work_dir)


def live_rows(spark: SparkSession, db: str, work_dir: str) -> DataFrame:
    """The rows of every feed's live table, with the folder and delivery day that its snapshot was built from."""
    built = read_ledger(spark, work_dir.rstrip("/")).where(F.col("state") == BUILT)
    feeds = built.select("folder", feed_of(F.col("folder")).alias("feed")).distinct().collect()  # one row per published table
    tables = {r["folder"]: catalog.table_location(spark, db, publisher.table_of_feed(r["feed"])) for r in feeds}
    locations = [location for location in tables.values() if location]
    columns = [*DELIVERY, *schemas.TICKER_COLUMNS]
    if not locations:
        return spark.createDataFrame([], "folder string, run_date date").join(spark.createDataFrame([], schemas.TICKER_SCHEMA)).select(*columns)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schemas.TICKER_SCHEMA.fields)}, feed string, snapshot string"
    root = locations[0].rsplit("/feed=", 1)[0]
    rows = spark.read.schema(schema).option("basePath", root).parquet(*locations)
    return rows.join(F.broadcast(_placed(built.select(*DELIVERY).distinct())), ["feed", "snapshot"]).select(*columns)


def refresh_from_folders(spark: SparkSession, folders: list[str], db: str, work_dir: str, run_ts, **options) -> DataFrame:
    """Refresh the live tables from the files in landing ``folders``.

    Lists the folders, copies the archives of complete deliveries that are not built yet, unpacks them and reads
    their extracts, then runs :func:`refresh_live_tables`, which takes ``options``. A delivery with an
    archive that cannot be copied or unpacked fails. Copies and unpacked files go to a new folder under ``spark.checkpoint.dir``.
    """
    work_dir, staging = work_dir.rstrip("/"), scratch_dir(spark, "staging")
    listing = reliable_checkpoint(files.list_landing(spark, folders))
    archives = open_deliveries(listing, work_dir).select(F.col("archive").alias("path")).distinct()
    name = F.concat(F.sha2("path", 256), F.lit("/"), F.regexp_extract("path", "([^/]*)$", 1))  # same names in other folders stay apart
    copies = files.stage_files(archives.select("path", name.alias("name")), f"{staging}/archives").where("ok")
    members, _problems = files.expand_archives(copies.select(F.col("target").alias("archive")), f"{staging}/extracts", apart=True)
    lines = files.read_extract_folder(spark, members, f"{staging}/extracts")
    lines = (lines.join(copies.select(F.col("target").alias("archive"), "source"), "archive")
             .select(F.col("source").alias("archive"), "member", "line_no", "value"))
    lines.write.parquet(f"{staging}/lines")  # numbered once, read by every step of the build
    return refresh_live_tables(spark, listing, spark.read.schema(lines.schema).parquet(f"{staging}/lines"), db, work_dir, run_ts, **options)

"""The build job: from landed deliveries to a published ticker snapshot.

A delivery is one folder-day. It is complete when each of the five core
tables has a ready marker and an archive that day; the member
``<archive stem>.bcp`` of each archive holds the table's text. Every step is
keyed by ``(folder, run_date)``, so one plan builds any number of deliveries:
the backfill of a whole listing is the same joins as a single day, with the
delivery key added to every join and each delivery's own as-of instant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.functions.names import stem_of
from secmaster.functions.time import to_date, to_utc_datetime, utc_timestamp
from secmaster.operators import events as E
from secmaster.operators import extracts as X
from secmaster.operators import landing as L
from secmaster.operators import tickers as T
from secmaster.session import path_exists, reliable_checkpoint, scratch_dir
from secmaster.sources import catalog, topics
from secmaster.plans.extracts import EXTRACT_RECORD_COUNTS_SQL
from secmaster.sources.tables import read_table

DELIVERY = ["folder", "run_date"]
# Hour of the delivery day (UTC) at which market names are looked up.
AS_OF_HOUR = 12
# Largest number of delivery members broadcast to the line scan.
MEMBER_BROADCAST_MAX_ROWS = 100_000

SOURCE = {"class_name": "TickerBuild", "service": "etl", "application": "tickers"}
CONTROL_TOPIC = "refdata.control"
ERROR_TOPIC = "refdata.errors"


def delivery_as_of(run_date: Column, hour: int = AS_OF_HOUR) -> Column:
    """Instant ``run_date hour:00:00`` UTC for each row."""
    return utc_timestamp(F.year(run_date), F.month(run_date), F.dayofmonth(run_date), F.lit(hour))


def delivery_members(ready: DataFrame) -> DataFrame:
    """``(folder, run_date, table_name, archive, member)``: the ``<stem>.bcp`` member of each archive."""
    return ready.select(*DELIVERY, "table_name", F.col("archive_path").alias("archive"),
                        F.concat(stem_of(F.col("archive")), F.lit(".bcp")).alias("member"))


def complete_deliveries(listing: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Members of the deliveries whose five core tables are all ready (and, given ``lines``, have text)."""
    members = delivery_members(L.ready_deliveries(listing, schemas.CORE_TABLES))
    if lines is not None:
        present = lines.select(*X.MEMBER_KEY).distinct()
        members = members.join(present, X.MEMBER_KEY, "left_semi")
    n_tables = len(schemas.CORE_TABLES)
    complete = (members.groupBy(*DELIVERY).agg(F.count_distinct("table_name").alias("_n"))
                .filter(F.col("_n") == n_tables).select(*DELIVERY))
    return members.join(complete, DELIVERY, "left_semi")


def parse_deliveries(lines: DataFrame, members: DataFrame,
                     max_broadcast_rows: int = MEMBER_BROADCAST_MAX_ROWS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Typed core tables of the given delivery members, keyed by delivery, and their quarantine.

    The member list is stored once and broadcast when its row count is
    within bounds. All text is split into fields once and the records are
    stored by table, so the typed tables and the quarantine read only their
    own, however often they are used. Records of the wrong width are set
    aside with file and line.
    """
    stored = reliable_checkpoint(members)
    small = stored.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    tagging = F.broadcast(stored) if small else stored
    wanted = F.lit(False)
    for extract in schemas.VIEW_OF_EXTRACT:  # a filter on member names that the scan can use
        wanted = wanted | F.col("member").startswith(f"{extract}_")
    own = lines.filter(wanted).join(tagging, X.MEMBER_KEY, "inner")
    headers = T.materialized_broadcast(X.headers_of_lines(own), max_broadcast_rows)
    fields = X.data_records(X.read_bcp_records(own), headers=headers).drop("header", "header_line", "header_seq")
    path = scratch_dir(lines.sparkSession, "records")
    fields.write.partitionBy("table_name").parquet(path)
    records = lines.sparkSession.read.schema(fields.schema).parquet(path)
    tables, quarantined = {}, None
    for extract, view in schemas.VIEW_OF_EXTRACT.items():
        typed, bad = X.typed_records(records.filter(F.col("table_name") == extract), schemas.declared_schema(extract), DELIVERY)
        tables[view] = typed
        bad = bad.withColumn("table_name", F.lit(extract))
        quarantined = bad if quarantined is None else quarantined.unionByName(bad)
    return tables, quarantined


def build_tickers(tables: dict[str, DataFrame], as_of: T.AsOf = None) -> DataFrame:
    """The ticker table of every delivery in ``tables``; ``as_of`` defaults to each day at noon UTC."""
    instant = delivery_as_of(F.col("run_date")) if as_of is None else as_of
    return T.ticker_table(tables["organization"], tables["instrument"], tables["quotes"],
                          tables["market_identifier"], tables["source_name"], instant, keys=DELIVERY)


def ticker_backfill(listing: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ticker rows of every complete delivery with text, tagged with folder and run_date."""
    tables, quarantined = parse_deliveries(lines, complete_deliveries(listing, lines))
    return build_tickers(tables), quarantined


def deliveries_done(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Deliveries already built into ``out_dir`` (None when nothing is there yet).

    These are its partitions, and the deliveries on record beside it, as one without ticker
    rows has no partition.
    """
    found = [read_backfill(spark, path).select(*DELIVERY) for path in (out_dir, _built_record(out_dir)) if path_exists(spark, path)]
    return reduce(DataFrame.union, found).distinct() if found else None


def _built_record(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}.deliveries"


def read_backfill(spark: SparkSession, out_dir: str) -> DataFrame:
    """The backfill's rows by its declared schema, so that folder names stay text and no rows is no error."""
    keys = "folder string, run_date date, "
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.TICKER_SCHEMA.fields)
    return spark.read.schema(keys + columns).parquet(out_dir)


def run_backfill(spark: SparkSession, listing: DataFrame, lines: DataFrame, out_dir: str) -> str:
    """Write one snapshot partition per complete delivery under ``out_dir``.

    A restart skips deliveries whose partition already exists; the new ones
    are appended in a single job, committed atomically by Spark. Records of
    the wrong width go to ``<out_dir>.quarantine`` with their file and line.
    """
    members = complete_deliveries(listing, lines)
    done = deliveries_done(spark, out_dir)
    if done is not None:
        members = members.join(done, DELIVERY, "left_anti")
    tables, quarantined = parse_deliveries(lines, members)
    quarantined.write.mode("append").parquet(f"{out_dir.rstrip('/')}.quarantine")
    build_tickers(tables).write.mode("append").partitionBy(*DELIVERY).parquet(out_dir)
    members.select(*DELIVERY).distinct().write.mode("append").parquet(_built_record(out_dir))
    return out_dir


def build_failures(listing: DataFrame, readable: DataFrame) -> DataFrame:
    """Core tables that stop a folder-day's build: ``(folder, run_date, table_name, cause)``.

    The cause is missing or not_ready, or unreadable where the ready archive's own extract is
    not among the ``readable`` (archive, member).
    """
    status = L.delivery_completeness(listing)
    unready = status.filter("status <> 'ready'").withColumnRenamed("status", "cause")
    ready = delivery_members(L.ready_deliveries(listing)).join(status.filter("status = 'ready'"), [*DELIVERY, "table_name"], "left_semi")
    broken = ready.join(readable.select(*X.MEMBER_KEY), X.MEMBER_KEY, "left_anti")
    return unready.unionByName(broken.select(*DELIVERY, "table_name", F.lit("unreadable").alias("cause")))


def build_deliveries(spark: SparkSession, listing: DataFrame, lines: DataFrame, readable: DataFrame, out_dir: str,
                     run_ts, topic_path: str | None = None, topic_format: str = "parquet",
                     topic_options: dict[str, str] | None = None, source_uuid: str = "") -> DataFrame:
    """Build every sound folder-day into ``out_dir`` and return one error event per table that stops another.

    ``readable`` names the members of all archives that unpacked without error. The events
    are sent to the error topic. A stopped folder-day gets no snapshot.
    """
    failures = build_failures(listing, readable)
    message = F.concat_ws(" ", F.lit("no tickers of"), F.col("folder"), F.lit("on"), F.col("run_date").cast("string"),
                          F.concat(F.lit("as "), F.col("table_name")), F.lit("is"), F.regexp_replace("cause", "_", " "))
    events = reliable_checkpoint(E.error_events(failures, message, F.col("cause"), run_ts, source_uuid))
    _send(events, ERROR_TOPIC, dict(fmt=topic_format, path=topic_path, options=topic_options, source_uuid=source_uuid, **SOURCE))
    run_backfill(spark, listing, lines.join(readable, X.MEMBER_KEY, "left_semi"), out_dir)
    return events


def newest_complete_delivery(listing: DataFrame, lines: DataFrame | None = None) -> tuple[str, dt.date] | None:
    """The latest (folder, run_date) that is complete; ties by folder name."""
    members = complete_deliveries(listing, lines)
    row = members.agg(F.max(F.struct("run_date", "folder")).alias("d")).first()
    return (row["d"]["folder"], row["d"]["run_date"]) if row and row["d"] else None


def archives_of(listing: DataFrame, folder: str, run_date) -> DataFrame:
    """Ready core archives of one folder-day."""
    day = to_date(run_date)
    return (L.ready_deliveries(listing.filter(F.col("folder") == folder), schemas.CORE_TABLES)
            .filter(F.col("run_date") == F.lit(day)))


def ticker_table_from_extracts(lines: DataFrame, archives: dict[str, str], as_of) -> tuple[DataFrame, DataFrame]:
    """The ticker table straight from the text of five archives, keyed by extract name.

    Returns the nine-column table and the quarantine of malformed records.
    """
    spark = lines.sparkSession
    rows = [(extract, path, path.rsplit("/", 1)[-1].rsplit(".", 1)[0] + ".bcp")
            for extract, path in archives.items()]
    # One delivery with a constant key, so the keyed joins reduce to the plain ones.
    members = spark.createDataFrame(rows, "table_name string, archive string, member string").select(
        F.lit("").alias("folder"), F.lit(dt.date(1970, 1, 1)).alias("run_date"), "table_name", "archive",
        "member")
    tables, quarantined = parse_deliveries(lines, members)
    return build_tickers(tables, T.instant(as_of)).drop(*DELIVERY), quarantined


@dataclass
class DailyResult:
    """Outcome of one build: the snapshot path, or the tables that stopped it."""

    snapshot: str | None
    missing: list[str]
    quarantine: str | None


def daily_ticker_refresh(spark: SparkSession, listing: DataFrame, lines: DataFrame, folder: str, run_date,
                         work_dir: str, run_ts=None, as_of=None, topic_format: str = "parquet",
                         topic_path: str | None = None, source_uuid: str = "",
                         topic_options: dict[str, str] | None = None) -> DailyResult:
    """Build, write and announce one folder-day's ticker snapshot.

    Missing or unready core tables are reported as error events and nothing
    is published. Otherwise the five members are parsed with declared
    schemas (malformed records written to a quarantine folder), the ticker
    table at ``as_of`` (default: the day at noon UTC) is written as
    ``TICKERDATA-<run_ts>.parquet`` and a ready event naming it is sent.
    """
    day = to_date(run_date)
    run_ts = to_utc_datetime(run_ts) if run_ts is not None else dt.datetime.now(dt.timezone.utc)
    in_folder = listing.filter(F.col("folder") == folder)
    missing = L.missing_deliveries(in_folder, day)
    ready = archives_of(listing, folder, day)
    ready_tables = {r["table_name"] for r in ready.select("table_name").collect()}
    not_ready = [t for t in schemas.CORE_TABLES if t not in ready_tables]
    sink = dict(fmt=topic_format, path=topic_path, options=topic_options, source_uuid=source_uuid, **SOURCE)
    if not_ready:
        reasons = F.concat(F.lit("not ready "), F.col("table_name"))
        errors = spark.createDataFrame([(t,) for t in not_ready], "table_name string")
        missing_names = [r["table_name"] for r in missing.select("table_name").collect()]
        _send(E.error_events(errors, reasons, None, run_ts, source_uuid), ERROR_TOPIC, sink)
        return DailyResult(None, missing_names or not_ready, None)
    members = delivery_members(ready)
    tables, quarantined = parse_deliveries(lines, members)
    tickers = build_tickers(tables, as_of if as_of is None else T.instant(as_of)).drop(*DELIVERY)
    quarantine_path = f"{work_dir.rstrip('/')}/quarantine-{run_ts.strftime('%Y%m%d-%H%M%S')}.parquet"
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    path = catalog.write_snapshot(tickers, work_dir, run_ts)
    announce = spark.createDataFrame([(path,)], "path string")
    _send(E.ready_events(announce, F.col("path"), run_ts, source_uuid), CONTROL_TOPIC, sink)
    return DailyResult(path, [], quarantine_path)


def _stopped(spark: SparkSession, failed: list, options: dict) -> DailyResult:
    """Send one error event with its cause per table that stops the build, and publish nothing."""
    now = to_utc_datetime(options["run_ts"]) if options.get("run_ts") is not None else dt.datetime.now(dt.timezone.utc)
    uid = options.get("source_uuid", "")
    sink = dict(fmt=options.get("topic_format", "parquet"), path=options.get("topic_path"), options=options.get("topic_options"),
                source_uuid=uid, **SOURCE)
    errors = spark.createDataFrame([(f"{r['table_name']}: {r['path']}: {r['cause']}",) for r in failed], "cause string")
    _send(E.error_events(errors, F.lit(None).cast("string"), F.col("cause"), now, uid), ERROR_TOPIC, sink)
    return DailyResult(None, sorted(r["table_name"] for r in failed), None)


def _send(events: DataFrame, topic: str, sink: dict) -> None:
    if sink.get("path") is None and sink.get("fmt") != "kafka":
        return
    topics.write_topic(events, topic, sink["fmt"], sink.get("path"), class_name=sink["class_name"],
                       service=sink["service"], application=sink["application"],
                       source_uuid=sink["source_uuid"], options=sink.get("options"))


def backfill_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every complete delivery of a folder's listing into fresh snapshot partitions, read back."""
    out = scratch_dir(spark, "backfill") + "/TICKERDATA-backfill.parquet"
    run_backfill(spark, read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "extract_lines"),
                 out)
    cols = [*DELIVERY, *schemas.TICKER_COLUMNS]
    return read_backfill(spark, out).select(*cols)


def newest_daily_refresh_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the build job for the newest complete delivery and read the snapshot back."""
    listing = read_table(spark, base_dir, "landing_files")
    lines = read_table(spark, base_dir, "extract_lines")
    newest = newest_complete_delivery(listing, lines)
    if newest is None:
        return spark.createDataFrame([], schemas.TICKER_SCHEMA)
    folder, day = newest
    work = scratch_dir(spark, "daily")
    run_ts = dt.datetime(day.year, day.month, day.day, AS_OF_HOUR, tzinfo=dt.timezone.utc)
    result = daily_ticker_refresh(spark, listing, lines, folder, day, work, run_ts=run_ts,
                                  topic_path=f"{work}/topics", source_uuid="daily-build")
    if result.snapshot is None:
        return spark.createDataFrame([], schemas.TICKER_SCHEMA)
    return spark.read.parquet(result.snapshot)


def newest_delivery_tickers_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticker table straight from the text of the newest complete delivery, as of its noon."""
    listing = read_table(spark, base_dir, "landing_files")
    lines = read_table(spark, base_dir, "extract_lines")
    newest = newest_complete_delivery(listing, lines)
    if newest is None:
        return spark.createDataFrame([], schemas.TICKER_SCHEMA)
    folder, day = newest
    archives = {r["table_name"]: r["archive_path"] for r in archives_of(listing, folder, day).collect()}
    as_of = dt.datetime(day.year, day.month, day.day, AS_OF_HOUR, tzinfo=dt.timezone.utc)
    tickers, quarantined = ticker_table_from_extracts(lines, archives, as_of)
    quarantined.write.parquet(scratch_dir(spark, "quarantine"))
    return tickers


def refresh_from_landing(spark: SparkSession, folders: list[str], folder: str, run_date, work_dir: str,
                         **options) -> DailyResult:
    """The whole build from landing folders: list, stage, unpack, read, build, write and announce.

    Lists ``folders``; copies the day's ready core archives of ``folder`` to
    ``work_dir/staged``; unpacks them into ``work_dir/expanded``; reads the
    members' lines (named by their landing archive path) and runs
    :func:`daily_ticker_refresh`. ``options`` are passed on to it.
    """
    from secmaster.sources import files
    listing = files.list_landing(spark, folders)
    ready = archives_of(listing, folder, run_date)
    chosen = ready.select(F.col("archive_path").alias("path"), F.col("archive").alias("name"))
    copies = files.stage_files(chosen, f"{work_dir.rstrip('/')}/staged")
    staged = copies.filter("ok").select(F.col("target").alias("archive"), F.col("source").alias("landing_path"))
    members, problems = files.expand_archives(staged.select("archive"), f"{work_dir.rstrip('/')}/expanded")
    stem = F.regexp_extract("archive", r"([^/]+)\.[^./]+$", 1)
    held = members.where(F.col("member") == F.concat(stem, F.lit(".bcp"))).select("archive")
    causes = (copies.filter("NOT ok").select(F.col("source").alias("path"), F.lit("cannot be copied").alias("cause"))
              .union(problems.join(staged, "archive").select("landing_path", "error"))
              .union(staged.join(held, "archive", "left_anti").select("landing_path", F.lit("has no extract of its name"))))
    failed = (causes.join(ready.select("table_name", F.col("archive_path").alias("path")), "path")
              .groupBy("table_name").agg(F.min("cause").alias("cause"), F.min("path").alias("path")).collect())  # one row per core table
    if failed:
        return _stopped(spark, failed, options)
    lines = files.read_extract_files(spark, members)
    named = (lines.join(staged, "archive")
             .select(F.col("landing_path").alias("archive"), "member", "line_no", "value"))
    return daily_ticker_refresh(spark, listing, named, folder, run_date, work_dir, **options)


def delivery_lineage(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """What each complete delivery is built from: per core table its archive, member and record counts.

    ``lines`` counts all lines of the member (blank ones included),
    ``records`` its data records and ``malformed`` those of the wrong width.
    """
    members = complete_deliveries(listing, lines)
    own = lines.join(members.select(*X.MEMBER_KEY), X.MEMBER_KEY, "left_semi")
    counts = X.extract_record_counts(own)
    return members.join(counts, X.MEMBER_KEY, "left").select(
        *DELIVERY, "table_name", "archive", "member", "lines", "records", "malformed")


def delivery_lineage_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives, members and record counts behind every complete delivery of the folder's listing."""
    return delivery_lineage(read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "extract_lines"))


_CORE_VALUES = "('EANORGANIZATION'), ('EANINSTRUMENT'), ('EANQUOTE'), ('EANFMMIDENTIFIER'), ('EANFMMSOURCENAME')"

DELIVERY_LINEAGE_SQL = f"""
WITH hits AS (
  SELECT f.*, w.t AS table_name, substr(f.name, length(w.t) + 2, 8) AS day_text
  FROM landing_files f JOIN (VALUES {_CORE_VALUES}) w(t) ON starts_with(f.name, w.t || '_')
  WHERE regexp_matches(substr(f.name, length(w.t) + 2, 8), '^[0-9]{{8}}$')),
ready AS (
  SELECT folder, table_name, day_text, min(CASE WHEN ends_with(name, 'zip') THEN name END) AS archive_name
  FROM hits WHERE try_strptime(day_text, '%Y%m%d') IS NOT NULL GROUP BY ALL
  HAVING bool_or(ends_with(name, 'txt')) AND archive_name IS NOT NULL),
m AS (
  SELECT r.folder, CAST(try_strptime(r.day_text, '%Y%m%d') AS DATE) AS run_date, r.table_name, f.path AS archive,
         regexp_replace(r.archive_name, '\\.[^./]*$', '') || '.bcp' AS member
  FROM ready r JOIN landing_files f ON f.folder = r.folder AND f.name = r.archive_name),
present AS (SELECT * FROM m WHERE EXISTS (SELECT 1 FROM extract_lines l WHERE l.archive = m.archive
                                                                       AND l.member = m.member)),
complete AS (SELECT folder, run_date FROM present GROUP BY ALL HAVING count(DISTINCT table_name) = 5),
counts AS ({EXTRACT_RECORD_COUNTS_SQL})
SELECT p.folder, p.run_date, p.table_name, p.archive, p.member, c.lines, c.records, c.malformed
FROM present p JOIN complete USING (folder, run_date)
LEFT JOIN counts c ON c.archive = p.archive AND c.member = p.member
"""


def quarantine_report(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per complete delivery and core table: data records, short and long records, and bad values.

    ``bad_values`` counts well-formed records with at least one non-empty
    field that does not parse as its declared type (it would load as NULL).
    """
    members = complete_deliveries(listing, lines)
    own = lines.join(F.broadcast(members) if members.limit(MEMBER_BROADCAST_MAX_ROWS + 1).count()
                     <= MEMBER_BROADCAST_MAX_ROWS else members, X.MEMBER_KEY, "inner")
    recs = X.data_records(X.read_bcp_records(own))
    bad_checks = []
    for extract in schemas.VIEW_OF_EXTRACT:
        for field in schemas.declared_schema(extract).fields:
            if field.dataType.simpleString() == "string":
                continue
            pos = F.array_position(F.col("header_fields"), F.lit(field.name))
            text = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
            typed = X.typed_field(text, field.dataType.simpleString())
            bad_checks.append((F.col("table_name") == extract) & (F.coalesce(text, F.lit("")) != "")
                              & typed.isNull())
    any_bad = F.lit(False)
    for check in bad_checks:
        any_bad = any_bad | F.coalesce(check, F.lit(False))
    well_formed = F.col("expected") == F.col("found")
    return recs.groupBy(*DELIVERY, "table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("found") < F.col("expected"), True)).alias("short"),
        F.count(F.when(F.col("found") > F.col("expected"), True)).alias("long"),
        F.count(F.when(well_formed & any_bad, True)).alias("bad_values"))


def quarantine_report_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short, long and badly typed records per complete delivery and core table."""
    return quarantine_report(read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "extract_lines"))


def _typed_sql(extract: str) -> str:
    """SQL typing one core table's well-formed records, fields bound by header name."""
    cols = []
    for field in schemas.declared_schema(extract).fields:
        text = (f"nullif(CASE WHEN list_position(hf, '{field.name}') > 0 "
                f"THEN f[list_position(hf, '{field.name}')] END, '')")
        kind = field.dataType.simpleString()
        if kind == "bigint":
            cols.append(f"TRY_CAST({text} AS BIGINT) AS {field.name}")
        elif kind == "timestamp":
            cols.append(f"timezone('UTC', try_strptime({text}, '%Y-%m-%d %H:%M:%S')) AS {field.name}")
        else:
            cols.append(f"{text} AS {field.name}")
    return (f"SELECT folder, run_date, {', '.join(cols)} FROM d "
            f"WHERE table_name = '{extract}' AND len(f) = len(hf)")


def deliveries_ticker_sql(newest_only: bool) -> str:
    """SQL of the ticker table of complete deliveries (or only the newest), each as of its day at noon UTC."""
    lineage = DELIVERY_LINEAGE_SQL[:DELIVERY_LINEAGE_SQL.index("counts AS")].rstrip().rstrip(",")
    chosen = ("SELECT p.* FROM present p JOIN (SELECT folder, run_date FROM complete "
              "ORDER BY run_date DESC, folder DESC LIMIT 1) USING (folder, run_date)") if newest_only else \
        "SELECT p.* FROM present p JOIN complete USING (folder, run_date)"
    up = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
    as_of = "timezone('UTC', CAST({d}.run_date AS TIMESTAMP) + INTERVAL 12 HOUR)"
    typed = ",\n".join(f"{view} AS ({_typed_sql(extract)})" for extract, view in schemas.VIEW_OF_EXTRACT.items())

    def same(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{k} = {b}.{k}" for k in DELIVERY)

    return f"""
{lineage},
sel AS ({chosen}),
r AS (SELECT archive, member, line_no, unnest(generate_series(1, len(recs))) AS seq, unnest(recs) AS record
      FROM (SELECT l.*, list_filter(string_split(replace(l.value, '|^|', chr(1)), '|!|'), lambda x: x <> '')
                   AS recs FROM extract_lines l WHERE EXISTS (SELECT 1 FROM sel WHERE sel.archive = l.archive
                                                                AND sel.member = l.member))),
h AS (SELECT archive, member, arg_min(record, (line_no, seq)) AS header, min((line_no, seq)) AS hpos
      FROM r GROUP BY archive, member),
d AS (SELECT sel.folder, sel.run_date, sel.table_name, string_split(r.record, chr(1)) AS f,
             string_split(h.header, chr(1)) AS hf
      FROM r JOIN sel USING (archive, member) JOIN h USING (archive, member) WHERE (r.line_no, r.seq) <> h.hpos),
{typed},
market AS (
  SELECT m.folder, m.run_date, m.IdentifierValue, n.SourceName
  FROM market_identifier m JOIN source_name n ON n.SourceID = m.IdentifierEntityID AND {same('n', 'm')}
  WHERE m.IdentifierTypeID = 320556 AND translate(n.NameType, {up}) = 'SHORT NAME'
    AND m.EffectiveFrom <= {as_of.format(d='m')} AND {as_of.format(d='m')} < m.EffectiveTo)
SELECT {'o.folder, o.run_date, ' if not newest_only else ''}o.OrganizationID, i.InstrumentID, q.QuoteID,
       q.TickerSymbol, q.MIC, o.MainQuoteId AS OrgMainQuoteId, i.MainQuoteId AS InstrumentMainQuoteId,
       q.AssetState, market.SourceName
FROM organization o
JOIN instrument i ON i.PrefIssuedByOrganizationID = o.PreferredID AND {same('i', 'o')}
JOIN quotes q ON q.PrefIsQuoteOfInstrumentID = i.PreferredID AND {same('q', 'i')}
LEFT JOIN market ON market.IdentifierValue = q.MIC AND {same('market', 'q')}
WHERE i.RCSAssetClass = 'ORD' AND translate(o.AdminStatus, {up}) = 'PUBLISHED'
  AND translate(o.OrganizationStatusCode, {up}) = 'ACT'
"""


NEWEST_DELIVERY_TICKERS_SQL = deliveries_ticker_sql(newest_only=True)
BACKFILL_TICKERS_SQL = deliveries_ticker_sql(newest_only=False)


def _bad_value_sql() -> str:
    checks = []
    for extract in schemas.VIEW_OF_EXTRACT:
        for field in schemas.declared_schema(extract).fields:
            kind = field.dataType.simpleString()
            if kind == "string":
                continue
            text = (f"nullif(CASE WHEN list_position(hf, '{field.name}') > 0 "
                    f"THEN f[list_position(hf, '{field.name}')] END, '')")
            parsed = (f"TRY_CAST({text} AS BIGINT)" if kind == "bigint"
                      else f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')")
            checks.append(f"(table_name = '{extract}' AND {text} IS NOT NULL AND {parsed} IS NULL)")
    return " OR ".join(checks)


QUARANTINE_REPORT_SQL = (deliveries_ticker_sql(False)[:deliveries_ticker_sql(False).index("organization AS (")]
                         .rstrip().rstrip(",") + f"""
SELECT folder, run_date, table_name, count(*) AS records,
       count(*) FILTER (WHERE len(f) < len(hf)) AS short, count(*) FILTER (WHERE len(f) > len(hf)) AS long,
       count(*) FILTER (WHERE len(f) = len(hf) AND ({_bad_value_sql()})) AS bad_values
FROM d GROUP BY folder, run_date, table_name
""")

_NINE = ", ".join(schemas.TICKER_COLUMNS)

TICKER_HISTORY_SQL = f"""
WITH b AS ({BACKFILL_TICKERS_SQL}),
present AS (SELECT DISTINCT * FROM b),
days AS (SELECT folder, run_date, row_number() OVER (PARTITION BY folder ORDER BY run_date) AS day_no,
                lead(run_date) OVER (PARTITION BY folder ORDER BY run_date) AS next_day
         FROM (SELECT DISTINCT folder, run_date FROM ({DELIVERY_LINEAGE_SQL}))),
n AS (SELECT p.*, d.day_no, d.next_day,
             d.day_no - row_number() OVER (PARTITION BY p.folder, {', '.join('p.' + c for c in schemas.TICKER_COLUMNS)}
                                           ORDER BY p.run_date) AS island
      FROM present p JOIN days d USING (folder, run_date))
SELECT folder, {_NINE}, min(run_date) AS valid_from, arg_max(next_day, day_no) AS valid_to,
       count(*) AS snapshots
FROM n GROUP BY folder, {_NINE}, island
"""

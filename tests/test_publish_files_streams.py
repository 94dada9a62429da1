"""Snapshots and the catalog, landing files and archives, streaming restarts and the build job."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import multiset
from secmaster import schemas
from secmaster.operators import extracts as X
from secmaster.plans import daily as D
from secmaster.plans import streams as PS
from secmaster.plans.tickers import ticker_table_at
from secmaster.sources import catalog, files, topics
from secmaster.sources.tables import read_table
from secmaster.streaming import events as S


def test_publish_repoint_replace(spark, small_dir, tmp_path):
    work = str(tmp_path)
    a = catalog.write_snapshot(ticker_table_at(spark, small_dir, "2023-06-30 00:00:00"), work, "2023-06-30 00:00:00")
    b = catalog.write_snapshot(ticker_table_at(spark, small_dir), work, "2024-06-30 00:00:00")
    assert a.endswith("TICKERDATA-20230630-000000.parquet") and os.path.isdir(a) and os.path.isdir(b)
    for bad in (work + "/it's.parquet", work + "/missing.parquet"):
        with pytest.raises(catalog.InvalidSnapshotPath):
            catalog.publish_table(spark, "pubtest", "tickers", bad, db_location=f"{work}/db")
    assert not spark.catalog.tableExists("pubtest.tickers")
    catalog.publish_table(spark, "pubtest", "tickers", a, db_location=f"{work}/db")
    catalog.publish_table(spark, "pubtest", "tickers", a, db_location=f"{work}/db")
    assert multiset(spark.table("pubtest.tickers").collect()) == multiset(spark.read.parquet(a).collect())
    catalog.repoint_table(spark, "pubtest", "tickers", b)
    assert multiset(spark.table("pubtest.tickers").collect()) == multiset(spark.read.parquet(b).collect())
    with pytest.raises(catalog.InvalidSnapshotPath):
        catalog.replace_table(spark, "pubtest", "tickers", work + "/missing.parquet")
    assert spark.catalog.tableExists("pubtest.tickers")
    catalog.replace_table(spark, "pubtest", "tickers", a, db_location=f"{work}/db")
    assert os.path.isdir(b) and spark.table("pubtest.tickers").count() == spark.read.parquet(a).count()
    catalog.drop_table(spark, "pubtest", "tickers")


def test_listing_staging_and_archives(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    (land / "T_20240101_0600.zip").write_bytes(b"PK-not-really")
    (land / "T_20240101_0600.txt").write_bytes(b"")
    (land / "sub").mkdir()
    listed = {(r.name, r.size) for r in files.list_landing(spark, [str(land)]).collect()}
    assert listed == {("T_20240101_0600.zip", 13), ("T_20240101_0600.txt", 0)}
    chosen = spark.createDataFrame([(str(land / "T_20240101_0600.zip"), "T_20240101_0600.zip"),
                                    (str(land / "gone.zip"), "gone.zip")], "path string, name string")
    copies = {os.path.basename(r.target): (r.bytes, r.ok)
              for r in files.stage_files(chosen, str(tmp_path / "work")).collect()}
    assert copies == {"T_20240101_0600.zip": (13, True), "gone.zip": (0, False)}
    good = tmp_path / "good.zip"
    with zipfile.ZipFile(good, "w") as zf:
        zf.writestr("A_1.bcp", "h|!|\nx|!|")
        zf.writestr("B_1.bcp", "ünï")
        zf.writestr("../escape.bcp", "no")
    archives = spark.createDataFrame([(str(good),), (str(land / "T_20240101_0600.zip"),)], "archive string")
    members, problems = files.expand_archives(archives, str(tmp_path / "out"))
    assert {(r.member, r.bytes) for r in members.collect()} == {("A_1.bcp", 9), ("B_1.bcp", len("ünï".encode()))}
    assert {r.error.split(":")[0] for r in problems.collect()} == {"rejected member name", "corrupt archive"}
    assert not (tmp_path / "escape.bcp").exists()
    lines = files.read_extract_files(spark, members)
    assert sorted((r.member, r.line_no, r.value) for r in lines.collect()) == [
        ("A_1.bcp", 1, "h|!|"), ("A_1.bcp", 2, "x|!|"), ("B_1.bcp", 1, "ünï")]


def test_stream_restart_does_not_repeat(spark, small_dir, tmp_path):
    src = tmp_path / "records"
    src.mkdir()
    recs = read_table(spark, small_dir, "topic_records")
    first, second = recs.filter(F.col("offset") % 2 == 0), recs
    first.write.parquet(str(src / "batch1"))
    out, ck = str(tmp_path / "archive"), str(tmp_path / "ck")

    def run():
        stream = topics.read_topic(spark, None, "parquet", str(src) + "/*/", streaming=True)
        S.event_topic_archive(stream, out, ck).awaitTermination()

    run()
    second.write.parquet(str(src / "batch2"))
    run()
    run()
    got = spark.read.parquet(out)
    assert got.count() == recs.dropDuplicates(["topic", "partition", "offset"]).count()
    assert got.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


STREAMS = [
    ("event_topic_archive", PS.event_archive_of, PS.EVENT_TOPIC_ARCHIVE_SQL),
    ("ready_event_stream", PS.ready_event_stream_of, PS.READY_EVENT_STREAM_SQL),
    ("event_volume_by_hour", PS.event_volume_by_hour_of, PS.EVENT_VOLUME_BY_HOUR_SQL),
    ("snapshot_registry_upsert", PS.snapshot_registry_of, PS.SNAPSHOT_REGISTRY_UPSERT_SQL),
    ("landing_ready_stream", PS.landing_ready_of, PS.LANDING_READY_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", STREAMS, ids=[c[0] for c in STREAMS])
def test_streams_against_sql(spark, small_dir, name, job, sql):
    assert multiset(job(spark, small_dir).collect()) == multiset(duck(small_dir).sql(sql).fetchall())


def test_build_job_and_backfill(spark, small_dir, tmp_path):
    listing, lines = read_table(spark, small_dir, "landing_files"), read_table(spark, small_dir, "extract_lines")
    newest = D.newest_complete_delivery(listing, lines)
    assert newest is not None
    folder, day = newest
    run_ts = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
    result = D.daily_ticker_refresh(spark, listing, lines, folder, day, str(tmp_path), run_ts=run_ts,
                                    topic_path=str(tmp_path / "topics"), source_uuid="u")
    assert result.snapshot.endswith(f"TICKERDATA-{day:%Y%m%d}-120000.parquet")
    built = spark.read.parquet(result.snapshot)
    assert [f.name for f in built.schema.fields] == schemas.TICKER_COLUMNS
    announced = topics.read_topic(spark, ["refdata.control"], "parquet", str(tmp_path / "topics")).collect()
    assert len(announced) == 1 and result.snapshot in announced[0].value
    # Brute force: parse each chosen member on its own, then the plain ticker join.
    archives = {r.table_name: r.archive_path for r in D.archives_of(listing, folder, day).collect()}
    alone, _ = D.ticker_table_from_extracts(lines, archives, run_ts)
    assert multiset(built.collect()) == multiset(alone.collect())
    out = str(tmp_path / "backfill")
    D.run_backfill(spark, listing, lines, out)
    first = spark.read.parquet(out).count()
    D.run_backfill(spark, listing, lines, out)
    assert spark.read.parquet(out).count() == first
    missing = D.daily_ticker_refresh(spark, listing, lines, folder, "1999-01-01", str(tmp_path / "none"),
                                     topic_path=str(tmp_path / "topics"), source_uuid="u")
    assert missing.snapshot is None and set(missing.missing) == set(schemas.CORE_TABLES)
    errors = topics.read_topic(spark, ["refdata.errors"], "parquet", str(tmp_path / "topics")).count()
    assert errors == len(schemas.CORE_TABLES)
    assert X.read_bcp_records(lines).count() > 0


def test_build_from_landing_files_equals_build_from_tables(spark, small_dir, tmp_path):
    import pandas as pd
    listing, lines = read_table(spark, small_dir, "landing_files"), read_table(spark, small_dir, "extract_lines")
    folder, day = D.newest_complete_delivery(listing, lines)
    root = str(tmp_path / "fs")
    # Lay the listed files of that folder out on disk: archives hold their members' lines, markers are empty.
    by_member = lines.toPandas().sort_values(["archive", "member", "line_no"])
    for row in listing.filter(F.col("folder") == folder).toPandas().itertuples():
        target = root + row.path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if row.name.endswith("zip"):
            with zipfile.ZipFile(target, "w") as zf:
                for member, part in by_member[by_member["archive"] == row.path].groupby("member"):
                    zf.writestr(member, "\n".join(part["value"].fillna("").tolist()))
        else:
            open(target, "wb").close()
    assert isinstance(by_member, pd.DataFrame)
    run_ts = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
    from_files = D.refresh_from_landing(spark, [root + folder], root + folder, day, str(tmp_path / "work"),
                                        run_ts=run_ts)
    from_tables = D.daily_ticker_refresh(spark, listing, lines, folder, day, str(tmp_path / "work2"), run_ts=run_ts)
    assert from_files.snapshot and from_tables.snapshot
    assert multiset(spark.read.parquet(from_files.snapshot).collect()) == multiset(
        spark.read.parquet(from_tables.snapshot).collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_delivery_lineage_against_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = D.delivery_lineage_of(spark, base).collect()
    assert got and multiset(got) == multiset(duck(base).sql(D.DELIVERY_LINEAGE_SQL).fetchall())


def test_quarantine_report_matches_brute_force(spark, odd_dir):
    import re
    listing, lines = read_table(spark, odd_dir, "landing_files"), read_table(spark, odd_dir, "extract_lines")
    members = {(r.archive, r.member): (r.folder, r.run_date, r.table_name)
               for r in D.complete_deliveries(listing, lines).collect()}
    by_member = {}
    for r in lines.collect():
        if (r.archive, r.member) in members:
            by_member.setdefault((r.archive, r.member), []).append((r.line_no, r.value))
    want = {}
    for key, rows in by_member.items():
        records = [rec for _, v in sorted(rows) for rec in v.replace("|^|", "\x01").split("|!|") if rec != ""]
        header, data = records[0].split("\x01"), records[1:]
        folder, day, table = members[key]
        typed = {f.name: f.dataType.simpleString() for f in schemas.declared_schema(table).fields}
        counts = want.setdefault((folder, day, table), [0, 0, 0, 0])
        for rec in data:
            fields = rec.split("\x01")
            counts[0] += 1
            counts[1] += len(fields) < len(header)
            counts[2] += len(fields) > len(header)
            if len(fields) == len(header):
                bad = False
                for name, kind in typed.items():
                    if kind == "string" or name not in header:
                        continue
                    text = fields[header.index(name)]
                    if text == "":
                        continue
                    if kind == "bigint":
                        bad |= re.fullmatch(r"\s*[+-]?\d+\s*", text) is None or not -2**63 <= int(text) < 2**63
                    else:
                        bad |= re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text) is None
                counts[3] += bad
    got = {(r.folder, r.run_date, r.table_name): [r.records, r.short, r.long, r.bad_values]
           for r in D.quarantine_report(listing, lines).collect()}
    assert got == want


def test_publisher_restarts_and_never_moves_back(spark, small_dir, tmp_path):
    import json
    from secmaster.streaming import publisher
    work = tmp_path / "pub"
    snaps = work / "fs" / "warehouse"
    tickers = ticker_table_at(spark, small_dir)
    old = catalog.write_snapshot(tickers.limit(3), str(snaps), "2024-01-01 00:00:00")
    new = catalog.write_snapshot(tickers.limit(5), str(snaps), "2024-02-01 00:00:00")
    newer = catalog.write_snapshot(tickers.limit(7), str(snaps), "2024-03-01 00:00:00")
    prefix = str(work / "fs")
    src = work / "records"

    def announce(batch, rows):
        # Made-up control-topic records announcing snapshot paths.
        recs = [("refdata.control", 0, off, "key",
                 json.dumps({"kind": "control", "event_type": "ready", "message": path[len(prefix):],
                             "properties": {"sp-message": path[len(prefix):]}}),
                 dt.datetime(2024, 3, 2, 0, off, tzinfo=dt.timezone.utc)) for off, path in rows]
        spark.createDataFrame(recs, schemas.TOPIC_RECORD_SCHEMA).write.parquet(str(src / batch))

    def run():
        stream = topics.read_topic(spark, ["refdata.control"], "parquet", str(src) + "/*/", streaming=True)
        publisher.publish_on_ready(stream, "pubstream", "tickers", str(work / "ck"), str(work / "audit"),
                                   location_prefix=prefix, db_location=str(work / "db")).awaitTermination()
        return publisher.current_snapshot(spark, "pubstream", "tickers", prefix)[1]

    catalog.drop_table(spark, "pubstream", "tickers")
    announce("b1", [(1, new), (2, old), (3, prefix + "/missing/TICKERDATA-20250101-000000.parquet")])
    assert run() == new[len(prefix):]
    assert run() == new[len(prefix):]
    announce("b2", [(4, old), (5, new)])
    assert run() == new[len(prefix):]
    announce("b3", [(6, newer)])
    assert run() == newer[len(prefix):]
    assert spark.table("pubstream.tickers").count() == 7
    catalog.drop_table(spark, "pubstream", "tickers")


def test_publisher_reads_no_missing_snapshot(spark, tmp_path, monkeypatch):
    from secmaster.streaming import publisher
    there = str(tmp_path / "TICKERDATA-20240101-000000.parquet")
    spark.createDataFrame([], schemas.TICKER_SCHEMA).write.parquet(there)
    paths = [there] + [str(tmp_path / f"TICKERDATA-20250101-{i:06d}.parquet") for i in range(50)]
    rows = [("refdata.control", 0, i, "key", json.dumps({"event_type": "ready", "message": p}), dt.datetime(2025, 1, 2))
            for i, p in enumerate(paths)]
    spark.createDataFrame(rows, schemas.TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "topic"))
    tried, validate = set(), catalog.validate_snapshot
    monkeypatch.setattr(catalog, "validate_snapshot", lambda s, path, *a: tried.add(path) or validate(s, path, *a))
    catalog.drop_table(spark, "pubmissing", "tickers")
    stream = topics.read_topic(spark, ["refdata.control"], "parquet", str(tmp_path / "topic"), streaming=True)
    publisher.publish_on_ready(stream, "pubmissing", "tickers", str(tmp_path / "ck"), str(tmp_path / "audit"),
                               db_location=str(tmp_path / "db")).awaitTermination()
    assert publisher.current_snapshot(spark, "pubmissing", "tickers")[1] == there
    assert tried == {there}
    catalog.drop_table(spark, "pubmissing", "tickers")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_build_queries_against_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    assert multiset(D.backfill_of(spark, base).collect()) == multiset(con.sql(D.BACKFILL_TICKERS_SQL).fetchall())
    newest = multiset(con.sql(D.NEWEST_DELIVERY_TICKERS_SQL).fetchall())
    assert multiset(D.newest_delivery_tickers_of(spark, base).collect()) == newest
    assert multiset(D.newest_daily_refresh_of(spark, base).collect()) == newest
    assert multiset(D.quarantine_report_of(spark, base).collect()) == multiset(
        con.sql(D.QUARANTINE_REPORT_SQL).fetchall())


def test_write_topic_from_a_stream(spark, small_dir, tmp_path):
    from secmaster.operators import events as E
    src = tmp_path / "paths"
    spark.createDataFrame([("/w/TICKERDATA-20240101-000000.parquet",), ("/w/TICKERDATA-20240102-000000.parquet",)],
                          "path string").write.parquet(str(src))
    stream = spark.readStream.schema("path string").parquet(str(src))
    events = E.ready_events(stream, F.col("path"), "2024-06-30T12:00:00Z", "u")
    query = topics.write_topic(events, "refdata.control", "parquet", str(tmp_path / "out"), class_name="c",
                               service="s", application="a", source_uuid="u", checkpoint=str(tmp_path / "ck"))
    query.awaitTermination()
    back = topics.read_topic(spark, ["refdata.control"], "parquet", str(tmp_path / "out"))
    decoded = E.decode_events(back.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    assert sorted((r.kind, r.event_type, r.message) for r in decoded.collect()) == [
        ("control", "ready", "/w/TICKERDATA-20240101-000000.parquet"),
        ("control", "ready", "/w/TICKERDATA-20240102-000000.parquet")]
    assert {r.key for r in back.collect()} == {"key"}


def test_stream_restarts_keep_totals(spark, small_dir, tmp_path):
    from secmaster import schemas as sch
    from secmaster.sources.keyed import read_rows
    from secmaster.streaming import landing as LS
    recs = read_table(spark, small_dir, "topic_records")
    src = tmp_path / "records"
    recs.filter(F.col("offset") % 2 == 0).write.parquet(str(src / "a"))
    volume_out, registry = str(tmp_path / "volume"), str(tmp_path / "registry")

    def save(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{volume_out}/version={batch_id}")

    def run_records():
        stream = topics.read_topic(spark, None, "parquet", str(src) + "/*/", streaming=True)
        S.event_volume_by_hour(stream, str(tmp_path / "ck_volume"), save).awaitTermination()
        stream = topics.read_topic(spark, None, "parquet", str(src) + "/*/", streaming=True)
        S.snapshot_registry_upsert(stream, registry, str(tmp_path / "ck_registry")).awaitTermination()

    run_records()
    recs.write.parquet(str(src / "b"))
    run_records()
    run_records()
    con = duck(small_dir)
    assert multiset(S.latest_version(spark, volume_out).collect()) == multiset(
        con.sql(PS.EVENT_VOLUME_BY_HOUR_SQL).fetchall())
    assert multiset(read_rows(spark, registry).select(
        "location", "snapshot_time", "first_seen", "last_seen", "announcements").collect()) == multiset(
        con.sql(PS.SNAPSHOT_REGISTRY_UPSERT_SQL).fetchall())

    listing = read_table(spark, small_dir, "landing_files")
    land = tmp_path / "landing"
    listing.filter(F.col("name") < "EANO").write.parquet(str(land / "a"))
    out, ck = str(tmp_path / "ready"), str(tmp_path / "ck_ready")

    def run_landing():
        stream = spark.readStream.schema(sch.LANDING_SCHEMA).parquet(str(land) + "/*/")
        LS.landing_ready_stream(stream, out, ck).awaitTermination()

    run_landing()
    listing.filter(F.col("name") >= "EANO").write.parquet(str(land / "b"))
    run_landing()
    run_landing()
    emitted = spark.read.parquet(out)
    assert multiset(LS.latest_emissions(emitted).collect()) == multiset(
        con.sql(PS.LANDING_READY_STREAM_SQL).fetchall())
    assert emitted.count() == emitted.select("folder", "table_name", "run_date", "archive").distinct().count()

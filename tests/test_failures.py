"""What happens when files, snapshots or records are damaged. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile

from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.operators import events as E
from secmaster.plans import daily
from secmaster.sources import catalog, files, topics
from secmaster.streaming.publisher import publish_on_ready


def records(spark, values):
    rows = [("refdata.control", 0, i, "key", v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD_SCHEMA)


def test_only_single_json_objects_are_valid(spark):
    values = ['{"a":1}', '{"a":1} x', '{"a":1}, {"a":2}', ' {"a":1} ', "[1]", "{", None, ""]
    got = [r.valid for r in E.decode_events(records(spark, values)).orderBy("offset").collect()]
    assert got == [True, False, False, True, False, False, False, False]


def test_property_values_as_text(spark):
    value = '{"event_type":"ready","properties":{"a":12345678901234567.5,"b":1e40,"c":[[1,2],3],"d":4.0,"e":0.25,"f":[[[1],2.0],"x"]}}'
    got = E.ready_only(records(spark, [value])).first().properties
    assert got == {"a": "12345678901234567.5", "b": "1" + "0" * 40, "c": "1,2,3", "d": "4", "e": "0.25", "f": "1,2,x"}


def test_numbers_have_no_exponent_and_repeated_keys_are_accepted(spark):
    value = '{"event_type":"ready","properties":{"a":1e-7,"b":-1.25e-3,"c":1.23456785e7,"d":0.0000001,"e":2.50,"f":-2.5e0,"g":[1e-7,"4.0"],"h":1,"h":2}}'
    assert E.decode_events(records(spark, [value, '{"a":1,"a":2}'])).where("valid").count() == 2
    got = E.ready_only(records(spark, [value])).first().properties
    assert got == {"a": "0.0000001", "b": "-0.00125", "c": "12345678.5", "d": "0.0000001", "e": "2.5", "f": "-2.5", "g": "0.0000001,4.0", "h": "2"}


def test_streams_start_at_the_first_record():
    assert topics.kafka_options({"subscribe": "t"})["startingOffsets"] == "earliest"
    assert topics.kafka_options({"startingOffsets": "latest"})["startingOffsets"] == "latest"


def test_older_snapshot_is_published_when_many_newer_ones_are_absent(spark, tmp_path):
    name = lambda day: f"/snaps/TICKERDATA-{dt.date(2024, 1, 1) + dt.timedelta(days=day):%Y%m%d}-120000.parquet"
    spark.createDataFrame([], schemas.TICKER_SCHEMA).write.parquet(f"{tmp_path}{name(0)}")
    ready = [json.dumps({"event_type": "ready", "properties": {"sp-message": name(day)}}) for day in range(130)]
    records(spark, ready).write.parquet(f"{tmp_path}/topic")
    stream = topics.read_topic(spark, None, "parquet", f"{tmp_path}/topic", streaming=True)
    publish_on_ready(stream, "absent_db", "tickers", f"{tmp_path}/ck", f"{tmp_path}/audit", location_prefix=str(tmp_path)).awaitTermination()
    assert catalog.table_location(spark, "absent_db", "tickers").endswith(name(0))
    catalog.drop_table(spark, "absent_db", "tickers")


def damaged(path, member_at):
    """Flip bytes in the middle of one stored member's data."""
    with zipfile.ZipFile(path) as zf:
        info = zf.infolist()[member_at]
    with open(path, "r+b") as f:
        f.seek(info.header_offset + 30 + len(info.filename) + info.compress_size // 2)
        f.write(b"\xff\xff\xff")


def test_damaged_archives_give_errors_only(spark, tmp_path):
    paths = []
    for i in range(40):
        paths.append(str(tmp_path / f"a {i}+%.zip"))
        with zipfile.ZipFile(paths[-1], "w", zipfile.ZIP_DEFLATED if i == 1 else zipfile.ZIP_STORED) as zf:
            zf.writestr(f"first {i}+%.bcp", "one\ntwo")
            zf.writestr(f"second {i}.bcp", "some text, some more text " * 9)
    damaged(paths[0], 1)
    damaged(paths[1], 1)
    archives = spark.createDataFrame([(p,) for p in paths], "archive string")
    members, problems = files.expand_archives(archives, str(tmp_path / "out"))
    assert {r.archive for r in problems.collect()} == set(paths[:2]) and members.count() == 76
    assert len(os.listdir(tmp_path / "out")) - sum(n.endswith(".crc") for n in os.listdir(tmp_path / "out")) == 76
    lines = files.read_extract_files(spark, members.where("member LIKE 'first%'"))
    assert lines.count() == 76
    copies = files.stage_files(archives.select(F.col("archive").alias("path"), F.element_at(F.split("archive", "/"), -1).alias("name")), str(tmp_path / "staged"))
    assert copies.where("ok").count() == 40
    assert archives.repartition(files._tasks(archives), "archive").rdd.glom().filter(len).count() > 1


def test_damaged_archive_stops_the_build(spark, tmp_path):
    folder = str(tmp_path / "f000")
    os.makedirs(folder)
    for table in schemas.CORE_TABLES:
        stem = f"{folder}/{table}_20240630_0100"
        with zipfile.ZipFile(f"{stem}.zip", "w") as zf:
            zf.writestr(os.path.basename(stem) + ".bcp", "A|^|B|!|\n" * 50)
        open(f"{stem}.txt", "wb").close()
    damaged(f"{folder}/EANQUOTE_20240630_0100.zip", 0)
    result = daily.refresh_from_landing(spark, [folder], folder, "2024-06-30", str(tmp_path / "work"), topic_path=str(tmp_path / "topics"))
    assert result.snapshot is None and result.missing == ["EANQUOTE"]
    sent = spark.read.parquet(str(tmp_path / "topics")).collect()
    assert len(sent) == 1 and "corrupt archive" in sent[0].value and sent[0].topic == daily.ERROR_TOPIC


def test_backfill_without_rows_reads_back_and_is_not_repeated(spark, tmp_path):
    listing = spark.createDataFrame([], schemas.LANDING_SCHEMA)
    lines = spark.createDataFrame([], "archive string, member string, line_no bigint, value string")
    out = daily.run_backfill(spark, listing, lines, str(tmp_path / "out"))
    assert daily.read_backfill(spark, out).count() == 0 and daily.deliveries_done(spark, out).count() == 0
    one = spark.createDataFrame([("0007", dt.date(2024, 1, 1), 1)], "folder string, run_date date, OrganizationID long")
    one.write.mode("append").partitionBy("folder", "run_date").parquet(out)
    assert daily.deliveries_done(spark, out).first().folder == "0007"

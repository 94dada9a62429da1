"""Web archives: exact round trips, revisits, and damaged files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from secmaster.llm import archives
from secmaster.session import scratch_dir

SCHEMA = "page_id long, url string, html string, digest string, `a.b` string"


def made_up_pages():
    rows = [(i, f"http://example.org/{i}", f"<p>page {i} é</p>" * (i % 7)) for i in range(60)]
    rows += [(100 + i, "http://example.org/copy", "the same page") for i in range(30)]
    rows += [(200, None, None), (201, "http://example.org/\r\nX: y", "\r\n\r\nWARC/1.1\r\n" * 3), (202, "u", "long " * 500_000),
             (5, "again", "another row of page 5"), (None, "no id", "body"), (None, "no id", "body")]
    return [(*r, "x", "y") for r in rows]


@pytest.mark.parametrize("one_stream", [True, False])
def test_round_trip(spark, one_stream):
    rows, out = made_up_pages(), scratch_dir(spark, "archive-test")
    written = archives.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{out}/a", one_stream=one_stream)
    done = archives.normalise(written, f"{out}/b").collect()
    assert sum(r.records for r in done) == len(rows) and not any(r.error for r in done)
    index = archives.read_index(spark, f"{out}/b")
    for place in index.limit(5).collect():  # every record is a whole gzip member
        with open(place.path, "rb") as file:
            file.seek(place.offset)
            assert gzip.decompress(file.read(place.length)).startswith(b"WARC/1.1")
    got = archives.read_records(index).collect()
    bodies = {r.record_id: bytes(r.payload) for r in got if r.type == "response"}
    assert len(got) == len(rows) == len({r.record_id for r in got}) and all(r.intact for r in got if r.type == "response")
    assert sorted(bodies[r.refers_to or r.record_id] for r in got) == sorted((r[2] or "").encode() for r in rows)
    assert len(bodies) == len({r[2] or "" for r in rows})
    for r in got:
        body = bodies[r.refers_to or r.record_id]
        assert r.payload_bytes == len(body) and r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert {r.refers_to for r in got if r.uri == "http://example.org/copy"} == {None, "urn:page:129"}
    assert {r.uri for r in got if r.record_id == "urn:page:201"} == {"http://example.org/%0D%0AX: y"}


def test_small_payloads_are_no_revisits(spark):
    out = scratch_dir(spark, "archive-test")
    rows = [(i, "u", "short", "", "") for i in range(4)] + [(i + 10, "u", "a longer page", "", "") for i in range(4)]
    written = archives.write_archives(spark.createDataFrame(rows, SCHEMA), f"{out}/a", revisit_bytes=6)
    archives.normalise(written, f"{out}/b")
    assert archives.read_index(spark, f"{out}/b").where("type = 'revisit'").count() == 3


def test_damaged_and_absent_rows(spark):
    out = scratch_dir(spark, "archive-test")
    rows = [(i, "u", os.urandom(300).hex(), "", "") for i in range(50)]
    path = archives.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{out}/a", one_stream=True).first().path
    with open(path, "rb") as file:
        data = file.read()
    with open(f"{out}/a/cut.warc.gz", "wb") as file:
        file.write(data[:len(data) // 2])
    with open(f"{out}/a/other.warc.gz", "wb") as file:
        file.write(gzip.compress(b"not an archive"))
    paths = spark.createDataFrame([(f"{out}/a/cut.warc.gz",), (f"{out}/a/other.warc.gz",), (None,)], "path string")
    done = {os.path.basename(r.path): r for r in archives.normalise(paths, f"{out}/b").collect()}
    assert 5 < done["cut.warc.gz"].records < 50 and "EOFError" in done["cut.warc.gz"].error
    assert done["other.warc.gz"].records == 0 and "ValueError" in done["other.warc.gz"].error
    assert all(r.intact for r in archives.read_records(archives.read_index(spark, f"{out}/b")).collect())
    empty = archives.write_archives(spark.createDataFrame([], SCHEMA), f"{out}/c")
    assert empty.count() == 0 and archives.normalise(empty, f"{out}/d").count() == 0

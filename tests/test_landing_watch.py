"""Landing folders watched over several passes."""

from __future__ import annotations

import datetime as dt
import os

from secmaster.streaming.landing import record_arrivals, watch_landing


def put(folder, name, content=b"", age=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as handle:
        handle.write(content)
    if age:
        os.utime(path, (1_000_000 + age, 1_000_000 + age))


def test_files_are_recorded_once(spark, tmp_path):
    folders, log = [str(tmp_path / "a"), str(tmp_path / "b")], str(tmp_path / "log")
    names = lambda df: sorted((os.path.basename(r.folder), r.name, r.size) for r in df.collect())
    assert names(record_arrivals(spark, folders, log)) == [] and not os.path.exists(log)
    put(folders[0], "X_20240102_1.zip", b"xx")
    put(folders[1], "X_20240102_1.zip", b"x")
    assert names(record_arrivals(spark, folders, log)) == [("a", "X_20240102_1.zip", 2), ("b", "X_20240102_1.zip", 1)]
    put(folders[0], "X_20240102_1.txt", age=5)  # empty, and older than what was listed before
    assert names(record_arrivals(spark, folders, log)) == [("a", "X_20240102_1.txt", 0)]
    assert names(record_arrivals(spark, folders, log)) == []
    assert len(names(spark.read.parquet(log))) == 3


def test_deliveries_become_ready_over_passes(spark, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    watch = lambda: [tuple(r)[1:] for r in watch_landing(spark, [folder], work).collect()]
    assert watch() == []
    put(folder, "EANQUOTE_20240102_2.zip", b"x")
    assert watch() == []
    put(folder, "EANQUOTE_20240102_2.txt")
    day = dt.date(2024, 1, 2)
    assert watch() == [("EANQUOTE", day, "EANQUOTE_20240102_2.zip")]
    put(folder, "EANQUOTE_20240102_1.zip", b"x")
    assert watch() == watch() == [("EANQUOTE", day, "EANQUOTE_20240102_1.zip")]
    assert spark.read.parquet(f"{work}/ready").count() == 2

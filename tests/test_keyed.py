"""Tables merged by bucket against plain dictionaries."""

from __future__ import annotations

import glob
import random

from secmaster.sources.keyed import merge_rows, read_rows

SCHEMA = "name string, day int, value string"


def test_merges_equal_a_dictionary(spark, tmp_path):
    table, rng, want = str(tmp_path / "table"), random.Random(5), {}
    assert read_rows(spark, table) is None
    merge_rows(spark.createDataFrame([], SCHEMA), table, ["name", "day"], 0, buckets=8)
    assert read_rows(spark, table) is None
    for merge in range(1, 5):
        new = {(rng.choice("abcdefgh"), rng.randint(1, 9)): rng.choice(["x", "y", None]) for _ in range(12)}
        rows = spark.createDataFrame([(*key, value) for key, value in new.items()], SCHEMA)
        for _ in range(1 + merge % 2):  # a repeated merge changes nothing
            merge_rows(rows, table, ["name", "day"], merge, buckets=8 * merge)
        want |= new
        got = [tuple(row) for row in read_rows(spark, table).select("name", "day", "value").collect()]
        assert len(got) == len(want) and {row[:2]: row[2] for row in got} == want


def test_only_touched_buckets_are_written(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(1000).selectExpr("string(id) AS name", "1 AS day", "'old' AS value")
    merge_rows(rows, table, ["name"], 0, buckets=16)
    merge_rows(spark.createDataFrame([("7", 2, "new")], SCHEMA), table, ["name"], 1)
    merge_rows(spark.createDataFrame([], SCHEMA), table, ["name"], 2)
    buckets = lambda merge: glob.glob(f"{table}/rows/{merge}-*/_bucket=*")
    assert len(buckets(0)) == 16 and len(buckets(1)) == 1
    held = read_rows(spark, table)
    assert held.count() == 1000
    assert [tuple(row) for row in held.where("value = 'new'").select("name", "day", "value").collect()] == [("7", 2, "new")]

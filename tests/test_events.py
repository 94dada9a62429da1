"""Event envelopes: property normalisation, decoding, ordering rules, and SQL over the test tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import multiset
from secmaster import schemas
from secmaster.operators import events as E
from secmaster.plans import events as P

UTC = dt.timezone.utc


def _records(spark, rows):
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD_SCHEMA)


def _t(minute):
    return dt.datetime(2024, 1, 1, 0, minute, tzinfo=UTC)


def test_property_normalisation(spark):
    props = ('{"l":["x","y"],"a":4.0,"b":1e3,"c":2.5,"d":"4.0","e":true,"f":null,"g":{"k":1},'
             '"n":[1,2.5,4.0],"i":-3}')
    # Made-up topic records for the test.
    recs = _records(spark, [
        ("t", 0, 1, "key", '{"event_type":"ready","properties":' + props + '}', _t(0)),
        ("t", 0, 2, "key", '{"event_type":"ready"}', _t(1)),
        ("t", 0, 3, "key", '{"event_type":"READY","properties":{"a":1}}', _t(2)),
        ("t", 0, 4, "key", '{"event_type":"reply","properties":{"a":1}}', _t(3)),
        ("t", 0, 5, "key", '{"properties":{"a":1}}', _t(4)),
        ("t", 0, 6, None, '{"event_type":"ready","properties":{"a":1', _t(5)),
    ])
    got = {r.offset: r.properties for r in E.ready_only(recs).collect()}
    assert got == {1: {"l": "x,y", "a": "4", "b": "1000", "c": "2.5", "d": "4.0", "e": "true", "f": None,
                       "g": '{"k":1}', "n": "1,2.5,4", "i": "-3"}, 2: {}}


def test_decode_flags(spark):
    # Made-up topic records for the test.
    recs = _records(spark, [
        ("t", 0, 1, "key", json.dumps({"kind": "control", "event_type": None, "message": "m",
                                       "properties": {"a": 1, "b": 2}, "source": {"source_uuid": "u"}}), _t(0)),
        ("t", 0, 2, "key", None, _t(1)),
        ("t", 0, 3, "key", '{"kind":"control"', _t(2)),
        ("t", 0, 4, "key", '[1,2]', _t(3)),
        ("t", 0, 5, "key", '{"kind":"log"}', _t(4)),
    ])
    got = {r.offset: (r.valid, r.kind, r.event_type, r.message, r.source_uuid, r.n_properties)
           for r in E.decode_events(recs).collect()}
    assert got == {1: (True, "control", None, "m", "u", 2), 2: (False, None, None, None, None, None),
                   3: (False, None, None, None, None, None), 4: (False, None, None, None, None, None),
                   5: (True, "log", None, None, None, 0)}
    bad = {r.offset: r.reason for r in E.bad_event_records(recs).collect()}
    assert bad == {2: "null_value", 3: "unparsable", 4: "unparsable"}


def _ready(path, stamp_minute, offset, partition=0, topic="c"):
    value = json.dumps({"kind": "control", "event_type": "ready", "message": path,
                        "properties": {"sp-message": path}})
    return (topic, partition, offset, "key", value, _t(stamp_minute))


def test_switches_never_move_backwards(spark):
    a = "/w/TICKERDATA-20240101-000000.parquet"
    b = "/w/TICKERDATA-20240102-000000.parquet"
    c = "/w/TICKERDATA-20240103-000000.parquet"
    # Made-up announcements: a late old snapshot, a redelivery and a non-snapshot path.
    rows = [_ready(b, 1, 1), _ready(a, 2, 2), _ready(c, 3, 3), _ready(c, 3, 3), _ready("/w/other", 4, 4),
            _ready(b, 0, 5, partition=1)]
    recs = _records(spark, rows)
    got = [(r.offset, r.location) for r in E.refresh_switches(recs).orderBy("offset").collect()]
    assert got == [(3, c), (5, b)]
    latest = E.latest_ready_snapshot(recs).first()
    assert (latest.location, latest.announcements) == (c, 1)


def test_late_records_match_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = []
    for partition in range(3):
        for offset in range(60):
            rows.append(("t", partition, offset, "key", "{}", _t(rng.randrange(0, 50))))
    rows.append(rows[5])
    recs = _records(spark, rows)
    got = {(r.partition, r.offset): r.lag_seconds for r in E.late_event_records(recs, block_size=7).collect()}
    want = {}
    for (_, p, o, _, _, ts) in set(rows):
        earlier = [r[5] for r in rows if r[1] == p and r[2] < o]
        if earlier and max(earlier) > ts:
            want[(p, o)] = int((max(earlier) - ts).total_seconds())
    assert got == want


def test_builders(spark):
    df = spark.createDataFrame([("p1", "A_1.txt"), ("p2", "B_2.zip")], "path string, name string")
    props = F.map_concat(F.create_map(F.lit("table"), F.substring_index("name", "_", 1)),
                         F.when(F.col("name").endswith("txt"), F.create_map(F.lit("sp-eventType"), F.lit("ready")))
                         .otherwise(E.empty_properties()))
    got = {r.path: (r.kind, r.event_type, r.properties) for r in E.control_events(df, F.col("path"), props).collect()}
    assert got == {"p1": ("control", "ready", {"table": "A", "sp-eventType": "ready"}),
                   "p2": ("control", None, {"table": "B"})}
    err = E.error_events(spark.createDataFrame([("m", None), (None, "c"), (None, None)], "m string, c string"),
                         F.col("m"), F.col("c"), "2024-06-30T12:00:00Z", "u").collect()
    assert [r.message for r in err] == ["m", "c", None]
    assert err[0].properties["sp-eventSchemaVersion"] == "4.0" and err[0].event_type == "reply"
    ready = E.ready_events(df, F.col("path"), "2024-06-30T12:00:00Z", "u").first()
    assert ready.properties == {"eventSchemaVersion": "4.0", "timestamp": "2024-06-30T12:00:00Z",
                                "sp-eventSourceUUID": "u", "sp-eventSeverity": "ok", "sp-eventType": "ready",
                                "sp-message": "p1"}


CASES = [
    ("decode_events", P.decoded_events_of, P.DECODE_EVENTS_SQL),
    ("bad_event_records", P.bad_event_records_of, P.BAD_EVENT_RECORDS_SQL),
    ("topic_redeliveries", P.topic_redeliveries_of, P.TOPIC_REDELIVERIES_SQL),
    ("late_event_records", P.late_event_records_of, P.LATE_EVENT_RECORDS_SQL),
    ("latest_ready_snapshot", P.latest_ready_snapshot_of, P.LATEST_READY_SNAPSHOT_SQL),
    ("refresh_on_ready", P.refresh_switches_of, P.REFRESH_ON_READY_SQL),
    ("read_topic", P.topic_records_read, P.READ_TOPIC_SQL),
    ("normalize_properties", P.normalized_properties_of, P.NORMALIZE_PROPERTIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert multiset(job(spark, base).collect()) == multiset(duck(base).sql(sql).fetchall())


@pytest.mark.parametrize("job", [P.decoded_events_of, P.ready_properties_of, P.normalized_properties_of,
                                 P.refresh_switches_of, P.late_event_records_of],
                         ids=["decode", "ready_only", "normalize", "refresh", "late"])
def test_event_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


MAP_CASES = [
    ("ready_only", P.ready_properties_of, P.READY_ONLY_SQL),
    ("control_events", P.control_events_of, P.CONTROL_EVENTS_SQL),
    ("data_events", P.data_events_of, P.DATA_EVENTS_SQL),
    ("ready_events", P.ready_events_of, P.READY_EVENTS_SQL),
    ("error_events", P.error_events_of, P.ERROR_EVENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MAP_CASES, ids=[c[0] for c in MAP_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_map_valued_events_against_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    # Map values compare as sorted key/value pairs: map key order is not part of the result.
    assert multiset(job(spark, base).collect()) == multiset(duck(base).sql(sql).fetchall())

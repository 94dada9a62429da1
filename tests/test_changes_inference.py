"""Symbol changes, unlisted quotes, types found from values, and builds that stop. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from secmaster import schemas
from secmaster.operators import extracts as X
from secmaster.operators import history as H
from secmaster.operators import quality as Q
from secmaster.plans import daily, extracts, quality
from tests.conftest import duck
from tests.helpers import multiset

LINES = "archive string, member string, line_no bigint, value string"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (quality.unlisted_quotes_of, quality.UNLISTED_QUOTES_SQL),
    (quality.ticker_symbol_changes_of, quality.TICKER_SYMBOL_CHANGES_SQL),
    (extracts.inferred_columns_of, extracts.INFERRED_COLUMNS_SQL)])
def test_against_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    got = multiset(query(spark, base).collect())
    assert got and got == multiset(duck(base).sql(sql).fetchall())


def test_symbol_changes_pass_over_days_without_the_quote(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [("f", day(1), 1, "A"), ("f", day(1), 1, "A"), ("f", day(2), 1, None), ("f", day(4), 1, "a"), ("f", day(5), 1, "a"),
            ("f", day(5), 1, "B"), ("f", day(6), 1, "a"), ("g", day(6), 1, "Z"), ("f", day(4), None, "C"), ("f", day(5), None, "D")]
    tickers = spark.createDataFrame(rows, "folder string, run_date date, QuoteID bigint, TickerSymbol string")
    got = [tuple(r)[2:] for r in H.symbol_changes(tickers, tickers).orderBy("run_date").collect()]
    assert got == [(day(4), day(1), ["A"], ["a"]), (day(5), day(4), ["a"], ["B", "a"]), (day(6), day(5), ["B", "a"], ["a"])]


def test_first_unmet_condition_is_the_reason(spark):
    org = spark.createDataFrame([(1, "Published", "act"), (2, "published", "INA"), (2, None, "ACT")],
                                "PreferredID bigint, AdminStatus string, OrganizationStatusCode string")
    inst = spark.createDataFrame([(10, 1, "ORD"), (11, 2, "ORD"), (12, 3, "ORD"), (12, None, "ORD"), (13, 1, "ord"), (None, 1, "ORD"), (11, 1, "PRF")],
                                 "PreferredID bigint, PrefIssuedByOrganizationID bigint, RCSAssetClass string")
    quotes = spark.createDataFrame([(i, i, None, "X") for i in (10, 11, 12, 13, 14)] + [(0, None, None, None)] * 2,
                                   "QuoteID bigint, PrefIsQuoteOfInstrumentID bigint, TickerSymbol string, MIC string")
    got = {r.QuoteID: r.reason for r in Q.unlisted_quotes(org, inst, quotes).collect()}
    assert got == {0: "no_instrument", 11: "inactive_issuer", 12: "no_issuer", 13: "not_ordinary", 14: "no_instrument"}


def test_types_come_from_all_values(spark):
    rows = ["A|^|B|^|C|^|D|^|E|!|", "0042|^|1.5|^|2024-02-29 10:00:00|^||^| 1|!|", "-7|^|2|^|2023-02-29 10:00:00|^||^|2|!|", "x|!|"]
    lines = spark.createDataFrame([("a.zip", "T_1.bcp", i, v) for i, v in enumerate(rows)], LINES)
    got = [(r.column_name, r.column_type, r.filled) for r in X.inferred_columns(lines).orderBy("position").collect()]
    assert got == [("A", "bigint", 2), ("B", "double", 2), ("C", "string", 2), ("D", "string", 0), ("E", "string", 2)]
    typed, bad = X.read_inferred(lines, "a.zip", "T_1.bcp")
    assert sorted(map(tuple, typed.collect()))[0] == (-7, 2.0, "2023-02-29 10:00:00", None, "2") and bad.count() == 1


def test_all_members_and_columns_are_loaded(spark):
    rows = [("a.zip", "T_20240101_1.bcp", 1, "X|!|1|!|"), ("b.zip", "T_20240102_1.bcp", 1, "Y|^|X|!|2|^|3|!|"), ("c.zip", "T_1.bcp", 1, "X|!|4|!|")]
    typed, _bad = X.load_all_extracts(spark.createDataFrame(rows, LINES))["T"]
    assert typed.columns == ["X", "Y"] and multiset(typed.collect()) == multiset([("1", None), ("3", "2"), ("4", None)])


def test_only_stopped_builds_give_errors(spark, tmp_path):
    names = [f"{t}_2024010{d}_0100.{e}" for t in schemas.CORE_TABLES for d in (1, 2, 3) for e in ("zip", "txt")]
    names.remove("EANQUOTE_20240102_0100.txt")
    names = [n for n in names if not n.startswith("EANINSTRUMENT_20240102")]
    listing = spark.createDataFrame([(f"/f/{n}", "/f", n, 1, dt.datetime(2024, 1, 1)) for n in names], schemas.LANDING_SCHEMA)
    stems = [n[:-4] for n in names if n.endswith("zip") and n != "EANQUOTE_20240103_0100.zip"]
    lines = spark.createDataFrame([(f"/f/{s}.zip", f"{s}.bcp", 1, "A|^|B|!|") for s in stems], LINES)
    events = daily.build_deliveries(spark, listing, lines, lines.select("archive", "member"), str(tmp_path / "out"), "2024-02-01 00:00:00",
                                    topic_path=str(tmp_path / "topics"))
    got = {(r.run_date.day, r.table_name, r.cause, r.kind) for r in events.collect()}
    assert got == {(2, "EANINSTRUMENT", "missing", "error"), (2, "EANQUOTE", "not_ready", "error"), (3, "EANQUOTE", "unreadable", "error")}
    assert spark.read.parquet(str(tmp_path / "topics")).count() == 3
    assert [r.run_date.day for r in daily.deliveries_done(spark, str(tmp_path / "out")).collect()] == [1]

"""The ticker table and its parts, on a hand-written case and against SQL over the test tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck
from helpers import multiset
from secmaster.operators import tickers as T
from secmaster.plans import tickers as P

UTC = dt.timezone.utc
OPEN = dt.datetime(9999, 12, 31, tzinfo=UTC)


def _golden(spark):
    # Made-up rows covering each filter, bound and fan-out rule.
    org = spark.createDataFrame([
        (1, 1, 100, "Published", "Act"), (2, 2, None, "PUBLISHED", "ACT"),
        (3, 2, None, "published", "act"), (4, 4, None, "Obsolete", "ACT"),
        (5, 5, None, "Published", "Inact"), (6, 6, None, "Published ", "ACT"),
        (7, None, None, "Published", "ACT"),
    ], "OrganizationID long, PreferredID long, MainQuoteId long, AdminStatus string, OrganizationStatusCode string")
    inst = spark.createDataFrame([
        (10, 10, 1, 100, "ORD"), (11, 11, 1, None, "ord"), (12, 12, 1, None, "ORD"),
        (20, 21, 2, 200, "ORD"), (40, 40, 4, None, "ORD"), (50, 50, 5, None, "ORD"),
        (60, 60, 6, None, "ORD"), (70, 70, None, None, "ORD"),
    ], "InstrumentID long, PreferredID long, PrefIssuedByOrganizationID long, MainQuoteId long, RCSAssetClass string")
    quotes = spark.createDataFrame([
        (100, 10, "AAA", "XAAA", "AC"), (101, 10, "AAB", "XBBB", "DC"), (102, 10, "AAC", "XCCC", "AC"),
        (103, 10, "AAD", "XDDD", "AC"), (104, 10, None, None, "AC"), (105, 10, "AAE", "XEEE", "AC"),
        (110, 11, "NO1", "XAAA", "AC"), (200, 21, "0005", "XAAA", "AC"), (201, 20, "NO2", "XAAA", "AC"),
        (400, 40, "NO3", "XAAA", "AC"), (500, 50, "NO4", "XAAA", "AC"), (600, 60, "NO5", "XAAA", "AC"),
        (700, 70, "NO6", "XAAA", "AC"),
    ], "QuoteID long, PrefIsQuoteOfInstrumentID long, TickerSymbol string, MIC string, AssetState string")
    t0, old = dt.datetime(2017, 10, 4, tzinfo=UTC), dt.datetime(2000, 1, 1, tzinfo=UTC)
    ident = spark.createDataFrame([
        (1, "XAAA", 320556, t0, OPEN), (2, "XBBB", 320556, old, OPEN), (1, "XCCC", 320556, old, t0),
        (1, "XDDD", 320556, old, None), (1, "XEEE", 1, old, OPEN), (1, None, 320556, old, OPEN),
    ], "IdentifierEntityID long, IdentifierValue string, IdentifierTypeID long, EffectiveFrom timestamp, "
       "EffectiveTo timestamp")
    names = spark.createDataFrame([
        (1, "Alpha", "Short Name"), (1, "Alpha Exchange", "Long Name"),
        (2, "Beta", "SHORT NAME"), (2, "Beta2", "short name"),
    ], "SourceID long, SourceName string, NameType string")
    return org, inst, quotes, ident, names


def test_golden_case(spark):
    org, inst, quotes, ident, names = _golden(spark)
    out = T.ticker_table(org, inst, quotes, ident, names, "2017-10-04 00:00:00")
    expected = [
        (1, 10, 100, "AAA", "XAAA", 100, 100, "AC", "Alpha"),
        (1, 10, 101, "AAB", "XBBB", 100, 100, "DC", "Beta"),
        (1, 10, 101, "AAB", "XBBB", 100, 100, "DC", "Beta2"),
        (1, 10, 102, "AAC", "XCCC", 100, 100, "AC", None),
        (1, 10, 103, "AAD", "XDDD", 100, 100, "AC", None),
        (1, 10, 104, None, None, 100, 100, "AC", None),
        (1, 10, 105, "AAE", "XEEE", 100, 100, "AC", None),
        (2, 20, 200, "0005", "XAAA", None, 200, "AC", "Alpha"),
        (3, 20, 200, "0005", "XAAA", None, 200, "AC", "Alpha"),
    ]
    assert multiset(out.collect()) == multiset(expected)
    assert out.columns == ["OrganizationID", "InstrumentID", "QuoteID", "TickerSymbol", "MIC", "OrgMainQuoteId",
                           "InstrumentMainQuoteId", "AssetState", "SourceName"]


def test_keyed_build_equals_separate_builds(spark):
    org, inst, quotes, ident, names = _golden(spark)
    from pyspark.sql import functions as F
    tagged = [df.withColumn("d", F.lit(1)).unionByName(df.withColumn("d", F.lit(2)))
              for df in (org, inst, quotes, ident, names)]
    as_of = F.when(F.col("d") == 1, F.lit(dt.datetime(2017, 10, 4, tzinfo=UTC))).otherwise(
        F.lit(dt.datetime(1990, 1, 1, tzinfo=UTC)))
    keyed = T.ticker_table(*tagged, as_of, keys=["d"])
    for d, when in ((1, "2017-10-04 00:00:00"), (2, "1990-01-01 00:00:00")):
        alone = T.ticker_table(org, inst, quotes, ident, names, when)
        assert multiset(keyed.filter(F.col("d") == d).drop("d").collect()) == multiset(alone.collect())


def test_market_broadcast_fallback_gives_same_rows(spark):
    org, inst, quotes, ident, names = _golden(spark)
    small = T.ticker_table(org, inst, quotes, ident, names, "2017-10-04 00:00:00")
    shuffled = T.ticker_table(org, inst, quotes, ident, names, "2017-10-04 00:00:00", max_broadcast_rows=0)
    assert multiset(small.collect()) == multiset(shuffled.collect())


CASES = [
    ("ticker_table", P.ticker_table_at, P.TICKER_TABLE_SQL),
    ("active_organizations", P.active_organizations_of, P.ACTIVE_ORGANIZATIONS_SQL),
    ("instruments_of_class", P.ordinary_instruments_of, P.INSTRUMENTS_OF_CLASS_SQL),
    ("identifiers_of_type", P.mic_identifiers_of, P.IDENTIFIERS_OF_TYPE_SQL),
    ("names_of_type", P.short_names_of, P.NAMES_OF_TYPE_SQL),
    ("effective_identifiers", P.effective_identifiers_at, P.EFFECTIVE_IDENTIFIERS_SQL),
    ("issuer_instruments", P.issuer_instruments_of, P.ISSUER_INSTRUMENTS_SQL),
    ("listing_columns", P.listing_columns_of, P.LISTINGS_SQL),
    ("market_names", P.market_names_at, P.MARKET_NAMES_SQL),
    ("with_market_name", P.with_market_name_at, P.WITH_MARKET_NAME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    got = job(spark, base).collect()
    want = duck(base).sql(sql).fetchall()
    assert multiset(got) == multiset(want)


def test_flagship_plan_prunes_and_pushes_filters(spark, small_dir):
    plan = P.ticker_table_at(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(RCSAssetClass), EqualTo(RCSAssetClass,ORD)" in plan


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_split_hot_keys_gives_same_rows(spark, request, folder):
    from secmaster.sources.tables import read_extract_tables
    t = read_extract_tables(spark, request.getfixturevalue(folder))
    args = (t["organization"], t["instrument"], t["quotes"], t["market_identifier"], t["source_name"],
            "2024-06-30 00:00:00")
    plain = T.ticker_table(*args)
    split = T.ticker_table(*args, hot_key_rows=3)
    plan = split._jdf.queryExecution().analyzed().toString()
    assert "_salt" in plan
    assert multiset(split.collect()) == multiset(plain.collect())

"""Incremental upkeep against full recomputation: the ticker table, its history, and names by day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.operators import history, incremental
from secmaster.operators.tickers import ticker_table_from
from secmaster.plans import quality
from secmaster.sources.tables import read_extract_tables, read_table
from tests.conftest import duck
from tests.helpers import multiset

AS_OF = "2024-06-30 00:00:00"


def altered(tables):
    """The same sources with rows inserted, repeated, changed and deleted in each of them."""
    quotes, names = tables["quotes"], tables["source_name"]
    return {
        "organization": tables["organization"].filter("OrganizationID % 7 <> 0"),
        "instrument": tables["instrument"].withColumn("RCSAssetClass", F.when(F.col("InstrumentID") % 5 == 0, "ORD").otherwise(F.col("RCSAssetClass"))),
        "quotes": quotes.filter("QuoteID % 11 <> 0").unionByName(quotes.filter("QuoteID % 13 = 0"))
        .withColumn("TickerSymbol", F.when(F.col("QuoteID") % 17 == 0, "NEW").otherwise(F.col("TickerSymbol"))),
        "market_identifier": tables["market_identifier"].filter("IdentifierEntityID % 6 <> 0"),
        "source_name": names.withColumn("SourceName", F.when(F.col("SourceID") % 4 == 0, "Renamed").otherwise(F.col("SourceName"))),
    }


def test_updated_ticker_table_equals_a_rebuild(spark, small_dir, tmp_path):
    old = read_extract_tables(spark, small_dir)
    new = altered(old)
    ticker_table_from(old, AS_OF).write.parquet(f"{tmp_path}/stored")
    incremental.ticker_changes(old, new, AS_OF).write.parquet(f"{tmp_path}/changes")
    changes = spark.read.parquet(f"{tmp_path}/changes")
    updated = incremental.apply_changes(spark.read.parquet(f"{tmp_path}/stored"), changes)
    assert changes.where("_w > 0").count() and changes.where("_w < 0").count()
    assert multiset(updated.collect()) == multiset(ticker_table_from(new, AS_OF).collect())
    assert incremental.ticker_changes(new, new, AS_OF).isEmpty()


def test_history_merged_day_by_day_equals_the_full_one(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 5, 6, 9)]
    present = {"A": [2, 3, 9], "B": [2, 5], "C": [9], "D": [2, 3, 9]}  # no rows on the 6th

    def row(symbol, day):
        return ("f", dt.date(2024, 1, day), 1, 2, 3, symbol, None, None, 6, "AC", "Market")

    schema = "folder string, run_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TICKER_SCHEMA.fields)
    rows = spark.createDataFrame([row(s, d) for s, held in present.items() for d in held for _ in (1, 2)], schema)
    runs = spark.createDataFrame([("f", d) for d in days], "folder string, run_date date")
    full = history.ticker_history(rows, deliveries=runs)
    merged = history.ticker_history(rows.filter(F.col("run_date") == days[0]), deliveries=runs.filter(F.col("run_date") == days[0]))
    for day in days[1:]:
        today = F.col("run_date") == day
        step = history.merge_day(merged, runs.filter(today), rows.filter(today))
        merged = spark.createDataFrame(step.collect(), step.schema)
    assert multiset(merged.collect()) == multiset(full.collect())
    ends = {(r.TickerSymbol, r.valid_from.day): r.valid_to and r.valid_to.day for r in full.collect()}
    assert ends == {("A", 2): 5, ("A", 9): None, ("B", 2): 3, ("B", 5): 6, ("C", 9): None, ("D", 2): 5, ("D", 9): None}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_restated_market_names(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = quality.restated_tickers_of(spark, folder)
    assert multiset(got.collect()) == multiset(duck(folder).sql(quality.RESTATE_MARKET_NAMES_SQL).fetchall())
    listed = [c for c in got.columns if c != "SourceName"]
    before = read_table(spark, folder, "snapshot_tickers").select(*listed).distinct()
    assert multiset(before.collect()) == multiset(got.select(*listed).distinct().collect())


def test_symbols_are_looked_up_in_the_snapshot_in_force(spark):
    runs = spark.createDataFrame([("f", dt.date(2024, 1, d)) for d in (2, 5, 8)], "folder string, run_date date")
    tickers = spark.createDataFrame([("f", dt.date(2024, 1, 2), "X", "M", 1), ("f", dt.date(2024, 1, 2), "X", "M", 1), ("f", dt.date(2024, 1, 8), "X", "M", 3),
                                     ("f", dt.date(2024, 1, 8), "X", "M", 2), ("f", dt.date(2024, 1, 8), "x", "M", 9)],
                                    "folder string, run_date date, TickerSymbol string, MIC string, QuoteID long")
    seen = spark.createDataFrame([("f", "X", "M", dt.date(2024, 1, d)) for d in (1, 2, 4, 5, 20)], "folder string, TickerSymbol string, MIC string, day date")
    got = {r.day.day: (r.snapshot_date and r.snapshot_date.day, r.quotes) for r in history.match_dated_symbols(seen, runs, tickers).collect()}
    assert got == {1: (None, []), 2: (2, [1]), 4: (2, [1]), 5: (5, []), 20: (8, [2, 3])}

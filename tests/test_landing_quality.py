"""Delivery rules on a hand-made landing folder, quality checks and resolution, and SQL over the test tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck
from helpers import multiset
from secmaster.operators import landing as L
from secmaster.operators import resolution as R
from secmaster.plans import landing as PL
from secmaster.plans import quality as PQ

UTC = dt.timezone.utc


def _listing(spark, names):
    when = dt.datetime(2017, 10, 4, 7, tzinfo=UTC)
    return spark.createDataFrame([(f"/in/{n}", "/in", n, 0 if n.endswith("txt") else 10, when) for n in names],
                                 "path string, folder string, name string, size long, modified timestamp")


FOLDER = ["A_20171004_0600.zip", "A_20171004_0600.txt", "B_20171004_0600.zip", "C_20171004_0600.txt",
          "D_20171003_0600.zip", "D_20171003_0600.txt", "E_20171004_0900.zip", "E_20171004_0600.zip",
          "E_20171004_0900.txt", "FX_20171004_0600.zip", "FX_20171004_0600.txt"]
TABLES = ["A", "B", "C", "D", "E", "F"]


def test_ready_and_missing(spark):
    listing = _listing(spark, FOLDER)
    ready = {r.table_name: r.archive for r in L.ready_archives(listing, "2017-10-04", TABLES).collect()}
    assert ready == {"A": "A_20171004_0600.zip", "E": "E_20171004_0600.zip"}
    missing = {r.table_name: r.other_files for r in L.missing_deliveries(listing, "2017-10-04", TABLES).collect()}
    assert missing == {"D": ["D_20171003_0600.txt", "D_20171003_0600.zip"], "F": []}
    assert L.select_daily_files(listing, "2017-10-04", []).count() == 0


def test_completeness_statuses(spark):
    listing = _listing(spark, FOLDER)
    got = {(r.run_date.isoformat(), r.table_name): r.status
           for r in L.delivery_completeness(listing, ["A", "B", "C", "D"]).collect()}
    assert got[("2017-10-04", "A")] == "ready" and got[("2017-10-04", "B")] == "not_ready"
    assert got[("2017-10-04", "C")] == "not_ready" and got[("2017-10-04", "D")] == "missing"
    assert got[("2017-10-03", "D")] == "ready"


def _walk(links, start):
    """Plain walk of PreferredID links, one step at a time."""
    seen, y, hops = {start}, start, 0
    while True:
        prefs = {p for p in links.get(y, []) if p is not None}
        if y not in links or not prefs:
            return None, None, "broken"
        if len(prefs) > 1:
            return None, None, "ambiguous"
        p = prefs.pop()
        if p == y:
            return y, hops, "root" if hops == 0 else "resolved"
        if p in seen:
            return None, None, "cycle"
        seen.add(p)
        y, hops = p, hops + 1


def test_resolution_matches_walk(spark):
    import random
    rng = random.Random(3)
    rows = [(i, i) for i in range(0, 20)]
    rows += [(i, i - 1) for i in range(20, 60)]
    rows += [(60, 61), (61, 62), (62, 60), (63, 60), (64, None), (65, 999), (66, 1), (66, 2), (67, 66)]
    rows += [(i, rng.choice([i, rng.randrange(0, 70)])) for i in range(70, 120)]
    rows += rows[:5] + [(None, 3)]
    df = spark.createDataFrame(rows, "OrganizationID long, PreferredID long")
    links = {}
    for i, p in rows:
        if i is not None:
            links.setdefault(i, []).append(p)
    got = {r.OrganizationID: (r.root_id, r.hops, r.status)
           for r in R.preferred_resolution(df, "OrganizationID").collect()}
    assert got == {i: _walk(links, i) for i in links}


LANDING = [
    ("select_daily_files", PL.select_daily_files_on, PL.SELECT_DAILY_FILES_SQL),
    ("ready_archives", PL.ready_archives_on, PL.READY_ARCHIVES_SQL),
    ("missing_deliveries", PL.missing_deliveries_on, PL.MISSING_DELIVERIES_SQL),
    ("delivery_completeness", PL.delivery_completeness_of, PL.DELIVERY_COMPLETENESS_SQL),
    ("delivery_latency", PL.delivery_latency_of, PL.DELIVERY_LATENCY_SQL),
    ("late_files", PL.late_files_of, PL.LATE_FILES_SQL),
    ("latest_ready_delivery", PL.latest_ready_delivery_of, PL.LATEST_READY_DELIVERY_SQL),
    ("landing_volume", PL.landing_volume_of, PL.LANDING_VOLUME_SQL),
]

QUALITY = [
    ("orphan_quotes", PQ.orphan_quotes_of, PQ.ORPHAN_QUOTES_SQL),
    ("orphan_instruments", PQ.orphan_instruments_of, PQ.ORPHAN_INSTRUMENTS_SQL),
    ("unmatched_mics", PQ.unmatched_mics_at, PQ.UNMATCHED_MICS_SQL),
    ("mic_name_conflicts", PQ.mic_name_conflicts_at, PQ.MIC_NAME_CONFLICTS_SQL),
    ("ticker_fanout", PQ.ticker_fanout_at, PQ.TICKER_FANOUT_SQL),
    ("duplicate_extract_rows", PQ.duplicate_extract_rows_of, PQ.DUPLICATE_EXTRACT_ROWS_SQL),
    ("tickers_per_market", PQ.tickers_per_market_at, PQ.TICKERS_PER_MARKET_SQL),
    ("ticker_symbol_collisions", PQ.ticker_symbol_collisions_at, PQ.TICKER_SYMBOL_COLLISIONS_SQL),
    ("main_quote_check", PQ.main_quote_check_of, PQ.MAIN_QUOTE_CHECK_SQL),
    ("top_issuers_by_listings", PQ.top_issuers_by_listings_at, PQ.TOP_ISSUERS_BY_LISTINGS_SQL),
    ("market_name_history", PQ.market_name_history_of, PQ.MARKET_NAME_HISTORY_SQL),
    ("ticker_changes_between", PQ.ticker_changes_between_of, PQ.TICKER_CHANGES_BETWEEN_SQL),
    ("organization_preferred_resolution", PQ.organization_resolution_of, PQ.ORGANIZATION_PREFERRED_RESOLUTION_SQL),
    ("instrument_preferred_resolution", PQ.instrument_resolution_of, PQ.INSTRUMENT_PREFERRED_RESOLUTION_SQL),
    ("snapshot_retention", PQ.snapshot_retention_of, PQ.SNAPSHOT_RETENTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", LANDING + QUALITY, ids=[c[0] for c in LANDING + QUALITY])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert multiset(job(spark, base).collect()) == multiset(duck(base).sql(sql).fetchall())


def test_approximate_statistics_within_bounds(spark, odd_dir):
    con = duck(odd_dir)
    exact = dict(con.sql("SELECT MIC, count(DISTINCT TickerSymbol) FROM quotes WHERE MIC IS NOT NULL "
                         "GROUP BY MIC").fetchall())
    approx = {r.MIC: r.approx_tickers for r in PQ.approx_distinct_tickers_per_market_of(spark, odd_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    counts = sorted(c for (c,) in con.sql("SELECT count(*) FROM quotes WHERE PrefIsQuoteOfInstrumentID IS NOT NULL "
                                          "GROUP BY PrefIsQuoteOfInstrumentID").fetchall())
    q = PQ.quote_count_quantiles_of(spark, odd_dir).first()
    assert q.instruments == len(counts) and q.max_quotes == counts[-1]
    n = len(counts)
    for p, est in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i for i, c in enumerate(counts) if c == est]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("name,job,sql", [LANDING[5], LANDING[4], QUALITY[11]], ids=["late_files", "latency", "diff"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, name, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = job(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert multiset(got) == multiset(duck(small_dir).sql(sql).fetchall())


def test_history_intervals_match_brute_force(spark):
    from secmaster import schemas
    from secmaster.operators import history as H
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 5, 8)]
    # Made-up daily ticker rows: one row always present, one with a gap, one leaving, one arriving.
    base = [1, 10, 100, "AAA", "XAAA", None, None, "AC", "Alpha"]
    gap = [2, 20, 200, "BBB", None, 5, 6, "DC", None]
    leaves = [3, 30, 300, "CCC", "XCCC", None, None, None, None]
    arrives = [4, 40, 400, "DDD", "XDDD", None, None, "AC", "Delta"]
    present = {0: [base, gap, leaves], 1: [base, leaves, leaves], 2: [base, gap], 3: [base, gap, arrives],
               4: [base, arrives]}
    rows = [("f", days[i], *r) for i, rs in present.items() for r in rs]
    schema = ", ".join(["folder string", "run_date date"] + [f"{f.name} {f.dataType.simpleString()}"
                                                            for f in schemas.TICKER_SCHEMA.fields])
    got = {(r.QuoteID, r.valid_from, r.valid_to, r.snapshots)
           for r in H.ticker_history(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(100, days[0], None, 5), (200, days[0], days[1], 1), (200, days[2], days[4], 2),
                   (300, days[0], days[2], 2), (400, days[3], None, 2)}


def test_retention_plan(spark):
    from secmaster.operators import history as H
    t = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 6)]
    ann = spark.createDataFrame([(f"/w/TICKERDATA-2024010{d + 1}-000000.parquet", t[d]) for d in range(5)]
                                + [("/w/TICKERDATA-20240101-000000.parquet", t[0])],
                                "location string, snapshot_time timestamp")
    got = {r.location[-23:-15]: r.action
           for r in H.retention_plan(ann, "/w/TICKERDATA-20240102-000000.parquet", keep_newest=2).collect()}
    assert got == {"20240101": "remove", "20240102": "keep_live", "20240103": "remove",
                   "20240104": "keep_recent", "20240105": "keep_recent"}


def test_command_line_report(spark, small_dir, tmp_path):
    from secmaster import cli
    out = str(tmp_path / "volume")
    assert cli.main(["report", "landing_volume", "--tables", small_dir, "--out", out]) == 0
    assert multiset(spark.read.parquet(out).collect()) == multiset(duck(small_dir).sql(PL.LANDING_VOLUME_SQL).fetchall())
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["report", "no_such_report", "--tables", small_dir, "--out", out])

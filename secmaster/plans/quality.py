"""Jobs that check and summarise the extract tables and the ticker table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secmaster.operators import history as H
from secmaster.operators import quality as Q
from secmaster.operators import resolution as R
from secmaster.operators import tickers as T
from secmaster.plans.events import READY_ANNOUNCEMENTS_SQL
from secmaster.plans.tickers import DEFAULT_AS_OF, market_names_sql, ticker_table_sql
from secmaster.session import reliable_checkpoint, scratch_dir
from secmaster.sources.tables import read_extract_tables, read_table

# The earlier instant of the default comparison window.
DEFAULT_COMPARE_FROM = "2023-06-30 00:00:00"

_TICKERS = ticker_table_sql()
_MARKETS = market_names_sql()

ORPHAN_QUOTES_SQL = """
WITH p AS (SELECT DISTINCT QuoteID, PrefIsQuoteOfInstrumentID AS r FROM quotes)
SELECT QuoteID, r AS PrefIsQuoteOfInstrumentID,
       CASE WHEN r IS NULL THEN 'null_ref'
            WHEN EXISTS (SELECT 1 FROM instrument i WHERE i.InstrumentID = p.r) THEN 'non_preferred'
            ELSE 'unknown' END AS reason
FROM p WHERE r IS NULL OR NOT EXISTS (SELECT 1 FROM instrument i WHERE i.PreferredID = p.r)
"""

ORPHAN_INSTRUMENTS_SQL = """
WITH p AS (SELECT DISTINCT InstrumentID, PrefIssuedByOrganizationID AS r FROM instrument)
SELECT InstrumentID, r AS PrefIssuedByOrganizationID,
       CASE WHEN r IS NULL THEN 'null_ref'
            WHEN EXISTS (SELECT 1 FROM organization o WHERE o.OrganizationID = p.r) THEN 'non_preferred'
            ELSE 'unknown' END AS reason
FROM p WHERE r IS NULL OR NOT EXISTS (SELECT 1 FROM organization o WHERE o.PreferredID = p.r)
"""

UNMATCHED_MICS_SQL = f"""
WITH m AS ({_MARKETS})
SELECT MIC, count(*) AS n_quotes FROM quotes q
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.IdentifierValue = q.MIC) GROUP BY MIC
"""

MIC_NAME_CONFLICTS_SQL = f"""
WITH m AS ({_MARKETS})
SELECT IdentifierValue, count(*) AS n_pairs,
       list_sort(coalesce(list(DISTINCT SourceName) FILTER (WHERE SourceName IS NOT NULL), [])) AS names
FROM m WHERE IdentifierValue IS NOT NULL GROUP BY IdentifierValue HAVING count(*) > 1
"""

TICKER_FANOUT_SQL = f"""
WITH t AS ({_TICKERS})
SELECT QuoteID, count(*) AS n_rows, count(DISTINCT OrganizationID) AS n_organizations
FROM t WHERE QuoteID IS NOT NULL GROUP BY QuoteID HAVING count(*) > 1
"""

DUPLICATE_EXTRACT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated FROM {t}"
    for t in Q.EXTRACT_TABLES)

TICKERS_PER_MARKET_SQL = f"""
WITH t AS ({_TICKERS})
SELECT MIC, SourceName, count(*) AS n_rows, count(DISTINCT QuoteID) AS n_quotes,
       count(DISTINCT InstrumentID) AS n_instruments
FROM t GROUP BY MIC, SourceName
"""

TICKER_SYMBOL_COLLISIONS_SQL = f"""
WITH t AS ({_TICKERS})
SELECT TickerSymbol, MIC, list_sort(list(DISTINCT InstrumentID)) AS instruments FROM t
WHERE TickerSymbol IS NOT NULL AND MIC IS NOT NULL AND InstrumentID IS NOT NULL
GROUP BY TickerSymbol, MIC HAVING count(DISTINCT InstrumentID) > 1
"""

MAIN_QUOTE_CHECK_SQL = """
WITH i AS (SELECT DISTINCT InstrumentID, PreferredID, MainQuoteId FROM instrument WHERE MainQuoteId IS NOT NULL)
SELECT InstrumentID, PreferredID, MainQuoteId,
       CASE WHEN NOT EXISTS (SELECT 1 FROM quotes q WHERE q.QuoteID = i.MainQuoteId) THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM quotes q WHERE q.QuoteID = i.MainQuoteId
                         AND q.PrefIsQuoteOfInstrumentID = i.PreferredID) THEN 'ok'
            ELSE 'other_instrument' END AS status
FROM i
"""

TOP_ISSUERS_BY_LISTINGS_SQL = f"""
WITH t AS ({_TICKERS}),
o AS (SELECT OrganizationID, count(*) AS n_rows, count(DISTINCT QuoteID) AS n_quotes
      FROM t WHERE OrganizationID IS NOT NULL GROUP BY OrganizationID)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, OrganizationID) AS INTEGER) AS rank,
       OrganizationID, n_rows, n_quotes
FROM o ORDER BY n_rows DESC, OrganizationID LIMIT 20
"""

MARKET_NAME_HISTORY_SQL = """
SELECT m.IdentifierValue, m.IdentifierEntityID, m.EffectiveFrom, m.EffectiveTo, n.SourceName
FROM market_identifier m JOIN source_name n ON n.SourceID = m.IdentifierEntityID
WHERE m.IdentifierTypeID = 320556
  AND translate(n.NameType, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'SHORT NAME'
"""

_NINE = ("OrganizationID, InstrumentID, QuoteID, TickerSymbol, MIC, OrgMainQuoteId, "
         "InstrumentMainQuoteId, AssetState, SourceName")

TICKER_CHANGES_BETWEEN_SQL = f"""
WITH a AS ({ticker_table_sql(DEFAULT_COMPARE_FROM)}), b AS ({_TICKERS}),
u AS (SELECT *, -1 AS w FROM a UNION ALL SELECT *, 1 AS w FROM b)
SELECT {_NINE}, CASE WHEN sum(w) > 0 THEN 'added' ELSE 'removed' END AS change,
       CAST(abs(sum(w)) AS BIGINT) AS n
FROM u GROUP BY {_NINE} HAVING sum(w) <> 0
"""


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_extract_tables(spark, base_dir)


def _tickers(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    return T.ticker_table_from(_tables(spark, base_dir), as_of)


def orphan_quotes_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes whose instrument reference matches no PreferredID, with the reason."""
    t = _tables(spark, base_dir)
    return Q.orphan_quotes(t["instrument"], t["quotes"])


def orphan_instruments_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruments whose issuer reference matches no organization PreferredID, with the reason."""
    t = _tables(spark, base_dir)
    return Q.orphan_instruments(t["organization"], t["instrument"])


def unmatched_mics_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quote MICs without a market short name at ``as_of``, with quote counts."""
    t = _tables(spark, base_dir)
    return Q.unmatched_mics(t["quotes"], t["market_identifier"], t["source_name"], as_of)


def mic_name_conflicts_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """MICs with several short names at ``as_of``."""
    t = _tables(spark, base_dir)
    return Q.mic_name_conflicts(t["market_identifier"], t["source_name"], as_of)


def ticker_fanout_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quotes appearing in more than one ticker row at ``as_of``."""
    return Q.ticker_fanout(_tickers(spark, base_dir, as_of))


def duplicate_extract_rows_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats of each of the five extract tables."""
    return Q.duplicate_extract_rows(_tables(spark, base_dir))


def tickers_per_market_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ticker rows, quotes and instruments per market code and short name at ``as_of``."""
    return Q.tickers_per_market(_tickers(spark, base_dir, as_of))


def ticker_symbol_collisions_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ticker symbols naming more than one instrument on one market at ``as_of``."""
    return Q.ticker_symbol_collisions(_tickers(spark, base_dir, as_of))


def main_quote_check_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each instrument's main quote exists and quotes that instrument."""
    t = _tables(spark, base_dir)
    return Q.main_quote_check(t["instrument"], t["quotes"])


def top_issuers_by_listings_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` organizations with the most ticker rows at ``as_of``."""
    return Q.top_issuers_by_listings(_tickers(spark, base_dir, as_of), k)


def approx_distinct_tickers_per_market_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ticker symbols per market code."""
    return Q.approx_distinct_tickers_per_market(read_table(spark, base_dir, "quotes"))


def quote_count_quantiles_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, maximum and approximate quantiles of quote rows per referenced instrument."""
    return Q.quote_count_quantiles(read_table(spark, base_dir, "quotes"))


def market_name_history_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every validity interval of each MIC with its short names."""
    t = _tables(spark, base_dir)
    return H.market_name_history(t["market_identifier"], t["source_name"])


def ticker_changes_between_of(spark: SparkSession, base_dir: str, a=DEFAULT_COMPARE_FROM,
                              b=DEFAULT_AS_OF) -> DataFrame:
    """Ticker rows whose multiplicity differs between instants ``a`` and ``b``."""
    t = _tables(spark, base_dir)
    return H.ticker_changes_between(t, a, b)


def organization_resolution_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final preferred organization of every organization."""
    return R.preferred_resolution(read_table(spark, base_dir, "organization"), "OrganizationID")


def instrument_resolution_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final preferred instrument of every instrument."""
    return R.preferred_resolution(read_table(spark, base_dir, "instrument"), "InstrumentID")


def preferred_resolution_sql(table: str, id_col: str) -> str:
    """SQL walking PreferredID links one step per recursion, for the given table."""
    step_status = ("CASE WHEN n.id IS NULL OR n.k = 0 THEN 'broken' WHEN n.k > 1 THEN 'ambiguous' "
                   "WHEN n.p = w.cur THEN 'stop' WHEN list_contains(w.visited, n.p) THEN 'cycle' END")
    return f"""
WITH RECURSIVE n AS (
  SELECT {id_col} AS id, count(DISTINCT PreferredID) AS k, max(PreferredID) AS p
  FROM {table} WHERE {id_col} IS NOT NULL GROUP BY 1),
walk(start, cur, hops, visited, status) AS (
  SELECT id, id, 0, [id], CAST(NULL AS VARCHAR) FROM n
  UNION ALL
  SELECT w.start,
         CASE WHEN {step_status} IS NULL THEN n.p ELSE w.cur END,
         CASE WHEN {step_status} IS NULL THEN w.hops + 1 ELSE w.hops END,
         list_append(w.visited, n.p), {step_status}
  FROM walk w LEFT JOIN n ON n.id = w.cur WHERE w.status IS NULL)
SELECT start AS {id_col}, CASE WHEN status = 'stop' THEN cur END AS root_id,
       CAST(CASE WHEN status = 'stop' THEN hops END AS INTEGER) AS hops,
       CASE WHEN status = 'stop' THEN CASE WHEN hops = 0 THEN 'root' ELSE 'resolved' END ELSE status END AS status
FROM walk WHERE status IS NOT NULL
"""


ORGANIZATION_PREFERRED_RESOLUTION_SQL = preferred_resolution_sql("organization", "OrganizationID")
INSTRUMENT_PREFERRED_RESOLUTION_SQL = preferred_resolution_sql("instrument", "InstrumentID")


def ticker_history_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of ticker rows over every complete delivery of the listing."""
    from secmaster.plans import daily
    listing, lines = read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "extract_lines")
    members = reliable_checkpoint(daily.complete_deliveries(listing, lines))
    tables, _quarantined = daily.parse_deliveries(lines, members)
    return H.ticker_history(daily.build_tickers(tables), deliveries=members)


def snapshot_retention_of(spark: SparkSession, base_dir: str, keep_newest: int = 5) -> DataFrame:
    """Retention decision for every announced snapshot: the live one and the newest stay."""
    from secmaster.operators import events as E
    records = read_table(spark, base_dir, "topic_records")
    live = E.latest_ready_snapshot(records).first()
    ann = E.distinct_records(E.ready_announcements(records))
    return H.retention_plan(ann, live["location"] if live else None, keep_newest)


SNAPSHOT_RETENTION_SQL = f"""
WITH a AS ({READY_ANNOUNCEMENTS_SQL}),
p AS (SELECT location, max(snapshot_time) AS snapshot_time FROM a WHERE snapshot_time IS NOT NULL GROUP BY location),
r AS (SELECT *, row_number() OVER (ORDER BY snapshot_time DESC, location DESC) AS rk FROM p)
SELECT location, snapshot_time,
       CASE WHEN rk = 1 THEN 'keep_live' WHEN rk <= 5 THEN 'keep_recent' ELSE 'remove' END AS action
FROM r
"""


def unlisted_quotes_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes that are absent from the ticker table, with the condition that keeps each out."""
    t = _tables(spark, base_dir)
    return Q.unlisted_quotes(t["organization"], t["instrument"], t["quotes"])


UNLISTED_QUOTES_SQL = """
WITH o AS (
  SELECT PreferredID AS k, bool_or(coalesce(
           translate(AdminStatus, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'PUBLISHED'
           AND translate(OrganizationStatusCode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'ACT', false)) AS active
  FROM organization WHERE PreferredID IS NOT NULL GROUP BY ALL),
i AS (
  SELECT PreferredID AS k, count(*) FILTER (RCSAssetClass = 'ORD') AS ordinary,
         count(o.k) FILTER (RCSAssetClass = 'ORD') AS issuers, coalesce(bool_or(o.active AND RCSAssetClass = 'ORD'), false) AS listed
  FROM instrument LEFT JOIN o ON o.k = PrefIssuedByOrganizationID GROUP BY ALL)
SELECT DISTINCT QuoteID, PrefIsQuoteOfInstrumentID, TickerSymbol, MIC,
       CASE WHEN i.k IS NULL THEN 'no_instrument' WHEN ordinary = 0 THEN 'not_ordinary'
            WHEN issuers = 0 THEN 'no_issuer' ELSE 'inactive_issuer' END AS reason
FROM quotes LEFT JOIN i ON i.k = PrefIsQuoteOfInstrumentID WHERE NOT coalesce(listed, false)
"""


def ticker_symbol_changes_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of quotes' ticker symbols from one daily snapshot to the next."""
    return H.symbol_changes(read_table(spark, base_dir, "snapshot_runs"), read_table(spark, base_dir, "snapshot_tickers"))


TICKER_SYMBOL_CHANGES_SQL = """
WITH s AS (
  SELECT folder, QuoteID, run_date, list_sort(list(DISTINCT TickerSymbol)) AS new_symbols
  FROM snapshot_tickers WHERE QuoteID IS NOT NULL AND TickerSymbol IS NOT NULL GROUP BY ALL),
p AS (
  SELECT *, lag(run_date) OVER w AS previous_date, lag(new_symbols) OVER w AS old_symbols
  FROM s WINDOW w AS (PARTITION BY folder, QuoteID ORDER BY run_date))
SELECT folder, QuoteID, run_date, previous_date, old_symbols, new_symbols FROM p WHERE old_symbols <> new_symbols
"""


def restated_tickers_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all stored snapshots anew with corrected market names, keep the old ones, and read the new ones back."""
    out = scratch_dir(spark, "restated")
    restated = H.restate_market_names(read_table(spark, base_dir, "snapshot_tickers"), read_table(spark, base_dir, "market_identifier"),
                                      read_table(spark, base_dir, "source_name"))
    restated.write.partitionBy("folder", "run_date").parquet(out)
    return spark.read.schema(restated.schema).parquet(out).select(*restated.columns)


RESTATE_MARKET_NAMES_SQL = """
WITH l AS (SELECT DISTINCT * EXCLUDE (SourceName) FROM snapshot_tickers),
m AS (SELECT DISTINCT d.run_date, i.IdentifierValue, n.SourceName
      FROM (SELECT DISTINCT run_date FROM snapshot_tickers) d
      JOIN market_identifier i ON i.EffectiveFrom <= timezone('UTC', CAST(d.run_date AS TIMESTAMP) + INTERVAL 12 HOUR)
                              AND timezone('UTC', CAST(d.run_date AS TIMESTAMP) + INTERVAL 12 HOUR) < i.EffectiveTo
      JOIN source_name n ON n.SourceID = i.IdentifierEntityID
      WHERE i.IdentifierTypeID = 320556
        AND translate(n.NameType, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'SHORT NAME')
SELECT l.folder, l.run_date, OrganizationID, InstrumentID, QuoteID, TickerSymbol, MIC, OrgMainQuoteId, InstrumentMainQuoteId, AssetState, m.SourceName
FROM l LEFT JOIN m ON m.run_date = l.run_date AND m.IdentifierValue = l.MIC
"""

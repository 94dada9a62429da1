"""Jobs over a data folder that build the ticker table and its parts.

Each job reads the five extract tables of ``base_dir`` and applies the
operators of :mod:`secmaster.operators.tickers`. The SQL constants state the
same results for an independent engine over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secmaster.operators import tickers as T
from secmaster.sources.tables import read_extract_tables, read_table

# Reporting instant used when a caller gives none.
DEFAULT_AS_OF = "2024-06-30 00:00:00"

_UP = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

ACTIVE_ORGANIZATIONS_SQL = f"""
SELECT * FROM organization
WHERE translate(AdminStatus, {_UP}) = 'PUBLISHED'
  AND translate(OrganizationStatusCode, {_UP}) = 'ACT'
"""

INSTRUMENTS_OF_CLASS_SQL = "SELECT * FROM instrument WHERE RCSAssetClass = 'ORD'"

IDENTIFIERS_OF_TYPE_SQL = "SELECT * FROM market_identifier WHERE IdentifierTypeID = 320556"

NAMES_OF_TYPE_SQL = f"SELECT * FROM source_name WHERE translate(NameType, {_UP}) = 'SHORT NAME'"

EFFECTIVE_IDENTIFIERS_SQL = """
SELECT * FROM market_identifier
WHERE EffectiveFrom <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  AND TIMESTAMPTZ '2024-06-30 00:00:00+00' < EffectiveTo
"""

ISSUER_INSTRUMENTS_SQL = f"""
SELECT o.OrganizationID, o.PreferredID AS OrgPreferredID, o.MainQuoteId AS OrgMainQuoteId,
       i.InstrumentID, i.PreferredID AS InstrumentPreferredID, i.MainQuoteId AS InstrumentMainQuoteId
FROM organization o JOIN instrument i ON i.PrefIssuedByOrganizationID = o.PreferredID
WHERE translate(o.AdminStatus, {_UP}) = 'PUBLISHED'
  AND translate(o.OrganizationStatusCode, {_UP}) = 'ACT' AND i.RCSAssetClass = 'ORD'
"""

LISTINGS_SQL = f"""
SELECT o.OrganizationID, i.InstrumentID, q.QuoteID, q.TickerSymbol, q.MIC AS IdentifierValue,
       o.MainQuoteId AS OrgMainQuoteId, i.MainQuoteId AS InstrumentMainQuoteId, q.AssetState
FROM organization o
JOIN instrument i ON i.PrefIssuedByOrganizationID = o.PreferredID
JOIN quotes q ON q.PrefIsQuoteOfInstrumentID = i.PreferredID
WHERE translate(o.AdminStatus, {_UP}) = 'PUBLISHED'
  AND translate(o.OrganizationStatusCode, {_UP}) = 'ACT' AND i.RCSAssetClass = 'ORD'
"""

def market_names_sql(as_of: str = DEFAULT_AS_OF) -> str:
    """SQL of the market short names valid at ``as_of`` (UTC)."""
    return f"""
SELECT m.IdentifierValue, n.SourceName
FROM market_identifier m JOIN source_name n ON n.SourceID = m.IdentifierEntityID
WHERE m.IdentifierTypeID = 320556 AND translate(n.NameType, {_UP}) = 'SHORT NAME'
  AND m.EffectiveFrom <= TIMESTAMPTZ '{as_of}+00'
  AND TIMESTAMPTZ '{as_of}+00' < m.EffectiveTo
"""


def ticker_table_sql(as_of: str = DEFAULT_AS_OF) -> str:
    """SQL of the ticker table at ``as_of`` (UTC)."""
    return f"""
WITH market AS ({market_names_sql(as_of)})
SELECT o.OrganizationID, i.InstrumentID, q.QuoteID, q.TickerSymbol, q.MIC,
       o.MainQuoteId AS OrgMainQuoteId, i.MainQuoteId AS InstrumentMainQuoteId,
       q.AssetState, market.SourceName
FROM organization o
JOIN instrument i ON i.PrefIssuedByOrganizationID = o.PreferredID
JOIN quotes q ON q.PrefIsQuoteOfInstrumentID = i.PreferredID
LEFT JOIN market ON market.IdentifierValue = q.MIC
WHERE i.RCSAssetClass = 'ORD'
  AND translate(o.AdminStatus, {_UP}) = 'PUBLISHED'
  AND translate(o.OrganizationStatusCode, {_UP}) = 'ACT'
"""


MARKET_NAMES_SQL = market_names_sql()

WITH_MARKET_NAME_SQL = f"""
WITH listing AS ({LISTINGS_SQL}), market AS ({MARKET_NAMES_SQL})
SELECT l.*, market.SourceName FROM listing l
LEFT JOIN market ON market.IdentifierValue = l.IdentifierValue
"""

TICKER_TABLE_SQL = ticker_table_sql()


def ticker_table_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship: the ticker table of a folder's five tables as of ``as_of``."""
    return T.ticker_table_from(read_extract_tables(spark, base_dir), as_of)


def active_organizations_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published, active organizations of the folder."""
    return T.active_organizations(read_table(spark, base_dir, "organization"))


def ordinary_instruments_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary-share instruments (asset class exactly ORD) of the folder."""
    return T.instruments_of_class(read_table(spark, base_dir, "instrument"))


def mic_identifiers_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market identifiers of the MIC type."""
    return T.identifiers_of_type(read_table(spark, base_dir, "market_identifier"))


def short_names_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source names of type SHORT NAME, ignoring case."""
    return T.names_of_type(read_table(spark, base_dir, "source_name"))


def effective_identifiers_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Market identifiers valid at ``as_of`` (half-open interval)."""
    return T.effective_at(read_table(spark, base_dir, "market_identifier"), as_of)


def issuer_instruments_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active issuers paired with their ordinary-share instruments."""
    t = read_extract_tables(spark, base_dir)
    return T.issuer_instruments(t["organization"], t["instrument"])


def instrument_quotes_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuer-instrument-quote combinations (the MIC named IdentifierValue)."""
    t = read_extract_tables(spark, base_dir)
    return T.listings(t["organization"], t["instrument"], t["quotes"])


def listing_columns_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuer-instrument-quote combinations in the eight listing columns."""
    t = read_extract_tables(spark, base_dir)
    issued = T.issuer_instruments(t["organization"], t["instrument"])
    return T.listing_columns(T.instrument_quotes(issued, t["quotes"]))


def market_names_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Market short names by MIC at ``as_of``."""
    t = read_extract_tables(spark, base_dir)
    return T.market_names(t["market_identifier"], t["source_name"], as_of)


def with_market_name_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listings left-joined to their market short names at ``as_of``."""
    t = read_extract_tables(spark, base_dir)
    listed = T.listings(t["organization"], t["instrument"], t["quotes"])
    return T.with_market_name(listed, T.market_names(t["market_identifier"], t["source_name"], as_of))


def ticker_columns_at(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched listings cast and ordered into the published nine columns."""
    return T.ticker_columns(with_market_name_at(spark, base_dir, as_of))

"""The ticker table: issuers, their ordinary shares, every quote, and market short names.

The plan is three equi-joins and a point-in-time lookup::

    organization.PreferredID = instrument.PrefIssuedByOrganizationID   inner
    instrument.PreferredID   = quotes.PrefIsQuoteOfInstrumentID        inner
    quotes.MIC               = market names.IdentifierValue            left outer

Filters are applied before the joins so Catalyst pushes them into the
scans. Nothing is deduplicated: repeated rows and shared PreferredIDs fan
out, which is the published table's definition. The market-name side comes
from two fixed-size tables; it is broadcast only after its row count is
checked, otherwise the join shuffles on the MIC and relies on adaptive skew
handling for hot market codes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.functions.names import ascii_upper
from secmaster.functions.time import instant
from secmaster.operators.skew import HOT_KEY_ROWS, split_hot_join

# Largest market-name table that is broadcast to every task.
MARKET_BROADCAST_MAX_ROWS = 200_000

AsOf = dt.datetime | dt.date | str | Column | None
Keys = Sequence[str]


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check costs at most
    that many rows of work; a larger side is left to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint a small derived table once, then broadcast it when its row count allows.

    For a side that is expensive to compute (an aggregate over a large
    scan), checkpointing to the shared checkpoint folder means the size
    check and the join read the stored result instead of recomputing it.
    """
    from secmaster.session import reliable_checkpoint
    stored = reliable_checkpoint(df)
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def active_organizations(org: DataFrame, admin_status: str = "PUBLISHED",
                         status_code: str = "ACT") -> DataFrame:
    """Organizations whose AdminStatus and OrganizationStatusCode match, ignoring ASCII case.

    Nothing is trimmed and NULL fails; rows pass through unchanged.
    """
    return org.filter((ascii_upper("AdminStatus") == admin_status.upper())
                      & (ascii_upper("OrganizationStatusCode") == status_code.upper()))


def instruments_of_class(inst: DataFrame, asset_class: str = schemas.ORDINARY) -> DataFrame:
    """Instruments whose RCSAssetClass equals ``asset_class`` exactly (case and blanks count)."""
    return inst.filter(F.col("RCSAssetClass") == F.lit(asset_class))


def identifiers_of_type(ident: DataFrame, type_id: int = schemas.MIC_TYPE_ID) -> DataFrame:
    """Market identifiers of one identifier type (the MIC type by default)."""
    return ident.filter(F.col("IdentifierTypeID") == F.lit(type_id))


def names_of_type(names: DataFrame, name_type: str = schemas.SHORT_NAME) -> DataFrame:
    """Source names whose NameType equals ``name_type`` ignoring ASCII case; blanks count."""
    return names.filter(ascii_upper("NameType") == name_type.upper())


def effective_at_column(as_of: AsOf) -> Column:
    """Half-open validity test ``EffectiveFrom <= as_of < EffectiveTo``; a NULL bound fails.

    ``as_of`` is an instant, or a column when each row carries its own instant.
    """
    t = as_of if isinstance(as_of, Column) else instant(as_of)
    return (F.col("EffectiveFrom") <= t) & (t < F.col("EffectiveTo"))


def effective_at(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Point-in-time slice on a half-open validity interval; NULL bounds exclude the row."""
    return df.filter(effective_at_column(as_of))


def _keyed_join(left: DataFrame, right: DataFrame, cond: Column, keys: Keys, how: str) -> DataFrame:
    """Join on ``cond`` plus equality of the ``keys`` columns present on both sides."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    full = cond
    for k in keys:
        full = full & (left[k] == renamed[f"_r_{k}"])
    return left.join(renamed, full, how).drop(*[f"_r_{k}" for k in keys])


def issuer_instruments(org: DataFrame, inst: DataFrame, keys: Keys = (),
                       hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Active published issuers paired with their ordinary-share instruments.

    Joins the organization's PreferredID to the instrument's
    PrefIssuedByOrganizationID; NULL keys never match and repeats multiply.
    ``keys`` are extra columns (such as a delivery) both sides must share.
    An issuer with more than ``hot_key_rows`` instruments is split across
    tasks (see :mod:`secmaster.operators.skew`).
    """
    o = active_organizations(org).select(
        *keys, F.col("OrganizationID"), F.col("PreferredID").alias("OrgPreferredID"),
        F.col("MainQuoteId").alias("OrgMainQuoteId"))
    i = instruments_of_class(inst).select(
        *keys, F.col("InstrumentID"), F.col("PreferredID").alias("InstrumentPreferredID"),
        F.col("PrefIssuedByOrganizationID"), F.col("MainQuoteId").alias("InstrumentMainQuoteId"))
    joined = split_hot_join(o, i, "OrgPreferredID", "PrefIssuedByOrganizationID", keys, hot_key_rows)
    return joined.select(*keys, "OrganizationID", "OrgPreferredID", "OrgMainQuoteId", "InstrumentID",
                         "InstrumentPreferredID", "InstrumentMainQuoteId")


def instrument_quotes(issued: DataFrame, quotes: DataFrame, keys: Keys = (),
                      hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every quote of each issuer instrument, through the instrument's PreferredID.

    Quotes are not filtered by state or by being a main quote. An instrument
    with more than ``hot_key_rows`` quotes is split across tasks.
    """
    q = quotes.select(*keys, "QuoteID", "PrefIsQuoteOfInstrumentID", "TickerSymbol", "MIC", "AssetState")
    return split_hot_join(issued, q, "InstrumentPreferredID", "PrefIsQuoteOfInstrumentID", keys, hot_key_rows)


def listing_columns(joined: DataFrame, keys: Keys = ()) -> DataFrame:
    """The eight listing columns; the quote's MIC becomes the join key IdentifierValue."""
    return joined.select(
        *keys, "OrganizationID", "InstrumentID", "QuoteID", "TickerSymbol",
        F.col("MIC").alias("IdentifierValue"), "OrgMainQuoteId", "InstrumentMainQuoteId", "AssetState")


def listings(org: DataFrame, inst: DataFrame, quotes: DataFrame, keys: Keys = (),
             hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Issuer-instrument-quote combinations in the eight listing columns."""
    issued = issuer_instruments(org, inst, keys, hot_key_rows)
    return listing_columns(instrument_quotes(issued, quotes, keys, hot_key_rows), keys)


def market_name_pairs(ident: DataFrame, names: DataFrame) -> DataFrame:
    """MIC identifier rows paired with the short names of their market entity, at any time."""
    m = identifiers_of_type(ident).select("IdentifierEntityID", "IdentifierValue", "EffectiveFrom",
                                          "EffectiveTo")
    n = names_of_type(names).select("SourceID", "SourceName")
    return m.join(n, m["IdentifierEntityID"] == n["SourceID"], "inner").drop("SourceID")


def market_names(ident: DataFrame, names: DataFrame, as_of: AsOf = None, keys: Keys = ()) -> DataFrame:
    """Short names of markets by MIC as of an instant: (IdentifierValue, SourceName)."""
    m = effective_at(identifiers_of_type(ident), as_of).select(*keys, "IdentifierEntityID", "IdentifierValue")
    n = names_of_type(names).select(*keys, "SourceID", "SourceName")
    joined = _keyed_join(m, n, m["IdentifierEntityID"] == n["SourceID"], keys, "inner")
    return joined.select(*keys, "IdentifierValue", "SourceName")


def with_market_name(listed: DataFrame, markets: DataFrame,
                     max_broadcast_rows: int = MARKET_BROADCAST_MAX_ROWS, keys: Keys = ()) -> DataFrame:
    """Left-join listings to market short names on the MIC, keeping every listing.

    No match or a NULL MIC keeps the listing once with a NULL name; k names
    give k rows.
    """
    right = bounded_broadcast(markets.withColumnRenamed("IdentifierValue", "_mic"), max_broadcast_rows)
    joined = _keyed_join(listed, right, listed["IdentifierValue"] == right["_mic"], keys, "left")
    return joined.drop("_mic")


def ticker_columns(enriched: DataFrame, keys: Keys = ()) -> DataFrame:
    """The nine published columns in DDL order, cast to the declared types."""
    source = {"MIC": "IdentifierValue"}
    return enriched.select(*keys, *[
        F.col(source.get(f.name, f.name)).cast(f.dataType).alias(f.name)
        for f in schemas.TICKER_SCHEMA.fields
    ])


def ticker_table(org: DataFrame, inst: DataFrame, quotes: DataFrame, ident: DataFrame,
                 names: DataFrame, as_of: AsOf = None,
                 max_broadcast_rows: int = MARKET_BROADCAST_MAX_ROWS, keys: Keys = (),
                 hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The nine-column table of ticker symbols as of an instant.

    With ``keys`` (for example folder and delivery date) every join also
    matches those columns, so many deliveries are built in one plan; then
    ``as_of`` may be a column of the identifier rows.
    """
    listed = listings(org, inst, quotes, keys, hot_key_rows)
    markets = market_names(ident, names, as_of, keys)
    return ticker_columns(with_market_name(listed, markets, max_broadcast_rows, keys), keys)


def ticker_table_from(tables: dict[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    """The ticker table over a dict of the five tables keyed by their names."""
    return ticker_table(tables["organization"], tables["instrument"], tables["quotes"],
                        tables["market_identifier"], tables["source_name"], as_of)

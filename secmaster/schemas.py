"""Declared schemas of the five extracts, the published table and events."""

from __future__ import annotations

from pyspark.sql import types as T

# Extract names of the five core tables, in the order a delivery lists them.
CORE_TABLES = ["EANORGANIZATION", "EANINSTRUMENT", "EANQUOTE", "EANFMMIDENTIFIER", "EANFMMSOURCENAME"]

# Extract name -> name of the table it loads as.
VIEW_OF_EXTRACT = {
    "EANORGANIZATION": "organization",
    "EANINSTRUMENT": "instrument",
    "EANQUOTE": "quotes",
    "EANFMMIDENTIFIER": "market_identifier",
    "EANFMMSOURCENAME": "source_name",
}

# Declared columns of each core extract, in declared order.
DECLARED_COLUMNS = {
    "EANORGANIZATION": ["OrganizationID", "PreferredID", "MainQuoteId", "AdminStatus",
                        "OrganizationStatusCode"],
    "EANINSTRUMENT": ["InstrumentID", "PreferredID", "PrefIssuedByOrganizationID", "MainQuoteId",
                      "RCSAssetClass"],
    "EANQUOTE": ["QuoteID", "PrefIsQuoteOfInstrumentID", "TickerSymbol", "MIC", "AssetState"],
    "EANFMMIDENTIFIER": ["IdentifierEntityID", "IdentifierValue", "IdentifierTypeID", "EffectiveFrom",
                         "EffectiveTo"],
    "EANFMMSOURCENAME": ["SourceID", "SourceName", "NameType"],
}

# Identifier type whose values are market identifier codes.
MIC_TYPE_ID = 320556
# Name type of a market's short name.
SHORT_NAME = "SHORT NAME"
# Asset class of ordinary shares.
ORDINARY = "ORD"

TIMESTAMP_COLUMNS = ("EffectiveFrom", "EffectiveTo")


def column_type(name: str) -> T.DataType:
    """Type of an extract column by its name: IDs are bigint, validity bounds timestamps."""
    if name.endswith("ID") or name.endswith("Id"):
        return T.LongType()
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampType()
    return T.StringType()


def declared_schema(extract: str) -> T.StructType:
    """Typed schema of a core extract."""
    return T.StructType([T.StructField(c, column_type(c), True) for c in DECLARED_COLUMNS[extract]])


# The published table, in DDL order.
TICKER_SCHEMA = T.StructType([
    T.StructField("OrganizationID", T.LongType(), True),
    T.StructField("InstrumentID", T.LongType(), True),
    T.StructField("QuoteID", T.LongType(), True),
    T.StructField("TickerSymbol", T.StringType(), True),
    T.StructField("MIC", T.StringType(), True),
    T.StructField("OrgMainQuoteId", T.LongType(), True),
    T.StructField("InstrumentMainQuoteId", T.LongType(), True),
    T.StructField("AssetState", T.StringType(), True),
    T.StructField("SourceName", T.StringType(), True),
])

TICKER_COLUMNS = [f.name for f in TICKER_SCHEMA.fields]

TICKER_TABLE_COMMENT = "Ticker symbols of ordinary shares of active issuers, with market short names"

# Raw topic records as a transport delivers them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

# Listing of landing folders.
LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("folder", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("size", T.LongType(), True),
    T.StructField("modified", T.TimestampType(), True),
])

# Lines of extract files.
LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType(), True),
    T.StructField("member", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

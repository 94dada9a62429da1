"""Keeping a stored ticker table up to date from the source rows that changed.

The ticker table is a join, so a change of its sources changes it by the joins of the changed rows with
the other tables. Rows carry a signed number of copies (``_w``): new copies count up, vanished ones down.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.operators.tickers import active_organizations, instruments_of_class, market_names, ticker_columns, with_market_name

Tables = dict[str, DataFrame]


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with the difference as ``_w``; NULLs are equal."""
    signed = old.withColumn("_w", F.lit(-1).cast("bigint")).unionByName(new.withColumn("_w", F.lit(1).cast("bigint")))
    return signed.groupBy(*new.columns).agg(F.sum("_w").alias("_w")).filter("_w <> 0")


def _sides(tables: Tables) -> Tables:
    """The rows and columns of the three large sources that reach the ticker table."""
    return {
        "organization": active_organizations(tables["organization"]).filter("PreferredID IS NOT NULL").select(
            "OrganizationID", F.col("PreferredID").alias("_issuer"), F.col("MainQuoteId").alias("OrgMainQuoteId")),
        "instrument": instruments_of_class(tables["instrument"]).filter("PreferredID IS NOT NULL AND PrefIssuedByOrganizationID IS NOT NULL").select(
            "InstrumentID", F.col("PreferredID").alias("_instrument"), F.col("PrefIssuedByOrganizationID").alias("_issuer"),
            F.col("MainQuoteId").alias("InstrumentMainQuoteId")),
        "quotes": tables["quotes"].filter("PrefIsQuoteOfInstrumentID IS NOT NULL").select(
            "QuoteID", F.col("PrefIsQuoteOfInstrumentID").alias("_instrument"), "TickerSymbol", F.col("MIC").alias("IdentifierValue"), "AssetState"),
    }


def _joined(organization: DataFrame, instrument: DataFrame, quotes: DataFrame) -> DataFrame:
    """Listings with their signed number of copies; a side without ``_w`` counts each row once."""
    sides = [(side if "_w" in side.columns else side.withColumn("_w", F.lit(1).cast("bigint"))).withColumnRenamed("_w", f"_w{at}")
             for at, side in enumerate((organization, instrument, quotes))]
    joined = sides[1].join(sides[0], "_issuer").join(sides[2], "_instrument")
    return joined.withColumn("_w", F.col("_w0") * F.col("_w1") * F.col("_w2")).drop("_w0", "_w1", "_w2", "_issuer", "_instrument")


def ticker_changes(old: Tables, new: Tables, as_of) -> DataFrame:
    """Ticker rows whose number of copies differs between two states of the five sources, with the difference as ``_w``.

    Only changed rows are joined to the large tables, and only quotes of markets whose names changed
    are looked up again.
    """
    before, after = _sides(old), _sides(new)
    delta = {name: changed_rows(before[name], after[name]) for name in before}
    listed = [_joined(delta["organization"], after["instrument"], after["quotes"]),
              _joined(before["organization"], delta["instrument"], after["quotes"]),
              _joined(before["organization"], before["instrument"], delta["quotes"])]
    names = {side: market_names(t["market_identifier"], t["source_name"], as_of) for side, t in (("old", old), ("new", new))}
    renamed = changed_rows(names["old"], names["new"]).select("IdentifierValue").distinct()
    kept = _joined(before["organization"], before["instrument"], before["quotes"].join(renamed, "IdentifierValue", "left_semi"))
    parts = [with_market_name(reduce(DataFrame.unionByName, [*listed, kept]), names["new"]),
             with_market_name(kept.withColumn("_w", -F.col("_w")), names["old"])]
    rows = reduce(DataFrame.unionByName, [ticker_columns(part, ["_w"]) for part in parts])
    return rows.groupBy(*schemas.TICKER_COLUMNS).agg(F.sum("_w").alias("_w")).filter("_w <> 0")


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored ticker table with ``changes`` made to it; rows that didn't change are only copied."""
    columns = schemas.TICKER_COLUMNS
    key = F.xxhash64(*columns)  # selects rows to recount; rows that merely share a hash keep their number
    touched = changes.select(key.alias("_key")).distinct()
    keyed = stored.select(*columns).withColumn("_key", key)
    counted = (keyed.join(touched, "_key", "left_semi").select(*columns, F.lit(1).cast("bigint").alias("_w"))
               .unionByName(changes.select(*columns, "_w")).groupBy(*columns).agg(F.sum("_w").alias("_w")).filter("_w > 0"))
    again = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_w"))))
    return keyed.join(touched, "_key", "left_anti").select(*columns).unionByName(again.select(*columns))


def change_report(changes: DataFrame) -> DataFrame:
    """Changes as ``change`` (added or removed) and ``n`` copies per distinct ticker row."""
    return changes.select(*schemas.TICKER_COLUMNS, F.when(F.col("_w") > 0, "added").otherwise("removed").alias("change"), F.abs("_w").alias("n"))

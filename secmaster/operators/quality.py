"""Data-quality checks and summaries over the extract tables and the ticker table.

These explain the ticker table's shape: which records cannot join, which
market codes have no (or several) names, and where rows multiply. All are
anti/semi joins and grouped aggregations with map-side partial aggregation,
so a hot market code or issuer is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmaster.operators.tickers import (AsOf, MARKET_BROADCAST_MAX_ROWS, active_organizations, bounded_broadcast,
                                         instruments_of_class, market_names)

EXTRACT_TABLES = ["organization", "instrument", "quotes", "market_identifier", "source_name"]


def _orphans(child: DataFrame, child_id: str, ref: str, parent: DataFrame, parent_id: str) -> DataFrame:
    pairs = child.select(child_id, ref).distinct()
    preferred = parent.select(F.col("PreferredID").alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    ids = parent.select(F.col(parent_id).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    linked = pairs.filter(F.col(ref).isNotNull())
    orphan = linked.join(preferred, linked[ref] == preferred["_key"], "left_anti")
    flagged = orphan.join(ids, orphan[ref] == ids["_id"], "left")
    reason = F.when(F.col("_id").isNotNull(), "non_preferred").otherwise("unknown")
    unlinked = pairs.filter(F.col(ref).isNull()).select(child_id, ref, F.lit("null_ref").alias("reason"))
    return flagged.select(child_id, ref, reason.alias("reason")).unionByName(unlinked)


def orphan_quotes(inst: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distinct (QuoteID, PrefIsQuoteOfInstrumentID) whose reference matches no instrument PreferredID.

    ``reason``: null_ref (NULL reference), non_preferred (it is some
    InstrumentID) or unknown.
    """
    return _orphans(quotes, "QuoteID", "PrefIsQuoteOfInstrumentID", inst, "InstrumentID")


def orphan_instruments(org: DataFrame, inst: DataFrame) -> DataFrame:
    """Distinct (InstrumentID, PrefIssuedByOrganizationID) whose issuer matches no organization PreferredID."""
    return _orphans(inst, "InstrumentID", "PrefIssuedByOrganizationID", org, "OrganizationID")


def unmatched_mics(quotes: DataFrame, ident: DataFrame, names: DataFrame, as_of: AsOf = None,
                   max_broadcast_rows: int = MARKET_BROADCAST_MAX_ROWS) -> DataFrame:
    """Quote MIC values (NULL included) without a market short name at ``as_of``, with quote counts."""
    counts = quotes.groupBy("MIC").agg(F.count(F.lit(1)).alias("n_quotes"))
    named = bounded_broadcast(market_names(ident, names, as_of).select("IdentifierValue").distinct(),
                              max_broadcast_rows)
    return counts.join(named, counts["MIC"] == named["IdentifierValue"], "left_anti")


def mic_name_conflicts(ident: DataFrame, names: DataFrame, as_of: AsOf = None) -> DataFrame:
    """MICs with more than one short-name pair at ``as_of``, with their distinct names sorted."""
    pairs = market_names(ident, names, as_of).filter(F.col("IdentifierValue").isNotNull())
    return (pairs.groupBy("IdentifierValue")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.sort_array(F.collect_set("SourceName")).alias("names"))
            .filter(F.col("n_pairs") > 1))


def ticker_fanout(tickers: DataFrame) -> DataFrame:
    """Quotes appearing in more than one ticker row, with row and organization counts."""
    return (tickers.filter(F.col("QuoteID").isNotNull())
            .groupBy("QuoteID")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("OrganizationID").alias("n_organizations"))
            .filter(F.col("n_rows") > 1))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and repeats of one table, in one grouped pass."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated"))


def duplicate_extract_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows in each of the five extract tables."""
    out = None
    for name in EXTRACT_TABLES:
        part = duplicate_rows(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def tickers_per_market(tickers: DataFrame) -> DataFrame:
    """Ticker rows, distinct quotes and distinct instruments per (MIC, SourceName)."""
    return tickers.groupBy("MIC", "SourceName").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("QuoteID").alias("n_quotes"),
        F.count_distinct("InstrumentID").alias("n_instruments"))


def ticker_symbol_collisions(tickers: DataFrame) -> DataFrame:
    """(TickerSymbol, MIC) pairs naming more than one instrument, with the instrument IDs ascending."""
    keyed = (tickers.select("TickerSymbol", "MIC", "InstrumentID")
             .filter(F.col("TickerSymbol").isNotNull() & F.col("MIC").isNotNull()
                     & F.col("InstrumentID").isNotNull())
             .distinct())
    return (keyed.groupBy("TickerSymbol", "MIC")
            .agg(F.sort_array(F.collect_list("InstrumentID")).alias("instruments"))
            .filter(F.size("instruments") > 1))


def main_quote_check(inst: DataFrame, quotes: DataFrame) -> DataFrame:
    """Whether each instrument's main quote exists and quotes that instrument.

    status: missing (no quote has that QuoteID), ok (one of them points at
    the instrument's PreferredID) or other_instrument.
    """
    triples = (inst.select("InstrumentID", "PreferredID", "MainQuoteId")
               .filter(F.col("MainQuoteId").isNotNull()).distinct())
    q = (quotes.select(F.col("QuoteID").alias("_qid"), F.col("PrefIsQuoteOfInstrumentID").alias("_ref"))
         .filter(F.col("_qid").isNotNull()).distinct())
    joined = triples.join(q, triples["MainQuoteId"] == q["_qid"], "left")
    summary = joined.groupBy("InstrumentID", "PreferredID", "MainQuoteId").agg(
        F.count("_qid").alias("_found"),
        F.coalesce(F.bool_or(F.col("_ref") == F.col("PreferredID")), F.lit(False)).alias("_ok"))
    status = (F.when(F.col("_found") == 0, "missing").when(F.col("_ok"), "ok").otherwise("other_instrument"))
    return summary.select("InstrumentID", "PreferredID", "MainQuoteId", status.alias("status"))


def top_issuers_by_listings(tickers: DataFrame, k: int = 20) -> DataFrame:
    """The k organizations with the most ticker rows (ties: smaller OrganizationID), ranked from 1."""
    per_org = (tickers.filter(F.col("OrganizationID").isNotNull())
               .groupBy("OrganizationID")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("QuoteID").alias("n_quotes")))
    top = per_org.orderBy(F.desc("n_rows"), F.asc("OrganizationID")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("OrganizationID")))
    return top.select(rank.cast("int").alias("rank"), "OrganizationID", "n_rows", "n_quotes")


def approx_distinct_tickers_per_market(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ticker symbols per non-NULL MIC (HyperLogLog++, relative error ``rsd``)."""
    return (quotes.filter(F.col("MIC").isNotNull())
            .groupBy("MIC")
            .agg(F.approx_count_distinct("TickerSymbol", rsd).cast("double").alias("approx_tickers")))


def quote_count_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Distribution of quote rows per referenced instrument: count, maximum and p50/p90/p99 estimates."""
    per_inst = (quotes.filter(F.col("PrefIsQuoteOfInstrumentID").isNotNull())
                .groupBy("PrefIsQuoteOfInstrumentID").agg(F.count(F.lit(1)).alias("c")))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_inst.agg(F.count(F.lit(1)).alias("instruments"), F.max("c").alias("max_quotes"),
                        q.alias("q")).select(
        "instruments", F.col("max_quotes").cast("bigint").alias("max_quotes"),
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


# What keeps a quote out of the ticker table, by how far its links lead.
UNLISTED_REASONS = ["no_instrument", "not_ordinary", "no_issuer", "inactive_issuer"]


def unlisted_quotes(org: DataFrame, inst: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distinct (quote, instrument reference, symbol, market) without ticker rows, each with its ``reason``.

    The reason is the first condition that fails: some instrument has the referenced
    PreferredID, one of these is an ordinary share, one of those has an issuer, and
    one of the issuers is published and active. NULL references match nothing.
    """
    issuer, instrument = F.col("PreferredID").alias("_issuer"), F.col("PreferredID").alias("_instrument")
    issuers = (org.select(issuer, F.lit(3).alias("_met"))
               .unionByName(active_organizations(org).select(issuer, F.lit(4).alias("_met")))
               .groupBy("_issuer").agg(F.max("_met").alias("_met")))
    ordinary = instruments_of_class(inst).select(instrument, F.col("PrefIssuedByOrganizationID").alias("_issuer")).distinct()
    met = (inst.select(instrument, F.lit(1).alias("_met"))
           .unionByName(ordinary.select("_instrument", F.lit(2).alias("_met")))
           .unionByName(ordinary.join(issuers, "_issuer").select("_instrument", "_met"))
           .groupBy("_instrument").agg(F.max("_met").alias("_met")))
    ref = F.col("PrefIsQuoteOfInstrumentID")
    rows = quotes.select("QuoteID", ref, "TickerSymbol", "MIC").distinct()
    linked = rows.filter(ref.isNotNull()).join(met, ref == F.col("_instrument"), "left").drop("_instrument")
    all_rows = linked.unionByName(rows.filter(ref.isNull()).withColumn("_met", F.lit(0)))
    reason = F.get(F.array(*[F.lit(r) for r in UNLISTED_REASONS]), F.coalesce("_met", F.lit(0)))
    return all_rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_met")

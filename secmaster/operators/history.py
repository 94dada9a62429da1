"""Point-in-time history of market names and of the ticker table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.functions.time import utc_timestamp
from secmaster.operators.tickers import (AsOf, effective_at_column, listings, market_name_pairs, market_names, ticker_columns,
                                         with_market_name)


def market_name_history(ident: DataFrame, names: DataFrame) -> DataFrame:
    """Every validity interval of each MIC with its short names; no instant filter.

    Restricting to ``EffectiveFrom <= t < EffectiveTo`` gives the market
    names at t.
    """
    return market_name_pairs(ident, names).select("IdentifierValue", "IdentifierEntityID", "EffectiveFrom",
                                                  "EffectiveTo", "SourceName")


def ticker_changes_between(tables: dict[str, DataFrame], a: AsOf, b: AsOf) -> DataFrame:
    """Rows of the ticker table whose multiplicity differs between instants ``a`` and ``b``.

    The issuer-instrument-quote listings are built once. Each listing row is
    tagged -1 (for ``a``) and +1 (for ``b``) and joined once to both
    instants' market names, so only the market-name lookup differs between
    the two sides. The signed rows are then summed in one grouping over the
    nine columns (NULLs equal): ``added`` when more at b, ``removed`` when
    more at a, ``n`` the difference.
    """
    listed = listings(tables["organization"], tables["instrument"], tables["quotes"])
    ident, names = tables["market_identifier"], tables["source_name"]
    sides = listed.withColumn("_w", F.explode(F.array(F.lit(-1), F.lit(1))))
    markets = (market_names(ident, names, a).withColumn("_w", F.lit(-1))
               .unionByName(market_names(ident, names, b).withColumn("_w", F.lit(1))))
    signed = ticker_columns(with_market_name(sides, markets, keys=["_w"]), keys=["_w"])
    diff = (signed.groupBy(*schemas.TICKER_COLUMNS).agg(F.sum("_w").alias("_d"))
            .filter(F.col("_d") != 0))
    return diff.select(*schemas.TICKER_COLUMNS,
                       F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"),
                       F.abs(F.col("_d")).cast("bigint").alias("n"))


def ticker_history(daily: DataFrame, folder_col: str = "folder", day_col: str = "run_date",
                   deliveries: DataFrame | None = None) -> DataFrame:
    """Validity intervals of each distinct ticker row across daily snapshots, per folder.

    ``daily`` holds ticker rows tagged with folder and snapshot day. ``deliveries`` lists all
    snapshots, as one without rows also ends intervals; by default they are those with rows. A row is
    valid from the first day of a run of consecutive snapshots containing it
    to the next snapshot day without it (``valid_to`` exclusive, NULL while
    it is in the newest snapshot). Gaps and islands: each row's position
    among its own days is subtracted from the day's position among all
    snapshot days; a window only ever spans one row's appearances.
    """
    from pyspark.sql import Window
    keys = [folder_col, *schemas.TICKER_COLUMNS]
    present = daily.select(*keys, day_col).distinct()
    days = (daily if deliveries is None else deliveries).select(folder_col, day_col).distinct()
    order = Window.partitionBy(folder_col).orderBy(day_col)
    days = days.select(folder_col, day_col, F.row_number().over(order).alias("_day_no"),
                       F.lead(day_col).over(order).alias("_next_day"))
    numbered = present.join(days, [folder_col, day_col])
    island = F.col("_day_no") - F.row_number().over(Window.partitionBy(*keys).orderBy(day_col))
    runs = (numbered.withColumn("_island", island)
            .groupBy(*keys, "_island")
            .agg(F.min(day_col).alias("valid_from"), F.max(F.struct("_day_no", "_next_day")).alias("_last"),
                 F.count(F.lit(1)).alias("snapshots")))
    return runs.select(*keys, "valid_from", F.col("_last._next_day").alias("valid_to"), "snapshots")


def merge_day(history: DataFrame, delivered: DataFrame, rows: DataFrame) -> DataFrame:
    """Bring a stored :func:`ticker_history` forward by one snapshot per folder.

    ``delivered`` has the new (folder, run_date), each later than the folder's stored days, and ``rows`` their
    ticker rows, if any. Closed intervals are not read beyond copying them; only open ones meet the new rows. A
    snapshot older than stored ones needs the full computation instead.
    """
    keys = ["folder", *schemas.TICKER_COLUMNS]
    is_open = F.col("valid_to").isNull()
    before = history.filter(is_open).select(*keys, "valid_from", "snapshots", F.lit(False).alias("_here"))
    now = rows.select(*keys).distinct().select(*keys, F.lit(None).cast("date").alias("valid_from"), F.lit(0).cast("bigint").alias("snapshots"),
                                               F.lit(True).alias("_here"))
    state = before.unionByName(now).groupBy(*keys).agg(
        F.max("valid_from").alias("_from"), F.max("snapshots").alias("_n"), F.max("_here").alias("_here"))
    state = state.join(delivered.select("folder", F.col("run_date").alias("_day")), "folder", "left")
    merged = state.select(*keys, F.coalesce("_from", "_day").alias("valid_from"), F.when(~F.col("_here"), F.col("_day")).alias("valid_to"),
                          (F.col("_n") + F.col("_here").cast("bigint")).alias("snapshots"))
    return history.filter(~is_open).select(*merged.columns).unionByName(merged)


def snapshots_in_force(runs: DataFrame, days: DataFrame) -> DataFrame:
    """For each (folder, day) the folder's latest snapshot on or before it: adds ``snapshot_date``, NULL if there is none."""
    from pyspark.sql import Window
    following = F.lead("run_date").over(Window.partitionBy("folder").orderBy("run_date"))
    spans = runs.select("folder", "run_date").distinct().select(F.col("folder").alias("_folder"), F.col("run_date").alias("snapshot_date"),
                                                                following.alias("_next"))
    within = (F.col("day") >= F.col("snapshot_date")) & (F.col("_next").isNull() | (F.col("day") < F.col("_next")))
    return (days.select("folder", "day").distinct().join(spans, (F.col("folder") == F.col("_folder")) & within, "left")
            .select("folder", "day", "snapshot_date"))


def match_dated_symbols(observed: DataFrame, runs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Find the quotes behind dated market data ``(folder, TickerSymbol, MIC, day)``.

    Each observation is looked up in the snapshot in force on its day: ``snapshot_date``, and ``quotes``, the
    distinct QuoteIDs that had exactly that symbol on that market then, ascending; empty if there are none.
    """
    key = ["folder", "snapshot_date", "TickerSymbol", "MIC"]
    quotes = (tickers.filter("QuoteID IS NOT NULL").withColumnRenamed("run_date", "snapshot_date").groupBy(*key)
              .agg(F.sort_array(F.collect_set("QuoteID")).alias("quotes")))
    dated = observed.join(snapshots_in_force(runs, observed), ["folder", "day"])
    return dated.join(quotes, key, "left").select(
        "folder", "TickerSymbol", "MIC", "day", "snapshot_date", F.coalesce("quotes", F.array().cast("array<bigint>")).alias("quotes"))


def market_names_on(days: DataFrame, ident: DataFrame, names: DataFrame, hour: int = 12) -> DataFrame:
    """Distinct short names of markets on each ``run_date`` of ``days``: (run_date, IdentifierValue, SourceName).

    One pass serves any number of days: validity intervals, cut to the days' span, are joined to
    the days of each month that they touch, then compared exactly at ``hour`` UTC.
    """
    days = days.select("run_date").filter("run_date IS NOT NULL").distinct()
    first, last = days.agg(F.min("run_date"), F.max("run_date")).first()
    start = F.trunc(F.greatest(F.to_date("EffectiveFrom"), F.lit(first).cast("date")), "MM")
    end = F.trunc(F.least(F.to_date("EffectiveTo"), F.lit(last).cast("date")), "MM")
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    pairs = market_name_pairs(ident, names).select("IdentifierValue", "SourceName", "EffectiveFrom", "EffectiveTo", F.explode(months).alias("_month"))
    at = utc_timestamp(F.year("run_date"), F.month("run_date"), F.dayofmonth("run_date"), F.lit(hour))
    return (days.withColumn("_month", F.trunc("run_date", "MM")).join(pairs, "_month").filter(effective_at_column(at))
            .select("run_date", "IdentifierValue", "SourceName").distinct())


def restate_market_names(tickers: DataFrame, ident: DataFrame, names: DataFrame) -> DataFrame:
    """Give the distinct listings of all snapshots the market names of their own day by the present identifier history."""
    key = ["folder", "run_date"]
    listed = tickers.select(*key, *[c for c in schemas.TICKER_COLUMNS if c != "SourceName"]).distinct()
    listed = listed.withColumnRenamed("MIC", "IdentifierValue")
    named = with_market_name(listed, market_names_on(tickers, ident, names), keys=["run_date"])
    return ticker_columns(named, key)


def symbol_changes(runs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Where a quote's ticker symbols differ from those in the snapshot before.

    ``runs`` has the (folder, run_date) of all snapshots, ``tickers`` their rows. A quote's
    symbols in a snapshot are a set of exact texts; snapshots in which it has none are passed
    over, and its first symbols are no change. Returns folder, QuoteID, run_date,
    previous_date, old_symbols and new_symbols, both sorted.
    """
    from pyspark.sql import Window
    named = tickers.filter(F.col("QuoteID").isNotNull() & F.col("TickerSymbol").isNotNull())
    symbols = (named.join(runs.select("folder", "run_date").distinct(), ["folder", "run_date"], "left_semi")
               .groupBy("folder", "QuoteID", "run_date")
               .agg(F.sort_array(F.collect_set("TickerSymbol")).alias("new_symbols")))
    order = Window.partitionBy("folder", "QuoteID").orderBy("run_date")
    return (symbols.withColumn("previous_date", F.lag("run_date").over(order))
            .withColumn("old_symbols", F.lag("new_symbols").over(order))
            .filter(F.col("old_symbols") != F.col("new_symbols"))
            .select("folder", "QuoteID", "run_date", "previous_date", "old_symbols", "new_symbols"))


def retention_plan(announcements: DataFrame, live_location: str | None, keep_newest: int = 5) -> DataFrame:
    """Decide, for each announced snapshot path, whether it stays or can be removed.

    ``keep_live`` for the published one, ``keep_recent`` for the
    ``keep_newest`` newest announced (by snapshot time, then path), ``remove``
    otherwise. The plan is a report: folders are removed by whoever owns
    them, never by this function.
    """
    from pyspark.sql import Window
    paths = announcements.groupBy("location").agg(F.max("snapshot_time").alias("snapshot_time"))
    rank = F.row_number().over(Window.orderBy(F.desc("snapshot_time"), F.desc("location")))
    newest = paths.orderBy(F.desc("snapshot_time"), F.desc("location")).limit(keep_newest).select(
        "location", rank.alias("_rank"))
    ranked = paths.join(F.broadcast(newest), "location", "left")
    live = F.lit(live_location) if live_location is not None else F.lit(None).cast("string")
    action = (F.when(F.col("location") == live, "keep_live")
              .when(F.col("_rank").isNotNull(), "keep_recent")
              .otherwise("remove"))
    return ranked.select("location", "snapshot_time", action.alias("action"))

"""Choosing deliveries from a listing of landing folders.

A delivery of a table on a day is a ``<TABLE>_<yyyyMMdd>_<HHmm>.zip`` archive
plus a ready marker ending in ``txt``. The listing is a DataFrame
``(path, folder, name, size, modified)``; every rule here is a filter,
a generator over the wanted tables or a grouping by folder, table and day, so
it runs as ordinary Spark stages however many folders and days there are.
Wanted tables are expanded per row from a literal array, so no join against
a driver-side list is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.functions.names import (day_of_name, is_archive, is_marker, nominal_time_of_name,
                                       table_of_name)
from secmaster.functions.time import to_date, utc_date

DateLike = dt.date | str


def wanted_tables(extra: Sequence[str] = ()) -> list[str]:
    """The configured core tables followed by the caller's extra tables."""
    return list(schemas.CORE_TABLES) + list(extra)


def _tables_array(tables: Sequence[str]) -> Column:
    return F.array(*[F.lit(t) for t in tables]) if tables else F.array().cast("array<string>")


def _day_text(run_date: DateLike) -> str:
    return to_date(run_date).strftime("%Y%m%d")


def files_of_tables(listing: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Each file paired with every wanted table it belongs to, with its 8-character day text.

    A file belongs to table T when its name starts with ``T_`` followed by
    eight digits; case-sensitive, nothing trimmed.
    """
    t = F.col("table_name")
    day_text = F.substring(F.col("name"), F.length(t) + 2, 8)
    return (listing
            .withColumn("table_name", F.explode(_tables_array(tables)))
            .filter(F.col("name").startswith(F.concat(t, F.lit("_"))))
            .withColumn("day_text", day_text)
            .filter(F.regexp_like(F.col("day_text"), F.lit("^[0-9]{8}$"))))


def select_daily_files(listing: DataFrame, run_date: DateLike,
                       tables: Sequence[str] | None = None) -> DataFrame:
    """Files whose name starts with ``<table>_<yyyyMMdd of run_date>`` for a wanted table.

    One row per file and wanted table. An empty table list gives no rows.
    """
    return (_daily_files(listing, run_date, tables)
            .select("table_name", "path", "folder", "name", "size"))


def _daily_files(listing: DataFrame, run_date: DateLike, tables: Sequence[str] | None) -> DataFrame:
    tables = wanted_tables() if tables is None else list(tables)
    day = _day_text(run_date)
    # The day text is also a plain substring test that the Parquet scan can use.
    candidates = listing.filter(F.col("name").contains(f"_{day}"))
    return files_of_tables(candidates, tables).filter(F.col("day_text") == F.lit(day))


def _ready_groups(files: DataFrame) -> DataFrame:
    """Per folder, table and day text: whether a marker exists and the first archive by name."""
    name = F.col("name")
    return (files.groupBy("folder", "table_name", "day_text")
            .agg(F.bool_or(is_marker(name)).alias("has_marker"),
                 F.min(F.when(is_archive(name), F.struct(name.alias("name"), F.col("path").alias("path"),
                                                          F.col("modified").alias("modified"))))
                 .alias("first_archive")))


def ready_archives(listing: DataFrame, run_date: DateLike,
                   tables: Sequence[str] | None = None) -> DataFrame:
    """For each folder and wanted table, the archive to load on ``run_date`` if its marker exists.

    The archive is the smallest name (binary order) ending in ``zip`` among
    the table's files of the day; the marker's time stamp is not compared.
    """
    day = to_date(run_date)
    groups = _ready_groups(_daily_files(listing, day, tables))
    return (groups.filter(F.col("has_marker") & F.col("first_archive").isNotNull())
            .select("folder", "table_name", F.lit(day).alias("run_date"),
                    F.col("first_archive.name").alias("archive")))


def ready_deliveries(listing: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Every ready (folder, table, day) of the listing with its archive name, path and time."""
    tables = wanted_tables() if tables is None else list(tables)
    groups = _ready_groups(files_of_tables(listing, tables))
    return (groups.filter(F.col("has_marker") & F.col("first_archive").isNotNull())
            .withColumn("run_date", F.try_to_date(F.col("day_text"), "yyyyMMdd"))
            .filter(F.col("run_date").isNotNull())
            .select("folder", "table_name", "run_date",
                    F.col("first_archive.name").alias("archive"),
                    F.col("first_archive.path").alias("archive_path"),
                    F.col("first_archive.modified").alias("archive_modified")))


def missing_deliveries(listing: DataFrame, run_date: DateLike,
                       tables: Sequence[str] | None = None) -> DataFrame:
    """Per folder, wanted tables with no file for ``run_date``, with their files of other days.

    ``other_files`` lists, sorted, every name in the folder that starts with
    ``<table>_``; it is empty when there is none.
    """
    tables = wanted_tables() if tables is None else list(tables)
    folders = listing.select("folder").distinct()
    pairs = folders.withColumn("table_name", F.explode(_tables_array(tables)))
    present = select_daily_files(listing, run_date, tables).select("folder", "table_name").distinct()
    missing = pairs.join(present, ["folder", "table_name"], "left_anti")
    prefixed = (listing.select("folder", "name")
                .withColumn("table_name", F.explode(_tables_array(tables)))
                .filter(F.col("name").startswith(F.concat(F.col("table_name"), F.lit("_"))))
                .join(missing, ["folder", "table_name"], "left_semi")
                .groupBy("folder", "table_name")
                .agg(F.sort_array(F.collect_list("name")).alias("other_files")))
    return (missing.join(prefixed, ["folder", "table_name"], "left")
            .select("folder", "table_name",
                    F.coalesce(F.col("other_files"), F.array().cast("array<string>")).alias("other_files")))


def _named(listing: DataFrame) -> DataFrame:
    """Files whose name has a ``_<8 digits>_`` group, with table and day; others dropped."""
    return (listing.withColumn("table_name", table_of_name(F.col("name")))
            .withColumn("run_date", day_of_name(F.col("name")))
            .filter(F.col("table_name").isNotNull() & F.col("run_date").isNotNull()))


def delivery_completeness(listing: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Per folder, day present in the folder and core table: ready, not_ready or missing."""
    tables = wanted_tables() if tables is None else list(tables)
    named = _named(listing)
    days = named.select("folder", "run_date").distinct()
    grid = days.withColumn("table_name", F.explode(_tables_array(tables)))
    name = F.col("name")
    found = (named.filter(F.col("table_name").isin(tables))
             .groupBy("folder", "run_date", "table_name")
             .agg(F.bool_or(is_marker(name)).alias("has_marker"),
                  F.bool_or(is_archive(name)).alias("has_archive")))
    status = (F.when(F.col("has_marker").isNull(), "missing")
              .when(F.col("has_marker") & F.col("has_archive"), "ready")
              .otherwise("not_ready"))
    return (grid.join(found, ["folder", "run_date", "table_name"], "left")
            .select("folder", "run_date", "table_name", status.alias("status")))


def delivery_latency(listing: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Minutes between each ready archive's nominal time (name, UTC) and its modification time."""
    ready = ready_deliveries(listing, tables)
    nominal = nominal_time_of_name(F.col("archive"))
    delay = F.floor((F.unix_micros("archive_modified") - F.unix_micros(nominal)) / F.lit(60_000_000))
    return (ready.filter(nominal.isNotNull())
            .select("folder", "table_name", "run_date", "archive", delay.cast("bigint").alias("delay_minutes")))


def late_files(listing: DataFrame) -> DataFrame:
    """Files modified on a later UTC day than the date in their name."""
    named = _named(listing)
    days_late = F.datediff(utc_date(F.col("modified")), F.col("run_date"))
    return (named.withColumn("days_late", days_late)
            .filter(F.col("days_late") > 0)
            .select("path", "run_date", "modified", F.col("days_late").cast("int").alias("days_late")))


def latest_ready_delivery(listing: DataFrame) -> DataFrame:
    """The newest ready day of each table in each folder, with its archive."""
    named = _named(listing)
    name = F.col("name")
    ready = (named.groupBy("folder", "table_name", "run_date")
             .agg(F.bool_or(is_marker(name)).alias("has_marker"),
                  F.min(F.when(is_archive(name), name)).alias("archive"))
             .filter(F.col("has_marker") & F.col("archive").isNotNull()))
    latest = (ready.groupBy("folder", "table_name")
              .agg(F.max(F.struct("run_date", "archive")).alias("latest")))
    return latest.select("folder", "table_name", "latest.run_date", "latest.archive")


def landing_volume(listing: DataFrame) -> DataFrame:
    """Archive counts, bytes and day span per folder and table."""
    archives = _named(listing).filter(is_archive(F.col("name")))
    return (archives.groupBy("folder", "table_name")
            .agg(F.count(F.lit(1)).alias("archives"), F.sum("size").alias("total_bytes"),
                 F.count_distinct("run_date").alias("days"), F.min("run_date").alias("first_day"),
                 F.max("run_date").alias("last_day")))

"""Parsing of landing file names and snapshot paths.

Deliveries are named ``<TABLE>_<yyyyMMdd>_<HHmm>.zip`` with a ``.txt`` ready
marker. A name's table is the text before its first ``_<8 digits>_`` group,
and its day is that date. Snapshots are folders named
``<name>-<yyyyMMdd-HHmmss>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from secmaster.functions.time import utc_timestamp

# Table prefix, delivery date and the time that may follow it.
_NAME_PATTERN = r"^(.*?)_([0-9]{8})_"
_NOMINAL_PATTERN = r"^(.*?)_([0-9]{8})_([0-9]{4})"
# Snapshot folder name at the end of a path.
_SNAPSHOT_PATTERN = r"(^|/)[^/]+-([0-9]{8})-([0-9]{6})\.parquet$"


def ascii_upper(col: Column | str) -> Column:
    """Upper-case ASCII letters only, leaving other characters as they are."""
    col = F.col(col) if isinstance(col, str) else col
    return F.translate(col, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def has_table_day(name: Column) -> Column:
    """True when the name has a ``_<8 digits>_`` group."""
    return F.regexp_like(name, F.lit(_NAME_PATTERN))


def table_of_name(name: Column) -> Column:
    """Table part of a delivery file name; NULL when the name has no date group."""
    return F.when(has_table_day(name), F.regexp_extract(name, _NAME_PATTERN, 1))


def day_of_name(name: Column) -> Column:
    """Delivery date of a file name; NULL when absent or not a valid date."""
    digits = F.regexp_extract(name, _NAME_PATTERN, 2)
    return F.when(has_table_day(name), F.try_to_date(digits, "yyyyMMdd"))


def nominal_time_of_name(name: Column) -> Column:
    """``yyyyMMdd`` and ``HHmm`` after the table, read as UTC; NULL when no HHmm follows."""
    date = F.regexp_extract(name, _NOMINAL_PATTERN, 2)
    hhmm = F.regexp_extract(name, _NOMINAL_PATTERN, 3)
    ts = utc_timestamp(F.substring(date, 1, 4).cast("int"), F.substring(date, 5, 2).cast("int"),
                       F.substring(date, 7, 2).cast("int"), F.substring(hhmm, 1, 2).cast("int"),
                       F.substring(hhmm, 3, 2).cast("int"))
    return F.when(F.regexp_like(name, F.lit(_NOMINAL_PATTERN)), ts)


def is_marker(name: Column) -> Column:
    """Ready marker: the name ends in ``txt`` (no dot required)."""
    return name.endswith("txt")


def is_archive(name: Column) -> Column:
    """Archive: the name ends in ``zip``."""
    return name.endswith("zip")


def snapshot_time_of_path(path: Column) -> Column:
    """Time stamp in a snapshot path's folder name (UTC); NULL for other paths."""
    date = F.regexp_extract(path, _SNAPSHOT_PATTERN, 2)
    tod = F.regexp_extract(path, _SNAPSHOT_PATTERN, 3)
    ts = utc_timestamp(F.substring(date, 1, 4).cast("int"), F.substring(date, 5, 2).cast("int"),
                       F.substring(date, 7, 2).cast("int"), F.substring(tod, 1, 2).cast("int"),
                       F.substring(tod, 3, 2).cast("int"), F.substring(tod, 5, 2).cast("int"))
    return F.when(F.regexp_like(path, F.lit(_SNAPSHOT_PATTERN)), ts)


def extract_table_of_member(member: Column) -> Column:
    """Registered table name of an extract file: drop digits and underscores, then the last four characters."""
    stripped = F.regexp_replace(member, "[0-9_]", "")
    return F.substring(stripped, F.lit(1), F.greatest(F.length(stripped) - 4, F.lit(0)))


def stem_of(name: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_replace(name, r"\.[^./]*$", "")


def base_name(path: Column) -> Column:
    """Last component of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)

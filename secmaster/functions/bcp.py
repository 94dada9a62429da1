"""Column functions for bulk-copy (BCP) extract text.

A BCP file separates fields with ``|^|`` and ends records with ``|!|``; the
first record is the header. Fields are first turned into U+0001, then the
text is split at the terminator, so a field whose whole value is ``!``
(``|^|!|^|``) is never mistaken for a terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from secmaster.functions.time import utc_timestamp

FIELD_SEP = "|^|"
ROW_TERMINATOR = "|!|"
UNIT_SEP = "\u0001"

_TERMINATOR_REGEX = r"\|!\|"


def normalise_line(value: Column) -> Column:
    """Replace every field separator with U+0001."""
    return F.replace(value, F.lit(FIELD_SEP), F.lit(UNIT_SEP))


def records_of_line(value: Column) -> Column:
    """Array of the records in one line: split at the terminator, empty pieces dropped.

    A line end also ends a record, so a missing final terminator still
    yields its record and a blank line yields none.
    """
    pieces = F.split(normalise_line(value), _TERMINATOR_REGEX, -1)
    return F.filter(pieces, lambda piece: piece != F.lit(""))


def fields_of(record: Column) -> Column:
    """Fields of a normalised record; n separators give n + 1 fields."""
    return F.split(record, UNIT_SEP, -1)


def empty_as_null(value: Column) -> Column:
    """NULL for an empty field, the text otherwise."""
    return F.nullif(value, F.lit(""))


def parse_bcp_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (optionally with fractional seconds) read as UTC; NULL if malformed."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)$"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    ts = utc_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                       part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(8,6)"))
    return F.when(F.regexp_like(text, F.lit(pattern)), ts)


def typed_field(text: Column, data_type: str) -> Column:
    """Cast one field's text to its declared type; a value that does not parse is NULL."""
    value = empty_as_null(text)
    if data_type == "timestamp":
        return parse_bcp_timestamp(value)
    if data_type == "string":
        return value
    return value.try_cast(data_type)


# Types that a column without a declared one can have, in order of preference, and how their values are written.
INFERRED_TYPES = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]",
}


def fits_type(text: Column, data_type: str) -> Column:
    """Whether a non-empty field is written as ``data_type`` and has a value of it; nothing is trimmed."""
    written = F.regexp_like(text, F.lit(rf"\A({INFERRED_TYPES[data_type]})\z"))
    return F.when(written, typed_field(text, data_type).isNotNull()).otherwise(False)

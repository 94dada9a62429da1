"""Jobs over the text of extract files (``extract_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.operators import extracts as X
from secmaster.session import scratch_dir
from secmaster.sources.tables import read_table

_RECORDS = """
SELECT archive, member, line_no, CAST(unnest(generate_series(1, len(recs))) AS INTEGER) AS seq,
       unnest(recs) AS record
FROM (SELECT *, list_filter(string_split(replace(value, '|^|', chr(1)), '|!|'), lambda x: x <> '') AS recs
      FROM extract_lines)
"""

READ_BCP_RECORDS_SQL = _RECORDS

_DATA_RECORDS = f"""
WITH r AS ({_RECORDS}),
h AS (SELECT archive, member, arg_min(record, (line_no, seq)) AS header,
             min((line_no, seq)) AS hpos FROM r GROUP BY archive, member)
SELECT r.*, len(string_split(h.header, chr(1))) AS expected, len(string_split(r.record, chr(1))) AS found
FROM r JOIN h USING (archive, member) WHERE (r.line_no, r.seq) <> h.hpos
"""

MALFORMED_RECORDS_SQL = f"""
SELECT archive, member, line_no, seq, CAST(expected AS INTEGER) AS expected,
       CAST(found AS INTEGER) AS found, record
FROM ({_DATA_RECORDS}) WHERE expected <> found
"""

EXTRACT_RECORD_COUNTS_SQL = f"""
WITH d AS ({_DATA_RECORDS}),
l AS (SELECT archive, member, count(*) AS lines FROM extract_lines GROUP BY ALL),
c AS (SELECT archive, member, count(*) AS records, count(*) FILTER (WHERE expected <> found) AS malformed
      FROM d GROUP BY ALL)
SELECT l.archive, l.member, l.lines, coalesce(c.records, 0) AS records, coalesce(c.malformed, 0) AS malformed
FROM l LEFT JOIN c USING (archive, member)
"""

REGISTER_EXTRACTS_SQL = """
WITH m AS (SELECT DISTINCT member,
                  left(regexp_replace(member, '[0-9_]', '', 'g'),
                       greatest(length(regexp_replace(member, '[0-9_]', '', 'g')) - 4, 0)) AS table_name
           FROM extract_lines)
SELECT member, table_name, member = max(member) OVER (PARTITION BY table_name) AS chosen FROM m
"""

EXTRACT_SCHEMA_DRIFT_SQL = f"""
WITH r AS ({_RECORDS}),
h AS (SELECT archive, member, string_split(arg_min(record, (line_no, seq)), chr(1)) AS hdr
      FROM r GROUP BY archive, member),
d AS (SELECT * FROM (VALUES
  ('EANORGANIZATION', ['OrganizationID', 'PreferredID', 'MainQuoteId', 'AdminStatus', 'OrganizationStatusCode']),
  ('EANINSTRUMENT', ['InstrumentID', 'PreferredID', 'PrefIssuedByOrganizationID', 'MainQuoteId', 'RCSAssetClass']),
  ('EANQUOTE', ['QuoteID', 'PrefIsQuoteOfInstrumentID', 'TickerSymbol', 'MIC', 'AssetState']),
  ('EANFMMIDENTIFIER', ['IdentifierEntityID', 'IdentifierValue', 'IdentifierTypeID', 'EffectiveFrom', 'EffectiveTo']),
  ('EANFMMSOURCENAME', ['SourceID', 'SourceName', 'NameType'])) t(table_name, declared))
SELECT h.archive, h.member, d.table_name,
       list_filter(d.declared, lambda c: NOT list_contains(h.hdr, c)) AS missing,
       list_filter(h.hdr, lambda c: NOT list_contains(d.declared, c)) AS extra,
       list_filter(h.hdr, lambda c: list_contains(d.declared, c))
         <> list_filter(d.declared, lambda c: list_contains(h.hdr, c)) AS reordered
FROM h JOIN d ON d.table_name = regexp_extract(h.member, '^(.*?)_([0-9]{{8}})_', 1)
WHERE regexp_matches(h.member, '^(.*?)_([0-9]{{8}})_')
"""

QUOTE_HEADER = schemas.DECLARED_COLUMNS["EANQUOTE"]


def lines_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder's extract lines."""
    return read_table(spark, base_dir, "extract_lines")


def bcp_records_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every extract line."""
    return X.read_bcp_records(lines_of(spark, base_dir))


def malformed_records_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose field count differs from their member's header."""
    return X.malformed_records(lines_of(spark, base_dir))


def extract_record_counts_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, data records and malformed records per extract member."""
    return X.extract_record_counts(lines_of(spark, base_dir))


def extract_schema_drift_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, extra and reordered columns of each core member's header."""
    return X.extract_schema_drift(lines_of(spark, base_dir))


def registered_extracts_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table name of every member and which member registers it."""
    return X.register_extracts(lines_of(spark, base_dir))


def first_member(lines: DataFrame, table: str, header: list[str] | None = None) -> tuple[str, str] | None:
    """The smallest (archive, member) of a delivery table, optionally with an exact header."""
    members = X.member_tables(lines).filter(F.col("table_name") == table)
    if header is not None:
        headers = X.member_headers(X.read_bcp_records(lines.join(members, X.MEMBER_KEY, "left_semi")))
        exact = headers.filter(F.col("header") == "\u0001".join(header)).select(*X.MEMBER_KEY)
        members = members.join(exact, X.MEMBER_KEY, "left_semi")
    row = members.agg(F.min(F.struct(*X.MEMBER_KEY)).alias("m")).first()
    return (row["m"]["archive"], row["m"]["member"]) if row and row["m"] else None


def _member_lines(lines: DataFrame, key: tuple[str, str] | None) -> DataFrame:
    if key is None:
        return lines.limit(0)
    return lines.filter((F.col("archive") == key[0]) & (F.col("member") == key[1]))


def quote_extract_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first quote member, typed with the declared quote schema; malformed records go to a quarantine folder."""
    lines = lines_of(spark, base_dir)
    typed, quarantine = X.read_extract(_member_lines(lines, first_member(lines, "EANQUOTE")),
                                       schemas.declared_schema("EANQUOTE"))
    quarantine.write.parquet(scratch_dir(spark, "quarantine"))
    return typed


def quote_csv_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first quote member with the declared header, saved as U+0001 text and read back."""
    lines = lines_of(spark, base_dir)
    key = first_member(lines, "EANQUOTE", QUOTE_HEADER)
    member_lines = _member_lines(lines, key)
    stem = key[1].rsplit(".", 1)[0] if key else "EANQUOTE"
    records = X.data_records(X.read_bcp_records(member_lines)).select(*X.MEMBER_KEY, "line_no", "seq", "record")
    path = X.bcp_to_csv(records, QUOTE_HEADER, scratch_dir(spark, "csv"), stem)
    return X.read_csv_extract(spark, path, QUOTE_HEADER)


def all_extracts_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member parsed into its delivery table's typed columns, in one long-format union.

    One row per well-formed data record, tagged with ``table_name``; columns
    are the union of all tables' columns (NULL where a table lacks one).
    """
    tables = X.load_all_extracts(lines_of(spark, base_dir))
    frames = [typed.withColumn("table_name", F.lit(name)) for name, (typed, _bad) in sorted(tables.items())]
    if not frames:
        return spark.createDataFrame([], "table_name string")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def _quote_member_sql(exact_header: bool) -> str:
    header_test = ("AND h.header = 'QuoteID' || chr(1) || 'PrefIsQuoteOfInstrumentID' || chr(1) || 'TickerSymbol' "
                   "|| chr(1) || 'MIC' || chr(1) || 'AssetState'") if exact_header else ""
    return f"""
WITH r AS ({_RECORDS}),
h AS (SELECT archive, member, arg_min(record, (line_no, seq)) AS header, min((line_no, seq)) AS hpos
      FROM r GROUP BY archive, member),
cand AS (SELECT h.* FROM h WHERE regexp_matches(h.member, '^(.*?)_([0-9]{{8}})_')
         AND regexp_extract(h.member, '^(.*?)_([0-9]{{8}})_', 1) = 'EANQUOTE' {header_test}),
pick AS (SELECT * FROM cand ORDER BY archive, member LIMIT 1),
d AS (SELECT string_split(r.record, chr(1)) AS f, string_split(pick.header, chr(1)) AS hf
      FROM r JOIN pick USING (archive, member) WHERE (r.line_no, r.seq) <> pick.hpos)
"""


def _field(name: str) -> str:
    return f"nullif(CASE WHEN list_position(hf, '{name}') > 0 THEN f[list_position(hf, '{name}')] END, '')"


READ_EXTRACT_SQL = _quote_member_sql(False) + f"""
SELECT TRY_CAST({_field('QuoteID')} AS BIGINT) AS QuoteID,
       TRY_CAST({_field('PrefIsQuoteOfInstrumentID')} AS BIGINT) AS PrefIsQuoteOfInstrumentID,
       {_field('TickerSymbol')} AS TickerSymbol, {_field('MIC')} AS MIC, {_field('AssetState')} AS AssetState
FROM d WHERE len(f) = len(hf)
"""

BCP_TO_CSV_SQL = _quote_member_sql(True) + """
SELECT nullif(f[1], '') AS QuoteID, CASE WHEN len(f) >= 2 THEN nullif(f[2], '') END AS PrefIsQuoteOfInstrumentID,
       CASE WHEN len(f) >= 3 THEN nullif(f[3], '') END AS TickerSymbol,
       CASE WHEN len(f) >= 4 THEN nullif(f[4], '') END AS MIC,
       CASE WHEN len(f) >= 5 THEN nullif(f[5], '') END AS AssetState
FROM d
"""


def _typed_union_sql() -> str:
    """SQL typing every member of the five core tables by header name, unioned by column name."""
    parts = []
    for extract in sorted(schemas.DECLARED_COLUMNS):
        cols = []
        for field in schemas.declared_schema(extract).fields:
            text = (f"nullif(CASE WHEN list_position(hf, '{field.name}') > 0 "
                    f"THEN f[list_position(hf, '{field.name}')] END, '')")
            kind = field.dataType.simpleString()
            if kind == "bigint":
                cols.append(f"TRY_CAST({text} AS BIGINT) AS {field.name}")
            elif kind == "timestamp":
                cols.append(f"timezone('UTC', try_strptime({text}, '%Y-%m-%d %H:%M:%S')) AS {field.name}")
            else:
                cols.append(f"{text} AS {field.name}")
        parts.append(f"SELECT {', '.join(cols)}, '{extract}' AS table_name FROM d WHERE t = '{extract}' "
                     f"AND len(f) = len(hf)")
    return "\nUNION ALL BY NAME\n".join(parts)


LOAD_ALL_EXTRACTS_SQL = f"""
WITH r AS ({_RECORDS}),
h AS (SELECT archive, member, arg_min(record, (line_no, seq)) AS header, min((line_no, seq)) AS hpos
      FROM r GROUP BY archive, member),
d AS (SELECT regexp_extract(r.member, '^(.*?)_([0-9]{{8}})_', 1) AS t, string_split(r.record, chr(1)) AS f,
             string_split(h.header, chr(1)) AS hf
      FROM r JOIN h USING (archive, member)
      WHERE (r.line_no, r.seq) <> h.hpos AND regexp_matches(r.member, '^(.*?)_([0-9]{{8}})_'))
{_typed_union_sql()}
"""


def inferred_columns_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column types of every extract member of the folder, found from the values."""
    lines = read_table(spark, base_dir, "extract_lines").unionByName(read_table(spark, base_dir, "reference_lines"))
    return X.inferred_columns(lines)


INFERRED_COLUMNS_SQL = f"""
WITH r AS ({_RECORDS.replace("extract_lines", "(SELECT * FROM extract_lines UNION ALL BY NAME SELECT * FROM reference_lines)")}),
h AS (SELECT archive, member, string_split(arg_min(record, (line_no, seq)), chr(1)) AS hf, min((line_no, seq)) AS hpos
      FROM r GROUP BY archive, member),
c AS (SELECT archive, member, unnest(generate_series(1, len(hf))) AS position, unnest(hf) AS column_name FROM h),
v AS (SELECT archive, member, unnest(generate_series(1, len(f))) AS position, unnest(f) AS x
      FROM (SELECT r.archive, r.member, string_split(r.record, chr(1)) AS f, hf
            FROM r JOIN h USING (archive, member) WHERE (r.line_no, r.seq) <> h.hpos) WHERE len(f) = len(hf))
SELECT archive, member, CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN count(x) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(ltrim(x, '+') AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                          AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS column_type, count(x) AS filled
FROM c LEFT JOIN (SELECT * FROM v WHERE x <> '') USING (archive, member, position) GROUP BY ALL
"""

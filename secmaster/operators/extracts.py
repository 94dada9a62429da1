"""Parsing bulk-copy extract text into records and typed tables.

Input is a DataFrame of lines ``(archive, member, line_no, value)``, as read
from expanded extract files. Records are cut per line (see
:mod:`secmaster.functions.bcp`), the first record of each member is its
header, and fields bind to columns by header name. Members can be far larger
than a task, so headers are found with a grouped aggregation (partial
aggregation on the map side) and joined back, never with a per-member window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secmaster import schemas
from secmaster.functions.bcp import INFERRED_TYPES, ROW_TERMINATOR, fields_of, fits_type, records_of_line, typed_field
from secmaster.functions.names import extract_table_of_member, stem_of, table_of_name
from secmaster.operators.tickers import materialized_broadcast

# Largest number of member headers broadcast to the record scan.
HEADER_BROADCAST_MAX_ROWS = 100_000

MEMBER_KEY = ["archive", "member"]


def read_bcp_records(lines: DataFrame) -> DataFrame:
    """One row per record: ``(archive, member, line_no, seq, record)``.

    Any other columns of ``lines`` (such as a delivery key) are carried along.

    ``seq`` is the record's position among the records of its line, from 1;
    blank lines and empty pieces give no record; repeats stay.
    """
    carry = [c for c in lines.columns if c not in (*MEMBER_KEY, "line_no", "value")]
    exploded = lines.select(*carry, *MEMBER_KEY, "line_no",
                            F.posexplode(records_of_line(F.col("value"))).alias("pos", "record"))
    return exploded.select(*carry, *MEMBER_KEY, "line_no", (F.col("pos") + 1).cast("int").alias("seq"),
                           "record")


def member_headers(records: DataFrame) -> DataFrame:
    """First record of each member, as ``(archive, member, header_line, header_seq, header)``."""
    first = records.groupBy(*MEMBER_KEY).agg(
        F.min(F.struct("line_no", "seq", "record")).alias("h"))
    return first.select(*MEMBER_KEY, F.col("h.line_no").alias("header_line"),
                        F.col("h.seq").alias("header_seq"), F.col("h.record").alias("header"))


def headers_of_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`member_headers`, from lines: only the first line with a record is split, not the whole text."""
    filled = lines.filter(F.replace("value", F.lit(ROW_TERMINATOR), F.lit("")) != "")
    first = filled.groupBy(*MEMBER_KEY).agg(F.min(F.struct("line_no", "value")).alias("h"))
    return first.select(*MEMBER_KEY, F.col("h.line_no").alias("header_line"), F.lit(1).alias("header_seq"),
                        records_of_line(F.col("h.value"))[0].alias("header"))


def data_records(records: DataFrame, max_broadcast_rows: int = HEADER_BROADCAST_MAX_ROWS,
                 headers: DataFrame | None = None) -> DataFrame:
    """Records other than headers, each with its member's header fields and both field counts.

    The header table (one row per member) is stored once and broadcast when
    small, so the record scan is not repeated to size it. A caller that
    parses several tables can pass ``headers`` computed once for all of them.
    """
    if headers is None:
        headers = materialized_broadcast(member_headers(records), max_broadcast_rows)
    joined = records.join(headers, MEMBER_KEY, "inner")
    is_header = (F.col("line_no") == F.col("header_line")) & (F.col("seq") == F.col("header_seq"))
    return (joined.filter(~is_header)
            .withColumn("header_fields", fields_of(F.col("header")))
            .withColumn("fields", fields_of(F.col("record")))
            .withColumn("expected", F.size("header_fields").cast("int"))
            .withColumn("found", F.size("fields").cast("int")))


def malformed_records(lines: DataFrame) -> DataFrame:
    """Data records whose field count differs from their header's."""
    recs = data_records(read_bcp_records(lines))
    return (recs.filter(F.col("expected") != F.col("found"))
            .select(*MEMBER_KEY, "line_no", "seq", "expected", "found", "record"))


def extract_record_counts(lines: DataFrame) -> DataFrame:
    """Per member: lines (blank ones included), data records and malformed records."""
    line_counts = lines.groupBy(*MEMBER_KEY).agg(F.count(F.lit(1)).alias("lines"))
    recs = data_records(read_bcp_records(lines))
    rec_counts = recs.groupBy(*MEMBER_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("expected") != F.col("found"), True)).alias("malformed"))
    return (line_counts.join(rec_counts, MEMBER_KEY, "left")
            .select(*MEMBER_KEY, "lines", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed")))


def _declared_map() -> Column:
    entries = []
    for table, cols in schemas.DECLARED_COLUMNS.items():
        entries += [F.lit(table), F.array(*[F.lit(c) for c in cols])]
    return F.create_map(*entries)


def extract_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare each core member's header with its table's declared columns.

    ``missing`` lists declared columns absent from the header (declared
    order), ``extra`` header columns not declared (header order), and
    ``reordered`` tells whether the declared columns present appear in
    another relative order.
    """
    headers = member_headers(read_bcp_records(lines))
    table = table_of_name(F.col("member"))
    declared = F.try_element_at(_declared_map(), F.col("table_name"))
    hdr = fields_of(F.col("header"))
    out = (headers.withColumn("table_name", table)
           .filter(F.col("table_name").isin(schemas.CORE_TABLES))
           .withColumn("declared", declared)
           .withColumn("hdr", hdr))
    d, h = F.col("declared"), F.col("hdr")
    return out.select(
        *MEMBER_KEY, "table_name",
        F.filter(d, lambda c: ~F.array_contains(h, c)).alias("missing"),
        F.filter(h, lambda c: ~F.array_contains(d, c)).alias("extra"),
        (F.filter(h, lambda c: F.array_contains(d, c))
         != F.filter(d, lambda c: F.array_contains(h, c))).alias("reordered"))


def _bind(recs: DataFrame, schema: T.StructType) -> list[Column]:
    cols = []
    for field in schema.fields:
        pos = F.array_position(F.col("header_fields"), F.lit(field.name))
        text = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        cols.append(typed_field(text, field.dataType.simpleString()).alias(field.name))
    return cols


def parse_extract(records: DataFrame, schema: T.StructType,
                  max_broadcast_rows: int = HEADER_BROADCAST_MAX_ROWS,
                  carry: Sequence[str] = (), headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined records of one table's members.

    Fields bind by header name, so reordered columns land right and extra
    columns are dropped; a column missing from the header is NULL. Empty is
    NULL and a value that does not parse as its type is NULL. Records whose
    field count differs from the header's go to the quarantine
    ``(archive, member, line_no, seq, expected, found, record)``. Columns
    named in ``carry`` are kept on both outputs.
    """
    return typed_records(data_records(records, max_broadcast_rows, headers), schema, carry)


def typed_records(recs: DataFrame, schema: T.StructType, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The two outputs of :func:`parse_extract` from records that are already split into fields."""
    good = recs.filter(F.col("expected") == F.col("found"))
    bad = recs.filter(F.col("expected") != F.col("found")).select(
        *carry, *MEMBER_KEY, "line_no", "seq", "expected", "found", "record")
    return good.select(*carry, *_bind(good, schema)), bad


def schema_from_header(columns: Sequence[str]) -> T.StructType:
    """Typed schema for header columns: IDs bigint, validity bounds timestamps, the rest text."""
    return T.StructType([T.StructField(c, schemas.column_type(c), True) for c in columns])


def inferred_columns(lines: DataFrame) -> DataFrame:
    """Type of every header column of every member, found from all its values.

    Returns ``(archive, member, position, column_name, column_type, filled)``. The type is
    the first of bigint, double, timestamp and string that all non-empty values fit; a
    column without values is string. Only records as wide as the header count.
    """
    records = read_bcp_records(lines)
    headers = materialized_broadcast(member_headers(records), HEADER_BROADCAST_MAX_ROWS)
    recs = data_records(records, headers=headers).filter(F.col("expected") == F.col("found"))
    values = recs.select(*MEMBER_KEY, F.posexplode("fields").alias("_at", "_text")).filter(F.col("_text") != "")
    fits = {kind: F.coalesce(F.every(fits_type(F.col("_text"), kind)), F.lit(False)).alias(kind) for kind in INFERRED_TYPES}
    facts = values.groupBy(*MEMBER_KEY, "_at").agg(F.count(F.lit(1)).alias("filled"), *fits.values())
    columns = headers.select(*MEMBER_KEY, F.posexplode(fields_of(F.col("header"))).alias("_at", "column_name"))
    kind = F.coalesce(*[F.when(F.col(k), F.lit(k)) for k in INFERRED_TYPES], F.lit("string"))
    return columns.join(facts, [*MEMBER_KEY, "_at"], "left").select(
        *MEMBER_KEY, (F.col("_at") + 1).cast("int").alias("position"), "column_name", kind.alias("column_type"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))


def read_inferred(lines: DataFrame, archive: str, member: str) -> tuple[DataFrame, DataFrame]:
    """Typed table and quarantine of one member, its column types found from its values."""
    own = lines.filter((F.col("archive") == archive) & (F.col("member") == member))
    found = inferred_columns(own).orderBy("position").collect()  # one row per column
    types = {r["column_name"]: r["column_type"] for r in reversed(found)}
    return read_extract(own, T.StructType.fromDDL(", ".join(f"`{r}` {types[r]}" for r in dict.fromkeys(r["column_name"] for r in found))))


def read_extract(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed table and quarantine of the members in ``lines``."""
    return parse_extract(read_bcp_records(lines), schema)


def register_extracts(members: DataFrame) -> DataFrame:
    """Table name of each distinct member and whether it is the one that registers the name.

    The name drops every digit and underscore, then the last four characters;
    among members with the same name the greatest member name is chosen.
    """
    distinct = members.select("member").distinct().withColumn("table_name",
                                                               extract_table_of_member(F.col("member")))
    latest = distinct.groupBy("table_name").agg(F.max("member").alias("_chosen"))
    return (distinct.join(latest, "table_name")
            .select("member", "table_name", (F.col("member") == F.col("_chosen")).alias("chosen")))


def bcp_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All-string columns bound by position to the header; short records padded with NULL."""
    fields = F.col("fields")
    return records.select(*[
        F.when(F.size(fields) > i, F.nullif(F.try_element_at(fields, F.lit(i + 1)), F.lit(""))).alias(c)
        for i, c in enumerate(columns)
    ])


def bcp_to_csv(records: DataFrame, header: Sequence[str], out_dir: str, stem: str) -> str:
    """Save normalised records as ``<out_dir>/<stem>.csv``, fields separated by U+0001.

    Written with a header line, nothing trimmed; an earlier output of the
    same stem is replaced. Returns the output path.
    """
    path = f"{out_dir.rstrip('/')}/{stem}.csv"
    data = records.withColumn("fields", fields_of(F.col("record")))
    (bcp_columns(data, header).write.mode("overwrite")
     .option("sep", "\u0001").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_csv_extract(spark, path: str, header: Sequence[str]) -> DataFrame:
    """Read a U+0001-separated headed extract back as all-string columns."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    return (spark.read.schema(schema).option("sep", "\u0001").option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False).csv(path))


def member_tables(lines: DataFrame) -> DataFrame:
    """Distinct members with their delivery table (text before the first date group) and stem."""
    return (lines.select(*MEMBER_KEY).distinct()
            .withColumn("table_name", table_of_name(F.col("member")))
            .withColumn("stem", stem_of(F.col("member"))))


def load_all_extracts(lines: DataFrame,
                      max_broadcast_rows: int = HEADER_BROADCAST_MAX_ROWS) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Parse every member into one typed table per delivery table name.

    Core tables use their declared schemas; any other table has the columns of
    all its members, typed by the column-name rule. A member without a date in its
    name belongs to the table named before its last number. Returns
    ``{table_name: (typed, quarantine)}``. Only the distinct columns per table
    reach the driver.
    """
    records = read_bcp_records(lines)
    # One pass finds every member's header; the stored result serves the driver summary and all parses.
    all_headers = materialized_broadcast(member_headers(records), max_broadcast_rows)
    member = F.col("member")
    table = F.coalesce(table_of_name(member), F.regexp_replace(stem_of(member), r"(_[0-9]+)+$", ""))
    columns = (all_headers.select(table.alias("table_name"), *MEMBER_KEY, F.posexplode(fields_of(F.col("header"))).alias("at", "name"))
               .groupBy("table_name", "name").agg(F.min(F.struct(*MEMBER_KEY, "at")).alias("first"))
               .groupBy("table_name").agg(F.sort_array(F.collect_list(F.struct("first", "name"))).alias("columns")))
    out = {}
    for row in columns.collect():
        name = row["table_name"]
        if name in schemas.DECLARED_COLUMNS:
            schema = schemas.declared_schema(name)
        else:
            schema = schema_from_header([c["name"] for c in row["columns"]])
        own = records.filter(member.startswith(name) & (table == F.lit(name)))
        out[name] = parse_extract(own, schema, max_broadcast_rows, headers=all_headers)
    return out


def register_extract_views(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse the chosen member of every registered table name and register it as a temporary view.

    Names follow :func:`register_extracts` (a later member replaces an
    earlier one); columns are typed from the member's header by the
    column-name rule. Only one header row per name reaches the driver.
    """
    names = register_extracts(lines.select("member")).filter(F.col("chosen"))
    chosen = lines.select(*MEMBER_KEY).distinct().join(names, "member")
    first = chosen.groupBy("table_name").agg(F.min(F.struct("archive", "member")).alias("m"))
    picked = first.select("table_name", F.col("m.archive").alias("archive"), F.col("m.member").alias("member"))
    records = read_bcp_records(lines.join(F.broadcast(picked.drop("table_name")), MEMBER_KEY, "left_semi"))
    headers = member_headers(records).join(picked, MEMBER_KEY)
    views = {}
    for row in headers.select("table_name", "archive", "member", "header").collect():
        schema = schema_from_header(list(dict.fromkeys(row["header"].split("\u0001"))))
        own = records.filter((F.col("archive") == row["archive"]) & (F.col("member") == row["member"]))
        typed, _bad = parse_extract(own, schema)
        typed.createOrReplaceTempView(row["table_name"])
        views[row["table_name"]] = typed
    return views

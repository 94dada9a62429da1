"""Bulk-copy parsing: the worked example, a round trip of random tables, and SQL over the test tables."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import duck
from helpers import multiset
from secmaster import schemas
from secmaster.operators import extracts as X
from secmaster.plans import extracts as P

QUOTE_SCHEMA = schemas.declared_schema("EANQUOTE")


def _lines(spark, rows, member="EANQUOTE_20170821_1247.bcp"):
    return spark.createDataFrame([("a.zip", member, i + 1, v) for i, v in enumerate(rows)],
                                 "archive string, member string, line_no long, value string")


def test_worked_example(spark):
    lines = _lines(spark, [
        "QuoteID|^|PrefIsQuoteOfInstrumentID|^|TickerSymbol|^|MIC|^|AssetState|!|",
        "100|^|10|^|AAA|^|XAAA|^|AC|!|",
        "104|^|10|^||^||^|AC|!|200|^|21|^|0005|^|XAAA|^||!|",
        "300|^|10|^|!|^|XAAA|^|AC|!|",
        "",
    ])
    typed, bad = X.read_extract(lines, QUOTE_SCHEMA)
    assert multiset(typed.collect()) == multiset([
        (100, 10, "AAA", "XAAA", "AC"), (104, 10, None, None, "AC"),
        (200, 21, "0005", "XAAA", None), (300, 10, "!", "XAAA", "AC")])
    assert bad.count() == 0
    seqs = sorted((r.line_no, r.seq) for r in X.read_bcp_records(lines).collect())
    assert seqs == [(1, 1), (2, 1), (3, 1), (3, 2), (4, 1)]


def test_header_binding_width_and_types(spark):
    lines = _lines(spark, [
        "AssetState|^|MIC|^|QuoteCode|^|TickerSymbol|^|PrefIsQuoteOfInstrumentID|^|QuoteID|!|",
        "AC|^|XAAA|^|q1|^|0042|^|10|^|7|!|",
        "DC|^|XBBB|^|q2|^|AB.K|^|x10|^|8|!|",
        "AC|^|XCCC|^|q3|^|short|!|",
        "AC|^|XDDD|^|q4|^|long|^|1|^|2|^|3|!|",
        "AC|^|XEEE|^|q5|^|Ünï|^|11|^|9",
    ])
    typed, bad = X.read_extract(lines, QUOTE_SCHEMA)
    assert multiset(typed.collect()) == multiset([
        (7, 10, "0042", "XAAA", "AC"), (8, None, "AB.K", "XBBB", "DC"), (9, 11, "Ünï", "XEEE", "AC")])
    assert sorted((r.line_no, r.expected, r.found) for r in bad.collect()) == [(4, 6, 4), (5, 6, 7)]


def test_register_names(spark):
    members = spark.createDataFrame([("EANQUOTE_20240115_0600.bcp",), ("EANQUOTE_20240116_0600.bcp",),
                                     ("EANVALUEDOMAINENUMERATION_20150305_1848_sm2.bcp",)], "member string")
    got = {r.member: (r.table_name, r.chosen) for r in X.register_extracts(members).collect()}
    assert got == {"EANQUOTE_20240115_0600.bcp": ("EANQUOTE", False),
                   "EANQUOTE_20240116_0600.bcp": ("EANQUOTE", True),
                   "EANVALUEDOMAINENUMERATION_20150305_1848_sm2.bcp": ("EANVALUEDOMAINENUMERATIONsm", True)}


_text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                                             blacklist_characters="|\n\r\x01"),
                                     max_size=8), st.sampled_from(["!", "0005", "a|b", "^", "x!y"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)), _text, _text),
                     min_size=0, max_size=12),
       per_line=st.integers(1, 4), final_terminator=st.booleans())
def test_round_trip(spark, rows, per_line, final_terminator):
    header = "QuoteID|^|TickerSymbol|^|MIC|!|"
    records = ["|^|".join("" if v is None else str(v) for v in row) + "|!|" for row in rows]
    lines = [header] + ["".join(records[i:i + per_line]) for i in range(0, len(records), per_line)]
    if not final_terminator and len(lines) > 1:
        lines[-1] = lines[-1][:-3]
    schema = schemas.declared_schema("EANQUOTE")
    typed, bad = X.read_extract(_lines(spark, lines), schema)
    expected = [(q, None, t if t != "" else None, m if m != "" else None, None) for q, t, m in rows]
    assert bad.count() == 0
    assert multiset(typed.collect()) == multiset(expected)


def test_csv_round_trip(spark, tmp_path):
    lines = _lines(spark, [
        "QuoteID|^|PrefIsQuoteOfInstrumentID|^|TickerSymbol|^|MIC|^|AssetState|!|",
        "1|^|10|^| lead|^|XAAA|^|AC|!|2|^|11|^|trail |^||^|DC|!|",
        "3|^|12|^|\"q\"|^|XB|!|",
        "4|^|13|^|x|^|XC|^|AC|^|extra|!|",
    ])
    records = X.data_records(X.read_bcp_records(lines)).select(*X.MEMBER_KEY, "line_no", "seq", "record")
    header = schemas.DECLARED_COLUMNS["EANQUOTE"]
    path = X.bcp_to_csv(records, header, str(tmp_path), "EANQUOTE_20170821_1247")
    assert path.endswith("/EANQUOTE_20170821_1247.csv")
    back = X.read_csv_extract(spark, path, header)
    assert multiset(back.collect()) == multiset([
        ("1", "10", " lead", "XAAA", "AC"), ("2", "11", "trail ", None, "DC"),
        ("3", "12", '"q"', "XB", None), ("4", "13", "x", "XC", "AC")])
    X.bcp_to_csv(records.filter(F.col("line_no") == 2), header, str(tmp_path), "EANQUOTE_20170821_1247")
    assert X.read_csv_extract(spark, path, header).count() == 2


CASES = [
    ("read_bcp_records", P.bcp_records_of, P.READ_BCP_RECORDS_SQL),
    ("malformed_records", P.malformed_records_of, P.MALFORMED_RECORDS_SQL),
    ("extract_record_counts", P.extract_record_counts_of, P.EXTRACT_RECORD_COUNTS_SQL),
    ("extract_schema_drift", P.extract_schema_drift_of, P.EXTRACT_SCHEMA_DRIFT_SQL),
    ("register_extracts", P.registered_extracts_of, P.REGISTER_EXTRACTS_SQL),
    ("read_extract", P.quote_extract_of, P.READ_EXTRACT_SQL),
    ("bcp_to_csv", P.quote_csv_of, P.BCP_TO_CSV_SQL),
    ("load_all_extracts", P.all_extracts_of, P.LOAD_ALL_EXTRACTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert multiset(job(spark, base).collect()) == multiset(duck(base).sql(sql).fetchall())


def test_load_all_matches_per_member_parse(spark, small_dir):
    lines = P.lines_of(spark, small_dir)
    loaded = X.load_all_extracts(lines)
    assert set(loaded) >= {"EANQUOTE", "EANORGANIZATION"}
    typed, _ = loaded["EANQUOTE"]
    key = P.first_member(lines, "EANQUOTE")
    one, _ = X.read_extract(lines.filter((F.col("archive") == key[0]) & (F.col("member") == key[1])),
                            QUOTE_SCHEMA)
    assert typed.count() >= one.count() > 0


def test_file_framings_and_views(spark, tmp_path):
    text = ("QuoteID|^|TickerSymbol|!|\n1|^|AAA|!|\n2|^|!|!|3|^|B\n")
    path = tmp_path / "EANQUOTE_20240101_0600.bcp"
    path.write_text(text)
    from secmaster.sources.files import read_bcp_files
    by_lines = [r.record for r in read_bcp_files(spark, [str(path)]).collect()]
    assert by_lines == ["QuoteID\u0001TickerSymbol", "1\u0001AAA", "2\u0001!", "3\u0001B"]
    flat = tmp_path / "EANQUOTE_20240101_0700.bcp"
    flat.write_text("QuoteID|^|TickerSymbol|!|\r\n1|^|AAA|!|2|^|B|!|")
    by_terminator = [r.record for r in read_bcp_files(spark, [str(flat)], framing="terminator").collect()]
    assert by_terminator == ["QuoteID\u0001TickerSymbol", "1\u0001AAA", "2\u0001B"]
    views = X.register_extract_views(_lines(spark, ["QuoteID|^|TickerSymbol|!|", "5|^|0005|!|"]))
    assert set(views) == {"EANQUOTE"}
    assert [tuple(r) for r in spark.sql("SELECT QuoteID, TickerSymbol FROM EANQUOTE").collect()] == [(5, "0005")]


def test_parsing_plans_stay_in_the_jvm(spark, small_dir):
    from secmaster.plans import daily, landing
    jobs = [P.quote_extract_of, P.malformed_records_of, landing.delivery_completeness_of, daily.backfill_of]
    for job in jobs:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_results_do_not_depend_on_ansi_mode(spark, odd_dir, name, job, sql):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false" if before == "true" else "true")
    try:
        got = job(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert multiset(got) == multiset(duck(odd_dir).sql(sql).fetchall())

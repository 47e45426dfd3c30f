"""CSV export ingestion against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from loanlab.sources import loan_csv

HEADER = loan_csv.header_text()
TYPES = [f.dataType.simpleString() for f in loan_csv.LOAN_EXPORT_SCHEMA.fields]


def _converts(text: str, kind: str) -> bool:
    if kind == "bigint":
        return re.fullmatch(r"[+-]?[0-9]+", text) is not None and -(2**63) <= int(text) < 2**63
    if kind == "double":
        return text == "NaN" or re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", text) is not None
    if kind == "timestamp":
        try:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f %z")
            return True
        except ValueError:
            return False
    return True


def brute_force(lines: list[tuple[str, int, str]]) -> dict[tuple[str, int], tuple[str, str | None, list[str]]]:
    """(file, first line) -> (kind, reason, fields), parsing each whole file at once."""
    out = {}
    files: dict[str, list[tuple[int, str]]] = {}
    for name, no, text in lines:
        files.setdefault(name, []).append((no, text))
    for name, rows in files.items():
        rows.sort()
        texts = [t[:-1] if t.endswith("\r") else t for _, t in rows]
        if texts and rows[0][0] == 1 and texts[0].startswith("\ufeff"):
            texts[0] = texts[0][1:]
        numbers = [n for n, _ in rows]
        reader = csv.reader((t + "\n" for t in texts), strict=True)
        consumed = 0
        for fields in reader:
            first = numbers[consumed]
            consumed = reader.line_num
            record_lines = texts[numbers.index(first): consumed]
            record = "\n".join(record_lines)
            if record == "":
                out[(name, first)] = ("empty", None, [])
            elif record == HEADER:
                out[(name, first)] = ("header", None, fields)
            elif len(fields) != len(TYPES):
                out[(name, first)] = ("quarantined", "field_count", fields)
            elif fields[0] == "":
                out[(name, first)] = ("quarantined", "missing_id", fields)
            elif not all(f == "" or _converts(f, k) for f, k in zip(fields, TYPES)):
                out[(name, first)] = ("quarantined", "bad_value", fields)
            else:
                out[(name, first)] = ("valid", None, fields)
    return out


def _check(spark, lines_df, chunk_size=loan_csv.DEFAULT_CHUNK):
    lines = [(r.file_name, r.line_no, r.line) for r in lines_df.collect()]
    want = brute_force(lines)
    got_rows = loan_csv.classify_records(loan_csv.assemble_records(lines_df, chunk_size)).collect()
    got = {(r.file_name, r.line_no): (r.kind, r.reason, list(r.fields or [])) for r in got_rows}
    assert set(got) == set(want)
    for key, (kind, reason, fields) in want.items():
        g_kind, g_reason, g_fields = got[key]
        assert (g_kind, g_reason) == (kind, reason), (key, got[key], want[key])
        if kind in ("valid", "header"):
            assert g_fields == fields, key


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_brute_force_on_tables(spark, scale):
    _check(spark, spark.read.parquet(f"{tables_dir(scale)}/loan_csv_lines.parquet"))


@pytest.mark.parametrize("chunk_size", [2, 3, 7])
def test_records_crossing_chunks(spark, chunk_size):
    # Small chunks put quoted line breaks across chunk boundaries.
    _check(spark, spark.read.parquet(f"{tables_dir('sf0.01')}/loan_csv_lines.parquet"), chunk_size)


def test_odd_records(spark):
    # Made-up export lines for the test: a byte-order mark, carriage returns,
    # a quoted line break, doubled quotes, a blank line, a repeated header,
    # a bad amount, a missing id, an unquoted thousands separator.
    good = '7,Ana,100.0,100.0,funded,Food,"Says ""hi"", then",NA,Nowhere,USD,NaN,3,female,direct,2016-03-04 10:11:12.000 +0000'
    rows = [
        ("a.csv", 1, "\ufeff" + HEADER + "\r"),
        ("a.csv", 2, '8,Bo,50.0,,funded,Food,"first line\r'),
        ("a.csv", 3, 'second line",EC,Ecu,USD,8.0,1,male,field_partner,2015-01-01 00:00:00.000 +0000\r'),
        ("a.csv", 4, "\r"),
        ("a.csv", 5, HEADER),
        ("a.csv", 6, good),
        ("b.csv", 1, HEADER),
        ("b.csv", 2, "9,Cy,n/a,1.0,funded,Food,x,EC,Ecu,USD,8.0,1,male,d,2015-01-01 00:00:00.000 +0000"),
        ("b.csv", 3, ",Cy,1.0,1.0,funded,Food,x,EC,Ecu,USD,8.0,1,male,d,2015-01-01 00:00:00.000 +0000"),
        ("b.csv", 4, "10,Di,1,200.00,1.0,funded,Food,x,EC,Ecu,USD,8.0,1,male,d,2015-01-01 00:00:00.000 +0000"),
        ("b.csv", 5, "11,Ed,1.0,1.0,funded,Food,x,EC,Ecu,USD,8.0,1,male,d,2015-13-01 00:00:00.000 +0000"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    _check(spark, df)
    _check(spark, df, chunk_size=2)
    typed = {r.source_line: r for r in loan_csv.valid_rows(loan_csv.classify_records(loan_csv.assemble_records(df))).collect()}
    assert sorted(typed) == [2, 6]
    assert typed[2].description == "first line\nsecond line" and typed[2].funded_amount is None
    assert typed[6].description == 'Says "hi", then' and typed[6].country_code == "NA"
    assert typed[6].lender_term != typed[6].lender_term  # NaN
    assert typed[6].posted_time == dt.datetime(2016, 3, 4, 10, 11, 12)


def test_only_exact_forms_are_valid(spark):
    # Made-up lines: a second carriage return, another time offset, a number with a line break.
    tail = "funded,Food,x,EC,Ecu,USD,8.0,1,male,d,2015-01-01 00:00:00.000 "
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, f"1,Bo,50.0,1.0,{tail}+0000\r\r"),
        ("a.csv", 3, f"2,Bo,50.0,1.0,{tail}+0530"),
        ("a.csv", 4, '3,Bo,"50.0'),
        ("a.csv", 5, f'",1.0,{tail}+0000'),
        ("a.csv", 6, f"4,Bo,50.0,1.0,{tail}+0000\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    records = loan_csv.classify_records(loan_csv.assemble_records(lines))
    assert [r.loan_id for r in loan_csv.valid_rows(records).collect()] == [4]
    rejected = {r.line_no: (r.reason, r.record) for r in loan_csv.quarantined_rows(records).collect()}
    assert rejected == {
        2: ("bad_value", rows[1][2][:-1]), 3: ("bad_value", rows[2][2]), 4: ("bad_value", f"{rows[3][2]}\n{rows[4][2]}")
    }


@pytest.mark.parametrize("ending", ["\r", "\u2028", "\u0085", "x"])
def test_text_after_a_closing_quote_is_malformed(spark, ending):
    """Made-up record; one carriage return belongs to the line, anything more does not."""
    fields = loan_csv.split_fields(F.lit(f'1,"2016-03-04 10:11:12.000 +0000"{ending}'))
    assert spark.range(1).select(fields).first()[0] is None

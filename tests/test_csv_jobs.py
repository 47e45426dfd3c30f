"""CSV-based jobs against a plain-Python parse, merge and clean of the same lines."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F
from test_loan_csv import brute_force

from loanlab.plans import ingest, preset
from loanlab.sources.tables import TableStore

NAMES = [c.lower() for c in ingest.EXPORT_COLUMNS]
KINDS = ["bigint", "string", "double", "double", "string", "string", "string", "string", "string", "string",
         "double", "bigint", "string", "string", "timestamp"]


def _typed(fields):
    out = []
    for text, kind in zip(fields, KINDS):
        if text == "":
            out.append(None)
        elif kind == "bigint":
            out.append(int(text))
        elif kind == "double":
            out.append(float(text))
        elif kind == "timestamp":
            out.append(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f %z").astimezone(dt.timezone.utc).replace(tzinfo=None))
        else:
            out.append(text)
    return dict(zip(NAMES, out))


def _valid_rows(spark, folder):
    lines = spark.read.parquet(f"{folder}/loan_csv_lines.parquet").collect()
    parsed = brute_force([(r.file_name, r.line_no, r.line) for r in lines])
    return {key: _typed(fields) for key, (kind, _, fields) in parsed.items() if kind == "valid"}


def _key(row: dict, cols):
    return tuple(("nan",) if isinstance(row[c], float) and math.isnan(row[c]) else row[c] for c in cols)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_upsert_matches_python_merge(spark, scale):
    folder = tables_dir(scale)
    valid = _valid_rows(spark, folder)
    latest = {}
    for (file_name, line_no), row in sorted(valid.items()):
        latest[row["loan_id"]] = row
    target = [r.asDict() for r in spark.read.parquet(f"{folder}/loans.parquet").select(*NAMES).collect()]
    want = [r for r in target if r["loan_id"] not in latest] + list(latest.values())
    got = [r.asDict() for r in ingest.upsert_loans_from_csv(spark, folder).collect()]
    cols = ["loan_id", "loan_amount", "status", "description", "country_code", "lender_term", "posted_time"]
    assert sorted((_key(r, cols) for r in got), key=repr) == sorted((_key(r, cols) for r in want), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clean_from_csv_matches_python_rules(spark, scale):
    folder = tables_dir(scale)
    rows = set()
    for row in _valid_rows(spark, folder).values():
        kept = {c: row[c] for c in preset.KEPT_COLUMNS}
        if any(v is None for v in kept.values()):
            continue
        if any(math.isnan(kept[c]) for c in preset.KEPT_FLOAT_COLUMNS):
            continue
        if kept["borrower_genders"] not in ("male", "female"):
            continue
        rows.add(tuple(kept[c] for c in preset.KEPT_COLUMNS))
    got = [tuple(r) for r in ingest.clean_loans_from_csv_job(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_file_summary_and_type_check_match_python(spark, scale):
    from test_loan_csv import TYPES, _converts

    folder = tables_dir(scale)
    lines = spark.read.parquet(f"{folder}/loan_csv_lines.parquet").collect()
    parsed = brute_force([(r.file_name, r.line_no, r.line) for r in lines])
    want = {}
    for (name, _), (kind, _, _) in parsed.items():
        counts = want.setdefault(name, {"header": 0, "empty": 0, "valid": 0, "quarantined": 0})
        counts[kind] += 1
    physical = {}
    for r in lines:
        physical[r.file_name] = physical.get(r.file_name, 0) + 1
    got = {r.file_name: r for r in ingest.csv_file_summary(spark, folder).collect()}
    assert set(got) == set(want)
    for name, counts in want.items():
        r = got[name]
        assert (r.physical_lines, r.header_records, r.empty_records, r.valid, r.quarantined) == (
            physical[name], counts["header"], counts["empty"], counts["valid"], counts["quarantined"])

    data = [f for kind, _, f in parsed.values() if kind in ("valid", "quarantined") and len(f) == len(TYPES)]
    check = {r.column_name: r for r in ingest.loan_csv_type_check(spark, folder).collect()}
    for i, name in enumerate(ingest.EXPORT_COLUMNS):
        r = check[name.upper()]
        assert r.present
        assert r.empty_values == sum(1 for f in data if f[i] == "")
        assert r.bad_values == sum(1 for f in data if f[i] != "" and not _converts(f[i], TYPES[i]))


def test_upsert_follows_its_inputs(spark, scratch_dir):
    source = tables_dir("sf0.001")
    spark.read.parquet(f"{source}/loan_csv_lines.parquet").write.parquet(f"{scratch_dir}/loan_csv_lines.parquet")
    loans = spark.read.parquet(f"{source}/loans.parquet")
    valid = {r["loan_id"] for r in _valid_rows(spark, scratch_dir).values()}
    store = TableStore.for_inputs(spark, scratch_dir)
    for share in (loans, loans.where("loan_id % 4 = 0")):
        share.write.mode("overwrite").parquet(f"{scratch_dir}/loans.parquet")
        want = share.where(~F.col("loan_id").isin(valid)).count() + len(valid)
        assert ingest.upsert_loans_from_csv(spark, scratch_dir).count() == want
        versions = store.committed_versions("loans_merged")
        assert ingest.upsert_loans_from_csv(spark, scratch_dir).count() == want
        assert store.committed_versions("loans_merged") == versions

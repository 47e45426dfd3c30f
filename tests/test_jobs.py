"""Stage jobs: stored outputs, resume after a stop, failure, and merges."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from conftest import tables_dir

from loanlab.plans import ingest, jobs, updates
from loanlab.sources.tables import TableStore


def _versions(store: TableStore) -> dict[str, list[str]]:
    out = {}
    if os.path.isdir(store.root):
        for name in sorted(os.listdir(store.root)):
            out[name] = store.committed_versions(name)
    return out


def test_full_run_resumes_without_rework(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    for name in ("loans", "loan_lenders"):
        shutil.copy(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"), folder)
    first = {r.stage: r.output_rows for r in jobs.full_analysis_run(spark, folder).collect()}
    assert list(first) == jobs.STAGES
    assert first["regression"] == 3 and first["classification"] == 5
    run = jobs.LoanRun.open(spark, folder)
    before = _versions(run.store)
    for stage in ("clean", "lenders", "clean_null_audit", "sample", "model_ready"):
        assert run.done(stage)
    again = {r.stage: r.output_rows for r in jobs.full_analysis_run(spark, folder).collect()}
    assert again == first
    assert _versions(run.store) == before


def test_model_queries_on_tiny_sample(spark):
    from loanlab.plans import modelling

    folder = tables_dir("sf0.001")
    for query in (modelling.forest_above_median_model, modelling.naive_bayes_above_median_model,
                  modelling.linear_svm_above_median_model, modelling.linear_amount_model):
        rows = query(spark, folder).collect()
        classes = query is not modelling.linear_amount_model
        assert all(r.prediction in (0, 1) if classes else math.isfinite(r.prediction) for r in rows)


def test_stage_outputs_are_written(spark):
    folder = tables_dir("sf0.001")
    clean = jobs.clean_loans_job(spark, folder)
    run = jobs.LoanRun.open(spark, folder)
    audit = run.clean_null_audit().first().asDict()
    assert set(audit.values()) == {0}
    assert run.lenders().count() == spark.read.parquet(f"{folder}/loan_lenders.parquet").count()
    sample = jobs.explore_loans_job(spark, folder)
    assert sample.count() == run.sample().count()
    ready = jobs.feature_prep_job(spark, folder)
    assert ready.count() == sample.count()
    assert dict(ready.dtypes)["features"] == "array<double>"
    assert clean.count() > 0


def test_missing_input_fails_the_run(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    shutil.copy(os.path.join(tables_dir("sf0.001"), "loans.parquet"), folder)
    with pytest.raises(Exception):
        jobs.full_analysis_run(spark, folder)


def test_export_round_trip(spark):
    folder = tables_dir("sf0.001")
    counts = {r.report: r.rows for r in jobs.export_exploration_csv(spark, folder).collect()}
    countries = jobs.LoanRun.open(spark, folder).joined().select("country_code").distinct().count()
    assert counts == {"top_currencies": 5, "top_cohort_countries": 5, "mean_lenders_joined": 1,
                      "top_countries_by_mean_amount": min(20, countries)}


def test_model_comparison_export(spark):
    folder = tables_dir("sf0.001")
    counts = {r.report: r.rows for r in jobs.export_model_comparison_csv(spark, folder).collect()}
    assert counts == {"regression_comparison": 3, "classification_comparison": 5}


def test_upsert_keeps_latest_and_is_idempotent(spark):
    cols = ingest.EXPORT_COLUMNS

    def row(loan_id, amount, status):
        values = dict.fromkeys(cols)
        values.update(loan_id=loan_id, loan_amount=amount, status=status)
        return tuple(values[c] for c in cols)

    # Made-up loan rows and export rows for the test: loan 1 has two stored rows and
    # two exported versions, loan 3 is new.
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "bigint", "string", "double", "double", "string", "string", "string", "string", "string", "string",
        "double", "bigint", "string", "string", "timestamp"]))
    target = spark.createDataFrame([row(1, 10.0, "a"), row(1, 11.0, "b"), row(2, 20.0, "c")], schema)
    typed = spark.createDataFrame(
        [("f1.csv", 5) + row(1, 99.0, "old"), ("f2.csv", 2) + row(1, 100.0, "new"), ("f1.csv", 9) + row(3, 30.0, "n")],
        "source_file string, source_line bigint, " + schema,
    )
    merged = ingest.upsert_exports(target, typed)
    got = sorted((r.loan_id, r.loan_amount, r.status) for r in merged.collect())
    assert got == [(1, 100.0, "new"), (2, 20.0, "c"), (3, 30.0, "n")]
    again = sorted((r.loan_id, r.loan_amount, r.status) for r in ingest.upsert_exports(merged, typed).collect())
    assert again == got


def test_apply_updates_changes_only_known_loans(spark):
    # Made-up cleaned rows and feed state for the test; loan 4 is not in CLEAN.
    clean = spark.createDataFrame(
        [(1, "funded", 3), (1, "expired", 4), (2, "funded", 5), (3, "funded", 6)],
        "loan_id bigint, status string, num_lenders_total bigint",
    )
    status = spark.createDataFrame(
        [(1, "refunded", None), (2, None, 9), (4, "funded", 1)], "loan_id bigint, status string, num_lenders_total bigint"
    )
    got = sorted(tuple(r) for r in updates.apply_status_updates(clean, status).collect())
    assert got == [(1, "refunded", 3), (1, "refunded", 4), (2, "funded", 5), (3, "funded", 6)]
    again = sorted(tuple(r) for r in updates.apply_status_updates(updates.apply_status_updates(clean, status), status).collect())
    assert again == got


def test_empty_tables(spark, scratch_dir):
    from loanlab.plans import modelling, reports

    folder = os.path.join(scratch_dir, "empty")
    for name in ("loans", "loan_lenders", "loan_updates", "loan_csv_lines"):
        source = spark.read.parquet(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"))
        source.limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    stages = {r.stage: r.output_rows for r in jobs.full_analysis_run(spark, folder).collect()}
    assert stages == {"clean": 0, "explore": 0, "features": 0, "regression": 3, "classification": 5}
    assert all(r.rmse is None for r in jobs.regression_comparison_job(spark, folder).collect())
    assert all(r.auc is None for r in jobs.classification_comparison_job(spark, folder).collect())
    assert reports.mean_lenders_joined(spark, folder).first()["avg_lenders"] is None
    assert reports.exact_median_amount(spark, folder).first()["median"] is None
    assert modelling.sector_mean_baseline_errors(spark, folder).first()["rmse"] is None
    assert modelling.leakage_free_model_inputs(spark, folder).count() == 0
    assert updates.funded_per_hour_stream(spark, folder).count() == 0
    assert updates.loan_status_totals_stream(spark, folder).count() == 0
    assert ingest.ingest_loan_csv_job(spark, folder).count() == 0


def test_csv_export_reads_back_same_rows(spark, scratch_dir):
    from loanlab.sources.sinks import export_csv, read_csv

    # Made-up report rows with a comma, a quote and a NULL.
    rows = [("a,b", 1.5, 2), ('say "hi"', None, 3), ("plain", 0.25, None)]
    df = spark.createDataFrame(rows, "name string, value double, n bigint")
    path = os.path.join(scratch_dir, "export")
    export_csv(df, path)
    back = read_csv(spark, path, schema="name string, value double, n bigint")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_applied_updates_land_in_clean_without_moving_the_analysis(spark):
    folder = tables_dir("sf0.001")
    run = jobs.LoanRun.open(spark, folder)
    before = sorted(map(tuple, run.clean().collect()), key=repr)
    merged = sorted(map(tuple, updates.apply_updates_to_loans(spark, folder).collect()), key=repr)
    assert sorted(map(tuple, run.store.read("clean").collect()), key=repr) == merged
    assert sorted(map(tuple, jobs.LoanRun.open(spark, folder).clean().collect()), key=repr) == before


def test_exported_reports_read_back_to_the_same_rows(spark, scratch_dir):
    from loanlab.sources.sinks import read_csv

    run = jobs.LoanRun.open(spark, tables_dir("sf0.01"))
    reports = {**run.exploration_reports(), "regression_comparison": run.regression()}
    folder = os.path.join(scratch_dir, "exports")
    # An earlier export with other rows is replaced.
    jobs.export_reports(spark, {name: report.limit(0) for name, report in reports.items()}, folder)
    counts = {r.report: r.rows for r in jobs.export_reports(spark, reports, folder).collect()}
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == sorted(f"{name}.csv" for name in reports)
    for name, report in reports.items():
        back = read_csv(spark, os.path.join(folder, f"{name}.csv"), schema=report.schema)
        assert back.columns == report.columns
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)
        assert counts[name] == report.count()

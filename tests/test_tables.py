"""Versioned tables: readers see whole versions only; resumed runs reuse finished stages."""

from __future__ import annotations

import os
import shutil

from conftest import tables_dir

from loanlab.plans import jobs
from loanlab.sources.tables import TableStore


def test_uncommitted_version_is_never_read(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    first = store.write("t", spark.createDataFrame([(1,), (2,)], "x int"), tag="a")
    # A writer that died: a newer folder with data files but no commit marker.
    crashed = os.path.join(store.path("t"), "v999999999999999-deadbeef-a")
    spark.createDataFrame([(3,)], "x int").write.parquet(crashed)
    os.remove(os.path.join(crashed, "_SUCCESS"))
    assert store.latest_version("t") == first
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    second = store.write("t", spark.createDataFrame([(4,)], "x int"), tag="b")
    assert store.latest_version("t") == second and store.latest_version("t", tag="b") == second
    assert store.latest_version("t", tag="a") == first


def test_stopped_run_resumes_after_the_finished_stage(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    for name in ("loans", "loan_lenders"):
        shutil.copy(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"), folder)
    jobs.clean_loans_job(spark, folder)
    run = jobs.LoanRun.open(spark, folder)
    clean_versions = run.store.committed_versions("clean")
    assert not run.done("sample") and not run.done("model_ready")
    stages = {r.stage: r.output_rows for r in jobs.full_analysis_run(spark, folder).collect()}
    assert run.store.committed_versions("clean") == clean_versions
    assert run.done("sample") and run.done("model_ready") and run.done("classification_comparison")
    assert stages["clean"] == run.clean().count()

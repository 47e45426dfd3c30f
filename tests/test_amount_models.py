"""The model queries that score held-out loans, on the largest test tables."""

from __future__ import annotations

import math

import pytest
from conftest import tables_dir

from loanlab.plans import ingest, modelling
from loanlab.plans.jobs import LoanRun

REGRESSIONS = [modelling.forest_amount_model, modelling.boosted_amount_model]
CLASSIFIERS = [modelling.logistic_above_median_model, modelling.boosted_above_median_model]


@pytest.mark.parametrize("query", REGRESSIONS + CLASSIFIERS, ids=lambda q: q.__name__)
def test_every_test_row_has_a_finite_score(spark, query):
    folder = tables_dir("sf0.1")
    rows = query(spark, folder).collect()
    task = "regression" if query in REGRESSIONS else "classification"
    _, test = LoanRun.open(spark, folder).split_for("model_ready", task)
    assert len(rows) == test.count() > 0
    assert all(math.isfinite(v) for r in rows for v in r if isinstance(v, float))
    if query in CLASSIFIERS:
        scores = {p: [r.score for r in rows if r.prediction == p] for p in (0, 1)}
        assert not scores[0] or not scores[1] or max(scores[0]) <= min(scores[1])


def test_quarantine_holds_every_rejected_record(spark):
    folder = tables_dir("sf0.01")
    rejected = ingest.loan_csv_quarantine(spark, folder)
    summary = ingest.csv_file_summary(spark, folder).agg({"quarantined": "sum"}).first()[0]
    assert rejected.count() == summary > 0
    assert rejected.where("record is null or reason is null").count() == 0

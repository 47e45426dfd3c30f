"""Expected amounts of new loans and the choice of an amount model, against direct computations."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from conftest import tables_dir
from pyspark.ml import PipelineModel

from loanlab.plans import ingest, preset, scoring
from loanlab.plans.jobs import LoanRun

PREDICTORS = preset.EXPECTED_AMOUNT_PREDICTORS


def keyed_hash(seed: int, key: int) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_expected_amounts_are_the_least_squares_fit(spark, scale, monkeypatch):
    folder = tables_dir(scale)
    scores = scoring.score_incoming_loans_job(spark, folder).collect()
    exported = ingest.clean_loans_from_csv_job(spark, folder).where("currency = 'USD'").collect()
    assert sorted((r.loan_id, r.loan_amount) for r in scores) == sorted((r.loan_id, r.loan_amount) for r in exported)
    assert all(math.isfinite(r.expected_amount) for r in scores)

    joined = LoanRun.open(spark, folder).joined().collect()
    places = {pair: k for k, pair in enumerate({(c, r[c]) for r in joined for c in PREDICTORS}, 1)}

    def encoded(r) -> np.ndarray:
        row = np.zeros(len(places) + 1)
        row[[0, *(places[c, r[c]] for c in PREDICTORS if (c, r[c]) in places)]] = 1
        return row

    weights = np.linalg.lstsq(np.array([encoded(r) for r in joined]), np.array([r.loan_amount for r in joined]), rcond=None)[0]
    seen = {tuple(r[c] for c in PREDICTORS) for r in joined}
    found = defaultdict(list)
    for r in scores:
        found[r.loan_id, r.loan_amount].append(r.expected_amount)
    known = [r for r in exported if tuple(r[c] for c in PREDICTORS) in seen]
    assert known
    for r in known:
        assert any(math.isclose(x, encoded(r) @ weights, abs_tol=0.01) for x in found[r.loan_id, r.loan_amount])

    monkeypatch.setattr(scoring, "fit_expected_amount", lambda joined: pytest.fail("fitted again"))
    assert scoring.score_incoming_loans_job(spark, folder).count() == len(scores)


def loans(spark, rows):
    """Joined rows with the given ids, amounts and sectors; the other values are all the same."""
    schema = "loan_id long, lenders string, loan_amount double, status string, sector_name string, country_code string, " \
        "lender_term double, num_lenders_total int, borrower_genders string, distribution_model string, country_name string, currency string"
    made = [(i, "a", amount, "funded", sector, "PE", 8.0, 3, "female", "direct", "Peru", "USD") for i, amount, sector in rows]
    return spark.createDataFrame(made, schema)


def test_the_candidate_with_the_lowest_error_is_chosen_without_test_rows(spark):
    rows = [(i, 100.0 + 400 * (i % 2) + i % 5, "Food" if i % 2 else "") for i in range(120)]
    table, model = scoring.select_amount_model(loans(spark, rows))
    found = {(r.model, r.min_leaf_rows): r for r in table.collect()}
    assert len(found) == 8 and sum(r.chosen for r in found.values()) == 1

    threshold = int(preset.TRAIN_FRACTION * 2**32)
    train = [r for r in rows if keyed_hash(preset.SPLIT_SEED, r[0]) < threshold]
    fold = [keyed_hash(7, r[0]) % 3 for r in train]
    amounts, fold = np.array([r[1] for r in train]), np.array(fold)
    errors = np.concatenate([amounts[fold == k] - amounts[fold != k].mean() for k in range(3)])
    assert found["training_mean", 0].cv_rmse == pytest.approx(np.sqrt((errors**2).mean()))
    best = next(r for r in found.values() if r.chosen)
    assert best.cv_rmse == min(r.cv_rmse for r in found.values()) < 5 and best.test_rmse < 5
    assert all(r.test_rmse is None for r in found.values() if not r.chosen)

    # Other amounts in the test rows change no choice and no cross-validated error.
    moved = [r if r in train else (r[0], r[1] * 9, r[2]) for r in rows]
    again = {(r.model, r.min_leaf_rows): r for r in scoring.select_amount_model(loans(spark, moved))[0].collect()}
    assert all(again[k].chosen == r.chosen and again[k].cv_rmse == pytest.approx(r.cv_rmse) for k, r in found.items())
    assert model.transform(loans(spark, [(1, 0.0, "Food"), (2, 0.0, "new")])).count() == 2


def test_too_few_rows_to_compare(spark):
    nothing, model = scoring.select_amount_model(loans(spark, []))
    assert model is None and [r.model for r in nothing.collect() if r.chosen] == ["training_mean"]
    one = next(i for i in range(50) if keyed_hash(preset.SPLIT_SEED, i) < preset.TRAIN_FRACTION * 2**32)
    single, model = scoring.select_amount_model(loans(spark, [(one, 70.0, "Food")]))
    assert [r.model for r in single.collect() if r.chosen] == ["training_mean"]
    assert model.transform(loans(spark, [(5, 1.0, "Arts")])).first().prediction == 70.0
    unfitted = scoring.fit_expected_amount(loans(spark, []))
    assert isinstance(unfitted, PipelineModel)
    assert scoring.expected_amounts(loans(spark, [(5, 1.0, "Arts")]), unfitted).first().expected_amount == 0.0

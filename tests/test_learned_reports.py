"""Suggestions, segments, calibrated scores and amount drivers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from loanlab.plans import loan_segments, model_checks, suggestions
from loanlab.plans.jobs import LoanRun
from loanlab.sources.tables import TableStore


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_beat_simple_rules(spark, scale):
    folder = tables_dir(scale)
    found = suggestions.suggest_loans_job(spark, folder)
    of = defaultdict(list)
    for r in found.orderBy("lender_id", "place").collect():
        of[r.lender_id].append(r)
    for rows in of.values():
        assert [r.place for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 10
        assert len({(r.country_code, r.sector_name) for r in rows}) == len(rows)
        assert all(math.isfinite(r.score) for r in rows) and [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    store = TableStore.for_inputs(spark, folder)
    assert {r.lender_id for r in store.read("pledged_kinds").where("not held_out").collect()} == set(of)
    shares = store.read("suggestion_shares").first()
    if store.read("pledged_kinds").where("held_out").count() >= 300:
        assert shares.suggested > shares.own_most_frequent > shares.most_popular


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_loan_segments(spark, scale):
    folder = tables_dir(scale)
    rows = loan_segments.loan_segments_job(spark, folder).collect()
    run = LoanRun.open(spark, folder)
    assert len(rows) == run.cohort().count()
    scale_row = run.store.read("loan_segment_scale").first()
    sums = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0])
    points = []
    for r in rows:
        x = [math.log1p(max(r.loan_amount, 0)), r.lender_term, math.log1p(max(r.num_lenders_total, 0))]
        points.append(([v / (s or 1) for v, s in zip(x, scale_row)], r.segment))
        for k, v in enumerate((1, *points[-1][0], r.loan_amount)):
            sums[r.segment][k] += v
    means = {s: [v / t[0] for v in t[1:]] for s, t in sums.items()}
    assert sorted(means) == list(range(1, len(means) + 1))
    assert [means[s][3] for s in sorted(means)] == sorted(m[3] for m in means.values())
    apart = [({s: sum((a - b) ** 2 for a, b in zip(x, m)) for s, m in means.items()}, own) for x, own in points]
    assert sum(min(d, key=d.get) == own for d, own in apart) >= 0.99 * len(apart)
    scores = {r.segments: r.silhouette for r in run.store.read("loan_segment_scores").collect()}
    assert max(scores, key=scores.get) == len(means)


def test_amount_drivers(spark):
    rows = {r.variable: r for r in model_checks.amount_driver_report(spark, tables_dir("sf0.01")).collect()}
    assert set(rows) == set(model_checks.VARIABLES) and len({r.mae for r in rows.values()}) == 1
    assert abs(rows["currency"].increase) < 1e-6
    assert rows["country"].increase > 1 and rows["sector_name"].increase > 1
    assert all(r.increase == pytest.approx(r.mae_shuffled - r.mae) for r in rows.values())


def test_calibrated_scores(spark):
    folder = tables_dir("sf0.01")
    found = model_checks.calibrated_scores_job(spark, folder)
    test = LoanRun.open(spark, folder).joined()
    by_model = defaultdict(list)
    for r in found.collect():
        by_model[r.model].append((r.score, r.probability, r.pretMedian))
    assert len(by_model) == 5 and len({len(v) for v in by_model.values()}) == 1 and test.count() > len(by_model["gbt"])
    for rows in by_model.values():
        probabilities = [p for _, p, _ in sorted(rows)]
        assert all(0 <= a <= b + 1e-12 and b <= 1 for a, b in zip(probabilities, probabilities[1:]))
        assert sum((p - y) ** 2 for _, p, y in rows) / len(rows) < 0.25
    table = LoanRun.open(spark, folder).store.read("score_reliability")
    gaps = table.groupBy("model").agg((F.sum(F.abs(F.col("mean_probability") - F.col("share_above")) * F.col("rows")) / F.sum("rows")).alias("gap"))
    # Ten intervals of few test rows each are off by chance as well.
    allowed = 0.05 + (10 / len(by_model["gbt"])) ** 0.5 / 2
    assert all(r.gap <= allowed for r in gaps.collect())

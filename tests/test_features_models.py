"""Encoding, metrics and model behaviour on small inputs built here."""

from __future__ import annotations

import math
import os
import random

import pytest
from conftest import tables_dir
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanlab.operators import aggregates, evaluation, models
from loanlab.plans import features as feat
from loanlab.plans import preset
from loanlab.plans import jobs, modelling


def test_indexer_orders_by_count_then_label(spark):
    fit_on = spark.createDataFrame([(v,) for v in "zzzbbaac"], "k string")
    model = feat.fit_encoding(fit_on, ["k"])
    probe = spark.createDataFrame([("z",), ("a",), ("b",), ("c",), ("q",), (None,)], "k string")
    out = {r.k: (r.k_index, r.enc) for r in model.transform(probe).select(
        "k", "k_index", vector_to_array("k_encoded").alias("enc")).collect()}
    assert {k: v[0] for k, v in out.items()} == {"z": 0, "a": 1, "b": 2, "c": 3, "q": 4, None: 4}
    assert out["c"][1] == [0.0, 0.0, 0.0, 1.0]
    assert out["q"][1] == [0.0] * 4 and out[None][1] == [0.0] * 4


def test_empty_text_is_a_label_like_any_other(spark):
    df = spark.createDataFrame([("",), ("",), ("a",), (None,)], "k string")
    out = feat.fit_encoding(df, ["k"]).transform(df).select("k", "k_index", vector_to_array("k_encoded").alias("enc"))
    assert sorted(((r.k, r.k_index, r.enc) for r in out.collect()), key=lambda r: r[1]) == [
        ("", 0.0, [1.0, 0.0]), ("", 0.0, [1.0, 0.0]), ("a", 1.0, [0.0, 1.0]), (None, 2.0, [0.0, 0.0])
    ]


def test_vocabulary_matches_indexer(spark):
    rows = [("x", "b"), ("x", "a"), ("y", "a"), (None, "a"), ("y", None), ("x", "b")]
    df = spark.createDataFrame(rows, "p string, q string")
    model = feat.fit_encoding(df, ["p", "q"])
    labels = [[label.removeprefix("=") for label in found] for found in model.stages[1].labelsArray]
    vocab = {(r.column_name, r.label): r.label_index for r in feat.vocabulary(df, ["p", "q"]).collect()}
    for col, col_labels in zip(["p", "q"], labels):
        for i, label in enumerate(col_labels):
            assert vocab[(col, label)] == i


def test_regression_errors_fixture(spark):
    pred = spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (3.0, 2.0)], "label double, prediction double")
    row = evaluation.regression_errors(pred, "label").first()
    assert math.isclose(row.rmse, 1.290994, rel_tol=1e-6) and row.mae == 1.0


def _mann_whitney(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_fixture_and_ties(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    assert math.isclose(evaluation.roc_auc(df, "label", "score"), 0.875)
    one_class = spark.createDataFrame([(0.1, 1), (0.2, 1)], "score double, label int")
    assert evaluation.roc_auc(one_class, "label", "score") is None


def test_roc_auc_against_brute_force(spark):
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 20)), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label int").repartition(5)
    assert math.isclose(evaluation.roc_auc(df, "label", "score"), _mann_whitney(rows), rel_tol=1e-9)


def test_exact_lower_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    assert aggregates.exact_lower_quantile(df, "x", 0.5, "m").first()["m"] == 2.0
    empty = df.where(F.lit(False))
    assert aggregates.exact_lower_quantile(empty, "x", 0.5, "m").first()["m"] is None


def _toy_training(spark, n=400, seed=3):
    # Made-up loans for the test: the amount is a step function of two categories.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.choice("xyz"), rng.choice("uv")
        amount = 100.0 * ("xyz".index(a) + 1) + (50.0 if b == "u" else 0.0) + rng.choice([0.0, 25.0])
        rows.append((i, a, b, amount))
    df = spark.createDataFrame(rows, "loan_id bigint, a string, b string, loan_amount double")
    ready = feat.fit_encoding(df, ["a", "b"]).transform(df)
    return jobs.keyed_train_test(ready.select("loan_id", "loan_amount", "features"))


@pytest.mark.parametrize("name", list(models.REGRESSORS))
def test_regressors_beat_the_mean(spark, name):
    train, test = _toy_training(spark)
    model = models.REGRESSORS[name](train, "loan_amount")
    mean = train.agg(F.avg("loan_amount")).first()[0]
    scored = model.transform(test).withColumn("mean_pred", F.lit(mean))
    got = evaluation.regression_errors(scored, "loan_amount").first()
    base = evaluation.regression_errors(scored, "loan_amount", "mean_pred").first()
    assert got.rmse >= got.mae >= 0 and got.rmse < base.rmse


@pytest.mark.parametrize("name", list(models.CLASSIFIERS))
def test_classifiers_rank_and_stay_monotone(spark, name):
    train, test = _toy_training(spark)
    def label(df):
        return df.withColumn("pretMedian", (F.col("loan_amount") > 250).cast("int"))

    model = models.CLASSIFIERS[name](label(train), "pretMedian")
    scored = models.class_one_score(model, label(test), ["pretMedian"])
    rows = scored.collect()
    assert evaluation.roc_auc(scored, "pretMedian", "score") > 0.5
    assert all(math.isfinite(r.score) for r in rows)
    ordered = sorted(rows, key=lambda r: r.score)
    assert all(a.prediction <= b.prediction for a, b in zip(ordered, ordered[1:]) if a.score < b.score)


def test_refits_are_repeatable(spark):
    run = jobs.LoanRun.open(spark, tables_dir("sf0.01"))
    train, test = run.split_for("joined_model_ready", "regression")
    first = models.fit_forest_regressor(train, "loan_amount").transform(test).select("loan_id", "prediction")
    again = models.fit_forest_regressor(train, "loan_amount").transform(test).select("loan_id", "prediction")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_model_queries_agree_with_comparison(spark):
    folder = tables_dir("sf0.01")
    preds = modelling.linear_amount_model(spark, folder)
    errors = evaluation.regression_errors(preds, "loan_amount").first()
    compared = {r.model: r for r in jobs.regression_comparison_job(spark, folder).collect()}
    assert errors.n == compared["linear_regression"].n_test
    if errors.n:
        assert math.isclose(errors.rmse, compared["linear_regression"].rmse, rel_tol=1e-9)


def test_leakage_free_inputs_use_train_only(spark):
    folder = tables_dir("sf0.01")
    rows = modelling.leakage_free_model_inputs(spark, folder).collect()
    train = sorted(r.loan_amount for r in rows if r.split == "train")
    m = train[(len(train) + 1) // 2 - 1]
    assert all(r.pretMedian == (1 if r.loan_amount > m else 0) for r in rows)
    width = {len(r.features) for r in rows}
    assert len(width) == 1


def test_comparison_jobs_shape(spark):
    folder = tables_dir("sf0.01")
    reg = {r.model: r for r in jobs.regression_comparison_job(spark, folder).collect()}
    assert set(reg) == {"linear_regression", "random_forest", "gbt"}
    assert all(r.rmse is None or r.rmse >= r.mae >= 0 for r in reg.values())
    cls = {r.model: r for r in jobs.classification_comparison_job(spark, folder).collect()}
    assert set(cls) == {"logistic_regression", "random_forest", "gbt", "naive_bayes", "linear_svm"}
    assert all(r.auc is None or 0.0 <= r.auc <= 1.0 for r in cls.values())


def test_full_join_comparison_beats_mean(spark):
    folder = tables_dir("sf0.01")
    run = jobs.LoanRun.open(spark, folder)
    train, test = jobs.keyed_train_test(run.joined_model_ready())
    mean = train.agg(F.avg("loan_amount")).first()[0]
    base = evaluation.regression_errors(test.withColumn("p", F.lit(mean)), "loan_amount", "p").first()
    for r in jobs.full_join_regression_comparison(spark, folder).collect():
        assert r.rmse >= r.mae >= 0 and r.rmse < base.rmse and r.n_test == base.n


def test_saved_encoding_scores_unseen_rows(spark):
    from pyspark.ml import PipelineModel

    folder = tables_dir("sf0.01")
    run = jobs.LoanRun.open(spark, folder)
    sample = run.sample()
    run.model_ready()
    saved = run.store.path("model_ready_encoding")
    versions = sorted(v for v in os.listdir(saved) if v.endswith(run.tag))
    model = PipelineModel.load(f"{saved}/{versions[-1]}")
    # A made-up loan whose text values were never seen when fitting.
    unseen = sample.limit(1).withColumn("status", F.lit("unheard")).withColumn("country_code", F.lit("ZZ"))
    row = model.transform(unseen).select(vector_to_array("status_encoded").alias("s"),
                                         vector_to_array("country_code_encoded").alias("c")).first()
    assert set(row.s) <= {0.0} and set(row.c) <= {0.0}


def test_features_follow_the_vocabulary(spark):
    folder = tables_dir("sf0.01")
    vocab = {}
    for r in modelling.category_vocabulary(spark, folder).collect():
        vocab.setdefault(r.column_name, {})[r.label] = r.label_index
    columns = preset.CATEGORY_COLUMNS
    assert feat.category_columns(jobs.LoanRun.open(spark, folder).sample()) == columns
    rows = jobs.feature_prep_job(spark, folder).collect()
    for row in rows:
        expected = []
        for c in columns:
            block = [0.0] * len(vocab[c])
            index = vocab[c].get(row[c], len(vocab[c]))
            assert row[f"{c}_index"] == index
            if index < len(block):
                block[index] = 1.0
            assert list(row[f"{c}_encoded"]) == block
            expected += block
        assert list(row.features) == expected


def test_random_split_is_complete_and_sized(spark):
    folder = tables_dir("sf0.1")
    split = modelling.random_train_test_split(spark, folder)
    n = split.count()
    train = split.where(F.col("split") == "train").count()
    assert n == jobs.LoanRun.open(spark, folder).model_ready().count()
    assert split.where(~F.col("split").isin("train", "test")).count() == 0
    assert abs(train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1


def test_naive_bayes_score_is_closed_form_log_odds(spark):
    train, test = _toy_training(spark, n=300, seed=11)

    def label(df):
        return df.withColumn("pretMedian", (F.col("loan_amount") > 250).cast("int"))

    train_rows = label(train).select(vector_to_array("features").alias("x"), "pretMedian").collect()
    width = len(train_rows[0].x)
    counts = {c: [0.0] * width for c in (0, 1)}
    docs = {0: 0, 1: 0}
    for r in train_rows:
        docs[r.pretMedian] += 1
        for j, v in enumerate(r.x):
            counts[r.pretMedian][j] += v

    def log_joint(c, x):
        total = sum(counts[c]) + width
        prior = math.log((docs[c] + 1.0) / (len(train_rows) + 2.0))
        return prior + sum(v * math.log((counts[c][j] + 1.0) / total) for j, v in enumerate(x))

    model = models.fit_naive_bayes(label(train), "pretMedian")
    scored = models.class_one_score(model, label(test).withColumn("x", vector_to_array("features")), ["x"]).collect()
    for r in scored:
        assert math.isclose(r.score, log_joint(1, r.x) - log_joint(0, r.x), rel_tol=1e-9, abs_tol=1e-9)

"""MLlib estimators with the loan analysis settings, and scoring helpers.

Each ``fit_*`` takes a training DataFrame with a ``features`` vector and a
label column and returns a fitted model; keyword arguments override the
settings. Tree ensembles always get a seed so reruns give the same model.
Training runs on the executors; only model-sized state returns to the
driver.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.plans import preset


def _settings(defaults: dict, overrides: dict) -> dict:
    merged = dict(defaults)
    merged.update(overrides)
    return merged


def tree_features(train: DataFrame) -> DataFrame:
    """The training rows as tree learners take them.

    The metadata of ``features`` marks one-hot positions as binary, so MLlib
    need not sample rows to find split points for them. Its rule that the
    bins, capped at the row count, cover both values fails on a single row;
    only then is the metadata dropped.
    """
    if len(train.select("features").take(2)) > 1:
        return train
    return train.withColumn("features", F.col("features").alias("features", metadata={}))


def fit_linear(train: DataFrame, label: str, **params):
    return LinearRegression(featuresCol="features", labelCol=label, **_settings(preset.LINEAR_REGRESSION, params)).fit(train)


def fit_forest_regressor(train: DataFrame, label: str, **params):
    settings = _settings({**preset.FOREST_REGRESSOR, "seed": preset.MODEL_SEED}, params)
    return RandomForestRegressor(featuresCol="features", labelCol=label, **settings).fit(tree_features(train))


def fit_gbt_regressor(train: DataFrame, label: str, **params):
    settings = _settings({**preset.GBT_REGRESSOR, "seed": preset.MODEL_SEED}, params)
    return GBTRegressor(featuresCol="features", labelCol=label, **settings).fit(tree_features(train))


def fit_logistic(train: DataFrame, label: str, **params):
    return LogisticRegression(featuresCol="features", labelCol=label, **_settings(preset.LOGISTIC_REGRESSION, params)).fit(train)


def fit_forest_classifier(train: DataFrame, label: str, **params):
    settings = _settings({**preset.FOREST_CLASSIFIER, "seed": preset.MODEL_SEED}, params)
    return RandomForestClassifier(featuresCol="features", labelCol=label, **settings).fit(tree_features(train))


def fit_gbt_classifier(train: DataFrame, label: str, **params):
    settings = _settings({**preset.GBT_CLASSIFIER, "seed": preset.MODEL_SEED}, params)
    return GBTClassifier(featuresCol="features", labelCol=label, **settings).fit(tree_features(train))


def fit_naive_bayes(train: DataFrame, label: str, **params):
    return NaiveBayes(featuresCol="features", labelCol=label, **_settings(preset.NAIVE_BAYES, params)).fit(train)


def fit_linear_svm(train: DataFrame, label: str, **params):
    return LinearSVC(featuresCol="features", labelCol=label, **_settings(preset.LINEAR_SVM, params)).fit(train)


REGRESSORS = {
    "linear_regression": fit_linear,
    "random_forest": fit_forest_regressor,
    "gbt": fit_gbt_regressor,
}

CLASSIFIERS = {
    "logistic_regression": fit_logistic,
    "random_forest": fit_forest_classifier,
    "gbt": fit_gbt_classifier,
    "naive_bayes": fit_naive_bayes,
    "linear_svm": fit_linear_svm,
}


def score_regression(model, test: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` for each test row."""
    return model.transform(test).select(*keep, F.col("prediction").cast("double"))


def class_one_score(model, test: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` and ``score`` for class 1.

    The score is the model's raw score for class 1: the margin for linear
    models and boosted trees, the summed tree votes for forests. For naive
    Bayes the raw scores are per-class joint log-likelihoods and the
    prediction compares the two, so the class-1 score alone can rank a
    predicted 0 above a predicted 1; its score is therefore the log-odds,
    class-1 minus class-0 log-likelihood, which the prediction follows.
    """
    scored = model.transform(test)
    raw = vector_to_array(F.col("rawPrediction"))
    score = raw[1] - raw[0] if isinstance(model, NaiveBayesModel) else raw[1]
    return scored.select(*keep, F.col("prediction").cast("double"), score.alias("score"))

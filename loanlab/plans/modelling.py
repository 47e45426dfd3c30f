"""Model queries: per-model predictions, baselines and model inputs.

Each model query fits one MLlib model on the keyed training rows of the
model-ready table and returns its predictions for the test rows. The
baselines give the yardsticks the models must beat, computed exactly with
grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.functions.columns import flag_above
from loanlab.operators import aggregates, evaluation, models, sampling
from loanlab.plans import features as feat
from loanlab.plans import loans as lp
from loanlab.plans import preset
from loanlab.plans.jobs import LoanRun
from loanlab.plans.reports import EXACT_MEDIAN_AMOUNT_SQL, KEYED_SAMPLE_SQL, KEYED_TRAIN_TEST_SPLIT_SQL


def _regression_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Test rows with the model's prediction; NULL predictions when nothing trains."""
    run = LoanRun.open(spark, tables_dir)
    train, test = run.split_for("model_ready", "regression")
    keep = [preset.LOAN_KEY, preset.REGRESSION_LABEL]
    if train.isEmpty():
        return test.select(*keep, F.lit(None).cast("double").alias("prediction"))
    model = run.trained("model_ready", "regression", name)
    return models.score_regression(model, test, keep)


def _classifier_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Test rows with the model's class and class-1 score.

    When the training rows hold a single class no model can separate the
    classes: every test row gets that class (0 without training rows) and a
    score of 0.
    """
    run = LoanRun.open(spark, tables_dir)
    train, test = run.split_for("model_ready", "classification")
    keep = [preset.LOAN_KEY, preset.CLASS_LABEL]
    positives, negatives = evaluation.class_counts(train, preset.CLASS_LABEL)
    if positives == 0 or negatives == 0:
        only = 1.0 if positives else 0.0
        return test.select(*keep, F.lit(only).alias("prediction"), F.lit(0.0).alias("score"))
    model = run.trained("model_ready", "classification", name)
    return models.class_one_score(model, test, keep)


def linear_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares predictions of loan amount for the keyed test rows."""
    return _regression_predictions(spark, tables_dir, "linear_regression")


def forest_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest predictions of loan amount for the keyed test rows."""
    return _regression_predictions(spark, tables_dir, "random_forest")


def boosted_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted tree predictions of loan amount for the keyed test rows."""
    return _regression_predictions(spark, tables_dir, "gbt")


def logistic_above_median_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression: above-median class and margin for the test rows."""
    return _classifier_predictions(spark, tables_dir, "logistic_regression")


def forest_above_median_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest classifier: class and summed class-1 votes for the test rows."""
    return _classifier_predictions(spark, tables_dir, "random_forest")


def boosted_above_median_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees classifier: class and margin for the test rows."""
    return _classifier_predictions(spark, tables_dir, "gbt")


def naive_bayes_above_median_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes: class and class-1 log score for the test rows."""
    return _classifier_predictions(spark, tables_dir, "naive_bayes")


def linear_svm_above_median_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM: class and margin for the test rows."""
    return _classifier_predictions(spark, tables_dir, "linear_svm")


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows with a seeded random 70/30 split."""
    ready = LoanRun.open(spark, tables_dir).model_ready()
    split = sampling.random_split_column(ready, preset.TRAIN_FRACTION, preset.SPLIT_SEED)
    return feat.vector_columns_as_arrays(split.select("features", preset.REGRESSION_LABEL, "split"))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, row count and index of every category value of SAMPLE."""
    sample = LoanRun.open(spark, tables_dir).sample()
    return feat.vocabulary(sample, feat.category_columns(sample))


CATEGORY_VOCABULARY_SQL = f"""
WITH s AS ({KEYED_SAMPLE_SQL}),
pairs AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS label FROM s" for c in preset.CATEGORY_COLUMNS)}),
counts AS (SELECT column_name, label, CAST(count(*) AS BIGINT) AS rows FROM pairs
           WHERE label IS NOT NULL GROUP BY column_name, label)
SELECT column_name, label, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, label) - 1 AS INTEGER) AS label_index
FROM counts
"""


def leakage_free_rows(split: DataFrame) -> DataFrame:
    """Rows with their ``split``, encoded and labelled with vocabularies and median from train rows only.

    There must be training rows. The columns of ``split`` stay, beside ``features``
    and the class label.
    """
    train = split.where(F.col("split") == "train")
    encoding = feat.fit_encoding(train, feat.category_columns(split.drop("split")))
    median = aggregates.exact_lower_quantile(train, preset.REGRESSION_LABEL, 0.5, "__m")
    labelled = encoding.transform(split).crossJoin(F.broadcast(median))
    label = flag_above(preset.REGRESSION_LABEL, F.col("__m"))
    return labelled.select(*split.columns, label.alias(preset.CLASS_LABEL), "features")


def leakage_free_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JOINED rows encoded and labelled with vocabularies and median from train rows only.

    The encoding is fitted on the training rows; a test value unseen there
    maps to an all-zero block. The label threshold is the exact lower median
    of the training amounts, joined back as a one-row broadcast.
    """
    run = LoanRun.open(spark, tables_dir)
    split = lp.keyed_split(run.joined())
    if split.where(F.col("split") == "train").isEmpty():
        # No training rows: every vocabulary is empty, so every block has width 0.
        return split.select(
            preset.LOAN_KEY,
            "split",
            preset.REGRESSION_LABEL,
            F.lit(0).cast("int").alias(preset.CLASS_LABEL),
            F.array().cast("array<double>").alias("features"),
        )
    out = leakage_free_rows(split).select(preset.LOAN_KEY, "split", preset.REGRESSION_LABEL, preset.CLASS_LABEL, "features")
    return feat.vector_columns_as_arrays(out)


# Baselines -----------------------------------------------------------------------


def sector_mean_baseline(split: DataFrame) -> DataFrame:
    """RMSE and MAE of predicting each test row by its sector's train mean.

    A sector with no train row falls back to the mean over all train rows.
    Test rows are counted by sector and amount before they meet the means, so
    no sector's rows gather in one task.
    """
    amount = F.col(preset.REGRESSION_LABEL)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").groupBy("sector_name", amount).agg(F.count(F.lit(1)).alias("__n"))
    sector_mean = train.groupBy("sector_name").agg(F.avg(amount).alias("__sector_mean"))
    overall = train.agg(F.avg(amount).alias("__overall_mean"))
    scored = test.join(sector_mean, ["sector_name"], "left").crossJoin(F.broadcast(overall))
    error = amount - F.coalesce("__sector_mean", "__overall_mean")
    rows = F.sum("__n")
    return scored.agg(
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("n_test"),
        F.sqrt(F.sum(F.col("__n") * error * error) / rows).alias("rmse"),
        (F.sum(F.col("__n") * F.abs(error)) / rows).alias("mae"),
    )


def sector_mean_baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sector mean predictor errors on the keyed test split of JOINED."""
    return sector_mean_baseline(lp.keyed_split(LoanRun.open(spark, tables_dir).joined()))


SECTOR_MEAN_BASELINE_ERRORS_SQL = f"""
WITH s AS ({KEYED_TRAIN_TEST_SPLIT_SQL}),
tr AS (SELECT * FROM s WHERE split = 'train'),
te AS (SELECT * FROM s WHERE split = 'test'),
sm AS (SELECT sector_name, avg(loan_amount) AS m FROM tr GROUP BY sector_name),
p AS (SELECT te.loan_amount, coalesce(sm.m, (SELECT avg(loan_amount) FROM tr)) AS pred
      FROM te LEFT JOIN sm ON te.sector_name = sm.sector_name)
SELECT CAST(count(*) AS BIGINT) AS n_test,
       CASE WHEN count(*) > 0 THEN sqrt(avg((loan_amount - pred) * (loan_amount - pred))) END AS rmse,
       CASE WHEN count(*) > 0 THEN avg(abs(loan_amount - pred)) END AS mae
FROM p
"""


def sector_rate_baseline_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the per-sector above-median rate on the keyed test split.

    The score depends on the sector only, so one count per sector, split and
    label gives the exact figure; a sector without train rows gets the overall
    train rate.
    """
    joined = LoanRun.open(spark, tables_dir).joined()
    median = lp.exact_median_amount(joined).select(F.col("median").alias("__m"))
    label = flag_above(preset.REGRESSION_LABEL, F.col("__m")).alias("label")
    labelled = lp.keyed_split(joined).crossJoin(F.broadcast(median)).select("sector_name", "split", label)
    counts = labelled.groupBy("sector_name").pivot("split", ["train", "test"]).agg(
        F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("above")
    )
    train, above = F.sum("train_n").over(Window.partitionBy()), F.sum("train_above").over(Window.partitionBy())
    score = F.when(F.col("train_n") > 0, F.col("train_above") / F.col("train_n")).when(train > 0, above / train)
    by_score = counts.select(score.alias("score"), "test_n", "test_above").groupBy("score").agg(
        F.sum("test_above").alias("pos"), F.sum(F.col("test_n") - F.col("test_above")).alias("neg")
    )
    below = F.coalesce(F.sum("neg").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pos, neg = F.sum("pos"), F.sum("neg")
    won = F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2))
    return by_score.withColumn("below", below).agg(
        F.coalesce(pos + neg, F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(pos, F.lit(0)).cast("bigint").alias("positives"),
        F.when((pos > 0) & (neg > 0), won / (pos * neg)).alias("auc"),
    )


SECTOR_RATE_BASELINE_AUC_SQL = f"""
WITH s AS ({KEYED_TRAIN_TEST_SPLIT_SQL}),
m AS ({EXACT_MEDIAN_AMOUNT_SQL}),
l AS (SELECT s.*, CASE WHEN loan_amount > (SELECT median FROM m) THEN 1 ELSE 0 END AS label FROM s),
tr AS (SELECT * FROM l WHERE split = 'train'),
te AS (SELECT * FROM l WHERE split = 'test'),
sr AS (SELECT sector_name, avg(label) AS r FROM tr GROUP BY sector_name),
sc AS (SELECT te.label, coalesce(sr.r, (SELECT avg(label) FROM tr)) AS score
       FROM te LEFT JOIN sr ON te.sector_name = sr.sector_name),
h AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM sc GROUP BY score),
c AS (SELECT score, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM h)
SELECT CAST((SELECT count(*) FROM sc) AS BIGINT) AS n_test,
       CAST((SELECT count(*) FROM sc WHERE label = 1) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""

"""What the models' results mean: how much each variable matters, and scores as probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.columns import keyed_hash
from loanlab.operators import evaluation, models
from loanlab.operators.sampling import hashed_places
from loanlab.plans import loans as lp
from loanlab.plans import preset
from loanlab.plans.jobs import LoanRun
from loanlab.plans.modelling import leakage_free_rows

#: Variables of the amount model with their columns. A country's code and name move together.
VARIABLES = {
    "status": ["status"],
    "sector_name": ["sector_name"],
    "country": ["country_code", "country_name"],
    "borrower_genders": ["borrower_genders"],
    "distribution_model": ["distribution_model"],
    "currency": ["currency"],
}

#: Every third training loan calibrates, by keyed hash.
CALIBRATION_SEED, CALIBRATION_PARTS = 7, 3


def contributions(rows: DataFrame, weights: list[float]) -> list[Column]:
    """What each of ``VARIABLES`` adds to a linear prediction, by the names of the feature positions."""
    kinds = rows.schema["features"].metadata["ml_attr"].get("attrs", {})
    names = {a["idx"]: a["name"] for kind in kinds.values() for a in kind}
    features = vector_to_array("features")
    out = []
    for variable, columns in VARIABLES.items():
        own = [w if names[k].startswith(tuple(f"{c}_encoded" for c in columns)) else 0.0 for k, w in enumerate(weights)]
        products = F.zip_with(features, F.lit(own), lambda x, w: x * w)
        out.append(F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias(variable))
    return out


def amount_driver_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much worse the amount model predicts once one variable's values are shuffled among the test rows.

    The model is linear, so a shuffled variable only exchanges what it adds to the
    prediction. One random pairing of test rows therefore serves all variables in one pass.
    """
    run = LoanRun.open(spark, tables_dir)
    errors = "variable string, mae double, mae_shuffled double, increase double"

    def report() -> DataFrame:
        split = lp.keyed_split(run.joined())
        if len(split.select("split").distinct().take(2)) < 2:
            return spark.createDataFrame([(v, None, None, None) for v in VARIABLES], errors)
        rows = leakage_free_rows(split)
        model = models.fit_linear(rows.where("split = 'train'").select(preset.REGRESSION_LABEL, "features"), preset.REGRESSION_LABEL)
        test = rows.where("split = 'test'").select(preset.LOAN_KEY, preset.REGRESSION_LABEL, *contributions(rows, model.coefficients.toArray().tolist()))
        test = run.store.materialize("amount_contributions", lambda: test.withColumn("row", F.concat_ws(":", *test.columns)), run.tag)
        given = hashed_places(test, "row", preset.MODEL_SEED + 1).select("place", *[F.col(v).alias(f"other_{v}") for v in VARIABLES])
        paired = hashed_places(test, "row", preset.MODEL_SEED).join(given, "place")
        error = F.col(preset.REGRESSION_LABEL) - model.intercept - reduce(lambda a, b: a + b, [F.col(v) for v in VARIABLES])
        shuffled = [F.avg(F.abs(error + F.col(v) - F.col(f"other_{v}"))).alias(v) for v in VARIABLES]
        found = paired.agg(F.avg(F.abs(error)).alias("mae"), *shuffled).first()
        return spark.createDataFrame([(v, found["mae"], found[v], found[v] - found["mae"]) for v in VARIABLES], errors)

    return run.store.materialize("amount_drivers", report, run.tag)


def calibrated(scored: DataFrame, known: DataFrame, label: str) -> DataFrame:
    """Add ``probability``, that ``label`` is 1, to ``scored``, learned from the scores and labels of ``known``.

    The probability never falls as the score rises (isotonic regression). Equal scores
    are one weighted point, so what is fitted grows with the distinct scores only.
    """
    points = known.groupBy("score").agg(F.avg(F.col(label)).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    if points.isEmpty():
        return scored.withColumn("probability", F.lit(0.5))
    fitted = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows", predictionCol="probability").fit(points)
    return fitted.transform(scored).withColumn("probability", F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0)))


def reliability(scores: DataFrame, label: str) -> DataFrame:
    """Per model and tenth of the probabilities: rows, mean probability and share of ``label``."""
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)) / 10
    return scores.groupBy("model", tenth.alias("from_probability")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"), F.avg(label).alias("share_above")
    )


def calibrated_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with each classifier's score and the probability of an above-median amount that goes with it.

    A third of the training loans is kept from the models to calibrate them; test rows
    influence neither. ``score_reliability`` compares probabilities with what happened.
    """
    run = LoanRun.open(spark, tables_dir)
    name, label, keep = "calibrated_scores", preset.CLASS_LABEL, [preset.LOAN_KEY, preset.CLASS_LABEL]

    def scores() -> None:
        split = lp.keyed_split(run.joined())
        if split.where("split = 'train'").isEmpty():
            untaught = split.where("split = 'test'").select(F.explode(F.array(*map(F.lit, models.CLASSIFIERS))).alias("model"), preset.LOAN_KEY)
            run.store.write(name, untaught.select("*", F.lit(0).alias(label), F.lit(0.0).alias("score"), F.lit(0.5).alias("probability")), run.tag)
            return
        spare = (F.col("split") == "train") & (keyed_hash(CALIBRATION_SEED, preset.LOAN_KEY) % CALIBRATION_PARTS == 0)
        part = F.when(spare, "calibrate").otherwise(F.col("split"))
        rows = leakage_free_rows(split).select(*keep, "features", part.alias("part")).persist()
        train = rows.where("part = 'train'").drop("part").persist()
        try:
            known, test = (rows.where(F.col("part") == p) for p in ("calibrate", "test"))
            separable = min(evaluation.class_counts(train, label)) > 0
            found = []
            for kind, fit in models.CLASSIFIERS.items():
                if separable:
                    model = fit(train, label)
                    known_scores, test_scores = (models.class_one_score(model, part, keep) for part in (known, test))
                else:
                    known_scores, test_scores = (part.select(*keep, F.lit(0.0).alias("score")) for part in (known, test))
                found.append(calibrated(test_scores, known_scores, label).select(F.lit(kind).alias("model"), *keep, "score", "probability"))
            run.store.write(name, reduce(DataFrame.union, found), run.tag)
        finally:
            train.unpersist()
            rows.unpersist()

    if not run.done(name):
        scores()
    found = run.store.read(name, run.store.latest_version(name, run.tag))
    run.store.materialize("score_reliability", lambda: reliability(found, label), run.tag)
    return found

"""Amount models in use: expected amounts of new loans, and the choice of a model.

Both jobs save what they fit as one pipeline, encodings and model together, so
the saved copy scores plain loan rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.columns import keyed_hash
from loanlab.operators import evaluation, models
from loanlab.plans import features as feat
from loanlab.plans import loans as lp
from loanlab.plans import preset
from loanlab.plans.ingest import clean_loans_from_csv_job
from loanlab.plans.jobs import LoanRun
from loanlab.sources.tables import input_fingerprint

AMOUNT = preset.REGRESSION_LABEL

# Models fitted at the same time during cross-validation.
PARALLEL_FITS = 4


def constant_model(value: float) -> SQLTransformer:
    """A model that predicts ``value`` for every row."""
    return SQLTransformer(statement=f"SELECT *, {value!r}D AS prediction FROM __THIS__")


# Expected amounts -------------------------------------------------------------------


def fit_expected_amount(joined: DataFrame) -> PipelineModel:
    """Least squares of the loan amount on what is known of a new loan.

    Rows that agree in all predictors are fitted as one row with their mean
    amount and their number as weight, which has the same solution; the fit's
    size depends on the combinations that occur and not on the rows. Without
    rows the least-norm solution predicts 0.
    """
    predictors = preset.EXPECTED_AMOUNT_PREDICTORS
    if joined.isEmpty():
        return PipelineModel([constant_model(0.0)])
    encoding = feat.fit_encoding(joined.select(predictors), predictors)
    combined = joined.groupBy(predictors).agg(F.avg(AMOUNT).alias(AMOUNT), F.count(F.lit(1)).cast("double").alias("rows"))
    # The blocks of a one-hot encoding depend on each other, so the solver iterates; it works on the small normal equations.
    model = models.fit_linear(encoding.transform(combined), AMOUNT, weightCol="rows", maxIter=10_000, tol=1e-12)
    return PipelineModel([*encoding.stages, model])


def expected_amounts(loans: DataFrame, model: PipelineModel) -> DataFrame:
    """Loan id, requested amount and expected amount of each loan."""
    return model.transform(loans).select(preset.LOAN_KEY, AMOUNT, F.col("prediction").alias("expected_amount"))


def score_incoming_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the amounts of newly exported US dollar loans with those expected of them.

    The model is fitted once for given loans and lender lists and saved; new
    exports are scored with the saved copy. The scores are stored as a table, and
    invalid export records go to the quarantine.
    """
    run = LoanRun.open(spark, tables_dir)
    path = run.store.saved("models/expected_amount", run.tag)
    if path is None:
        path = run.store.save("models/expected_amount", fit_expected_amount(run.joined()), run.tag)
    exported = clean_loans_from_csv_job(spark, tables_dir).where(F.col("currency") == preset.COHORT_CURRENCY)
    tag = input_fingerprint(spark, [f"{tables_dir}/{t}.parquet" for t in ("loans", "loan_lenders", "loan_csv_lines")])
    return run.store.materialize("expected_amounts", lambda: expected_amounts(exported, PipelineModel.load(path)), tag)


# Model selection --------------------------------------------------------------------

CANDIDATES = [("training_mean", 0), ("linear_regression", 0)] + [
    (name, rows) for name in ("random_forest", "gbt") for rows in preset.LEAF_ROWS
]
SELECTION = "model string, min_leaf_rows bigint, cv_rmse double, chosen boolean, test_rmse double"


def fit_candidate(train: DataFrame, name: str, leaf_rows: int):
    """A candidate fitted on the rows of ``train``, which has at least one."""
    if name == "training_mean":
        return constant_model(train.agg(F.avg(AMOUNT)).first()[0])
    settings = {"minInstancesPerNode": leaf_rows} if leaf_rows else {}
    return models.REGRESSORS[name](train, AMOUNT, **settings)


def cross_validated(train: DataFrame) -> list[float | None]:
    """RMSE of each candidate over all rows of ``train``, which has a column ``fold``.

    Each row is predicted by the candidate fitted on the other folds. None if a
    fold holds every row, so that nothing is left to fit on.
    """
    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    if len(sizes) < 2:
        return [None] * len(CANDIDATES)

    def squared_error(task: tuple[tuple[str, int], int]) -> float:
        (name, leaf_rows), fold = task
        model = fit_candidate(train.where(F.col("fold") != fold), name, leaf_rows)
        rmse = evaluation.regression_errors(model.transform(train.where(F.col("fold") == fold)), AMOUNT).first()["rmse"]
        return rmse**2 * sizes[fold]

    tasks = [(candidate, fold) for candidate in CANDIDATES for fold in sorted(sizes)]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        errors = list(pool.map(inheritable_thread_target(train.sparkSession)(squared_error), tasks))
    rows, folds = sum(sizes.values()), len(sizes)
    return [(sum(errors[k : k + folds]) / rows) ** 0.5 for k in range(0, len(errors), folds)]


def select_amount_model(joined: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """The candidates with their errors, and the chosen one fitted on all training rows.

    Encodings and models see training rows only; the test rows are scored once, by
    the chosen candidate. Of equal errors the first candidate wins, so the
    constant is chosen where nothing can be compared. Without training rows there
    is no model.
    """
    split = lp.keyed_split(joined)
    fold = F.pmod(keyed_hash(preset.FOLD_SEED, preset.LOAN_KEY), F.lit(preset.FOLDS)).alias("fold")
    train = split.where(F.col("split") == "train")
    scores, chosen, test_rmse, fitted = [None] * len(CANDIDATES), 0, None, None
    if not train.isEmpty():
        encoding = feat.fit_encoding(train, feat.category_columns(joined))
        encoded = encoding.transform(train).select(AMOUNT, "features", fold).persist()
        try:
            scores = cross_validated(encoded)
            chosen = min(range(len(scores)), key=lambda k: float("inf") if scores[k] is None else scores[k])
            fitted = PipelineModel([*encoding.stages, fit_candidate(encoded, *CANDIDATES[chosen])])
        finally:
            encoded.unpersist()
        test = split.where(F.col("split") == "test")
        test_rmse = evaluation.regression_errors(fitted.transform(test), AMOUNT).first()["rmse"]
    rows = [
        (*candidate, score, k == chosen, test_rmse if k == chosen else None)
        for k, (candidate, score) in enumerate(zip(CANDIDATES, scores))
    ]
    return joined.sparkSession.createDataFrame(rows, SELECTION), fitted


def tune_amount_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the amount model and its leaf size by cross-validation, then test the choice once.

    The chosen model is saved with its encodings, fitted on all training rows.
    """
    run = LoanRun.open(spark, tables_dir)

    def select() -> DataFrame:
        table, fitted = select_amount_model(run.joined())
        if fitted is not None:
            run.store.save("models/chosen_amount", fitted, run.tag)
        return table

    return run.store.materialize("amount_model_selection", select, run.tag)

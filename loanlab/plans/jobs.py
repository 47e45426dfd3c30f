"""The analysis as stage jobs with stored outputs, and the whole run.

Stages, in order:

1. clean: CLEAN and the lender lists, stored; a NULL audit of CLEAN.
2. explore: JOINED, four reports over CLEAN, COHORT and JOINED, and SAMPLE, stored.
3. features: the model-ready table (SAMPLE encoded), and the fitted encoding.
4. regression: three regressors compared on a keyed split.
5. classification: five classifiers compared on the same split.

Every stage reads the stored output of the one before, and every output
is tagged with a fingerprint of the raw input files. A stage whose output
already exists for that fingerprint is skipped, so a run that stopped
resumes where it was and a finished run costs only the directory listing.
A failing stage raises, and the stages after it do not start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.operators import cleaning, evaluation, models
from loanlab.plans import features as feat
from loanlab.plans import loans as lp
from loanlab.plans import preset
from loanlab.sources.sinks import read_csv, replace_csv
from loanlab.sources.tables import TableStore, input_fingerprint, read_table

RAW_TABLES = ["loans", "loan_lenders"]

# Fitted models, by (application, store root, input tag, table, task, model).
_FITTED: dict[tuple, object] = {}


@dataclass
class LoanRun:
    """Stage outputs of one analysis run over one folder of raw tables."""

    spark: SparkSession
    tables_dir: str
    store: TableStore
    tag: str

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "LoanRun":
        store = TableStore.for_inputs(spark, tables_dir)
        paths = [f"{tables_dir.rstrip('/')}/{t}.parquet" for t in RAW_TABLES]
        return cls(spark, tables_dir, store, input_fingerprint(spark, paths))

    def _stored(self, name: str, build) -> DataFrame:
        return self.store.materialize(name, build, self.tag)

    def done(self, name: str) -> bool:
        return self.store.exists(name, self.tag)

    # Stage 1 ---------------------------------------------------------------

    def clean(self) -> DataFrame:
        return self._stored("clean", lambda: lp.clean_loans(read_table(self.spark, self.tables_dir, "loans")))

    def lenders(self) -> DataFrame:
        return self._stored("lenders", lambda: read_table(self.spark, self.tables_dir, "loan_lenders"))

    def clean_null_audit(self) -> DataFrame:
        return self._stored("clean_null_audit", lambda: cleaning.null_counts(self.clean(), preset.KEPT_COLUMNS))

    def run_clean(self) -> DataFrame:
        self.lenders()
        self.clean_null_audit()
        return self.clean()

    # Stage 2 ---------------------------------------------------------------

    def cohort(self) -> DataFrame:
        return lp.usd_cohort(self.clean())

    def joined(self) -> DataFrame:
        """JOINED, stored once: the reports, SAMPLE, the full-join models and the
        baselines all start from the stored rows instead of redoing the join."""
        return self._stored("joined", lambda: lp.lender_join(self.cohort(), self.lenders()))

    def exploration_reports(self) -> dict[str, DataFrame]:
        return {
            "top_currencies": self._stored("top_currencies", lambda: lp.top_currencies(self.clean())),
            "top_cohort_countries": self._stored("top_cohort_countries", lambda: lp.top_cohort_countries(self.cohort())),
            "mean_lenders_joined": self._stored("mean_lenders_joined", lambda: lp.mean_lenders(self.joined())),
            "top_countries_by_mean_amount": self._stored(
                "top_countries_by_mean_amount", lambda: lp.top_countries_by_mean_amount(self.joined())
            ),
        }

    def sample(self) -> DataFrame:
        return self._stored("sample", lambda: lp.keyed_loan_sample(self.joined()))

    def run_explore(self) -> DataFrame:
        self.exploration_reports()
        return self.sample()

    # Stage 3 ---------------------------------------------------------------

    def _encode(self, rows: DataFrame, name: str) -> DataFrame:
        categories = feat.category_columns(rows)
        if rows.isEmpty():
            return feat.empty_model_ready(rows, categories, [preset.LOAN_KEY])
        model = feat.fit_encoding(rows, categories)
        self.store.save(name + "_encoding", model, self.tag)
        encoded = model.transform(rows)
        return encoded.select(preset.LOAN_KEY, *feat.model_ready_columns(rows, categories))

    def model_ready(self) -> DataFrame:
        """Model-ready table: SAMPLE's loan columns, indexes, encodings, features.

        ``loan_id`` is kept for splitting and identification only; it is not
        a feature.
        """
        return self._stored("model_ready", lambda: self._encode(self.sample(), "model_ready"))

    def joined_model_ready(self) -> DataFrame:
        """As ``model_ready`` but over all JOINED rows instead of SAMPLE."""
        return self._stored("joined_model_ready", lambda: self._encode(self.joined(), "joined_model_ready"))

    # Stages 4 and 5 ----------------------------------------------------------

    def ready_table(self, ready: str) -> DataFrame:
        return self.model_ready() if ready == "model_ready" else self.joined_model_ready()

    def split_for(self, ready: str, task: str) -> tuple[DataFrame, DataFrame]:
        """Keyed train and test rows of a model-ready table for a task."""
        rows = self.ready_table(ready).select(preset.LOAN_KEY, preset.REGRESSION_LABEL, "features")
        if task == "classification":
            rows = labelled_for_classification(rows)
        return keyed_train_test(rows)

    def trained(self, ready: str, task: str, name: str, train: DataFrame | None = None):
        """Model ``name`` fitted on the keyed train rows, once per session and input.

        Comparisons and per-model queries share the fitted model, so a model
        is trained once and its predictions agree everywhere. Fitted models
        are small driver-side objects.
        """
        key = (self.spark.sparkContext.applicationId, self.store.root, self.tag, ready, task, name)
        if key in _FITTED:
            return _FITTED[key]
        fit = models.REGRESSORS[name] if task == "regression" else models.CLASSIFIERS[name]
        label = preset.REGRESSION_LABEL if task == "regression" else preset.CLASS_LABEL
        own = train is None
        train = (self.split_for(ready, task)[0] if own else train).persist()
        try:
            model = fit(train, label)
        finally:
            if own:
                train.unpersist()
        _FITTED[key] = model
        return model

    def regression(self) -> DataFrame:
        return self._stored("regression_comparison", lambda: compare_regressors(self, "model_ready"))

    def full_join_regression(self) -> DataFrame:
        return self._stored("full_join_regression_comparison", lambda: compare_regressors(self, "joined_model_ready"))

    def classification(self) -> DataFrame:
        return self._stored("classification_comparison", lambda: compare_classifiers(self, "model_ready"))


# Model comparisons ------------------------------------------------------------


def keyed_train_test(ready: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test parts of a table by the keyed split on loan_id."""
    split = lp.keyed_split(ready)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def compare_regressors(run: LoanRun, ready: str) -> DataFrame:
    """Fit each regressor on the keyed train rows; RMSE and MAE on test rows.

    Without training rows the metrics are NULL; without test rows too.
    """
    label = preset.REGRESSION_LABEL
    train, test = run.split_for(ready, "regression")
    train = train.persist()
    try:
        n_test = test.count()
        trainable = not train.isEmpty()
        rows = []
        for name in models.REGRESSORS:
            if not trainable:
                rows.append((name, None, None, n_test))
                continue
            model = run.trained(ready, "regression", name, train)
            errors = evaluation.regression_errors(model.transform(test), label).first()
            rows.append((name, errors["rmse"], errors["mae"], n_test))
    finally:
        train.unpersist()
    return run.spark.createDataFrame(rows, "model string, rmse double, mae double, n_test bigint")


def labelled_for_classification(ready: DataFrame) -> DataFrame:
    """Model-ready rows with the above-median label over the whole table."""
    return lp.with_above_median_label(ready)


def compare_classifiers(run: LoanRun, ready: str) -> DataFrame:
    """Fit each classifier on the keyed train rows; ROC AUC of the class-1 score on test rows.

    With a single class (or no row) among the training rows no model can
    rank, and every AUC is NULL.
    """
    label = preset.CLASS_LABEL
    train, test = run.split_for(ready, "classification")
    train = train.persist()
    test = test.persist()
    try:
        n_test = test.count()
        trainable = min(evaluation.class_counts(train, label)) > 0
        rows = []
        for name in models.CLASSIFIERS:
            if not trainable or n_test == 0:
                rows.append((name, None, n_test))
                continue
            model = run.trained(ready, "classification", name, train)
            scored = models.class_one_score(model, test, [label])
            rows.append((name, evaluation.roc_auc(scored, label, "score"), n_test))
    finally:
        train.unpersist()
        test.unpersist()
    return run.spark.createDataFrame(rows, "model string, auc double, n_test bigint")


# Stage jobs as queries ----------------------------------------------------------


def clean_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store CLEAN, the unchanged lender lists and CLEAN's NULL audit; return CLEAN."""
    return LoanRun.open(spark, tables_dir).run_clean()


def explore_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store JOINED, the four exploration reports and SAMPLE; return SAMPLE."""
    return LoanRun.open(spark, tables_dir).run_explore()


def feature_prep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the model-ready table and its encoding; return it with array features."""
    ready = LoanRun.open(spark, tables_dir).model_ready()
    return feat.vector_columns_as_arrays(ready.drop(preset.LOAN_KEY))


def regression_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear regression, random forest and boosted trees: test RMSE and MAE."""
    return LoanRun.open(spark, tables_dir).regression()


def classification_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five classifiers of the above-median label: test ROC AUC."""
    return LoanRun.open(spark, tables_dir).classification()


def full_join_regression_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression comparison over all JOINED rows instead of SAMPLE."""
    return LoanRun.open(spark, tables_dir).full_join_regression()


STAGES = ["clean", "explore", "features", "regression", "classification"]


def full_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five stages in order, skipping those already stored; row counts per stage."""
    run = LoanRun.open(spark, tables_dir)
    outputs = {
        "clean": run.run_clean,
        "explore": run.run_explore,
        "features": run.model_ready,
        "regression": run.regression,
        "classification": run.classification,
    }
    counts = []
    for stage in STAGES:
        counts.append((stage, outputs[stage]().count()))
    return spark.createDataFrame(counts, "stage string, output_rows bigint")


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as ``<name>.csv`` with a header into ``folder``, in place of an earlier export.

    Returns the data rows per report, counted by reading the files back.
    """
    counts = []
    for name, report in reports.items():
        path = f"{folder.rstrip('/')}/{name}.csv"
        replace_csv(report, path)
        counts.append((name, read_csv(spark, path, infer_types=False).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def export_exploration_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the four exploration reports as CSV with a header into ``folder``; rows per report.

    The default folder is ``exports`` below the run's stored tables.
    """
    run = LoanRun.open(spark, tables_dir)
    return export_reports(spark, run.exploration_reports(), folder or run.store.path("exports"))


def export_model_comparison_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the regression and classification comparisons as CSV with a header into ``folder``."""
    run = LoanRun.open(spark, tables_dir)
    comparisons = {"regression_comparison": run.regression(), "classification_comparison": run.classification()}
    return export_reports(spark, comparisons, folder or run.store.path("exports"))

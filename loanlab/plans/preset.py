"""Fixed settings of the loan analysis, in one place.

Column names follow the snake_case loan tables. Values that decide results
(kept columns, allowed values, seeds, thresholds, model settings) are listed
here as plain text so that every job and report uses the same ones.
"""

from __future__ import annotations

# The eleven loan columns kept by cleaning, in output order.
KEPT_COLUMNS = [
    "loan_id",
    "loan_amount",
    "status",
    "sector_name",
    "country_code",
    "lender_term",
    "num_lenders_total",
    "borrower_genders",
    "distribution_model",
    "country_name",
    "currency",
]

# Floating-point columns among the kept ones (NaN counts as missing there).
KEPT_FLOAT_COLUMNS = ["loan_amount", "lender_term"]

# Floating-point columns of the raw loan table, for the NULL/NaN audit.
RAW_FLOAT_COLUMNS = ["loan_amount", "funded_amount", "lender_term"]

# Allowed borrower_genders values; compared exactly (case and spaces matter).
ALLOWED_GENDERS = ["male", "female"]

# Cohort definition: exact currency and status values.
COHORT_CURRENCY = "USD"
COHORT_STATUSES = ["funded", "expired"]

# Join key between loans and lender lists.
LOAN_KEY = "loan_id"

# Report sizes.
TOP_CURRENCIES = 5
TOP_COUNTRIES = 5
TOP_COUNTRIES_BY_MEAN = 20

# Keyed 1% sample and keyed 70/30 split: seed and threshold on a 32-bit hash.
SAMPLE_SEED = 1512
SAMPLE_FRACTION = 0.01
SPLIT_SEED = 123
TRAIN_FRACTION = 0.7

# Rank error of the approximate median used for the class label. The reports
# promise a 1% rank window; a tighter sketch keeps results inside it even
# after rank rounding on small groups.
MEDIAN_RELATIVE_ERROR = 0.001

# Label column of the classifiers.
CLASS_LABEL = "pretMedian"

# Regression label.
REGRESSION_LABEL = "loan_amount"

# Text columns of SAMPLE that become one-hot blocks, in order (the kept text
# columns; the encoder finds them by type, this list states them for SQL).
CATEGORY_COLUMNS = [
    "status",
    "sector_name",
    "country_code",
    "borrower_genders",
    "distribution_model",
    "country_name",
    "currency",
]

# What is known of a loan before its outcome, for the expected amount.
EXPECTED_AMOUNT_PREDICTORS = ["sector_name", "country_code", "borrower_genders", "distribution_model", "country_name"]

# Columns removed before encoding: identifiers and the unparsed lender list.
NON_FEATURE_COLUMNS = ["loan_id", "lenders"]

# Model settings; unnamed parameters keep the MLlib defaults.
FOREST_REGRESSOR = {"numTrees": 10, "maxDepth": 10, "maxBins": 16384}
GBT_REGRESSOR = {"maxIter": 5, "maxDepth": 10, "stepSize": 0.1, "lossType": "squared"}
FOREST_CLASSIFIER = {"numTrees": 20, "maxDepth": 5, "impurity": "gini", "maxBins": 32}
GBT_CLASSIFIER = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "lossType": "logistic"}
LINEAR_REGRESSION = {"regParam": 0.0, "maxIter": 100}
LOGISTIC_REGRESSION = {"regParam": 0.0, "maxIter": 100, "threshold": 0.5}
NAIVE_BAYES = {"smoothing": 1.0, "modelType": "multinomial"}
LINEAR_SVM = {"regParam": 0.0, "maxIter": 100}

# Cross-validation of the amount models: folds by keyed hash, and the leaf sizes tried.
FOLD_SEED = 7
FOLDS = 3
LEAF_ROWS = [1, 10, 100]

# Seed for the tree ensembles, so reruns give the same models.
MODEL_SEED = 42

# Scatter-plot grid: loan amount step and lender count step.
GRID_AMOUNT_STEP = 100
GRID_LENDERS_STEP = 5

# Update feed: how late a change may arrive and still count in its hour.
LATE_AFTER_SECONDS = 2 * 3600

# Loan suggestions: implicit-feedback factorisation of lenders and kinds of loans.
SUGGESTION_MODEL = {"rank": 10, "maxIter": 8, "regParam": 0.1, "alpha": 5.0}
SUGGESTIONS = 10
LEAST_PLEDGES_HELD_OUT = 5

# Loan segments: the numbers of segments tried.
SEGMENT_COUNTS = range(2, 9)

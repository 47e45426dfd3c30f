"""Hand-sized loan and lender tables with the awkward cases spelled out."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlab.plans import modelling, reports

# Made-up loans for the test: a duplicate after projection (loan 1), a padded
# currency (5), a group loan (7), a NULL sector (8), a NaN term (9), the
# country code 'NA' (3), and a status outside the cohort (6).
LOANS = [
    (1, 100.0, "funded", "Food", "EC", 8.0, 4, "female", "field_partner", "Ecuador", "USD", "a"),
    (1, 100.0, "funded", "Food", "EC", 8.0, 4, "female", "field_partner", "Ecuador", "USD", "b"),
    (2, 300.0, "expired", "Retail", "EC", 12.0, 6, "male", "field_partner", "Ecuador", "USD", "a"),
    (3, 500.0, "funded", "Food", "NA", 10.0, 20, "female", "direct", "Namibia", "USD", "a"),
    (4, 200.0, "funded", "Food", "KE", 8.0, 8, "female", "field_partner", "Kenya", "KES", "a"),
    (5, 250.0, "funded", "Food", "EC", 8.0, 9, "female", "field_partner", "Ecuador", " USD", "a"),
    (6, 400.0, "refunded", "Food", "EC", 8.0, 1, "male", "field_partner", "Ecuador", "USD", "a"),
    (7, 900.0, "funded", "Food", "EC", 8.0, 30, "female, male", "field_partner", "Ecuador", "USD", "a"),
    (8, 150.0, "funded", None, "EC", 8.0, 5, "male", "field_partner", "Ecuador", "USD", "a"),
    (9, 175.0, "funded", "Food", "EC", float("nan"), 5, "male", "field_partner", "Ecuador", "USD", "a"),
    (10, 700.0, "funded", "Arts", "SV", 14.0, 25, "male", "direct", "El Salvador", "USD", None),
]
LOAN_SCHEMA = (
    "loan_id bigint, loan_amount double, status string, sector_name string, country_code string, "
    "lender_term double, num_lenders_total bigint, borrower_genders string, distribution_model string, "
    "country_name string, currency string, description string"
)
# Made-up lender lists: a repeated row (loan 2), an empty list (3), ids with
# no loan (99, 98, 97), a list with a leading space, a repeated name, another
# case and a trailing comma (98), a NULL list (97).
LENDERS = [(1, "u1, u2"), (2, "u3"), (2, "u3"), (3, ""), (4, "u4"), (99, "u5"), (98, " u6,u6, U6,"), (97, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("fixture")
    loans = spark.createDataFrame(LOANS, LOAN_SCHEMA).withColumn("funded_amount", F.col("loan_amount"))
    loans.coalesce(1).write.parquet(str(base / "loans.parquet"))
    spark.createDataFrame(LENDERS, "loan_id bigint, lenders string").coalesce(1).write.parquet(
        str(base / "loan_lenders.parquet")
    )
    return str(base)


def _ids(df):
    return sorted(r.loan_id for r in df.collect())


def test_stages(spark, folder):
    assert reports.projected_distinct_loans(spark, folder).count() == 10
    assert _ids(reports.complete_loans(spark, folder)) == [1, 2, 3, 4, 5, 6, 7, 10]
    assert _ids(reports.clean_loans(spark, folder)) == [1, 2, 3, 4, 5, 6, 10]
    assert _ids(reports.usd_cohort(spark, folder)) == [1, 2, 3, 10]
    assert _ids(reports.cohort_lender_join(spark, folder)) == [1, 2, 2, 3]


def test_audits(spark, folder):
    audit = reports.loan_null_audit(spark, folder).first().asDict()
    assert audit["sector_name"] == 1 and sum(audit.values()) == 1
    nan = {r.column_name: (r.nulls, r.nans) for r in reports.nan_null_audit(spark, folder).collect()}
    assert nan["lender_term"] == (0, 1) and nan["loan_amount"] == (0, 0)


def test_reports(spark, folder):
    assert [tuple(r) for r in reports.top_currencies(spark, folder).collect()] == [("USD", 6), ("KES", 1)]
    assert [tuple(r) for r in reports.top_cohort_countries(spark, folder).collect()] == [
        ("Ecuador", 2),
        ("El Salvador", 1),
        ("Namibia", 1),
    ]
    assert reports.mean_lenders_joined(spark, folder).first()["avg_lenders"] == 9.0
    top = [tuple(r) for r in reports.top_countries_by_mean_amount(spark, folder).collect()]
    assert top[0] == ("NA", 500.0, 500.0, 500.0)
    assert top[1][0] == "EC" and math.isclose(top[1][2], 700 / 3)
    assert [tuple(r) for r in reports.currency_padding_report(spark, folder).collect()] == [(" USD", "USD", 1)]
    assert sorted(tuple(r) for r in reports.orphan_lender_rows(spark, folder).collect()) == [(97, 1), (98, 1), (99, 1)]
    sizes = {r.loan_id: (r.names, r.distinct_names) for r in reports.lender_list_sizes(spark, folder).collect()}
    assert sizes == {1: (2, 2), 2: (2, 1), 4: (1, 1), 99: (1, 1), 98: (3, 2)}
    assert [tuple(r) for r in reports.repeated_lender_rows(spark, folder).collect()] == [(2, "u3", 2)]
    assert [tuple(r) for r in reports.conflicting_loan_versions(spark, folder).collect()] == []


def test_medians_and_label(spark, folder):
    assert reports.exact_median_amount(spark, folder).first()["median"] == 300.0
    labels = {(r.loan_id, r.pretMedian) for r in reports.above_median_label(spark, folder).collect()}
    assert labels == {(1, 0), (2, 0), (3, 1)}


def test_baselines_on_tiny_split(spark, folder):
    errors = modelling.sector_mean_baseline_errors(spark, folder).first()
    assert errors.n_test >= 0
    if errors.n_test:
        assert errors.rmse >= errors.mae >= 0
    auc = modelling.sector_rate_baseline_auc(spark, folder).first()
    assert auc.auc is None or 0.0 <= auc.auc <= 1.0

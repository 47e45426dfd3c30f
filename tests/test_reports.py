"""Every query with an exact answer, compared with its SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest
from conftest import data_root, tables_dir
from oracle import assert_same_rows

from loanlab.plans import modelling, refresh, reports, segments, updates

CASES = [
    (reports.projected_distinct_loans, reports.PROJECTED_DISTINCT_SQL),
    (reports.complete_loans, reports.COMPLETE_LOANS_SQL),
    (reports.clean_loans, reports.CLEAN_LOANS_SQL),
    (reports.usd_cohort, reports.USD_COHORT_SQL),
    (reports.cohort_lender_join, reports.COHORT_LENDER_JOIN_SQL),
    (reports.loan_null_audit, reports.LOAN_NULL_AUDIT_SQL),
    (reports.nan_null_audit, reports.NAN_NULL_AUDIT_SQL),
    (reports.currency_counts, reports.CURRENCY_COUNTS_SQL),
    (reports.top_currencies, reports.TOP_CURRENCIES_SQL),
    (reports.cohort_country_counts, reports.COHORT_COUNTRY_COUNTS_SQL),
    (reports.top_cohort_countries, reports.TOP_COHORT_COUNTRIES_SQL),
    (reports.mean_lenders_joined, reports.MEAN_LENDERS_JOINED_SQL),
    (reports.country_amount_stats, reports.COUNTRY_AMOUNT_STATS_SQL),
    (reports.top_countries_by_mean_amount, reports.TOP_COUNTRIES_BY_MEAN_AMOUNT_SQL),
    (reports.sector_amount_stats, reports.SECTOR_AMOUNT_STATS_SQL),
    (reports.amount_lender_grid, reports.AMOUNT_LENDER_GRID_SQL),
    (reports.exact_median_amount, reports.EXACT_MEDIAN_AMOUNT_SQL),
    (reports.conflicting_loan_versions, reports.CONFLICTING_LOAN_VERSIONS_SQL),
    (reports.orphan_lender_rows, reports.ORPHAN_LENDER_ROWS_SQL),
    (reports.repeated_lender_rows, reports.REPEATED_LENDER_ROWS_SQL),
    (reports.currency_padding_report, reports.CURRENCY_PADDING_REPORT_SQL),
    (reports.lender_list_sizes, reports.LENDER_LIST_SIZES_SQL),
    (reports.keyed_sample_joined, reports.KEYED_SAMPLE_SQL),
    (reports.keyed_train_test_split, reports.KEYED_TRAIN_TEST_SPLIT_SQL),
    (reports.cleaning_stage_counts, reports.CLEANING_STAGE_COUNTS_SQL),
    (modelling.sector_mean_baseline_errors, modelling.SECTOR_MEAN_BASELINE_ERRORS_SQL),
    (modelling.sector_rate_baseline_auc, modelling.SECTOR_RATE_BASELINE_AUC_SQL),
    (modelling.category_vocabulary, modelling.CATEGORY_VOCABULARY_SQL),
    (refresh.loan_status_history_job, refresh.LOAN_STATUS_HISTORY_SQL),
    (segments.lender_count_mismatch, segments.LENDER_COUNT_MISMATCH_SQL),
    (segments.expiry_rates_by_segment, segments.EXPIRY_RATES_SQL),
    (segments.lender_profile_job, segments.LENDER_PROFILE_SQL),
    (updates.late_update_report, updates.LATE_UPDATE_REPORT_SQL),
    (updates.orphan_update_report, updates.ORPHAN_UPDATE_REPORT_SQL),
    (updates.funded_per_hour_stream, updates.FUNDED_PER_HOUR_SQL),
    (updates.final_funded_hours_stream, updates.FINAL_FUNDED_HOURS_SQL),
    (updates.loan_status_stream_job, updates.LOAN_STATUS_SQL),
    (updates.loan_status_totals_stream, updates.LOAN_STATUS_TOTALS_SQL),
    (updates.dedup_update_stream, updates.DISTINCT_UPDATES_SQL),
    (updates.apply_updates_to_loans, updates.APPLY_UPDATES_TO_LOANS_SQL),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


def _dir(scale: str) -> str:
    path = tables_dir(scale)
    if not os.path.isdir(path):
        pytest.skip(f"no tables under {data_root()}/{scale}")
    return path


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, scale):
    folder = _dir(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def _rank_window(values: list[float], v: float) -> tuple[int, int]:
    """1-based ranks a value can take among the sorted values."""
    ordered = sorted(values)
    lo = next(i for i, x in enumerate(ordered) if x == v) + 1
    hi = len(ordered) - next(i for i, x in enumerate(reversed(ordered)) if x == v)
    return lo, hi


@pytest.mark.parametrize("scale", SCALES)
def test_approx_median_rank_window(spark, scale):
    folder = _dir(scale)
    amounts = [r.loan_amount for r in reports.cohort_lender_join(spark, folder).collect()]
    amounts = [a for a in amounts if a is not None and a == a]
    median = reports.approx_median_amount(spark, folder).first()["median"]
    n = len(amounts)
    lo, hi = _rank_window(amounts, median)
    target = -(-n // 2)
    assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_quartiles_rank_windows(spark, scale):
    folder = _dir(scale)
    clean = reports.clean_loans(spark, folder).collect()
    groups: dict[str, list[float]] = {}
    for r in clean:
        groups.setdefault(r.country_code, []).append(r.loan_amount)
    for row in reports.amount_quartiles_by_country(spark, folder).collect():
        values = groups[row.country_code]
        n = len(values)
        assert row.loans == n and row.q1 <= row.q2 <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            lo, hi = _rank_window(values, q)
            target = -(-int(p * n * 4) // 4)
            assert lo - (0.01 * n + 1) <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_above_median_label_is_one_threshold(spark, scale):
    folder = _dir(scale)
    rows = reports.above_median_label(spark, folder).collect()
    ones = [r.loan_amount for r in rows if r.pretMedian == 1]
    zeros = [r.loan_amount for r in rows if r.pretMedian == 0 and r.loan_amount is not None]
    assert not ones or not zeros or min(ones) > max(zeros)
    amounts = sorted(a for a in ones + zeros if a == a)
    n = len(amounts)
    if n:
        hi_value = amounts[min(n, -(-51 * n // 100)) - 1]
        lo_value = amounts[max(1, 49 * n // 100) - 1]
        assert all(r.pretMedian == 1 for r in rows if r.loan_amount is not None and r.loan_amount > hi_value)
        assert all(r.pretMedian == 0 for r in rows if r.loan_amount is not None and r.loan_amount <= lo_value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bernoulli_sample_is_sub_bag_of_expected_size(spark, scale):
    folder = _dir(scale)
    joined = reports.cohort_lender_join(spark, folder)
    sample = reports.bernoulli_sample_joined(spark, folder)
    n, c = joined.count(), sample.count()
    assert abs(c - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert sample.exceptAll(joined).count() == 0
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, reports.bernoulli_sample_joined(spark, folder).collect()))

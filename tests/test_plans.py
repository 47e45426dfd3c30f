"""Physical plans: pushed filters, pruned columns, top-k, no Python in the row path."""

from __future__ import annotations

import pytest
from conftest import tables_dir

from loanlab.plans import reports, updates


def _plan(df) -> str:
    """The formatted physical plan, with scan details written out in full."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cohort_filters_reach_the_scan(spark):
    plan = _plan(reports.usd_cohort(spark, tables_dir("sf0.001")))
    assert "PushedFilters" in plan
    assert "EqualTo(currency,USD)" in plan
    assert "In(status" in plan or "status" in plan.split("PushedFilters")[1]


def test_scan_reads_only_kept_columns(spark):
    plan = _plan(reports.clean_loans(spark, tables_dir("sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in read_schema and "tags" not in read_schema


def test_top_k_avoids_a_full_sort(spark):
    assert "TakeOrderedAndProject" in _plan(reports.top_countries_by_mean_amount(spark, tables_dir("sf0.001")))


@pytest.mark.parametrize(
    "query",
    [reports.cleaning_stage_counts, reports.top_countries_by_mean_amount, reports.amount_quartiles_by_country,
     reports.keyed_train_test_split, updates.late_update_report, updates.orphan_update_report],
)
def test_no_python_udf(spark, query):
    plan = _plan(query(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

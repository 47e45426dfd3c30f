"""Refreshed country figures against SQL over the merged loans."""

from __future__ import annotations

import duckdb
import pytest
from conftest import tables_dir

from loanlab.plans import ingest, refresh
from loanlab.plans.updates import APPLY_UPDATES_TO_LOANS_SQL

FIGURES_SQL = f"""
SELECT country_code, count(*) AS n, avg(loan_amount) AS mean
FROM ({APPLY_UPDATES_TO_LOANS_SQL}) c JOIN loan_lenders USING (loan_id)
WHERE currency = 'USD' AND status IN ('funded', 'expired') GROUP BY country_code
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_refreshed_figures(spark, scale, scratch_dir):
    folder = tables_dir(scale)
    ingest.upsert_loans_from_csv(spark, folder).write.parquet(f"{scratch_dir}/loans")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW loans AS SELECT * FROM '{scratch_dir}/loans/*.parquet'")
    for table in ("loan_lenders", "loan_updates"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = {c: (n, pytest.approx(mean)) for c, n, mean in con.execute(FIGURES_SQL).fetchall()}
    rows = refresh.refresh_country_report_job(spark, folder).collect()
    assert {r.country_code: (r.rows_after, r.avg_loan_after) for r in rows if r.rows_after} == want
    assert all((r.avg_loan_before is None) == (r.rows_before == 0) for r in rows)

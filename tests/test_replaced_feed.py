"""Streams over a feed whose file is replaced by one with more rows."""

from __future__ import annotations

import shutil

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from loanlab.plans import updates
from loanlab.sources.tables import file_stamps

CASES = {
    updates.loan_status_stream_job: updates.LOAN_STATUS_SQL,
    updates.loan_status_totals_stream: updates.LOAN_STATUS_TOTALS_SQL,
    updates.funded_per_hour_stream: updates.FUNDED_PER_HOUR_SQL,
    updates.final_funded_hours_stream: updates.FINAL_FUNDED_HOURS_SQL,
    updates.dedup_update_stream: updates.DISTINCT_UPDATES_SQL,
    updates.apply_updates_to_loans: updates.APPLY_UPDATES_TO_LOANS_SQL,
}


def test_stamps_list_files_below_folders(spark, scratch_dir):
    spark.range(4).withColumn("p", F.col("id") % 2).write.partitionBy("p").parquet(f"{scratch_dir}/a")
    stamps = file_stamps(spark, [f"{scratch_dir}/a", f"{scratch_dir}/b"])
    assert f"{scratch_dir}/b:missing" in stamps
    assert {s.split("/a/")[1].split("/")[0] for s in stamps if "/a/p=" in s} == {"p=0", "p=1"}

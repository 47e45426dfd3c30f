"""CSV exports read back as written."""

from __future__ import annotations

from loanlab.sources import sinks


def test_export_keeps_spaces_tabs_and_empty_texts(spark, scratch_dir):
    rows = [("Ecuador ", 1), ("\tUSD", 2), ("", 3), (None, 4), ('say "a, b"', 5), ("two\nlines", 6), (" ", None)]
    sinks.export_csv(spark.createDataFrame(rows, "name string, n int").coalesce(1), f"{scratch_dir}/out")
    back = sinks.read_csv(spark, f"{scratch_dir}/out", schema="name string, n int", multiLine=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)

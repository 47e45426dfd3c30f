"""Streaming jobs over a feed that arrives in two parts, with redeliveries."""

from __future__ import annotations

import datetime as dt
import os

from conftest import tables_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlab.plans import updates
from loanlab.sources.tables import TableStore
from loanlab.streaming import updates as su


def _brute_force_status(rows):
    changes = {}
    for r in rows:
        changes[r.update_id] = r
    per_loan = {}
    for r in changes.values():
        best = per_loan.get(r.loan_id)
        if best is None or (r.event_time, r.update_id) > (best[0].event_time, best[0].update_id):
            per_loan[r.loan_id] = (r, (best[1] if best else 0) + 1)
        else:
            per_loan[r.loan_id] = (best[0], best[1] + 1)
    out = {}
    for loan_id, (r, n) in per_loan.items():
        status = r.status.strip(" ").lower() if r.status is not None else None
        out[loan_id] = (status, r.funded_amount, r.num_lenders_total, r.event_time, n)
    return out


def _brute_force_hours(rows):
    changes = {r.update_id: r for r in rows}
    hours = {}
    for r in changes.values():
        if r.status is None or r.status.strip(" ").lower() != "funded":
            continue
        start = r.event_time.replace(minute=0, second=0, microsecond=0)
        if r.ingest_time > start + dt.timedelta(hours=3):
            continue
        n, total = hours.get(start, (0, None))
        if r.funded_amount is not None:
            total = (total or 0.0) + r.funded_amount
        hours[start] = (n + 1, total)
    return hours


def test_feed_in_two_parts_with_restart(spark, scratch_dir):
    feed = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "loan_updates.parquet"))
    cut = feed.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    first = feed.where(F.col("ingest_time") <= cut)
    # The second delivery repeats some changes of the first.
    second = feed.where(F.col("ingest_time") > cut).unionByName(first.limit(50))
    feed_dir = os.path.join(scratch_dir, "feed")
    first.write.parquet(feed_dir)
    outputs = su.StreamOutputs(TableStore(spark, os.path.join(scratch_dir, "store")))

    def run_all():
        su.run_status_stream(su.read_update_feed(spark, feed_dir, "*.parquet"), outputs)
        su.run_funded_per_hour_stream(su.read_update_feed(spark, feed_dir, "*.parquet"), outputs)
        return su.run_dedup_stream(su.read_update_feed(spark, feed_dir, "*.parquet"), outputs)

    run_all()
    second.write.mode("append").parquet(feed_dir)
    log_path = run_all()
    run_all()

    rows = feed.collect()
    want = _brute_force_status(rows)
    got = {r.loan_id: (r.status, r.funded_amount, r.num_lenders_total, r.last_event_time, r.changes)
           for r in su.loan_status_table(outputs).collect()}
    assert got == want
    batch = {r.loan_id: (r.status, r.funded_amount, r.num_lenders_total, r.last_event_time, r.changes)
             for r in su.current_status(su.distinct_changes(feed)).collect()}
    assert batch == want

    totals = {r.status: r.loans for r in su.status_totals_table(outputs).collect()}
    batch_totals = {r.status: r.loans for r in su.status_totals(su.current_status(su.distinct_changes(feed))).collect()}
    assert totals == batch_totals
    expected_totals = {}
    for status, *_ in want.values():
        expected_totals[status] = expected_totals.get(status, 0) + 1
    assert totals == expected_totals

    hours = {r.window_start: (r.funded_changes, r.funded_amount) for r in su.funded_per_hour_table(outputs).collect()}
    want_hours = _brute_force_hours(rows)
    assert set(hours) == set(want_hours)
    for k, (n, total) in want_hours.items():
        assert hours[k][0] == n
        assert (hours[k][1] is None) == (total is None) and (total is None or abs(hours[k][1] - total) < 1e-6)

    final = {r.window_start: (r.funded_changes, r.funded_amount) for r in su.final_hours_table(outputs).collect()}
    assert su.final_hours_table(outputs).count() == len(final)
    newest = max(
        r.ingest_time for r in rows
        if r.status is not None and r.status.strip(" ").lower() == "funded"
        and r.ingest_time <= r.event_time.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=3)
    )
    for start, values in final.items():
        assert values == hours[start]
    closed = {k for k in want_hours if k + dt.timedelta(hours=3) < newest}
    assert set(final) == closed

    landed = spark.read.parquet(log_path)
    assert landed.count() == landed.select("update_id").distinct().count() == feed.select("update_id").distinct().count()


def test_many_batches_with_compaction(spark, scratch_dir, monkeypatch):
    from loanlab.streaming import loan_state

    monkeypatch.setattr(loan_state, "COMPACT_EVERY", 3)
    feed = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "loan_updates.parquet"))
    feed_dir = os.path.join(scratch_dir, "feed")
    bucketed = feed.withColumn("part", F.ntile(8).over(Window.orderBy("ingest_time", "update_id")))
    for part in range(1, 9):
        bucketed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(feed_dir)
    outputs = su.StreamOutputs(TableStore(spark, os.path.join(scratch_dir, "store")))
    su.run_status_stream(su.read_update_feed(spark, feed_dir, "*.parquet", max_files_per_trigger=1), outputs)
    assert len(outputs.store.committed_versions(loan_state.CHANGES)) >= 8
    assert outputs.store.committed_versions(loan_state.BASE)
    rows = feed.collect()
    want = _brute_force_status(rows)
    got = {r.loan_id: (r.status, r.funded_amount, r.num_lenders_total, r.last_event_time, r.changes)
           for r in su.loan_status_table(outputs).collect()}
    assert got == want
    totals = {r.status: r.loans for r in su.status_totals_table(outputs).collect()}
    expected = {}
    for status, *_ in want.values():
        expected[status] = expected.get(status, 0) + 1
    assert totals == expected


def test_bounded_dedup_matches_exact_when_horizon_covers_redeliveries(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    exact = su.StreamOutputs(TableStore(spark, os.path.join(scratch_dir, "exact")))
    bounded = su.StreamOutputs(TableStore(spark, os.path.join(scratch_dir, "bounded")))
    su.run_status_stream(su.read_update_feed(spark, folder, "loan_updates.parquet"), exact)
    su.run_status_stream(su.read_update_feed(spark, folder, "loan_updates.parquet"), bounded, "3650 days")
    assert sorted(map(tuple, su.loan_status_table(exact).collect())) == sorted(
        map(tuple, su.loan_status_table(bounded).collect())
    )


def test_feed_as_one_file_and_as_a_folder_give_the_same(spark, scratch_dir):
    one = tables_dir("sf0.001")
    many = os.path.join(scratch_dir, "tables")
    spark.read.parquet(f"{one}/loan_updates.parquet").repartition(3).write.parquet(f"{many}/loan_updates.parquet")
    for query in (
        updates.loan_status_stream_job, updates.loan_status_totals_stream, updates.funded_per_hour_stream,
        updates.final_funded_hours_stream, updates.dedup_update_stream,
    ):
        got = sorted(map(repr, query(spark, many).collect()))
        assert got and got == sorted(map(repr, query(spark, one).collect()))


def test_a_change_dated_ahead_does_not_drop_later_ones(spark, scratch_dir):
    day = dt.datetime(2017, 5, 1, 10, 30)
    changes = [
        (1, 1, "funded", 5.0, 1, day + dt.timedelta(days=365), day),
        (2, 2, "funded", 7.0, 1, day, day + dt.timedelta(minutes=5)),
    ]
    feed_dir = os.path.join(scratch_dir, "feed")
    outputs = su.StreamOutputs(TableStore(spark, os.path.join(scratch_dir, "store")))
    for change in changes:
        spark.createDataFrame([change], su.UPDATE_SCHEMA).write.mode("append").parquet(feed_dir)
        su.run_funded_per_hour_stream(su.read_update_feed(spark, feed_dir, "*.parquet"), outputs)
    assert sorted(r.funded_amount for r in su.funded_per_hour_table(outputs).collect()) == [5.0, 7.0]

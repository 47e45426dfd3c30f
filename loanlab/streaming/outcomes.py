"""Which loans were fully funded within a week of their listing, reported once it is certain.

Two streams land the distinct listings and the distinct changes, each exactly once. A
listing is final when the feed has got past the last moment at which a change could
still count for it: the week it has, plus the days that a change may be late. Each run
then appends the outcomes of the listings that have become final since the last one.
Rows may arrive in any order, and a run that was stopped is taken up where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.streaming.updates import UPDATE_SCHEMA, StreamOutputs, normalised_status, run_dedup_stream, run_until_caught_up

WEEK_DAYS = 7
LATE_DAYS = 4

LISTING_SCHEMA = "loan_id bigint, posted_time timestamp"
OUTCOME_SCHEMA = f"{LISTING_SCHEMA}, funded_time timestamp"
OUTCOMES = "week_outcomes"


def days_after(time: str, days: int) -> Column:
    return F.col(time) + F.make_dt_interval(days=F.lit(days))


def week_outcomes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """For distinct ``listings`` that are final: the first counted funding time, NULL if there is none."""
    newest = changes.agg(F.max("ingest_time").alias("newest"))
    final = listings.crossJoin(F.broadcast(newest)).where(F.col("newest") > days_after("posted_time", WEEK_DAYS + LATE_DAYS)).drop("newest")
    on_time = (normalised_status() == "funded") & (F.col("ingest_time") <= days_after("event_time", LATE_DAYS))
    funded = changes.where(on_time).select(F.col("loan_id").alias("of"), "event_time")
    in_week = (F.col("event_time") >= F.col("posted_time")) & (F.col("event_time") <= days_after("posted_time", WEEK_DAYS))
    met = final.join(funded, (F.col("loan_id") == F.col("of")) & in_week, "left")
    return met.groupBy("loan_id", "posted_time").agg(F.min("event_time").alias("funded_time"))


def outcome_table(outputs: StreamOutputs) -> DataFrame:
    """All outcomes appended so far."""
    store = outputs.store
    paths = [f"{store.path(OUTCOMES)}/{v}" for v in store.committed_versions(OUTCOMES)]
    return store.spark.read.schema(OUTCOME_SCHEMA).parquet(*paths) if paths else store.spark.createDataFrame([], OUTCOME_SCHEMA)


def run_week_outcomes(listings: DataFrame, feed: DataFrame, outputs: StreamOutputs) -> DataFrame:
    """Take in what both streams hold by now, append the new outcomes and return them all."""
    spark, path = outputs.store.spark, outputs.store.path("listings")
    landing = listings.dropDuplicates(["loan_id", "posted_time"]).writeStream.format("parquet").option("path", path).outputMode("append")
    run_until_caught_up(landing, outputs.checkpoint("listings"))
    changes = spark.read.schema(UPDATE_SCHEMA).parquet(run_dedup_stream(feed, outputs))
    waiting = spark.read.schema(LISTING_SCHEMA).parquet(path).join(outcome_table(outputs), ["loan_id", "posted_time"], "left_anti")
    new = week_outcomes(waiting, changes).persist()
    try:
        if not new.isEmpty():
            outputs.store.write(OUTCOMES, new)
    finally:
        new.unpersist()
    return outcome_table(outputs)

"""Jobs that bring reports up to date: status histories and refreshed country figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.plans import ingest, updates
from loanlab.plans import loans as lp
from loanlab.sources.tables import TableStore, input_fingerprint, read_table
from loanlab.streaming.updates import distinct_changes, normalised_status

LOAN_STATUS_HISTORY_SQL = f"""
WITH c AS (
  SELECT loan_id, lower(trim(status, ' ')) AS status, event_time,
         row_number() OVER (PARTITION BY loan_id, event_time ORDER BY update_id DESC) AS rn
  FROM ({updates.DISTINCT_UPDATES_SQL}) d WHERE status IS NOT NULL),
m AS (SELECT *, lag(status) OVER (PARTITION BY loan_id ORDER BY event_time) IS DISTINCT FROM status AS fresh FROM c WHERE rn = 1),
p AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY loan_id ORDER BY event_time) AS period FROM m),
g AS (SELECT loan_id, status, period, min(event_time) AS valid_from, count(*) AS changes FROM p GROUP BY loan_id, status, period)
SELECT loan_id, status, valid_from, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to,
       CAST(changes AS BIGINT) AS changes
FROM g
"""


def status_history(feed: DataFrame) -> DataFrame:
    """Periods of equal status per loan, from the changes of the feed in event-time order.

    Of changes at the same time the one with the greatest ``update_id`` counts,
    and changes without a status do not. Arrival order plays no part.
    """
    known = distinct_changes(feed).where(F.col("status").isNotNull())
    changes = known.groupBy("loan_id", "event_time").agg(F.max_by(normalised_status(), F.col("update_id")).alias("status"))
    in_time = Window.partitionBy("loan_id").orderBy("event_time")
    fresh = ~F.lag("status").over(in_time).eqNullSafe(F.col("status"))
    numbered = changes.withColumn("fresh", fresh.cast("int")).withColumn("period", F.sum("fresh").over(in_time))
    periods = numbered.groupBy("loan_id", "period", "status").agg(
        F.min("event_time").alias("valid_from"), F.count(F.lit(1)).alias("changes")
    )
    until = F.lead("valid_from").over(Window.partitionBy("loan_id").orderBy("valid_from"))
    return periods.select("loan_id", "status", "valid_from", until.alias("valid_to"), "changes")


def loan_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every loan's status periods, so loans can be reported as they stood at any time.

    A feed with new changes gives a new version of the table, in which late
    changes have corrected the periods written before.
    """
    feed = read_table(spark, tables_dir, "loan_updates")
    tag = input_fingerprint(spark, [f"{tables_dir}/loan_updates.parquet"])
    return TableStore.for_inputs(spark, tables_dir).materialize("loan_status_history", lambda: status_history(feed), tag)


def country_figures(clean: DataFrame, lenders: DataFrame, suffix: str) -> DataFrame:
    """Joined rows and mean loan amount per country; loans meet lender counts, not every lender row."""
    rows = lenders.groupBy("loan_id").agg(F.count(F.lit(1)).alias("lists"))
    joined = lp.usd_cohort(clean).join(rows, "loan_id")
    total = F.sum("lists")
    return joined.groupBy("country_code").agg(
        total.alias(f"rows_{suffix}"), (F.sum(F.col("loan_amount") * F.col("lists")) / total).alias(f"avg_loan_{suffix}")
    )


def refresh_country_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in new exports and status changes, and show how each country's figures moved.

    The refreshed cleaned loans are stored as ``clean_refreshed``, tagged by all
    inputs: a rerun reads them and applies nothing twice.
    """
    store = TableStore.for_inputs(spark, tables_dir)
    loans, lenders = read_table(spark, tables_dir, "loans"), read_table(spark, tables_dir, "loan_lenders")
    tag = input_fingerprint(spark, [f"{tables_dir}/{t}.parquet" for t in ("loans", "loan_updates", "loan_csv_lines")])

    def refreshed() -> DataFrame:
        merged = ingest.upsert_loans_from_csv(spark, tables_dir)
        return updates.apply_status_updates(lp.clean_loans(merged), updates.loan_status_stream_job(spark, tables_dir))

    after = country_figures(store.materialize("clean_refreshed", refreshed, tag), lenders, "after")
    both = country_figures(lp.clean_loans(loans), lenders, "before").join(after, "country_code", "full")
    rows = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows_before", "rows_after")]
    return both.select("country_code", *rows, "avg_loan_before", "avg_loan_after")

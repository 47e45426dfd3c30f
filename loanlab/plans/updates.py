"""Queries over the loan status-change feed.

The streaming ones run their Structured Streaming query until it has
caught up with the feed (``availableNow``), then return the table the
query maintains; a later call resumes from the checkpoint and processes
only new files. If a file it has read was replaced, it starts afresh. The
batch reports read the feed as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.operators import aggregates, joins, merge
from loanlab.plans.jobs import LoanRun
from loanlab.plans.reports import CLEAN_LOANS_SQL
from loanlab.sources.tables import TableStore, file_stamps, read_table
from loanlab.streaming import loan_state, outcomes
from loanlab.streaming import updates as su
from loanlab.streaming.feeds import generation_store

FEED_FILES = "loan_updates.parquet"


def _outputs(spark: SparkSession, tables_dir: str) -> su.StreamOutputs:
    files = file_stamps(spark, [f"{tables_dir}/{FEED_FILES}"])
    return su.StreamOutputs(generation_store(TableStore.for_inputs(spark, tables_dir), "loan_updates", files))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return su.read_update_feed(spark, tables_dir, FEED_FILES)


def _status_table(spark: SparkSession, tables_dir: str) -> tuple[su.StreamOutputs, DataFrame]:
    outputs = _outputs(spark, tables_dir)
    su.run_status_stream(_feed(spark, tables_dir), outputs)
    return outputs, su.loan_status_table(outputs)


DISTINCT_UPDATES_SQL = "SELECT DISTINCT * FROM loan_updates"
LOAN_STATUS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, update_id DESC) AS rn,
         count(*) OVER (PARTITION BY loan_id) AS c
  FROM ({DISTINCT_UPDATES_SQL}) d)
SELECT loan_id, lower(trim(status, ' ')) AS status, funded_amount, num_lenders_total,
       event_time AS last_event_time, CAST(c AS BIGINT) AS changes
FROM r WHERE rn = 1
"""


def loan_status_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status, amount, lender count and change count of every loan in the feed."""
    return _status_table(spark, tables_dir)[1]


LOAN_STATUS_TOTALS_SQL = f"SELECT status, CAST(count(*) AS BIGINT) AS loans FROM ({LOAN_STATUS_SQL}) s GROUP BY status"


def loan_status_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of loans per current status, kept with the status table."""
    outputs, _ = _status_table(spark, tables_dir)
    return su.status_totals_table(outputs)


FUNDED_PER_HOUR_SQL = f"""
WITH f AS (
  SELECT date_trunc('hour', event_time) AS ws, funded_amount
  FROM ({DISTINCT_UPDATES_SQL}) d
  WHERE lower(trim(status, ' ')) = 'funded'
    AND ingest_time <= date_trunc('hour', event_time) + INTERVAL 3 HOUR)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS funded_changes, CAST(sum(funded_amount) AS DOUBLE) AS funded_amount
FROM f GROUP BY ws
"""


def funded_per_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding changes and amount per event-time hour, late changes dropped."""
    outputs = _outputs(spark, tables_dir)
    su.run_funded_per_hour_stream(_feed(spark, tables_dir), outputs)
    return su.funded_per_hour_table(outputs)


FINAL_FUNDED_HOURS_SQL = f"""
WITH f AS (
  SELECT date_trunc('hour', event_time) AS ws, funded_amount, ingest_time
  FROM ({DISTINCT_UPDATES_SQL}) d
  WHERE lower(trim(status, ' ')) = 'funded'
    AND ingest_time <= date_trunc('hour', event_time) + INTERVAL 3 HOUR)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS funded_changes, CAST(sum(funded_amount) AS DOUBLE) AS funded_amount
FROM f GROUP BY ws
HAVING ws + INTERVAL 3 HOUR < (SELECT max(ingest_time) FROM f)
"""


def final_funded_hours_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of funding that can no longer change, each appended once when it closed.

    An hour closes once a counted funding change has arrived more than the
    lateness allowance after the hour's end; from then on its count and
    amount are final.
    """
    outputs = _outputs(spark, tables_dir)
    su.run_funded_per_hour_stream(_feed(spark, tables_dir), outputs)
    return su.final_hours_table(outputs)


def dedup_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed as a table holding each change exactly once."""
    path = su.run_dedup_stream(_feed(spark, tables_dir), _outputs(spark, tables_dir))
    return spark.read.schema(su.UPDATE_SCHEMA).parquet(path)


APPLY_UPDATES_TO_LOANS_SQL = f"""
WITH c AS ({LOAN_STATUS_SQL}), k AS ({CLEAN_LOANS_SQL})
SELECT k.loan_id, k.loan_amount,
       CASE WHEN c.status IS NOT NULL THEN c.status ELSE k.status END AS status,
       k.sector_name, k.country_code, k.lender_term,
       CASE WHEN c.status IS NOT NULL AND c.num_lenders_total IS NOT NULL
            THEN c.num_lenders_total ELSE k.num_lenders_total END AS num_lenders_total,
       k.borrower_genders, k.distribution_model, k.country_name, k.currency
FROM k LEFT JOIN c ON k.loan_id = c.loan_id
"""


def apply_status_updates(clean: DataFrame, status: DataFrame) -> DataFrame:
    """CLEAN with status and lender count taken from the current feed state.

    Only loans with a non-NULL current status change; a NULL lender count
    keeps the old one; loans absent from CLEAN are not added.
    """
    changes = status.where(F.col("status").isNotNull())
    return merge.update_columns_by_key(
        clean, changes, "loan_id", {"status": "status", "num_lenders_total": "num_lenders_total"}
    )


def apply_updates_to_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's current status and lender counts into the stored CLEAN table.

    The merged rows become the newest version of CLEAN, so readers of the
    table see them; it is tagged apart from the version the analysis stages
    are pinned to, so a rerun of the analysis keeps its own input. While the
    feed's state is the same, the stored version is returned.
    """
    outputs, status = _status_table(spark, tables_dir)
    run = LoanRun.open(spark, tables_dir)
    state = outputs.store.latest_version(loan_state.TOTALS) or "none"
    tag = f"u{run.tag}.{state.split('-', 1)[-1].replace('-', '.')}"
    return run.store.materialize("clean", lambda: apply_status_updates(run.clean(), status), tag)


LATE_UPDATE_REPORT_SQL = """
SELECT DISTINCT update_id, loan_id, event_time, ingest_time,
       CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM loan_updates WHERE ingest_time > event_time + INTERVAL 2 HOUR
"""


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes that arrived more than two hours after they happened."""
    feed = read_table(spark, tables_dir, "loan_updates")
    delay_us = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    late = feed.where(delay_us > F.lit(2 * 3600 * 1_000_000))
    out = late.select(
        "update_id", "loan_id", "event_time", "ingest_time", F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )
    return out.dropDuplicates(["update_id"])


ORPHAN_UPDATE_REPORT_SQL = """
SELECT loan_id, CAST(count(DISTINCT update_id) AS BIGINT) AS changes FROM loan_updates
WHERE loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL) GROUP BY loan_id
"""


def orphan_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed loan ids that match no loan listing, with their distinct change counts."""
    feed = read_table(spark, tables_dir, "loan_updates").select("loan_id", "update_id")
    changes = aggregates.count_by(feed.dropDuplicates(["loan_id", "update_id"]), ["loan_id"], "changes")
    return joins.rows_without_match(changes, read_table(spark, tables_dir, "loans"), "loan_id")


FUNDED_WITHIN_WEEK_SQL = f"""
WITH u AS ({DISTINCT_UPDATES_SQL}), l AS (SELECT DISTINCT loan_id, posted_time FROM loans)
SELECT l.loan_id, l.posted_time, min(u.event_time) AS funded_time
FROM l LEFT JOIN u ON u.loan_id = l.loan_id AND lower(trim(u.status, ' ')) = 'funded'
  AND u.event_time BETWEEN l.posted_time AND l.posted_time + INTERVAL 7 DAY AND u.ingest_time <= u.event_time + INTERVAL 4 DAY
WHERE (SELECT max(ingest_time) FROM loan_updates) > l.posted_time + INTERVAL 11 DAY
GROUP BY l.loan_id, l.posted_time
"""


def funded_within_week_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose first week is over, with the time they were fully funded in it, if they were.

    Listings and changes are both read as streams; each outcome is appended once.
    """
    files = file_stamps(spark, [f"{tables_dir}/loans.parquet", f"{tables_dir}/{FEED_FILES}"])
    outputs = su.StreamOutputs(generation_store(TableStore.for_inputs(spark, tables_dir), "listings_and_updates", files))
    listings = su.read_update_feed(spark, tables_dir, "loans.parquet", schema=outcomes.LISTING_SCHEMA)
    return outcomes.run_week_outcomes(listings, _feed(spark, tables_dir), outputs)

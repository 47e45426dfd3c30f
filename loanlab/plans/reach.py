"""How many lenders each country reaches, kept as sketches that later data is merged into.

A sketch of a few kilobytes stands for the distinct names of one country and month.
Sketches merge without counting a name twice, so a year is the union of its months, and
further loans or lists only need sketches of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.columns import utc_month
from loanlab.plans.segments import LOAN_LENDER_PAIRS_SQL, loan_lender_pairs
from loanlab.sources.tables import TableStore, input_fingerprint, read_table

#: Sketches have 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14

MONTHS, LISTINGS, LISTS = "lender_reach_months", "lender_reach_listings", "lender_reach_lists"

EXACT_LENDER_REACH_SQL = f"""
WITH p AS (SELECT country_code, posted_time, lender FROM loans JOIN ({LOAN_LENDER_PAIRS_SQL}) l USING (loan_id) WHERE country_code IS NOT NULL)
SELECT country_code, 'month' AS period, CAST(date_trunc('month', posted_time) AS DATE) AS period_start, count(DISTINCT lender) AS lenders FROM p GROUP BY ALL
UNION ALL
SELECT country_code, 'year', CAST(date_trunc('year', posted_time) AS DATE), count(DISTINCT lender) FROM p GROUP BY ALL
"""


def monthly_sketches(listings: DataFrame, lists: DataFrame) -> DataFrame:
    """A sketch of the lenders per country and month of ``listings``, from the lists of their loans."""
    names = loan_lender_pairs(lists)
    met = listings.join(names, "loan_id")
    return met.groupBy("country_code", "month").agg(F.hll_sketch_agg("lender", SKETCH_BITS).alias("sketch"))


def update_reach(store: TableStore, loans: DataFrame, lenders: DataFrame, tag: str) -> DataFrame:
    """The stored monthly sketches, after taking in loans and lists that earlier calls have not seen.

    New listings meet all lists and new lists the earlier listings; a name that comes
    twice does no harm. A name cannot be taken out of a sketch, so where a listing or list
    taken in earlier was corrected or withdrawn, all sketches are made anew. They are
    written last: until then, an interrupted run has changed nothing that a later one reads.
    """
    version = store.latest_version(MONTHS)
    if version and version.endswith(f"-{tag}"):
        return store.read(MONTHS, version)
    listings = loans.where(F.col("country_code").isNotNull()).select("loan_id", "country_code", utc_month("posted_time").alias("month")).distinct()
    lists = lenders.where(F.col("lenders").isNotNull()).select("loan_id", F.xxhash64("lenders").alias("digest"), "lenders")
    seen = lists.select("loan_id", "digest").distinct()
    months = None
    if version:
        before = version.rsplit("-", 1)[-1]
        old_listings, old_lists = (store.read(t, store.latest_version(t, before)) for t in (LISTINGS, LISTS))
        withdrawn = [old.join(now, now.columns, "left_anti") for old, now in ((old_listings, listings), (old_lists, seen))]
        if all(rows.isEmpty() for rows in withdrawn):
            new_listings = listings.join(old_listings, listings.columns, "left_anti")
            new_lists = lists.join(old_lists, seen.columns, "left_anti")
            parts = store.read(MONTHS, version).union(monthly_sketches(new_listings, lists)).union(monthly_sketches(old_listings, new_lists))
            months = parts.groupBy("country_code", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    if months is None:
        months = monthly_sketches(listings, lists)
    store.write(LISTINGS, listings, tag)
    store.write(LISTS, seen, tag)
    return store.read(MONTHS, store.write(MONTHS, months, tag))


def lender_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lenders per country, month and year, from stored monthly sketches.

    The numbers are estimates, within 5% of the exact ones, and small ones are exact.
    """
    tag = input_fingerprint(spark, [f"{tables_dir}/{t}.parquet" for t in ("loans", "loan_lenders")])
    loans, lenders = (read_table(spark, tables_dir, t) for t in ("loans", "loan_lenders"))
    months = update_reach(TableStore.for_inputs(spark, tables_dir), loans, lenders, tag)
    years = months.groupBy("country_code", F.trunc("month", "year").alias("start")).agg(F.hll_union_agg("sketch").alias("sketch"))
    both = months.select("country_code", F.lit("month").alias("period"), F.col("month").alias("start"), "sketch").union(
        years.select("country_code", F.lit("year"), "start", "sketch")
    )
    return both.select("country_code", "period", F.col("start").alias("period_start"), F.hll_sketch_estimate("sketch").alias("lenders"))

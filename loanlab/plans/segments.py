"""Reports on who lends and which loans expire.

Lender lists are split into names once: commas separate them, spaces around a
name go, empty names are dropped, and names that differ only in case are one
lender. A loan's lists count together, so repeated names and rows add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.columns import trim_spaces
from loanlab.plans import loans as lp
from loanlab.plans.reports import CLEAN_LOANS_SQL, USD_COHORT_SQL
from loanlab.sources.tables import TableStore, input_fingerprint, read_table

SEGMENTS = ("sector_name", "country_name", "borrower_genders", "distribution_model")

LOAN_LENDER_PAIRS_SQL = """
SELECT DISTINCT loan_id, lower(trim(name, ' ')) AS lender
FROM loan_lenders, unnest(string_split(lenders, ',')) AS t(name)
WHERE loan_id IS NOT NULL AND trim(name, ' ') <> ''
"""


def loan_lender_pairs(lenders: DataFrame) -> DataFrame:
    """Each loan with each of its lenders once."""
    names = lenders.where(F.col("loan_id").isNotNull()).select("loan_id", F.explode(F.split("lenders", ",")).alias("lender"))
    return names.select("loan_id", F.lower(trim_spaces("lender")).alias("lender")).where("lender <> ''").distinct()


LENDER_COUNT_MISMATCH_SQL = f"""
WITH n AS (SELECT loan_id, count(*) AS listed FROM ({LOAN_LENDER_PAIRS_SQL}) p GROUP BY loan_id)
SELECT c.loan_id, c.num_lenders_total, CAST(coalesce(n.listed, 0) AS BIGINT) AS listed_lenders
FROM ({CLEAN_LOANS_SQL}) c LEFT JOIN n USING (loan_id)
WHERE c.num_lenders_total <> coalesce(n.listed, 0)
"""


def lender_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned loans whose stated lender count differs from the lenders their lists name.

    It finds stale counts and truncated lists. A loan without any list has 0
    listed lenders; conflicting versions of a loan are judged one by one.
    """
    listed = loan_lender_pairs(read_table(spark, tables_dir, "loan_lenders")).groupBy("loan_id").agg(F.count(F.lit(1)).alias("listed"))
    clean = lp.clean_loans(read_table(spark, tables_dir, "loans"))
    both = clean.join(listed, "loan_id", "left").withColumn("listed_lenders", F.coalesce("listed", F.lit(0).cast("long")))
    return both.where("num_lenders_total <> listed_lenders").select("loan_id", "num_lenders_total", "listed_lenders")


EXPIRY_RATES_SQL = f"""
WITH c AS ({USD_COHORT_SQL}), s AS (
  SELECT 'all' AS segment_type, 'all' AS segment, status FROM c
  {"".join(f" UNION ALL SELECT '{s}', {s}, status FROM c" for s in SEGMENTS)})
SELECT segment_type, segment, CAST(count(*) AS BIGINT) AS loans,
       CAST(count(*) FILTER (status = 'expired') AS BIGINT) AS expired_loans,
       count(*) FILTER (status = 'expired') / count(*) AS expired_share
FROM s GROUP BY segment_type, segment
"""


def expiry_rates_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cohort loans that expired: overall and per sector, country, gender and distribution model."""
    cohort = lp.usd_cohort(lp.clean_loans(read_table(spark, tables_dir, "loans")))
    pieces = ", ".join(f"'{s}', {s}" for s in SEGMENTS)
    rows = cohort.selectExpr("status", f"stack({len(SEGMENTS) + 1}, 'all', 'all', {pieces}) AS (segment_type, segment)")
    counts = rows.groupBy("segment_type", "segment").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("status") == "expired").alias("expired_loans")
    )
    return counts.withColumn("expired_share", F.col("expired_loans") / F.col("loans"))


LENDER_PROFILE_SQL = f"""
SELECT p.lender, CAST(count(DISTINCT c.loan_id) AS BIGINT) AS loans,
       CAST(count(DISTINCT c.loan_id) FILTER (c.status = 'expired') AS BIGINT) AS expired_loans,
       CAST(count(DISTINCT c.country_code) AS BIGINT) AS countries,
       CAST(count(DISTINCT c.sector_name) AS BIGINT) AS sectors, avg(c.loan_amount) AS mean_loan_amount
FROM ({LOAN_LENDER_PAIRS_SQL}) p JOIN ({USD_COHORT_SQL}) c USING (loan_id) GROUP BY p.lender
"""


def lender_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the loan-lender pairs of all lists, and profile each lender's loans in the cohort.

    Loans are summed up to one row before the join, so a pair meets one row
    however many conflicting versions its loan has. A lender's countries and
    sectors are collected as sets, which are as small as those vocabularies.
    """
    store = TableStore.for_inputs(spark, tables_dir)
    lenders = read_table(spark, tables_dir, "loan_lenders")
    tag = input_fingerprint(spark, [f"{tables_dir}/loan_lenders.parquet"])
    pairs = store.materialize("loan_lender_pairs", lambda: loan_lender_pairs(lenders), tag)
    cohort = lp.usd_cohort(lp.clean_loans(read_table(spark, tables_dir, "loans")))
    loans = cohort.groupBy("loan_id").agg(
        F.max((F.col("status") == "expired").cast("int")).alias("expired"),
        F.collect_set("country_code").alias("countries"),
        F.collect_set("sector_name").alias("sectors"),
        F.sum("loan_amount").alias("amount"),
        F.count(F.lit(1)).alias("versions"),
    )

    def distinct_values(sets: str):
        return F.size(F.array_distinct(F.flatten(F.collect_set(sets)))).cast("long")

    return pairs.join(loans, "loan_id").groupBy("lender").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("expired").alias("expired_loans"),
        distinct_values("countries").alias("countries"),
        distinct_values("sectors").alias("sectors"),
        (F.sum("amount") / F.sum("versions")).alias("mean_loan_amount"),
    )

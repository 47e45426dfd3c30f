"""Cleaning, exploration and audit reports over the raw loan tables.

Each report is a function of ``(spark, tables_dir)`` that reads the Parquet
tables it needs from ``tables_dir`` and returns a lazy DataFrame. The SQL
constants beside them state the same results in plain SQL over tables named
``loans`` and ``loan_lenders``; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.columns import is_nan_or_null, keyed_draw, trim_spaces
from loanlab.operators import cleaning, sampling
from loanlab.plans import loans as lp
from loanlab.plans.jobs import LoanRun
from loanlab.plans import preset
from loanlab.sources.tables import read_table


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loans")


def _lenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_lenders")


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CLEAN over the loan table in ``tables_dir``."""
    return lp.clean_loans(_loans(spark, tables_dir))


def cohort_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COHORT over the loan table in ``tables_dir``."""
    return lp.usd_cohort(clean_table(spark, tables_dir))


def joined_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JOINED over the loan and lender tables in ``tables_dir``."""
    return lp.lender_join(cohort_table(spark, tables_dir), _lenders(spark, tables_dir))


# SQL building blocks for the plain-SQL statements of the same results below.
_KEPT = ", ".join(preset.KEPT_COLUMNS)
PROJECTED_DISTINCT_SQL = f"SELECT DISTINCT {_KEPT} FROM loans"
COMPLETE_LOANS_SQL = f"""
SELECT * FROM ({PROJECTED_DISTINCT_SQL}) p
WHERE loan_id IS NOT NULL AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)
  AND status IS NOT NULL AND sector_name IS NOT NULL AND country_code IS NOT NULL
  AND lender_term IS NOT NULL AND NOT isnan(lender_term) AND num_lenders_total IS NOT NULL
  AND borrower_genders IS NOT NULL AND distribution_model IS NOT NULL
  AND country_name IS NOT NULL AND currency IS NOT NULL
"""
CLEAN_LOANS_SQL = f"SELECT * FROM ({COMPLETE_LOANS_SQL}) c WHERE borrower_genders IN ('male', 'female')"
USD_COHORT_SQL = f"SELECT * FROM ({CLEAN_LOANS_SQL}) k WHERE currency = 'USD' AND status IN ('funded', 'expired')"
COHORT_LENDER_JOIN_SQL = f"""
SELECT c.loan_id, l.lenders, c.loan_amount, c.status, c.sector_name, c.country_code,
       c.lender_term, c.num_lenders_total, c.borrower_genders, c.distribution_model,
       c.country_name, c.currency
FROM loan_lenders l JOIN ({USD_COHORT_SQL}) c ON l.loan_id = c.loan_id
"""


def projected_distinct_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans projected to the eleven kept columns, each distinct row once."""
    return lp.projected_distinct(_loans(spark, tables_dir))


def complete_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected distinct loans with no NULL and no NaN in a kept column."""
    return lp.complete_loans(_loans(spark, tables_dir))


def clean_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CLEAN: complete loans whose borrower gender is exactly male or female."""
    return clean_table(spark, tables_dir)


def usd_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COHORT: CLEAN loans in exact 'USD' with status funded or expired."""
    return cohort_table(spark, tables_dir)


def cohort_lender_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JOINED: lender-list rows paired with cohort loans on loan_id."""
    return joined_table(spark, tables_dir)


LOAN_NULL_AUDIT_SQL = "SELECT " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in preset.KEPT_COLUMNS
) + " FROM loans"


def loan_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of each kept column over all raw loan rows."""
    return cleaning.null_counts(_loans(spark, tables_dir), preset.KEPT_COLUMNS)


NAN_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count_if(isnan({c})) AS BIGINT) AS nans FROM loans"
    for c in preset.RAW_FLOAT_COLUMNS
)


def nan_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counted apart in the raw floating-point loan columns."""
    return cleaning.null_nan_audit(_loans(spark, tables_dir), preset.RAW_FLOAT_COLUMNS)


CURRENCY_COUNTS_SQL = f"""
SELECT trim(currency, ' ') AS currency, CAST(count(*) AS BIGINT) AS count
FROM ({CLEAN_LOANS_SQL}) k GROUP BY 1
"""
TOP_CURRENCIES_SQL = f"SELECT * FROM ({CURRENCY_COUNTS_SQL}) t ORDER BY count DESC, currency LIMIT 5"


def currency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CLEAN rows per currency with surrounding spaces removed."""
    return lp.currency_counts(clean_table(spark, tables_dir))


def top_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent trimmed currencies among CLEAN loans."""
    return lp.top_currencies(clean_table(spark, tables_dir))


COHORT_COUNTRY_COUNTS_SQL = f"""
SELECT country_name, CAST(count(*) AS BIGINT) AS count FROM ({USD_COHORT_SQL}) c GROUP BY 1
"""
TOP_COHORT_COUNTRIES_SQL = f"SELECT * FROM ({COHORT_COUNTRY_COUNTS_SQL}) t ORDER BY count DESC, country_name LIMIT 5"


def cohort_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COHORT rows per exact country name."""
    return lp.cohort_country_counts(cohort_table(spark, tables_dir))


def top_cohort_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five country names with the most cohort loans."""
    return lp.top_cohort_countries(cohort_table(spark, tables_dir))


MEAN_LENDERS_JOINED_SQL = f"SELECT CAST(avg(num_lenders_total) AS DOUBLE) AS avg_lenders FROM ({COHORT_LENDER_JOIN_SQL}) j"


def mean_lenders_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lender count per JOINED row."""
    return lp.mean_lenders(joined_table(spark, tables_dir))


COUNTRY_AMOUNT_STATS_SQL = f"""
SELECT country_code, min(loan_amount) AS min_loan, avg(loan_amount) AS avg_loan, max(loan_amount) AS max_loan
FROM ({COHORT_LENDER_JOIN_SQL}) j GROUP BY country_code
"""
TOP_COUNTRIES_BY_MEAN_AMOUNT_SQL = (
    f"SELECT * FROM ({COUNTRY_AMOUNT_STATS_SQL}) s ORDER BY avg_loan DESC, country_code LIMIT 20"
)


def country_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """min/avg/max loan amount per country code over JOINED."""
    return lp.country_amount_stats(joined_table(spark, tables_dir))


def top_countries_by_mean_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty country codes with the highest mean amount over JOINED."""
    return lp.top_countries_by_mean_amount(joined_table(spark, tables_dir))


SECTOR_AMOUNT_STATS_SQL = f"""
SELECT sector_name, CAST(count(*) AS BIGINT) AS rows, min(loan_amount) AS min_loan,
       avg(loan_amount) AS avg_loan, max(loan_amount) AS max_loan
FROM ({COHORT_LENDER_JOIN_SQL}) j GROUP BY sector_name
"""


def sector_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and min/avg/max loan amount per sector over JOINED."""
    return lp.sector_amount_stats(joined_table(spark, tables_dir))


def amount_quartiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of loan amount per country code over CLEAN."""
    return lp.amount_quartiles_by_country(clean_table(spark, tables_dir))


AMOUNT_LENDER_GRID_SQL = f"""
SELECT CAST(floor(loan_amount / 100) * 100 AS DOUBLE) AS amount_low,
       CAST(floor(num_lenders_total / 5) * 5 AS BIGINT) AS lenders_low,
       CAST(count(*) AS BIGINT) AS rows
FROM ({COHORT_LENDER_JOIN_SQL}) j
WHERE loan_amount IS NOT NULL AND NOT isnan(loan_amount) AND num_lenders_total IS NOT NULL
GROUP BY 1, 2
"""


def amount_lender_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JOINED rows per cell of the amount-by-lender-count grid."""
    return lp.amount_lender_grid(joined_table(spark, tables_dir))


def approx_median_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median loan amount over JOINED, within the rank window."""
    return lp.approx_median_amount(joined_table(spark, tables_dir))


EXACT_MEDIAN_AMOUNT_SQL = f"""
SELECT CAST(quantile_disc(loan_amount, 0.5) AS DOUBLE) AS median
FROM ({COHORT_LENDER_JOIN_SQL}) j WHERE loan_amount IS NOT NULL AND NOT isnan(loan_amount)
"""


def exact_median_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median loan amount over JOINED."""
    return lp.exact_median_amount(joined_table(spark, tables_dir))


def above_median_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JOINED rows with the above-approximate-median class label."""
    labelled = lp.with_above_median_label(joined_table(spark, tables_dir))
    return labelled.select("loan_id", "loan_amount", preset.CLASS_LABEL)


CONFLICTING_LOAN_VERSIONS_SQL = f"""
SELECT loan_id, CAST(count(*) AS BIGINT) AS versions FROM ({PROJECTED_DISTINCT_SQL}) p
GROUP BY loan_id HAVING count(*) >= 2
"""


def conflicting_loan_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids with more than one distinct kept-column version."""
    return lp.conflicting_versions(_loans(spark, tables_dir))


ORPHAN_LENDER_ROWS_SQL = """
SELECT loan_id, CAST(count(*) AS BIGINT) AS lender_rows FROM loan_lenders
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
GROUP BY loan_id
"""


def orphan_lender_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lender-list ids that match no raw loan row."""
    return lp.orphan_lender_rows(_loans(spark, tables_dir), _lenders(spark, tables_dir))


REPEATED_LENDER_ROWS_SQL = """
SELECT loan_id, lenders, CAST(count(*) AS BIGINT) AS copies FROM loan_lenders
GROUP BY loan_id, lenders HAVING count(*) >= 2
"""


def repeated_lender_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lender-list rows delivered more than once."""
    return lp.repeated_lender_rows(_lenders(spark, tables_dir))


CURRENCY_PADDING_REPORT_SQL = f"""
SELECT currency, trim(currency, ' ') AS trimmed, CAST(count(*) AS BIGINT) AS loans
FROM ({CLEAN_LOANS_SQL}) k WHERE currency <> trim(currency, ' ') GROUP BY currency
"""


def currency_padding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CLEAN currency values that change when trimmed."""
    return lp.currency_padding(clean_table(spark, tables_dir))


# Samples and splits ---------------------------------------------------------


def _sql_keyed_hash(seed: int) -> str:
    """SQL for the keyed hash of loan_id: first 8 hex digits of an MD5, unsigned."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST(loan_id AS VARCHAR)), 1, 8)) AS BIGINT)"


SAMPLE_THRESHOLD = int(preset.SAMPLE_FRACTION * 2**32)
TRAIN_THRESHOLD = int(preset.TRAIN_FRACTION * 2**32)

KEYED_SAMPLE_SQL = (
    f"SELECT * FROM ({COHORT_LENDER_JOIN_SQL}) j WHERE {_sql_keyed_hash(preset.SAMPLE_SEED)} < {SAMPLE_THRESHOLD}"
)
KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT *, CASE WHEN {_sql_keyed_hash(preset.SPLIT_SEED)} < {TRAIN_THRESHOLD} THEN 'train' ELSE 'test' END AS split
FROM ({COHORT_LENDER_JOIN_SQL}) j
"""


def keyed_sample_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SAMPLE: JOINED rows of the loan ids in the keyed 1% draw."""
    return lp.keyed_loan_sample(joined_table(spark, tables_dir))


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JOINED rows with a keyed 70/30 'train'/'test' split on loan_id."""
    return lp.keyed_split(joined_table(spark, tables_dir))


STRATIFIED_TRAIN_TEST_SPLIT_SQL = f"""
WITH j AS ({COHORT_LENDER_JOIN_SQL}),
k AS (SELECT loan_id, min(row(country_code, status)) AS stratum,
             CAST('0x' || md5('{preset.SPLIT_SEED}:' || loan_id)[:8] AS BIGINT) AS h FROM j GROUP BY loan_id),
r AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, loan_id) AS place, count(*) OVER (PARTITION BY stratum) AS n FROM k)
SELECT j.*, CASE WHEN place <= floor(CAST({preset.TRAIN_FRACTION} AS DOUBLE) * n + 0.5) THEN 'train' ELSE 'test' END AS split
FROM j JOIN r USING (loan_id)
"""


def stratified_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JOINED rows split so that every country and status has its exact 70% of loans in training.

    Small countries, which a plain random split may leave without test loans, keep their
    share. A loan whose rows differ belongs to the first of its country and status pairs.
    """
    joined = LoanRun.open(spark, tables_dir).joined()
    first = joined.groupBy(preset.LOAN_KEY).agg(F.min(F.struct("country_code", "status")).alias("of"))
    strata = first.select(preset.LOAN_KEY, "of.country_code", "of.status")
    split = sampling.quota_split(strata, preset.LOAN_KEY, ["country_code", "status"], preset.TRAIN_FRACTION, preset.SPLIT_SEED)
    return joined.join(split.select(preset.LOAN_KEY, "split"), preset.LOAN_KEY).select(*joined.columns, "split")


def bernoulli_sample_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 1% Bernoulli sample of JOINED rows, drawn row by row.

    The rows come from the stored table, whose files keep them in the same order
    for every run; a join gives no fixed order.
    """
    return sampling.bernoulli_sample(LoanRun.open(spark, tables_dir).joined(), preset.SAMPLE_FRACTION, preset.SAMPLE_SEED)


CLEANING_STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM loans
UNION ALL SELECT 'lenders', count(*) FROM loan_lenders
UNION ALL SELECT 'distinct', count(*) FROM ({PROJECTED_DISTINCT_SQL}) a
UNION ALL SELECT 'complete', count(*) FROM ({COMPLETE_LOANS_SQL}) b
UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_LOANS_SQL}) c
UNION ALL SELECT 'cohort', count(*) FROM ({USD_COHORT_SQL}) d
UNION ALL SELECT 'joined', count(*) FROM ({COHORT_LENDER_JOIN_SQL}) e
UNION ALL SELECT 'sample', count(*) FROM ({KEYED_SAMPLE_SQL}) f
UNION ALL SELECT 'train', count(*) FROM ({KEYED_TRAIN_TEST_SPLIT_SQL}) g WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM ({KEYED_TRAIN_TEST_SPLIT_SQL}) h WHERE split = 'test'
"""


def cleaning_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after every stage from raw loans to the train/test split.

    Instead of one count per stage, each table is aggregated once with a
    conditional count per stage it feeds. The projected distinct rows are
    reduced to ``loan_id`` and three flags (complete, clean, cohort) and
    stored once per input, so the distinct, the costly shuffle of all kept
    columns, runs once; the stage counts and the join to the lender lists
    both read the narrow stored table.
    """
    raw = _loans(spark, tables_dir)
    lenders = _lenders(spark, tables_dir)
    complete_flag = F.lit(True)
    for c in preset.KEPT_COLUMNS:
        missing = is_nan_or_null(c) if c in preset.KEPT_FLOAT_COLUMNS else F.col(c).isNull()
        complete_flag = complete_flag & ~missing
    clean_flag = complete_flag & F.col("borrower_genders").isin(preset.ALLOWED_GENDERS)
    cohort_flag = (
        clean_flag
        & (F.col("currency") == F.lit(preset.COHORT_CURRENCY))
        & F.col("status").isin(preset.COHORT_STATUSES)
    )
    run = LoanRun.open(spark, tables_dir)
    flagged = run.store.materialize(
        "distinct_flags",
        lambda: lp.projected_distinct(raw).select(
            preset.LOAN_KEY,
            complete_flag.alias("is_complete"),
            clean_flag.alias("is_clean"),
            cohort_flag.alias("is_cohort"),
        ),
        run.tag,
    )
    distinct_counts = flagged.agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if("is_complete").alias("complete"),
        F.count_if("is_clean").alias("clean"),
        F.count_if("is_cohort").alias("cohort"),
    )
    joined = lenders.select(preset.LOAN_KEY).join(flagged, [preset.LOAN_KEY], "inner").where("is_cohort")
    in_sample = keyed_draw(preset.SAMPLE_SEED, preset.LOAN_KEY, preset.SAMPLE_FRACTION)
    in_train = keyed_draw(preset.SPLIT_SEED, preset.LOAN_KEY, preset.TRAIN_FRACTION)
    joined_counts = joined.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(in_sample).alias("sample"),
        F.count_if(in_train).alias("train"),
        F.count_if(~in_train).alias("test"),
    )
    counts = (
        raw.agg(F.count(F.lit(1)).alias("raw"))
        .crossJoin(lenders.agg(F.count(F.lit(1)).alias("lenders")))
        .crossJoin(distinct_counts)
        .crossJoin(joined_counts)
    )
    stages = ["raw", "lenders", "distinct", "complete", "clean", "cohort", "joined", "sample", "train", "test"]
    pieces = ", ".join(f"'{s}', CAST(`{s}` AS BIGINT)" for s in stages)
    return counts.selectExpr(f"stack({len(stages)}, {pieces}) AS (stage, rows)")


# Lender lists ----------------------------------------------------------------


LENDER_LIST_SIZES_SQL = """
WITH names AS (
  SELECT loan_id, trim(name, ' ') AS name
  FROM loan_lenders, unnest(string_split(lenders, ',')) AS t(name)
  WHERE loan_id IS NOT NULL AND lenders IS NOT NULL)
SELECT loan_id, CAST(count(*) AS BIGINT) AS names, CAST(count(DISTINCT name) AS BIGINT) AS distinct_names
FROM names WHERE name <> '' GROUP BY loan_id
"""


def lender_list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan: lender names in its lists, in total and distinct.

    Lists are split on commas, names trimmed of spaces, empty names dropped;
    names compare exactly. The names are exploded into rows and counted with
    grouped aggregates, so a loan with very long or many lists is combined
    partially on each task rather than collected in one place.
    """
    lenders = _lenders(spark, tables_dir).where(F.col("loan_id").isNotNull() & F.col("lenders").isNotNull())
    names = lenders.select("loan_id", F.explode(F.split("lenders", ",")).alias("name")).select(
        "loan_id", trim_spaces("name").alias("name")
    )
    names = names.where(F.col("name") != F.lit(""))
    return names.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("names"), F.count_distinct("name").alias("distinct_names")
    )

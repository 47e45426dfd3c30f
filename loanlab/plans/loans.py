"""The loan analysis as DataFrame transformations.

These functions build lazy plans from DataFrames; nothing runs until the
caller acts. Chained together they give the datasets the reports use:

- CLEAN: raw loans projected to the kept columns, de-duplicated, without
  incomplete rows, with an exact borrower gender.
- COHORT: CLEAN loans in US dollars that are funded or expired.
- JOINED: lender-list rows paired with COHORT loans on ``loan_id``.
- SAMPLE: the JOINED rows of a keyed 1% draw of loan ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.functions.columns import flag_above, trim_spaces
from loanlab.operators import aggregates, cleaning, joins, sampling
from loanlab.plans import preset
from loanlab.sources.tables import sql_over


def project_loans(loans: DataFrame) -> DataFrame:
    """The kept loan columns, in order."""
    return cleaning.select_columns(loans, preset.KEPT_COLUMNS)


def projected_distinct(loans: DataFrame) -> DataFrame:
    """Kept columns, each distinct row once (rows differing only elsewhere merge)."""
    return cleaning.distinct_rows(project_loans(loans))


def complete_loans(loans: DataFrame) -> DataFrame:
    """Projected distinct rows with no NULL and no NaN in any kept column."""
    return cleaning.drop_incomplete(projected_distinct(loans), preset.KEPT_COLUMNS)


def clean_projected(projected: DataFrame) -> DataFrame:
    """Cleaning rules over rows already holding the kept columns.

    Distinct rows, then no NULL (or NaN in a float column), then a country
    code and an exact borrower gender. Filters after the distinct are pushed
    below it by the optimizer, since they only read its grouping columns.
    """
    rows = cleaning.distinct_rows(cleaning.select_columns(projected, preset.KEPT_COLUMNS))
    rows = cleaning.drop_incomplete(rows, preset.KEPT_COLUMNS)
    rows = cleaning.filter_not_null(rows, "country_code")
    return cleaning.filter_in(rows, "borrower_genders", preset.ALLOWED_GENDERS)


def clean_loans(loans: DataFrame) -> DataFrame:
    """CLEAN from the raw loan table."""
    return clean_projected(project_loans(loans))


def usd_cohort(clean: DataFrame) -> DataFrame:
    """COHORT: exact 'USD' currency and a funded or expired status."""
    dollars = cleaning.filter_equals(clean, "currency", preset.COHORT_CURRENCY)
    return cleaning.filter_in(dollars, "status", preset.COHORT_STATUSES)


def lender_join(cohort: DataFrame, lenders: DataFrame) -> DataFrame:
    """JOINED: loan_id, lenders, then the other ten cohort columns."""
    joined = joins.join_on_keys(lenders.select(preset.LOAN_KEY, "lenders"), cohort, [preset.LOAN_KEY])
    others = [c for c in preset.KEPT_COLUMNS if c != preset.LOAN_KEY]
    return joined.select(preset.LOAN_KEY, "lenders", *others)


def keyed_loan_sample(joined: DataFrame) -> DataFrame:
    """SAMPLE: JOINED rows of the loan ids in a keyed 1% draw."""
    return sampling.keyed_sample(joined, preset.LOAN_KEY, preset.SAMPLE_FRACTION, preset.SAMPLE_SEED)


def keyed_split(df: DataFrame) -> DataFrame:
    """Add ``split`` ('train' or 'test') by the keyed 70/30 draw on loan_id."""
    return sampling.keyed_split_column(df, preset.LOAN_KEY, preset.TRAIN_FRACTION, preset.SPLIT_SEED)


# Reports -------------------------------------------------------------------


def currency_counts(clean: DataFrame) -> DataFrame:
    """CLEAN rows per currency with surrounding spaces removed."""
    return aggregates.count_by(clean.select(trim_spaces("currency").alias("currency")), ["currency"])


def top_currencies(clean: DataFrame, k: int = preset.TOP_CURRENCIES) -> DataFrame:
    """The ``k`` most frequent trimmed currencies of CLEAN."""
    return aggregates.top_values(clean, trim_spaces("currency"), k, name="currency")


def cohort_country_counts(cohort: DataFrame) -> DataFrame:
    """COHORT rows per exact country name."""
    return aggregates.count_by(cohort, ["country_name"])


def top_cohort_countries(cohort: DataFrame, k: int = preset.TOP_COUNTRIES) -> DataFrame:
    """The ``k`` country names with the most COHORT loans."""
    return aggregates.top_values(cohort, "country_name", k)


def mean_lenders(joined: DataFrame) -> DataFrame:
    """Mean ``num_lenders_total`` over JOINED rows, as ``avg_lenders``."""
    query = "SELECT CAST(avg(num_lenders_total) AS DOUBLE) AS avg_lenders FROM {joined}"
    return sql_over(joined.sparkSession, query, joined=joined)


def country_amount_stats(joined: DataFrame) -> DataFrame:
    """min/avg/max loan amount per country code over JOINED rows."""
    query = """
        SELECT country_code,
               CAST(min(loan_amount) AS DOUBLE) AS min_loan,
               CAST(avg(loan_amount) AS DOUBLE) AS avg_loan,
               CAST(max(loan_amount) AS DOUBLE) AS max_loan
        FROM {joined}
        GROUP BY country_code
    """
    return sql_over(joined.sparkSession, query, joined=joined)


def top_countries_by_mean_amount(joined: DataFrame, k: int = preset.TOP_COUNTRIES_BY_MEAN) -> DataFrame:
    """The ``k`` country codes with the highest mean amount; ties by code."""
    stats = country_amount_stats(joined)
    return aggregates.top_k(stats, [F.col("avg_loan").desc(), F.col("country_code").asc()], k)


def sector_amount_stats(joined: DataFrame) -> DataFrame:
    """Rows and min/avg/max loan amount per exact sector name over JOINED."""
    return joined.groupBy("sector_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loan_amount").cast("double").alias("min_loan"),
        F.avg("loan_amount").cast("double").alias("avg_loan"),
        F.max("loan_amount").cast("double").alias("max_loan"),
    )


def amount_quartiles_by_country(clean: DataFrame, relative_error: float = preset.MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """Per country code: row count and approximate quartiles of loan amount.

    Quartiles come from one Greenwald-Khanna sketch per group, merged across
    tasks, so a country holding a large share of loans is summarised in
    bounded memory instead of being sorted in one task.
    """
    q = aggregates.approx_quantiles("loan_amount", [0.25, 0.5, 0.75], relative_error)
    stats = clean.groupBy("country_code").agg(F.count(F.lit(1)).alias("loans"), q.alias("q"))
    return stats.select(
        "country_code",
        "loans",
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("q2"),
        F.col("q")[2].cast("double").alias("q3"),
    )


def amount_lender_grid(joined: DataFrame) -> DataFrame:
    """JOINED rows per cell of the amount-by-lender-count scatter grid."""
    return aggregates.grid_counts(
        joined,
        "loan_amount",
        "num_lenders_total",
        preset.GRID_AMOUNT_STEP,
        preset.GRID_LENDERS_STEP,
        "amount_low",
        "lenders_low",
    )


def approx_median_amount(joined: DataFrame, relative_error: float = preset.MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """One row: an approximate median loan amount, never interpolated."""
    return aggregates.approx_quantile_value(joined, "loan_amount", 0.5, relative_error, "median")


def exact_median_amount(joined: DataFrame) -> DataFrame:
    """One row: the exact lower median loan amount."""
    return aggregates.exact_lower_quantile(joined, "loan_amount", 0.5, "median")


def with_above_median_label(
    df: DataFrame, label: str = preset.CLASS_LABEL, relative_error: float = preset.MEDIAN_RELATIVE_ERROR
) -> DataFrame:
    """Add ``label``: 1 when loan_amount is above the table's approximate median.

    The median is a one-row aggregate joined back with a cross join to a
    single row, which Spark broadcasts: its size is fixed at one row
    whatever the input size, and the plan stays lazy.
    """
    median = approx_median_amount(df, relative_error).select(F.col("median").alias("__median"))
    labelled = df.crossJoin(F.broadcast(median))
    return labelled.withColumn(label, flag_above("loan_amount", F.col("__median"))).drop("__median")


def conflicting_versions(loans: DataFrame) -> DataFrame:
    """Loan ids with two or more distinct kept-column versions."""
    counts = aggregates.count_by(projected_distinct(loans), [preset.LOAN_KEY], "versions")
    return counts.where(F.col("versions") >= 2)


def orphan_lender_rows(loans: DataFrame, lenders: DataFrame) -> DataFrame:
    """Lender-list ids that match no raw loan, with their row counts."""
    counts = aggregates.count_by(lenders.select(preset.LOAN_KEY), [preset.LOAN_KEY], "lender_rows")
    return joins.rows_without_match(counts, loans, preset.LOAN_KEY)


def repeated_lender_rows(lenders: DataFrame) -> DataFrame:
    """(loan_id, lenders) pairs delivered more than once, with their copies."""
    counts = aggregates.count_by(lenders, [preset.LOAN_KEY, "lenders"], "copies")
    return counts.where(F.col("copies") >= 2)


def currency_padding(clean: DataFrame) -> DataFrame:
    """Raw currency values that change when trimmed, with CLEAN row counts."""
    padded = clean.where(F.col("currency") != trim_spaces("currency"))
    counts = aggregates.count_by(padded, ["currency"], "loans")
    return counts.select("currency", trim_spaces("currency").alias("trimmed"), "loans")

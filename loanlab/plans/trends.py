"""Reports on how lending develops: how fast loans are funded, and how countries do month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.functions.columns import full_days, utc_month
from loanlab.operators.survival import product_limit
from loanlab.sources.tables import read_table

FUNDING_TIME_CURVES_SQL = """
WITH last AS (SELECT max(greatest(posted_time, coalesce(raised_time, posted_time))) AS seen FROM loans),
l AS (SELECT DISTINCT loan_id, sector_name, posted_time, raised_time FROM loans
      WHERE sector_name IS NOT NULL AND (raised_time IS NULL OR raised_time >= posted_time)),
d AS (SELECT sector_name, raised_time IS NOT NULL AS funded,
             (epoch_us(coalesce(raised_time, seen)) - epoch_us(posted_time)) // 86400000000 AS day FROM l, last),
n AS (SELECT sector_name, day, count(*) AS ended, count(*) FILTER (funded) AS funded FROM d GROUP BY ALL),
r AS (SELECT *, sum(ended) OVER (PARTITION BY sector_name ORDER BY day DESC) AS at_risk FROM n)
SELECT sector_name, CAST(day AS BIGINT) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(funded AS BIGINT) AS funded,
       product(1 - funded / at_risk) OVER (PARTITION BY sector_name ORDER BY day) AS unfunded_share
FROM r WHERE funded > 0
"""


def funding_time_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector, the share of loans still unfunded after each day since listing.

    A loan without a funding time stays in the curve for as long as it was observed, up
    to the latest time in the table: leaving such loans out would make funding look
    faster than it is. A loan listed again with other times counts again.
    """
    loans = read_table(spark, tables_dir, "loans")
    latest = loans.agg(F.max(F.greatest("posted_time", "raised_time")).alias("latest"))
    right = F.col("raised_time").isNull() | (F.col("raised_time") >= F.col("posted_time"))
    each = loans.where(F.col("sector_name").isNotNull() & right).select("loan_id", "sector_name", "posted_time", "raised_time").distinct()
    ended = each.crossJoin(F.broadcast(latest)).select(
        "sector_name",
        full_days("posted_time", F.coalesce("raised_time", "latest")).alias("day"),
        F.col("raised_time").isNotNull().alias("funded"),
    )
    curve = product_limit(ended, "sector_name", "day", "funded")
    return curve.select("sector_name", "day", "at_risk", F.col("events").alias("funded"), F.col("remaining").alias("unfunded_share"))


MONTHLY_LENDING_TRENDS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, country_code, posted_time, loan_amount FROM loans WHERE country_code IS NOT NULL),
s AS (SELECT country_code, CAST(date_trunc('month', posted_time) AS DATE) AS month, count(*) AS loans,
             sum(CASE WHEN isnan(loan_amount) THEN 0 ELSE coalesce(loan_amount, 0) END) AS amount FROM l GROUP BY ALL),
m AS (SELECT country_code, CAST(unnest(generate_series(min(month),
             (SELECT CAST(date_trunc('month', max(posted_time)) AS DATE) FROM loans), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM s GROUP BY country_code),
a AS (SELECT country_code, month, coalesce(loans, 0) AS loans, coalesce(amount, 0) AS amount FROM m LEFT JOIN s USING (country_code, month))
SELECT country_code, month, CAST(loans AS BIGINT) AS loans, CAST(amount AS DOUBLE) AS amount,
       avg(amount) OVER (PARTITION BY country_code ORDER BY month ROWS 2 PRECEDING) AS amount_3m,
       amount / nullif(lag(amount, 12) OVER (PARTITION BY country_code ORDER BY month), 0) AS year_ratio,
       rank() OVER (PARTITION BY month ORDER BY amount DESC) AS place
FROM a
"""


def monthly_lending_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and amount per country and month, with what they mean beside other months and countries.

    Months without loans appear too, so that averages and the change on the year before
    compare calendar months. Only monthly sums reach the windows.
    """
    loans = read_table(spark, tables_dir, "loans")
    latest = loans.agg(utc_month(F.max("posted_time")).alias("latest"))
    each = loans.where(F.col("country_code").isNotNull()).select("loan_id", "country_code", "posted_time", "loan_amount").distinct()
    amount = F.coalesce(F.nanvl("loan_amount", F.lit(0.0)), F.lit(0.0))
    sums = each.groupBy("country_code", utc_month("posted_time").alias("month")).agg(F.count(F.lit(1)).alias("loans"), F.sum(amount).alias("amount"))
    spans = sums.groupBy("country_code").agg(F.min("month").alias("first")).crossJoin(F.broadcast(latest))
    months = spans.select("country_code", F.explode(F.sequence("first", "latest", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(sums, ["country_code", "month"], "left").na.fill(0, ["loans", "amount"])
    in_time = Window.partitionBy("country_code").orderBy("month")
    before = F.lag("amount", 12).over(in_time)
    return filled.select(
        "country_code", "month", "loans", "amount",
        F.avg("amount").over(in_time.rowsBetween(-2, 0)).alias("amount_3m"),
        F.when(before != 0, F.col("amount") / before).alias("year_ratio"),
        F.rank().over(Window.partitionBy("month").orderBy(F.col("amount").desc())).cast("long").alias("place"),
    )

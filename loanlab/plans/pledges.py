"""Reports on the pledge log: pledges to closed loans, and lenders who fund the same loans.

A pledge that was logged twice is one pledge, and a lender who pledged to a loan more
than once funded one loan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.operators.components import component_of
from loanlab.operators.joins import join_holding_period
from loanlab.plans.refresh import LOAN_STATUS_HISTORY_SQL, loan_status_history_job
from loanlab.sources.tables import TableStore, input_fingerprint, new_version_name, read_table

CLOSED = ["funded", "expired", "refunded"]

#: Loans that lenders must have funded together to be listed as a set.
SHARED_LOANS = 10

#: Two lenders are linked by so many common loans, and such a share of the loans of each.
LINK_LOANS = 5
LINK_SHARE = 0.25

#: Equally popular loans are put in order by so many groups.
LOAN_PARTS = 64

PLEDGE_STATUS_SQL = f"""
SELECT p.*, h.status, coalesce(h.status IN ('funded', 'expired', 'refunded'), false) AS after_close
FROM (SELECT DISTINCT * FROM loan_pledges) p LEFT JOIN ({LOAN_STATUS_HISTORY_SQL}) h
  ON p.loan_id = h.loan_id AND p.pledge_time >= h.valid_from AND (h.valid_to IS NULL OR p.pledge_time < h.valid_to)
"""


def pledge_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pledge with its loan's status at that moment; those taken after the loan had closed are stored.

    The stored table ``pledges_after_close`` lists what may have to be paid back.
    """
    store = TableStore.for_inputs(spark, tables_dir)
    tag = input_fingerprint(spark, [f"{tables_dir}/{t}.parquet" for t in ("loan_pledges", "loan_updates")])
    pledges = read_table(spark, tables_dir, "loan_pledges").dropDuplicates(["pledge_id"])

    def judged() -> DataFrame:
        periods = loan_status_history_job(spark, tables_dir).drop("changes")
        found = join_holding_period(pledges, periods, "loan_id", "pledge_time", "valid_from", "valid_to")
        return found.drop("valid_from", "valid_to").withColumn("after_close", F.coalesce(F.col("status").isin(CLOSED), F.lit(False)))

    found = store.materialize("pledge_status", judged, tag)
    store.materialize("pledges_after_close", lambda: found.where("after_close"), tag)
    return found


def funded_loans(pledges: DataFrame, least: int) -> DataFrame:
    """``(lender_id, loan_id, loans)``: each loan a lender funded once, of lenders with ``least`` loans or more."""
    pairs = pledges.select("lender_id", "loan_id").distinct()
    busy = pairs.groupBy("lender_id").agg(F.count(F.lit(1)).alias("loans")).where(F.col("loans") >= least)
    return pairs.join(busy, "lender_id")


def common_loans(pledges: DataFrame, least: int, share: float) -> DataFrame:
    """``(a, b, needed, loan_id)``: all common loans of the lenders, a before b, who may have ``needed`` of them.

    A pair needs ``least`` common loans, which are also ``share`` of the loans of each. A
    lender with n loans who needs t common ones shares at least one of the n - t + 1
    loans with the fewest lenders with everyone linked to them. So only lenders who meet
    there are compared, and loans that thousands have funded bring hardly any pairs.

    Loans are put in order by groups of like loans, so the loans of a very busy lender
    never meet in one task, and a pair costs as much as its less busy lender has loans.
    """
    pairs = funded_loans(pledges, least)
    lenders = pairs.groupBy("loan_id").agg(F.count(F.lit(1)).alias("lenders"))
    needed = F.greatest(F.lit(least), F.ceil(F.col("loans") * share)).cast("long")
    group = ["lender_id", "lenders", "part"]
    placed = pairs.join(lenders, "loan_id").withColumns({"needed": needed, "part": F.pmod(F.xxhash64("loan_id"), F.lit(LOAN_PARTS))})
    earlier = Window.partitionBy("lender_id").orderBy("lenders", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    before = groups.select(*group, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    rare = placed.join(before, group).where("before <= loans - needed").select("loan_id", "lender_id", "loans", "needed")
    one, other = (rare.select("loan_id", *[F.col(c).alias(f"{c}_{s}") for c in ("lender_id", "loans", "needed")]) for s in "ab")
    both = F.greatest("needed_a", "needed_b")
    met = one.join(other, "loan_id").where((F.col("lender_id_a") < F.col("lender_id_b")) & (F.least("loans_a", "loans_b") >= both))
    a_first = F.col("loans_a") <= F.col("loans_b")
    asked = met.select(
        F.when(a_first, F.col("lender_id_a")).otherwise(F.col("lender_id_b")).alias("few"),
        F.when(a_first, F.col("lender_id_b")).otherwise(F.col("lender_id_a")).alias("many"),
        both.alias("needed"),
    ).distinct()
    loans = pairs.select("lender_id", "loan_id")
    of_few = asked.join(loans.withColumnRenamed("lender_id", "few"), "few")
    shared = of_few.join(loans.withColumnRenamed("lender_id", "many"), ["many", "loan_id"])
    return shared.select(F.least("few", "many").alias("a"), F.greatest("few", "many").alias("b"), "needed", "loan_id")


def lender_links(pledges: DataFrame, least: int = LINK_LOANS, share: float = LINK_SHARE) -> DataFrame:
    """``(a, b, common)``: pairs of lenders, a before b, with enough common loans."""
    common = common_loans(pledges, least, share).groupBy("a", "b", "needed").agg(F.count(F.lit(1)).alias("common"))
    return common.where("common >= needed").select("a", "b", "common")


def lender_sets(pledges: DataFrame, folder: str, least: int = SHARED_LOANS) -> DataFrame:
    """``(lenders, loans)``: sets of two or more lenders with ``least`` common loans or more.

    Sets grow one lender at a time. Each carries its common loans, and meets there the
    lenders who have enough loans in common with the last one of the set. What is written
    below ``folder`` grows with the sets found and their loans, not with the pairs of
    lenders that a popular loan has.
    """
    spark = pledges.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    grown = common_loans(pledges, least, 0.0).select(F.array("a", "b").alias("lenders"), F.col("b").alias("last"), "loan_id")
    found, pairs = [], None
    while True:
        size = len(found) + 2
        grown = written(grown, f"tried-{size}")
        counts = written(grown.groupBy("lenders").agg(F.count(F.lit(1)).alias("loans")).where(F.col("loans") >= least), f"sets-{size}")
        found.append(counts)
        if counts.isEmpty():
            return reduce(DataFrame.union, found)
        sets = grown.join(counts.select("lenders"), "lenders", "left_semi")
        if pairs is None:
            pairs = written(sets.select(F.get("lenders", F.lit(0)).alias("last"), F.col("last").alias("next"), "loan_id"), "pairs")
        grown = sets.join(pairs, ["last", "loan_id"]).select(
            F.array_append("lenders", F.col("next")).alias("lenders"), F.col("next").alias("last"), "loan_id"
        )


def lenders_funding_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set of two or more lenders who funded at least ten loans together, with the number of those loans."""
    store = TableStore.for_inputs(spark, tables_dir)
    tag = input_fingerprint(spark, [f"{tables_dir}/loan_pledges.parquet"])
    pledges = read_table(spark, tables_dir, "loan_pledges")
    steps = store.path(f"lender_set_steps/{new_version_name(tag)}")
    return store.materialize("lenders_funding_together", lambda: lender_sets(pledges, steps), tag)


def lender_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of lenders who keep funding the same loans, directly or through others.

    The links are stored as ``lender_links``. Lenders without a link have no row.
    """
    store = TableStore.for_inputs(spark, tables_dir)
    tag = input_fingerprint(spark, [f"{tables_dir}/loan_pledges.parquet"])
    links = store.materialize("lender_links", lambda: lender_links(read_table(spark, tables_dir, "loan_pledges")), tag)

    def communities() -> DataFrame:
        found = component_of(links, store.path(f"lender_components/{new_version_name(tag)}"))
        members = found.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
        number = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
        return found.join(number, "node").join(members, "component").select(
            F.col("node").alias("lender_id"), F.col("component").alias("community"), "members", "links"
        )

    return store.materialize("lender_communities", communities, tag)

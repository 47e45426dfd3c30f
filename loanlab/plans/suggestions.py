"""Which kinds of loans a lender would most likely fund next.

A kind is a country with a sector. Lenders and kinds are factorised together from who
pledged to what, so a lender is also offered kinds that only similar lenders funded.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlab.operators.sampling import hashed_places
from loanlab.plans import preset
from loanlab.sources.tables import TableStore, input_fingerprint, read_table

KIND = ["country_code", "sector_name"]
SUGGESTION_SCHEMA = "lender_id bigint, place int, country_code string, sector_name string, score double"


def pledged_kinds(loans: DataFrame, pledges: DataFrame) -> DataFrame:
    """``(lender_id, pledge_id, country_code, sector_name, held_out)``: each pledge with the kinds of its loan.

    The latest pledge of every lender with enough of them is held out.
    """
    kinds = loans.dropna(subset=KIND).select("loan_id", *KIND).distinct()
    each = pledges.dropDuplicates(["pledge_id"]).join(kinds.select("loan_id").distinct(), "loan_id", "left_semi")
    last = each.groupBy("lender_id").agg(F.count(F.lit(1)).alias("pledges"), F.max(F.struct("pledge_time", "pledge_id")).alias("last"))
    held = last.where(F.col("pledges") >= preset.LEAST_PLEDGES_HELD_OUT).select(F.col("last.pledge_id").alias("held_id"))
    marked = each.join(held, F.col("pledge_id") == F.col("held_id"), "left")
    return marked.join(kinds, "loan_id").select("lender_id", "pledge_id", *KIND, F.col("held_id").isNotNull().alias("held_out"))


def top_of(scored: DataFrame, by: list[str], order: list) -> DataFrame:
    """The first suggestions of each group in ``order``, with their ``place``."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order, *KIND))
    return scored.withColumn("place", place).where(F.col("place") <= preset.SUGGESTIONS)


def share_found(held: DataFrame, suggested: DataFrame, by: list[str], name: str) -> DataFrame:
    """One row: the share of held-out pledges with a kind among those suggested."""
    hits = held.join(suggested.select(*by, *KIND), [*by, *KIND], "left_semi").agg(F.count_distinct("pledge_id").alias("hits"))
    return held.agg(F.count_distinct("pledge_id").alias("pledges")).crossJoin(hits).select((F.col("hits") / F.nullif("pledges", F.lit(0))).alias(name))


def suggest_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten kinds of loans for every lender, best first.

    The model is saved as ``suggestion_model``. ``suggestion_shares`` tells how many of the
    pledges held out from it the suggestions would have found, beside two simple rules:
    the most popular kinds for everyone, and each lender's own most frequent ones.
    """
    store = TableStore.for_inputs(spark, tables_dir)
    tag = input_fingerprint(spark, [f"{tables_dir}/{t}.parquet" for t in ("loans", "loan_pledges")])
    if store.exists("loan_suggestions", tag):
        return store.read("loan_suggestions", store.latest_version("loan_suggestions", tag))
    loans, pledges = (read_table(spark, tables_dir, t) for t in ("loans", "loan_pledges"))
    pledged = store.materialize("pledged_kinds", lambda: pledged_kinds(loans, pledges), tag)
    learned = pledged.where("not held_out").groupBy("lender_id", *KIND).agg(F.count(F.lit(1)).alias("n"))
    if learned.isEmpty():
        return store.materialize("loan_suggestions", lambda: spark.createDataFrame([], SUGGESTION_SCHEMA), tag)

    # The factorisation takes small whole numbers for lenders and kinds.
    named = learned.select(*KIND).distinct().withColumn("name", F.concat_ws("\0", *KIND))
    kinds = store.materialize("suggestion_kinds", lambda: hashed_places(named, "name", preset.MODEL_SEED).select(*KIND, F.col("place").cast("int").alias("kind")), tag)
    lenders = learned.select("lender_id").distinct()
    numbers = store.materialize("suggestion_lenders", lambda: hashed_places(lenders, "lender_id", preset.MODEL_SEED).select("lender_id", F.col("place").cast("int").alias("lender")), tag)
    ratings = learned.join(numbers, "lender_id").join(kinds, KIND).select("lender", "kind", F.col("n").cast("float").alias("n"))
    model = ALS(userCol="lender", itemCol="kind", ratingCol="n", implicitPrefs=True, seed=preset.MODEL_SEED, **preset.SUGGESTION_MODEL).fit(ratings)
    store.save("suggestion_model", model, tag)

    def suggestions() -> DataFrame:
        each = model.recommendForAllUsers(preset.SUGGESTIONS).select("lender", F.posexplode("recommendations").alias("at", "found"))
        named = each.join(numbers, "lender").join(kinds, F.col("found.kind") == F.col("kind"))
        return named.select("lender_id", (F.col("at") + 1).alias("place"), *KIND, F.col("found.rating").cast("double").alias("score"))

    found = store.materialize("loan_suggestions", suggestions, tag)
    held = pledged.where("held_out")
    counts = learned.groupBy(*KIND).agg(F.sum("n").alias("all"))
    popular = counts.orderBy(F.col("all").desc(), *KIND).limit(preset.SUGGESTIONS)
    own = top_of(learned.join(counts, KIND), ["lender_id"], [F.col("n").desc(), F.col("all").desc()])
    shares = share_found(held, found, ["lender_id"], "suggested").crossJoin(share_found(held, popular, [], "most_popular"))
    store.materialize("suggestion_shares", lambda: shares.crossJoin(share_found(held, own, ["lender_id"], "own_most_frequent")), tag)
    return found

"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; a document's expected number of copies is
its source's target over the source's size. The whole part of that is taken as it is.
The fractional parts are rounded by the pivotal method (Deville and Tille, 1998): two
documents meet, and words of expected text move at random from one to the other until
one of them has a whole number of copies; the other meets the next. A source's expected
words stay the same at every step, so the mix misses a target by half a document at most.

The documents of a source are dealt by hash into groups of bounded size. Each group
leaves at most one undecided document, and these meet in a reduction tree until one is
left per source. All draws derive from the keys, so reruns agree, whatever the
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.texts import new_folder, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0
GROUP_DOCS = 5_000
BRANCHES = 64

WORDS = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, by weight, at most ``most`` times a source.

    What a source cannot take is shared among the others by weight, until none is
    above its limit.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, full = np.zeros(len(size)), size * most <= 0
    left = share * size.sum()
    while not full.all():
        rest = left - (size * most)[full].sum()
        fair = np.where(full, 0, rest * weight / weight[~full].sum())
        over = ~full & (fair > size * most)
        if not over.any():
            target = fair
            break
        full |= over
    return np.where(full, size * most, target).tolist()


def rounded(ids: list[str], sizes: list[int], chances: list[float], seed: int) -> list[float]:
    """The pivotal method over documents in the given order: 0 or 1 for each, but for one that may stay between."""
    out, held = list(chances), None
    for k, one in enumerate(ids):
        if not 0.0 < out[k] < 1.0:
            continue
        if held is None:
            held = k
            continue
        a, b, p, q = float(sizes[held]), float(sizes[k]), out[held], out[k]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)  # words that may move to, or from, the held one
        draw = xxhash.xxh64_intdigest(f"{ids[held]}\n{one}".encode(), seed) / 2**64
        moved = up if draw * (up + down) < down else -down
        out[held], out[k] = p + moved / a, q - moved / b
        for i, (whole0, whole1) in ((held, (moved == -p * a, moved == (1 - p) * a)), (k, (moved == q * b, moved == (q - 1) * b))):
            out[i] = 0.0 if whole0 or out[i] < 1e-12 else 1.0 if whole1 or out[i] > 1 - 1e-12 else out[i]
        held = next((i for i in (held, k) if 0.0 < out[i] < 1.0), None)
    return out


def mix_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 1,
    group_docs: int = GROUP_DOCS,
) -> DataFrame:
    """``(key, source, size, source_size, target, copies)``: how often the mix takes each document.

    ``size`` is the number of words (runs without ASCII white space; null: 0).
    ``weights`` go to the sources in code point order, null last, again and again;
    the mix has ``share`` times all words, and no source or document is taken more
    than ``most`` (a whole number) times. Rows that repeat a key and source are
    decided together and get the same copies. Documents without words, which weigh
    nothing, are taken once if their source is wanted at all.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "mixing")
    size = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size")), f"{folder}/sizes")

    # One row per source: the corpus's list of sources, not its documents.
    found = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r.source_size for r in found], [weights[k % len(weights)] for k in range(len(found))], share, most)
    plan = stored(
        spark.createDataFrame(
            [(r.source, r.source_size, t, -(-r.docs // group_docs)) for r, t in zip(found, targets)],
            "of string, source_size long, target double, groups long",
        ),
        f"{folder}/plan",
    )
    units = rows.groupBy("key", "source").agg(F.sum("size").alias("unit_size"))
    planned = units.join(plan, F.col("source").eqNullSafe(F.col("of")))
    expected = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    planned = planned.select(
        F.col("key").cast("string").alias("id"), "source", "unit_size", expected.alias("expected"),
        F.pmod(F.xxhash64("key", F.lit(seed)), "groups").alias("group"),
    )
    whole = F.floor("expected").cast("double")
    state = planned.select(
        "id", "source", "group", "unit_size", whole.alias("whole"),
        F.when(F.col("unit_size") > 0, F.col("expected") - whole).otherwise(F.when((whole == 0) & (F.col("expected") > 0), 1.0).otherwise(0.0)).alias("chance"),
    )

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        # Longest first: what stays undecided at the end is most often short.
        group = group.sort_values(["unit_size", "id"], ascending=[False, True], na_position="first")
        ids = ["" if i is None else i for i in group["id"]]
        return group.assign(chance=rounded(ids, group["unit_size"].tolist(), group["chance"].tolist(), seed))

    schema, level = state.schema, 0
    most_groups = max((-(-r.docs // group_docs) for r in found), default=1)
    decided = []
    while True:
        state = stored(state.groupBy("source", "group").applyInPandas(settle, schema), f"{folder}/level-{level}")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(state.where(~open_))
        if most_groups == 1:
            break
        most_groups, level = -(-most_groups // BRANCHES), level + 1
        state = state.where(open_).withColumn("group", F.floor(F.col("group") / BRANCHES))
    # The last undecided document of each source goes where the source comes nearer to its target.
    decided.append(state.where(open_).withColumn("chance", F.when(F.col("chance") >= 0.5, 1.0).otherwise(0.0)))

    copies = decided[0]
    for more in decided[1:]:
        copies = copies.union(more)
    copies = stored(
        copies.select("id", F.col("source").alias("from"), (F.col("whole") + F.col("chance")).cast("long").alias("copies")), f"{folder}/copies"
    )
    known = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    same = F.col("key").cast("string").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from"))
    return known.join(copies, same).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies"
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_copies`` takes it, columns unchanged."""
    taken = mix_copies(docs, key, text, source, **options).where("copies > 0")
    taken = stored(
        taken.select(F.col(key).alias("__key"), F.col(source).alias("__source"), "copies").distinct(),
        new_folder(docs.sparkSession, "mix"),
    )
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col(source).eqNullSafe(F.col("__source"))
    repeated = docs.join(taken.withColumnRenamed("copies", "__copies").hint("shuffle_hash"), same)
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(docs.columns)

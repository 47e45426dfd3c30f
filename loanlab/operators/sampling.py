"""Samples and train/test splits.

Three modes:

- keyed: a row is chosen by a hash of ``seed:key``. The choice does not
  depend on partitioning, task retries or row order, and all rows that share
  a key go the same way, so a loan never straddles train and test.
- random: Spark's seeded Bernoulli draw per row, as ``DataFrame.sample``
  does. It is repeatable only for the same input layout.
- quota: as keyed, with an exact share of every stratum.

The first two are narrow, per-row filters: no shuffle, no driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.functions.columns import keyed_draw, keyed_hash


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose keyed hash falls in the first ``fraction`` of the hash space."""
    return df.where(keyed_draw(seed, key, fraction))


def keyed_split_column(df: DataFrame, key: str, train_fraction: float, seed: int, name: str = "split") -> DataFrame:
    """Add ``split``: 'train' for keys in the first ``train_fraction``, else 'test'."""
    label = F.when(keyed_draw(seed, key, train_fraction), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(name, label)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``, no replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def random_split_column(df: DataFrame, train_fraction: float, seed: int, name: str = "split") -> DataFrame:
    """Add ``split`` from a seeded uniform draw per row, in a single pass.

    Same distribution as ``randomSplit([p, 1 - p], seed)`` but one scan
    instead of one per part; repeatable for the same input layout.
    """
    draw = F.rand(seed)
    return df.withColumn(name, F.when(draw < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def hashed_places(rows: DataFrame, key: str, seed: int, strata: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, from 1 without gaps in each stratum, and ``places``, the stratum's row count.

    Rows are placed in order of their keyed hash: at random, but the same on every run
    as long as ``key`` tells rows apart. Hashes are counted in ranges first, and only the
    rows of one range and stratum are ordered in one task, not the whole stratum.
    """
    drawn = rows.withColumn("__hash", keyed_hash(seed, key)).withColumn("__range", F.shiftright("__hash", 20))
    groups = [*strata, "__range"]
    sizes = drawn.groupBy(*groups).agg(F.count(F.lit(1)).alias("__rows"))
    own = Window.partitionBy(*strata)
    before = F.coalesce(F.sum("__rows").over(own.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(*[F.col(c).alias(f"__own_{c}") for c in groups], before.alias("__before"), F.sum("__rows").over(own).alias("places"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__own_{c}")) for c in groups])
    inside = F.row_number().over(Window.partitionBy(*groups).orderBy("__hash", key))
    placed = drawn.withColumn("__place", inside).join(starts, same)
    return placed.select(*rows.columns, (F.col("__before") + F.col("__place")).alias("place"), "places")


def quota_split(keys: DataFrame, key: str, strata: Sequence[str], fraction: float, seed: int, name: str = "split") -> DataFrame:
    """Add ``split``: 'train' for exactly ``fraction`` of the keys of each stratum, rounded, else 'test'.

    Keys must be distinct. Those with the smallest keyed hashes train.
    """
    placed = hashed_places(keys, key, seed, strata)
    label = F.when(F.col("place") <= F.floor(F.col("places") * F.lit(fraction) + 0.5), F.lit("train")).otherwise(F.lit("test"))
    return placed.select(*keys.columns, label.alias(name))

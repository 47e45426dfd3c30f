"""Joins on a key, and on a key and the time at which a row holds.

No broadcast hint is given: both sides of the loan joins grow with the
data, so the choice is left to Spark's size-based planning and to adaptive
execution, which switches to a broadcast join only when the measured size
of a side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.functions.columns import DAY_MICROS


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join; each key column appears once.

    Repeated keys on either side multiply rows; unmatched and NULL keys
    drop out.
    """
    return left.join(right, list(keys), "inner")


def rows_without_match(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``key`` occurs nowhere in ``other``.

    The keys of ``other`` are made distinct first: a key repeated in many
    rows of ``other`` would otherwise make one join partition as large as
    its repeats. Pass ``df`` with few rows a key, e.g. already counted: rows
    that share a key meet in one task.
    """
    present = other.select(key).where(F.col(key).isNotNull()).distinct()
    return df.where(F.col(key).isNotNull()).join(present, [key], "left_anti")


def join_holding_period(
    points: DataFrame, periods: DataFrame, key: str, at: str, start: str, stop: str, bin_days: int = 30
) -> DataFrame:
    """Each row of ``points`` with the period of its ``key`` that holds at time ``at``, if there is one.

    A period holds from ``start``, included, to ``stop``, excluded, or without end if
    ``stop`` is NULL. A key's periods must not overlap. Every point is returned once;
    columns of ``periods`` other than the key follow its own.

    Both sides meet by key and time bin, so a point is compared with the few periods of
    its bin. Periods are first cut to the times at which their key has points, which
    keeps open-ended ones short. The points of a busy key spread over its bins, and
    adaptive execution can split those of one bin.
    """

    def time_bin(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(bin_days * DAY_MICROS))

    asked = points.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(at).alias("__from"), F.max(at).alias("__to"))
    met = periods.join(asked, key).where((F.col(start) <= F.col("__to")) & (F.col(stop).isNull() | (F.col(stop) > F.col("__from"))))
    bins = F.sequence(time_bin(F.greatest(start, "__from")), time_bin(F.least(stop, "__to")))
    cut = met.select(F.col(key).alias("__key"), *[c for c in periods.columns if c != key], F.explode(bins).alias("__period_bin"))
    held = (F.col(at) >= F.col(start)) & (F.col(stop).isNull() | (F.col(at) < F.col(stop)))
    same = (F.col(key) == F.col("__key")) & (F.col("__bin") == F.col("__period_bin"))
    return points.withColumn("__bin", time_bin(F.col(at))).join(cut, same & held, "left").drop("__key", "__bin", "__period_bin")

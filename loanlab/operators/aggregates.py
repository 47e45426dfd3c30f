"""Grouping, ranking and quantile operators.

Counts and statistics use ``groupBy().agg()``, which Spark splits into a
partial aggregate before the shuffle and a final one after it, so a hot key
sends one partial row per task rather than all of its rows. Top-k reports
use ``orderBy().limit()``, planned as ``TakeOrderedAndProject`` (a bounded
heap per task) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], count_col: str = "count") -> DataFrame:
    """Rows per distinct key, as ``count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; fewer when the input is smaller."""
    return df.orderBy(*order).limit(k)


def top_values(df: DataFrame, key: str | Column, k: int, name: str | None = None) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their counts.

    Ties are broken by the value, ascending in binary order, so the result
    is the same on every run.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    name = name or (key if isinstance(key, str) else "value")
    counts = count_by(df.select(key_col.alias(name)), [name])
    return top_k(counts, [F.col("count").desc(), F.col(name).asc()], k)


def approx_quantiles(col: str, probs: float | Sequence[float], relative_error: float) -> Column:
    """Aggregate expression of approximate quantiles of ``col``, NaN left out.

    The result (an array when ``probs`` is a list) holds values that occur
    in the input, never interpolated. Each task keeps a Greenwald-Khanna
    summary of about ``1 / relative_error`` entries, so memory does not
    grow with the data, and a hot group is summarised like any other.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    value = F.when(~F.isnan(F.col(col)), F.col(col))
    return F.percentile_approx(value, list(probs) if not isinstance(probs, float) else probs, accuracy)


def approx_quantile_value(df: DataFrame, col: str, prob: float, relative_error: float, name: str) -> DataFrame:
    """One row with an approximate ``prob`` quantile of ``col``; NULL when empty.

    NULL and NaN values are skipped.
    """
    return df.agg(approx_quantiles(col, float(prob), relative_error).cast("double").alias(name))


def exact_lower_quantile(df: DataFrame, col: str, prob: float, name: str) -> DataFrame:
    """One row with the smallest value v such that a ``prob`` share is <= v.

    An approximate quantile summary first gives a narrow range that must hold
    the value. Values are then counted in parallel, and only the distinct ones
    inside the range, a few thousandths of all rows, are ranked in order. NULL
    and NaN are skipped; NULL on empty input.
    """
    margin, accuracy = 0.002, 1000
    clean = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col))).select(F.col(col).cast("double").alias("__v"))
    ends = F.percentile_approx("__v", [max(0.0, prob - margin), min(1.0, prob + margin)], accuracy)
    summary = clean.agg(F.count(F.lit(1)).alias("__total"), ends.alias("__ends"))
    low, high = F.col("__ends")[0], F.col("__ends")[1]
    counts = clean.groupBy("__v").agg(F.count(F.lit(1)).alias("__n")).crossJoin(F.broadcast(summary))
    below = counts.agg(F.coalesce(F.sum(F.when(F.col("__v") < low, F.col("__n"))), F.lit(0)).alias("__below"))
    inside = counts.where(F.col("__v").between(low, high)).crossJoin(F.broadcast(below))
    reached = F.col("__below") + F.sum("__n").over(Window.orderBy("__v"))
    ranked = inside.withColumn("__reached", reached).where(F.col("__reached") >= F.lit(prob) * F.col("__total"))
    return ranked.agg(F.min("__v").alias(name))


def grid_counts(
    df: DataFrame, x: str, y: str, x_step: float, y_step: int, x_name: str, y_name: str
) -> DataFrame:
    """Rows per cell of a regular grid over ``x`` and ``y``.

    Cells are ``floor(x / x_step) * x_step`` and ``floor(y / y_step) * y_step``;
    rows with NULL or NaN in either input are left out.
    """
    valid = df.where(F.col(x).isNotNull() & ~F.isnan(F.col(x)) & F.col(y).isNotNull())
    cells = valid.select(
        (F.floor(F.col(x) / F.lit(x_step)) * F.lit(x_step)).cast("double").alias(x_name),
        (F.floor(F.col(y) / F.lit(y_step)) * F.lit(y_step)).cast("bigint").alias(y_name),
    )
    return count_by(cells, [x_name, y_name], "rows")

"""Dealing rows to shards in a repeatable random order.

Every row gets a number from 0 to n - 1. A Feistel network over the pairs
``(number div b, number mod b)`` permutes the numbers of a range a * b that is n or
just above it; a number that lands on n or above walks on along its cycle until it
lands below n (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
The place p that a row gets this way is slot ``p div shards`` of shard
``p mod shards``, so shards differ by one row at most, and anyone who knows n, the
seed and a row's number can compute where the row is.

Everything is DataFrame and SQL functions. Numbers depend on the rows' values alone,
not on files or partitions.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 8192
ROUNDS = 6


def whole_part(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def domain(count: int) -> tuple[int, int]:
    """Factors a and b of the smallest product from ``count`` on that a search near its root finds."""
    root = isqrt(max(0, count - 1)) + 1
    a = np.arange(root, root + min(root, 1_000_000) + 1, dtype=np.int64)
    b = -(-max(1, count) // a)
    best = int(np.argmin(a * b))
    return int(a[best]), int(b[best])


def permuted(number: Column, count: int, seed: int, rounds: int = ROUNDS) -> Column:
    """Where the permutation of 0 to ``count`` - 1 that ``seed`` names sends ``number``."""
    a, b = domain(count)

    def turn(halves: Column, k: Column) -> Column:
        high, low = halves["high"], halves["low"]
        drawn = F.xxhash64(F.lit(seed), k, F.when(k % 2 == 0, low).otherwise(high))
        return F.when(k % 2 == 0, F.struct(F.pmod(high + F.pmod(drawn, F.lit(a)), F.lit(a)).alias("high"), low.alias("low"))).otherwise(
            F.struct(high.alias("high"), F.pmod(low + F.pmod(drawn, F.lit(b)), F.lit(b)).alias("low"))
        )

    def once(value: Column) -> Column:
        split = F.struct(whole_part(value, b).alias("high"), (value % F.lit(b)).alias("low"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), split, turn, lambda x: x["high"] * F.lit(b) + x["low"])

    # A cycle can pass each number outside the range once before it is back inside.
    further = F.sequence(F.lit(1), F.lit(a * b - count)) if a * b > count else F.array().cast("array<int>")
    return F.aggregate(further, once(number), lambda p, _: F.when(p < count, p).otherwise(once(p)))


def numbered(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add ``row_number``, from 0 without gaps.

    Rows go to buckets by the hash of all their values and are sorted by value there; a
    bucket's first number is the row count of those before it. Equal rows are counted
    first and travel as one, so no number of repeats fills a task.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    packed = rows.groupBy(F.struct(*columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    packed = packed.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = packed.groupBy("bucket").agg(F.sum("copies").alias("rows"))
    starts = sizes.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = packed.withColumn("first", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
    # One row a bucket: a bound that does not grow with the data.
    placed = placed.join(F.broadcast(starts), "bucket").withColumn("first", F.col("first") + F.col("start"))
    each = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)).alias("row_number")
    return placed.select("row", each).select("row.*", "row_number")


def dealt(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows with their ``shard``, 0 to ``shards`` - 1, and ``slot`` in it, from 0 without gaps.

    Shards differ by one row at most; with fewer rows than shards the last ones are
    empty. Nulls are values like any other, repeated rows are dealt one by one, and the
    same rows with the same seed give the same places, whatever their order. An input
    column named ``shard`` or ``slot`` is replaced. Without rows the result is empty.
    """
    rows = rows.drop("shard", "slot", "row_number")
    count = rows.count()
    place = permuted(F.col("row_number"), count, seed)
    found = numbered(rows).withColumn("place", place)
    return found.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        (F.col("place") % shards).cast("int").alias("shard"),
        whole_part(F.col("place"), shards).alias("slot"),
    )


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0, file_rows: int = 1_000_000) -> None:
    """Write folders ``shard=0`` and so on below the new folder ``path``, each file holding consecutive slots in order."""
    placed = dealt(rows, shards, seed).withColumn("part", whole_part(F.col("slot"), file_rows))
    together = placed.repartition("shard", "part").sortWithinPartitions("shard", "slot")
    together.drop("part").write.partitionBy("shard").parquet(path)

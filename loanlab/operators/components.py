"""Connected components of a graph held as a table of edges.

Each round replaces every edge by edges to the smallest neighbour known so far: first
all larger neighbours of a node hang on its smallest one, then all smaller ones do
(Kiveris et al., "Connected components in MapReduce and beyond", 2014). Long chains
halve each time, so a few rounds are enough. Rounds are written out, which ends their
lineage, and minima are taken before the join, so adaptive execution can split the rows
of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_of(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node it is connected to.

    Rounds are written below the new folder ``folder``.
    """
    spark = edges.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def least_of(neighbours: DataFrame, name: str) -> DataFrame:
        return written(neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), name)

    def hung(neighbours: DataFrame, least: DataFrame) -> DataFrame:
        """Every neighbour moved to the smallest node of its group."""
        return neighbours.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())

    pairs = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node > other").distinct(), "edges")
    before, turn = None, 0
    while (now := summary(pairs)) != before:
        before, turn = now, turn + 1
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = least_of(both, f"all-{turn}")
        larger = written(hung(both.where("other > node"), least).where("node > other").distinct(), f"larger-{turn}")
        least = least_of(larger, f"smaller-{turn}")
        own = least.select("node", F.col("least").alias("other"))
        pairs = written(hung(larger, least).union(own).where("node > other").distinct(), f"pairs-{turn}")
    roots = pairs.select(F.col("other").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select("node", F.col("other").alias("component")).union(roots)

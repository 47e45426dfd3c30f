"""Key-based merges: replace rows by the newest version of their key.

Both merges are a latest-per-key aggregate plus an anti-join and a union
(or a left join), i.e. what a MERGE statement does, expressed on plain
DataFrames. The latest version is chosen with ``max_by`` in a grouped
aggregate, which combines partially on each task, so a key with many
versions never collects them in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the values of the row greatest in ``order``."""
    ranked = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in cols])
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(payload, ranked).alias("__latest"))
    return latest.select(*[F.col(f"__latest.{c}").alias(c) for c in cols])


def replace_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in ``source``, plus every source row.

    Source rows replace all target rows of their key, repeats included. The
    result is unchanged when the same source is merged again.
    """
    kept = target.join(source.select(key), [key], "left_anti")
    return kept.unionByName(source.select(*target.columns))


def update_columns_by_key(
    target: DataFrame, changes: DataFrame, key: str, updates: dict[str, str]
) -> DataFrame:
    """Overwrite target columns from ``changes`` where the key matches.

    ``updates`` maps a target column to the change column holding its new
    value; a NULL new value leaves the target value as it is. Target rows
    are never added or removed. ``changes`` must hold one row per key.
    """
    renamed = changes.select(key, *[F.col(src).alias(f"__new_{dst}") for dst, src in updates.items()])
    joined = target.join(renamed, [key], "left")
    out = [
        F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) if c in updates else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)

"""Projection, filtering, de-duplication and missing-value audits.

Each operator is a thin, named step over the DataFrame API so that Catalyst
sees one declarative plan: filters reach the Parquet scan and only the
projected columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from loanlab.functions.columns import is_nan_or_null


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the given order; a missing name is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove ``cols``; names that are not present are ignored."""
    return df.drop(*cols)


def columns_of_type(df: DataFrame, type_name: str = "string") -> list[str]:
    """Names of the columns whose simple type name is ``type_name``, in order."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == type_name]


def float_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Floating-point columns among ``cols`` (default: all columns)."""
    names = set(cols) if cols is not None else None
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and (names is None or f.name in names)
    ]


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL and NaN equals NaN.

    Spark aggregates partially before the shuffle, so copies collapse on the
    map side and a key held by many rows costs one row per task.
    """
    return df.dropDuplicates()


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL in any column of ``subset`` or NaN in a float one."""
    cols = list(subset) if subset is not None else df.columns
    floats = set(float_columns(df, cols))
    keep: Column = F.lit(True)
    for c in cols:
        missing = is_nan_or_null(c) if c in floats else F.col(c).isNull()
        keep = keep & ~missing
    return df.where(keep)


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where ``col`` is not NULL."""
    return df.where(F.col(col).isNotNull())


def filter_in(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``values`` exactly; NULL is dropped."""
    return df.where(F.col(col).isin(list(values)))


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Keep rows whose ``col`` equals ``value`` exactly, with no trimming."""
    return df.where(F.col(col) == F.lit(value))


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Keep rows where every predicate is true; a NULL predicate rejects the row.

    The conjunction stays a plain ``AND`` chain, so the optimizer can split
    it and push each part to the scan.
    """
    rows = df
    for predicate in predicates:
        rows = rows.where(predicate)
    return rows


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row holding, per column, how many rows are NULL there.

    NaN and empty strings are values, not NULL. All counts come from one
    aggregate, so the table is scanned once.
    """
    cols = list(cols) if cols is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])


def null_nan_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``nulls`` and ``nans``, counted apart.

    One aggregate computes every count; the result is unpivoted with
    ``stack`` so the table is read once whatever the number of columns.
    """
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.isnan(F.col(c))).cast("bigint").alias(f"{c}__nans"))
    wide = df.agg(*aggs)
    pieces = ", ".join(f"'{c}', `{c}__nulls`, `{c}__nans`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {pieces}) AS (column_name, nulls, nans)")

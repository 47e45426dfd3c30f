"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2**32


def keyed_hash(seed: int | str, key: str | Column) -> Column:
    """Unsigned 32-bit hash of ``seed:key``: first 8 hex digits of its MD5.

    The value depends only on the seed and the key's decimal text, so a
    sample or split built on it is the same on any partitioning, after any
    retry, and in any engine that has MD5.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_threshold(fraction: float) -> int:
    """Hash values below this bound make up ``fraction`` of the hash space."""
    return int(fraction * HASH_SPACE)


def keyed_draw(seed: int | str, key: str | Column, fraction: float) -> Column:
    """True for the keys whose keyed hash falls in the first ``fraction``."""
    return keyed_hash(seed, key) < F.lit(hash_threshold(fraction))


def trim_spaces(col: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and case stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def flag_above(col: str | Column, threshold: Column | float) -> Column:
    """1 when the value is strictly greater than the threshold, else 0.

    NULL values and a NULL threshold give 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(c > t, F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_nan_or_null(col: str | Column) -> Column:
    """True when a floating-point value is NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


DAY_MICROS = 86_400_000_000


def full_days(start: str | Column, stop: str | Column) -> Column:
    """Full 24-hour spans between two timestamps."""
    return F.floor((F.unix_micros(stop) - F.unix_micros(start)) / F.lit(DAY_MICROS))


def utc_month(time: str | Column) -> Column:
    """First day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int")), "month")

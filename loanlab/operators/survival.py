"""Time-to-event curves from observations of which some ended before the event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_limit(observed: DataFrame, group: str, day: str, event: str) -> DataFrame:
    """Per ``group`` and day with an event: ``at_risk``, ``events`` and the share ``remaining`` without one.

    ``observed`` has a row for each subject: the day its observation ended and whether
    the ``event`` ended it. Subjects are counted per day before anything is ordered, so
    the windows see one row a day however many subjects a group has. The share is the
    product-limit estimate (Kaplan and Meier, 1958).
    """
    days = observed.groupBy(group, day).agg(F.count_if(event).alias("events"), F.count(F.lit(1)).alias("ended"))
    at_risk = F.sum("ended").over(Window.partitionBy(group).orderBy(F.col(day).desc()))
    hit = days.withColumn("at_risk", at_risk).where("events > 0")
    left = F.product(1 - F.col("events") / F.col("at_risk")).over(Window.partitionBy(group).orderBy(day))
    return hit.select(group, day, "at_risk", "events", left.alias("remaining"))

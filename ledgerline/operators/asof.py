"""As-of join: each row gets the value that held at its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_at(rows: DataFrame, key: str, time: str, changes: DataFrame, since: str, value: str) -> DataFrame:
    """``rows`` with ``value``, packed in a struct: that of the last change of the same key at or before ``time``.

    ``changes`` has the key under the same name, the time ``since`` which its value holds, and at most one row for each
    key and time. A row without key or time, or before the first change of its key, gets NULL; a value that is itself NULL
    is a struct that holds NULL.

    Each key is cut into hours, so a key with very many rows spreads over many tasks. The value with which an hour
    opens comes from the hours before, of which only the last change of each is looked at.
    """
    kind = changes.select(F.struct(F.col(value)).alias("v")).schema["v"].dataType
    left = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(None).cast(kind).alias("_value"), F.struct(*rows.columns).alias("_row"))
    right = changes.select(
        F.col(key).alias("_key"), F.col(since).alias("_time"), F.struct(F.col(value)).alias("_value"), F.lit(None).cast(left.schema["_row"].dataType).alias("_row")
    )
    known = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    hour = F.struct(F.col("_time").cast("date").alias("day"), F.hour("_time").alias("hour")).alias("_hour")
    events = left.where(known).unionByName(right.where(known)).select("*", hour)

    closing = events.groupBy("_key", "_hour").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_time"))).alias("_closing"))
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select("_key", "_hour", F.last("_closing", ignorenulls=True).over(before).alias("_opening"))

    # A change counts for the rows of its own moment, so it sorts before them.
    so_far = Window.partitionBy("_key", "_hour").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("_inside", F.last("_value", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    found = within.join(opening, ["_key", "_hour"]).select("_row.*", F.coalesce("_inside", "_opening").alias(value))
    unknown = left.where(~known).select("_row.*", F.col("_value").alias(value))
    return found.unionByName(unknown)

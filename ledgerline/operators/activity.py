"""Order activity over time: distinct orders over ranges of days, time to delivery, open orders.

Distinct counts of days can't be added up, as an order may be active on several. So each day
has a sketch of its orders (HyperLogLog), a few kilobytes whatever the day's volume, and sketches can be merged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions.columns import period_start, ts_literal
from ledgerline.operators.export import dedup_orders

# Sketches of 2^14 registers have a standard error of 0.8 %, so an error of 5 % is six times that.
REGISTERS_LOG2 = 14
RANGES = (1, 7, 28, 91)


def daily_sketches(versions: DataFrame) -> DataFrame:
    """One row per calendar day with updates: ``day`` and the ``sketch`` of the orders updated on it."""
    active = versions.where(F.col("updated_at").isNotNull() & F.col("external_id").isNotNull())
    return active.groupBy(F.col("updated_at").cast("date").alias("day")).agg(F.hll_sketch_agg("external_id", REGISTERS_LOG2).alias("sketch"))


def merged_sketches(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored daily sketches with those of newly arrived rows; other days keep their sketch as it is."""
    days = added.select("day")
    changed = stored.join(days, "day", "left_semi").unionByName(added).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return stored.join(days, "day", "left_anti").unionByName(changed)


def distinct_orders_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row with the estimated number of distinct ``orders`` active from day ``first`` to day ``last``."""
    days = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("orders"))


def distinct_orders_by_range(sketches: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Per day with updates, the estimated distinct orders active in the ranges of days that end with it."""
    ends = F.explode(F.sequence("day", F.date_add("day", max(ranges) - 1))).alias("end")
    sent = sketches.select("sketch", F.col("day").alias("_day"), ends).join(sketches.select(F.col("day").alias("end")), "end")
    age = F.datediff("end", "_day")
    merged = [F.hll_union_agg(F.when(age < n, F.col("sketch"))) for n in ranges]
    return sent.groupBy(F.col("end").alias("day")).agg(*(F.hll_sketch_estimate(m).cast("double").alias(f"orders_{n}d") for m, n in zip(merged, ranges)))


def time_to_delivery(versions: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of orders still undelivered after each number of days, per channel (a Kaplan-Meier estimate).

    Orders that are open at ``as_of`` or were cancelled count for as long as they lasted: up to then they could have been
    delivered. Leaving them out would make deliveries look faster than they are.
    """
    now = ts_literal(period_start(as_of, 0))
    kept = dedup_orders(versions.where((F.col("date") <= now) & (F.col("updated_at") <= now)))
    delivered = F.coalesce(F.col("delivered_at") <= now, F.lit(False))
    end = F.when(delivered, F.col("delivered_at")).when(F.col("status") == "cancelled", F.col("updated_at")).otherwise(now)
    lasted = kept.select("channel", "date", end.alias("end"), delivered.alias("is_delivered")).where("end >= date")
    days = F.floor(F.timestamp_diff("SECOND", F.col("date"), F.col("end")) / 86_400).cast("bigint")
    counts = lasted.groupBy("channel", days.alias("day")).agg(F.count("*").alias("ended"), F.count_if("is_delivered").alias("delivered"))
    # From here on there is one row for each channel and number of days.
    later = Window.partitionBy("channel").orderBy(F.desc("day"))
    at_risk = counts.select("channel", "day", F.sum("ended").over(later).alias("at_risk"), "delivered").where("delivered > 0")
    earlier = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.withColumn("still_open", F.product(1 - F.col("delivered") / F.col("at_risk")).over(earlier))


def open_orders_over_time(versions: DataFrame) -> DataFrame:
    """Orders opened, closed and open at every moment at which one opens or closes.

    A running total over all moments, in two steps: over days, which are few, and over the moments of each day.
    """
    closed = F.coalesce("delivered_at", F.when(F.col("status") == "cancelled", F.col("updated_at")))
    orders = dedup_orders(versions).select(F.col("date").alias("opens"), closed.alias("closes")).where("opens is not null and (closes is null or closes >= opens)")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    ends = F.array(F.struct(F.col("opens").alias("moment"), one.alias("opened"), none.alias("closed")), F.struct(F.col("closes").alias("moment"), none.alias("opened"), one.alias("closed")))
    moments = orders.select(F.inline(ends)).where("moment is not null").groupBy("moment").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    moments = moments.withColumn("_day", F.col("moment").cast("date"))
    days = moments.groupBy("_day").agg(F.sum(F.col("opened") - F.col("closed")).alias("_change"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_day", F.coalesce(F.sum("_change").over(before), F.lit(0)).alias("_carried"))
    so_far = Window.partitionBy("_day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    within = moments.withColumn("_within", F.sum(F.col("opened") - F.col("closed")).over(so_far))
    return within.join(carried, "_day").select("moment", "opened", "closed", (F.col("_carried") + F.col("_within")).alias("open_orders"))


# DuckDB statements of what the jobs return; the first gives the exact counts that the sketches estimate.
DISTINCT_ORDERS_BY_RANGE_SQL = """
WITH d AS (SELECT DISTINCT updated_at::DATE AS day, external_id FROM order_versions),
e AS (SELECT DISTINCT day FROM d)
SELECT e.day,
       COUNT(DISTINCT external_id) FILTER (WHERE e.day - d.day < 1)::DOUBLE AS orders_1d,
       COUNT(DISTINCT external_id) FILTER (WHERE e.day - d.day < 7)::DOUBLE AS orders_7d,
       COUNT(DISTINCT external_id) FILTER (WHERE e.day - d.day < 28)::DOUBLE AS orders_28d,
       COUNT(DISTINCT external_id)::DOUBLE AS orders_91d
FROM e JOIN d ON d.day BETWEEN e.day - 90 AND e.day GROUP BY e.day
"""

TIME_TO_DELIVERY_SQL = """
WITH v AS (
    SELECT *, row_number() OVER (
        PARTITION BY external_id
        ORDER BY delivered_at IS NULL, COALESCE(delivered_at, updated_at) DESC NULLS LAST, id) AS rn
    FROM order_versions WHERE date <= TIMESTAMP '2025-01-01' AND updated_at <= TIMESTAMP '2025-01-01'
),
e AS (
    SELECT channel, date, COALESCE(delivered_at <= TIMESTAMP '2025-01-01', FALSE) AS done,
           CASE WHEN delivered_at <= TIMESTAMP '2025-01-01' THEN delivered_at
                WHEN status = 'cancelled' THEN updated_at ELSE TIMESTAMP '2025-01-01' END AS ended
    FROM v WHERE rn = 1
),
c AS (
    SELECT channel, floor(epoch(ended - date) / 86400)::BIGINT AS day, COUNT(*) AS n, COUNT(*) FILTER (WHERE done) AS delivered
    FROM e WHERE ended >= date GROUP BY ALL
),
r AS (SELECT channel, day, (SUM(n) OVER (PARTITION BY channel ORDER BY day DESC))::BIGINT AS at_risk, delivered FROM c)
SELECT channel, day, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY channel ORDER BY day) AS still_open
FROM r WHERE delivered > 0
"""

OPEN_ORDERS_OVER_TIME_SQL = """
WITH v AS (
    SELECT *, row_number() OVER (
        PARTITION BY external_id
        ORDER BY delivered_at IS NULL, COALESCE(delivered_at, updated_at) DESC NULLS LAST, id) AS rn
    FROM order_versions
),
o AS (
    SELECT date AS opens, COALESCE(delivered_at, CASE WHEN status = 'cancelled' THEN updated_at END) AS closes
    FROM v WHERE rn = 1 AND date IS NOT NULL
),
k AS (SELECT * FROM o WHERE closes IS NULL OR closes >= opens),
m AS (
    SELECT opens AS moment, 1 AS opened, 0 AS closed FROM k
    UNION ALL SELECT closes, 0, 1 FROM k WHERE closes IS NOT NULL
),
s AS (SELECT moment, SUM(opened)::BIGINT AS opened, SUM(closed)::BIGINT AS closed FROM m GROUP BY moment)
SELECT moment, opened, closed, (SUM(opened - closed) OVER (ORDER BY moment))::BIGINT AS open_orders FROM s
"""

"""Sales aggregates over the order-line export.

All aggregates are hash aggregates with map-side partial aggregation, so a
hot channel, seller or SKU is reduced to one row per input partition before
any shuffle. Distinct order counts are planned by Spark as a two-level
aggregate keyed by (group, order_id).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF, DEFAULT_DAYS
from ledgerline.functions.columns import (
    line_margin,
    long_sum,
    money_sum,
    period_start,
    ts_literal,
)
from ledgerline.operators import export
from ledgerline.operators.export import DEDUP_ORDERS_SQL, ORDER_LINES_SQL
from ledgerline.schemas import MONEY


def _summary_measures():
    return [
        money_sum("revenue").alias("revenue_sum"),
        money_sum("cost").alias("cost_sum"),
        money_sum("margin").alias("margin_sum"),
        F.count("sku").alias("items_count"),
        F.countDistinct("order_id").alias("orders_count"),
    ]


def sales_summary(lines: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Revenue, cost, margin, line count and order count per channel and seller name.

    By default lines with a NULL channel or seller are left out, so lines of
    unknown sellers appear in the channel margin but not here. With
    ``keep_null_keys`` NULL is a group value of its own.
    """
    if not keep_null_keys:
        lines = lines.where(F.col("channel").isNotNull() & F.col("seller").isNotNull())
    return lines.groupBy("channel", "seller").agg(*_summary_measures())


def sort_summary(summary: DataFrame) -> DataFrame:
    """The summary in published order: channel, then seller, by code point."""
    return summary.orderBy(F.col("channel").asc_nulls_first(), F.col("seller").asc_nulls_first())


def margin_by_channel(lines: DataFrame) -> DataFrame:
    """Total margin per non-NULL channel, lines without a seller included."""
    return (
        lines.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(money_sum("margin").alias("margin"))
    )


def rank_channels(margins: DataFrame) -> DataFrame:
    """Channels by margin, highest first; equal margins by channel code point."""
    return margins.orderBy(F.col("margin").desc(), F.col("channel").asc())


def summary_rollup(lines: DataFrame) -> DataFrame:
    """Sales summary plus one subtotal row per channel and one grand-total row."""
    kept = lines.where(F.col("channel").isNotNull() & F.col("seller").isNotNull())
    rolled = kept.rollup("channel", "seller").agg(
        *_summary_measures(), F.grouping_id().alias("_gid")
    ).where("_gid < 3")
    # A global aggregate has a row even when no line is left.
    total = kept.agg(*_summary_measures()).withColumns(
        {"channel": F.lit(None).cast("string"), "seller": F.lit(None).cast("string"), "_gid": F.lit(3).cast("bigint")}
    )
    rolled = rolled.unionByName(total)
    level = (
        F.when(F.col("_gid") == 0, F.lit("seller"))
        .when(F.col("_gid") == 1, F.lit("channel"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        "channel",
        "seller",
        "revenue_sum",
        "cost_sum",
        "margin_sum",
        "items_count",
        "orders_count",
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue, cost, margin, lines and orders per calendar day and channel."""
    return (
        lines.withColumn("day", F.to_date("date"))
        .groupBy("day", "channel")
        .agg(
            money_sum("revenue").alias("revenue_sum"),
            money_sum("cost").alias("cost_sum"),
            money_sum("margin").alias("margin_sum"),
            F.count("sku").alias("lines"),
            F.countDistinct("order_id").alias("orders"),
        )
    )


def monthly_margin_trend(lines: DataFrame) -> DataFrame:
    """Margin per month and channel with the previous calendar month's margin.

    The window runs over the monthly aggregate (months x channels rows), not
    over the lines.
    """
    monthly = (
        lines.where(F.col("channel").isNotNull())
        .withColumn("month", F.trunc(F.to_date("date"), "month"))
        .groupBy("month", "channel")
        .agg(money_sum("margin").alias("margin"))
    )
    w = Window.partitionBy("channel").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("margin").over(w))
    return (
        monthly.withColumn("prev_margin", prev)
        .withColumn("change", (F.col("margin") - F.col("prev_margin")).cast("decimal(28,2)"))
        .select("month", "channel", "margin", "prev_margin", "change")
    )


def cumulative_margin(lines: DataFrame) -> DataFrame:
    """Running margin per channel, day by day, over the daily aggregate."""
    daily = (
        lines.where(F.col("channel").isNotNull())
        .withColumn("day", F.to_date("date"))
        .groupBy("channel", "day")
        .agg(money_sum("margin").alias("day_margin"))
    )
    w = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "running_margin", F.sum("day_margin").over(w).cast("decimal(28,2)")
    )


def order_totals(kept: DataFrame, items: DataFrame) -> DataFrame:
    """Line count, units, revenue, cost and margin per kept order version.

    Lines are aggregated per order id first (map-side partial aggregation,
    so a hot order id is reduced before the shuffle), then joined to the
    kept versions one row per side.
    """
    per_order = items.groupBy(F.col("order_id").alias("_item_order")).agg(
        F.count("*").alias("lines"),
        F.sum("qty").alias("_qty"),
        F.sum("revenue").alias("_revenue"),
        F.sum("cost").alias("_cost"),
        F.sum(F.col("revenue") - F.col("cost")).alias("_margin"),
    )
    joined = kept.select("id", "external_id", "channel", "status").join(
        per_order, F.col("id") == F.col("_item_order"), "left"
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return joined.select(
        F.col("id").alias("order_id"),
        "external_id",
        "channel",
        "status",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("_qty", F.lit(0)).cast("bigint").alias("qty_sum"),
        F.coalesce(F.col("_revenue").cast("decimal(28,2)"), zero).alias("revenue_sum"),
        F.coalesce(F.col("_cost").cast("decimal(28,2)"), zero).alias("cost_sum"),
        F.coalesce(F.col("_margin").cast("decimal(28,2)"), zero).alias("margin_sum"),
    )


def top_skus_by_revenue(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the highest revenue; ties by SKU code point.

    Only the k best groups reach one task: ``orderBy().limit(k)`` is planned
    as a per-partition top-k followed by a merge of k rows per partition.
    """
    grouped = (
        lines.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            money_sum("revenue").alias("revenue_sum"),
            long_sum("qty").alias("qty_sum"),
            F.count("*").alias("lines"),
        )
    )
    top = grouped.orderBy(F.col("revenue_sum").desc(), F.col("sku").asc()).limit(k)
    w = Window.orderBy(F.col("revenue_sum").desc(), F.col("sku").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "sku", "revenue_sum", "qty_sum", "lines"
    )


def top_sellers_per_channel(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k sellers with the highest margin in each channel (top-k per group)."""
    w = Window.partitionBy("channel").orderBy(F.col("margin_sum").desc(), F.col("seller").asc())
    return (
        summary.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("channel", "rank", "seller", "margin_sum", "orders_count")
    )


def sku_category(sku: str = "sku"):
    """Category of a SKU: text before its first '-', trimmed and upper-cased."""
    head = F.substring_index(F.col(sku), "-", 1)
    return F.upper(F.regexp_replace(head, r"^\s+|\s+$", ""))


def sku_category_summary(lines: DataFrame) -> DataFrame:
    """Lines, units, revenue and margin per product category."""
    return (
        lines.where(F.col("sku").isNotNull())
        .withColumn("category", sku_category())
        .groupBy("category")
        .agg(
            F.count("*").alias("lines"),
            long_sum("qty").alias("qty_sum"),
            money_sum("revenue").alias("revenue_sum"),
            money_sum("margin").alias("margin_sum"),
        )
    )


def lead_hours():
    """Order-to-delivery time in hours (negative when delivery precedes the order)."""
    return F.expr("timestampdiff(MICROSECOND, date, delivered_at)") / F.lit(3.6e9)


def delivery_lead_times(kept: DataFrame) -> DataFrame:
    """Delivered count and average, minimum and maximum lead hours per channel."""
    d = kept.where(F.col("delivered_at").isNotNull()).withColumn("lead_hours", lead_hours())
    return d.groupBy("channel").agg(
        F.count("*").alias("delivered_orders"),
        F.avg("lead_hours").alias("avg_lead_hours"),
        F.min("lead_hours").alias("min_lead_hours"),
        F.max("lead_hours").alias("max_lead_hours"),
    )


def period_comparison(
    versions: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    days: int = DEFAULT_DAYS,
    as_of: datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Margin per channel in the current period against the period of equal length just before it.

    The export rules hold for each period by itself: an order with versions in both keeps the best of each.
    Both periods pass through the same joins, so every table is read once for the two.
    """
    start = period_start(as_of, days)
    both = versions.where(F.col("date") >= ts_literal(period_start(start, days)))
    both = both.withColumn("_current", F.col("date") >= ts_literal(start))
    kept = export.keep_first(both, ["external_id", "_current"], export.best_version_order())
    lines = export.join_items(export.join_sellers(kept.where(F.col("channel").isNotNull()), sellers), items)

    def margin(of_period):
        total = F.sum(F.when(of_period, line_margin()))
        return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")

    margins = lines.groupBy("channel").agg(
        margin(F.col("_current")).alias("current_margin"), margin(~F.col("_current")).alias("previous_margin")
    )
    return margins.withColumn("change", (F.col("current_margin") - F.col("previous_margin")).cast("decimal(28,2)"))


def margin_reconciliation(lines: DataFrame) -> DataFrame:
    """Channel margin against the summary's margin; the gap is the seller-less lines.

    One aggregate per channel: the channel margin sums every line, the
    summary margin only lines with a seller (the lines the sales summary
    keeps), so the gap is exactly the seller-less lines.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    with_seller = F.when(F.col("seller").isNotNull(), F.col("margin"))
    per_channel = (
        lines.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            money_sum("margin").alias("channel_margin"),
            F.coalesce(F.sum(with_seller), zero).cast("decimal(28,2)").alias("summary_margin"),
        )
    )
    return per_channel.withColumn(
        "unmatched_margin", (F.col("channel_margin") - F.col("summary_margin")).cast("decimal(28,2)")
    )


PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def margin_percentiles(lines: DataFrame) -> DataFrame:
    """Exact percentiles of line margin per channel: always a margin that occurs, never one between two.

    Lines are counted per margin first. Running totals over whole units of money, and within each unit over its
    cents, then tell where each percentile lies, so the lines of a channel are never sorted or brought together.
    """
    counts = lines.where("margin is not null").groupBy("channel", "margin").agg(F.count("*").alias("n"))
    counts = counts.withColumn("unit", F.floor("margin"))
    units = counts.groupBy("channel", "unit").agg(F.sum("n").alias("unit_n"))
    channel = Window.partitionBy("channel")
    units = units.select(
        F.col("channel").alias("_channel"),
        F.col("unit").alias("_unit"),
        (F.sum("unit_n").over(channel.orderBy("unit")) - F.col("unit_n")).alias("before"),
        F.sum("unit_n").over(channel).alias("lines"),
    )
    within = F.sum("n").over(Window.partitionBy("channel", "unit").orderBy("margin"))
    placed = counts.withColumn("within", within).join(units, F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("unit") == F.col("_unit")))
    reached = (F.col("before") + F.col("within")) * 100
    found = [F.min(F.when(reached >= F.col("lines") * p, F.col("margin"))).cast(MONEY).alias(f"p{p:02d}") for p in PERCENTILES]
    return placed.groupBy("channel").agg(F.first("lines").alias("lines"), *found)


__all__ = [
    "sales_summary",
    "sort_summary",
    "margin_by_channel",
    "rank_channels",
    "summary_rollup",
    "daily_sales",
    "monthly_margin_trend",
    "cumulative_margin",
    "order_totals",
    "top_skus_by_revenue",
    "top_sellers_per_channel",
    "sku_category_summary",
    "delivery_lead_times",
    "period_comparison",
    "margin_reconciliation",
]


# DuckDB statements of what the sales jobs return (as_of 2025-01-01, days 90).

SALES_SUMMARY_SQL = f"""
SELECT channel, seller,
       COALESCE(SUM(revenue), 0) AS revenue_sum,
       COALESCE(SUM(cost), 0) AS cost_sum,
       COALESCE(SUM(margin), 0) AS margin_sum,
       COUNT(sku) AS items_count,
       COUNT(DISTINCT order_id) AS orders_count
FROM ({ORDER_LINES_SQL})
WHERE channel IS NOT NULL AND seller IS NOT NULL
GROUP BY channel, seller
"""

SALES_SUMMARY_NULL_KEYS_SQL = f"""
SELECT channel, seller,
       COALESCE(SUM(revenue), 0) AS revenue_sum,
       COALESCE(SUM(cost), 0) AS cost_sum,
       COALESCE(SUM(margin), 0) AS margin_sum,
       COUNT(sku) AS items_count,
       COUNT(DISTINCT order_id) AS orders_count
FROM ({ORDER_LINES_SQL})
GROUP BY channel, seller
"""

MARGIN_BY_CHANNEL_SQL = f"""
SELECT channel, COALESCE(SUM(margin), 0) AS margin
FROM ({ORDER_LINES_SQL})
WHERE channel IS NOT NULL
GROUP BY channel
"""

MARGIN_RECONCILIATION_SQL = f"""
WITH c AS ({MARGIN_BY_CHANNEL_SQL}),
     s AS (SELECT channel, SUM(margin_sum) AS m FROM ({SALES_SUMMARY_SQL}) GROUP BY channel)
SELECT c.channel, c.margin AS channel_margin, COALESCE(s.m, 0) AS summary_margin,
       c.margin - COALESCE(s.m, 0) AS unmatched_margin
FROM c LEFT JOIN s ON s.channel = c.channel
"""

SUMMARY_ROLLUP_SQL = f"""
WITH l AS (SELECT * FROM ({ORDER_LINES_SQL}) WHERE channel IS NOT NULL AND seller IS NOT NULL)
SELECT 'seller' AS level, channel, seller, COALESCE(SUM(revenue), 0) AS revenue_sum,
       COALESCE(SUM(cost), 0) AS cost_sum, COALESCE(SUM(margin), 0) AS margin_sum,
       COUNT(sku) AS items_count, COUNT(DISTINCT order_id) AS orders_count
FROM l GROUP BY channel, seller
UNION ALL
SELECT 'channel', channel, NULL, COALESCE(SUM(revenue), 0), COALESCE(SUM(cost), 0),
       COALESCE(SUM(margin), 0), COUNT(sku), COUNT(DISTINCT order_id)
FROM l GROUP BY channel
UNION ALL
SELECT 'all', NULL, NULL, COALESCE(SUM(revenue), 0), COALESCE(SUM(cost), 0),
       COALESCE(SUM(margin), 0), COUNT(sku), COUNT(DISTINCT order_id)
FROM l
"""

DAILY_SALES_SQL = f"""
SELECT CAST(date AS DATE) AS day, channel,
       COALESCE(SUM(revenue), 0) AS revenue_sum, COALESCE(SUM(cost), 0) AS cost_sum,
       COALESCE(SUM(margin), 0) AS margin_sum, COUNT(sku) AS lines,
       COUNT(DISTINCT order_id) AS orders
FROM ({ORDER_LINES_SQL})
GROUP BY 1, 2
"""

MONTHLY_MARGIN_TREND_SQL = f"""
WITH m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
           COALESCE(SUM(margin), 0) AS margin
    FROM ({ORDER_LINES_SQL}) WHERE channel IS NOT NULL GROUP BY 1, 2
)
SELECT m.month, m.channel, m.margin, p.margin AS prev_margin, m.margin - p.margin AS change
FROM m LEFT JOIN m p
  ON p.channel = m.channel AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

CUMULATIVE_MARGIN_SQL = f"""
WITH d AS (
    SELECT channel, CAST(date AS DATE) AS day, COALESCE(SUM(margin), 0) AS day_margin
    FROM ({ORDER_LINES_SQL}) WHERE channel IS NOT NULL GROUP BY 1, 2
)
SELECT channel, day, day_margin,
       SUM(day_margin) OVER (PARTITION BY channel ORDER BY day) AS running_margin
FROM d
"""

ORDER_TOTALS_SQL = f"""
SELECT d.id AS order_id, d.external_id, d.channel, d.status,
       COUNT(i.order_id) AS lines, COALESCE(SUM(i.qty), 0) AS qty_sum,
       COALESCE(SUM(i.revenue), 0) AS revenue_sum, COALESCE(SUM(i.cost), 0) AS cost_sum,
       COALESCE(SUM(i.revenue - i.cost), 0) AS margin_sum
FROM ({DEDUP_ORDERS_SQL}) d
LEFT JOIN order_items i ON i.order_id = d.id
GROUP BY d.id, d.external_id, d.channel, d.status
"""

TOP_SKUS_BY_REVENUE_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue_sum DESC, sku) AS INTEGER) AS rank,
           sku, revenue_sum, qty_sum, lines
    FROM (
        SELECT sku, COALESCE(SUM(revenue), 0) AS revenue_sum, COALESCE(SUM(qty), 0) AS qty_sum,
               COUNT(*) AS lines
        FROM ({ORDER_LINES_SQL}) WHERE sku IS NOT NULL GROUP BY sku
    )
) WHERE rank <= 20
"""

TOP_SELLERS_PER_CHANNEL_SQL = f"""
SELECT * FROM (
    SELECT channel,
           CAST(row_number() OVER (PARTITION BY channel ORDER BY margin_sum DESC, seller) AS INTEGER)
               AS rank,
           seller, margin_sum, orders_count
    FROM ({SALES_SUMMARY_SQL})
) WHERE rank <= 5
"""

SKU_CATEGORY_SUMMARY_SQL = f"""
SELECT upper(trim(split_part(sku, '-', 1), ' ' || chr(9) || chr(10) || chr(13))) AS category,
       COUNT(*) AS lines, COALESCE(SUM(qty), 0) AS qty_sum,
       COALESCE(SUM(revenue), 0) AS revenue_sum, COALESCE(SUM(margin), 0) AS margin_sum
FROM ({ORDER_LINES_SQL}) WHERE sku IS NOT NULL GROUP BY 1
"""

DELIVERY_LEAD_TIMES_SQL = f"""
SELECT channel, COUNT(*) AS delivered_orders,
       AVG(epoch(delivered_at - date) / 3600.0) AS avg_lead_hours,
       MIN(epoch(delivered_at - date) / 3600.0) AS min_lead_hours,
       MAX(epoch(delivered_at - date) / 3600.0) AS max_lead_hours
FROM ({DEDUP_ORDERS_SQL}) WHERE delivered_at IS NOT NULL GROUP BY channel
"""

PERIOD_COMPARISON_SQL = f"""
WITH prior AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY external_id
            ORDER BY delivered_at IS NULL, COALESCE(delivered_at, updated_at) DESC NULLS LAST, id
        ) AS rn
        FROM (SELECT DISTINCT * FROM order_versions
              WHERE date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY
                AND date < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY)
    ) WHERE rn = 1
),
prev AS (
    SELECT p.channel, COALESCE(SUM(i.revenue - i.cost), 0) AS m
    FROM prior p
    LEFT JOIN order_items i ON i.order_id = p.id
    LEFT JOIN sellers s ON s.id = p.seller_id
    WHERE p.channel IS NOT NULL GROUP BY p.channel
),
cur AS ({MARGIN_BY_CHANNEL_SQL})
SELECT COALESCE(cur.channel, prev.channel) AS channel,
       COALESCE(cur.margin, 0) AS current_margin, COALESCE(prev.m, 0) AS previous_margin,
       COALESCE(cur.margin, 0) - COALESCE(prev.m, 0) AS change
FROM cur FULL OUTER JOIN prev ON prev.channel = cur.channel
"""


def seller_scorecard(lines: DataFrame) -> DataFrame:
    """Per seller name over the export: volume, margin, margin rate and problem-line shares.

    Lines without a seller are left out. ``margin_rate`` is margin over
    revenue (NULL when revenue is 0); the two shares are the fractions of the
    seller's lines (rows with a SKU) with a non-positive quantity and with a
    negative margin.
    """
    with_line = F.col("sku").isNotNull()
    g = lines.where(F.col("seller").isNotNull()).groupBy("seller").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count_if(with_line).alias("lines"),
        money_sum("revenue").alias("revenue_sum"),
        money_sum("margin").alias("margin_sum"),
        F.count_if(with_line & (F.col("qty") <= 0)).alias("_bad_qty"),
        F.count_if(with_line & (F.col("margin") < 0)).alias("_below_cost"),
    )
    return g.select(
        "seller",
        "orders",
        "lines",
        "revenue_sum",
        "margin_sum",
        F.try_divide(F.col("margin_sum").cast("double"), F.col("revenue_sum").cast("double")).alias("margin_rate"),
        F.try_divide(F.col("_bad_qty").cast("double"), F.col("lines").cast("double")).alias("bad_qty_share"),
        F.try_divide(F.col("_below_cost").cast("double"), F.col("lines").cast("double")).alias("below_cost_share"),
    )


SELLER_SCORECARD_SQL = f"""
SELECT seller, COUNT(DISTINCT order_id) AS orders, COUNT(sku) AS lines,
       COALESCE(SUM(revenue), 0) AS revenue_sum, COALESCE(SUM(margin), 0) AS margin_sum,
       CASE WHEN COALESCE(SUM(revenue), 0) = 0 THEN NULL
            ELSE COALESCE(SUM(margin), 0)::DOUBLE / COALESCE(SUM(revenue), 0)::DOUBLE END AS margin_rate,
       CASE WHEN COUNT(sku) = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE sku IS NOT NULL AND qty <= 0))::DOUBLE / COUNT(sku) END AS bad_qty_share,
       CASE WHEN COUNT(sku) = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE sku IS NOT NULL AND margin < 0))::DOUBLE / COUNT(sku) END
           AS below_cost_share
FROM ({ORDER_LINES_SQL}) WHERE seller IS NOT NULL GROUP BY seller
"""


def seller_margin_trend(lines: DataFrame) -> DataFrame:
    """Margin per seller name and calendar month, with the previous month's margin and the change.

    Lines without a seller are left out. prev_margin is NULL when the seller
    has no row in the month just before. The window runs over the monthly
    aggregate (months x sellers rows), not over lines.
    """
    monthly = (
        lines.where(F.col("seller").isNotNull())
        .withColumn("month", F.trunc(F.to_date("date"), "month"))
        .groupBy("seller", "month")
        .agg(money_sum("margin").alias("margin"))
    )
    w = Window.partitionBy("seller").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.add_months(F.col("month"), -1), F.lag("margin").over(w))
    return (
        monthly.withColumn("prev_margin", prev)
        .withColumn("change", (F.col("margin") - F.col("prev_margin")).cast("decimal(28,2)"))
        .select("seller", "month", "margin", "prev_margin", "change")
    )


SELLER_MARGIN_TREND_SQL = f"""
WITH m AS (
    SELECT seller, CAST(date_trunc('month', date) AS DATE) AS month, COALESCE(SUM(margin), 0) AS margin
    FROM ({ORDER_LINES_SQL}) WHERE seller IS NOT NULL GROUP BY 1, 2
)
SELECT m.seller, m.month, m.margin, p.margin AS prev_margin, m.margin - p.margin AS change
FROM m LEFT JOIN m p ON p.seller = m.seller AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

MARGIN_PERCENTILES_SQL = f"""
WITH l AS (SELECT channel, margin FROM ({ORDER_LINES_SQL}) WHERE margin IS NOT NULL),
r AS (
    SELECT channel, margin, COUNT(*) OVER (PARTITION BY channel ORDER BY margin) * 100 AS reached,
           COUNT(*) OVER (PARTITION BY channel) AS lines
    FROM l
)
SELECT channel, any_value(lines) AS lines,
       MIN(margin) FILTER (WHERE reached >= 1 * lines) AS p01, MIN(margin) FILTER (WHERE reached >= 5 * lines) AS p05,
       MIN(margin) FILTER (WHERE reached >= 25 * lines) AS p25, MIN(margin) FILTER (WHERE reached >= 50 * lines) AS p50,
       MIN(margin) FILTER (WHERE reached >= 75 * lines) AS p75, MIN(margin) FILTER (WHERE reached >= 95 * lines) AS p95,
       MIN(margin) FILTER (WHERE reached >= 99 * lines) AS p99
FROM r GROUP BY channel
"""

"""What sells together, and how much will sell."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import ts_literal
from ledgerline.operators.export import DEDUP_ORDERS_SQL

PERIOD_DAYS = 28


def bought_together(kept: DataFrame, items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of SKUs that at least ``min_orders`` of the ``kept`` orders hold both.

    An order's basket is its set of SKUs. A SKU in fewer than ``min_orders``
    baskets can't be part of a pair, so those go before baskets are joined
    with themselves; pairs are counted map-side before they are shuffled.
    """
    # Versions that share an id have the same basket, which counts once for each.
    orders = kept.groupBy("id").agg(F.count("*").alias("baskets"))
    skus = items.where(F.col("sku").isNotNull()).select(F.col("order_id").alias("id"), "sku").distinct()
    held = skus.join(orders, "id")
    total = held.select("id", "baskets").distinct().agg(F.sum("baskets")).scalar()
    common = held.groupBy("sku").agg(F.sum("baskets").alias("holding")).where(F.col("holding") >= min_orders)
    held = held.join(common, "sku")
    a = held.select("id", "baskets", F.col("sku").alias("sku_a"), F.col("holding").alias("with_a"))
    b = held.select("id", F.col("sku").alias("sku_b"), F.col("holding").alias("with_b"))
    pairs = a.join(b, "id").where(F.col("sku_a") < F.col("sku_b"))
    counted = pairs.groupBy("sku_a", "sku_b", "with_a", "with_b").agg(F.sum("baskets").alias("orders"))
    confidence = F.col("orders") / F.col("with_a")
    return counted.where(F.col("orders") >= min_orders).select(
        "sku_a",
        "sku_b",
        "orders",
        (F.col("orders") / total).alias("support"),
        confidence.alias("confidence_ab"),
        (F.col("orders") / F.col("with_b")).alias("confidence_ba"),
        (confidence / (F.col("with_b") / total)).alias("lift"),
    )


def demand_forecast(kept: DataFrame, items: DataFrame, cut: datetime | str, periods: int = 3) -> DataFrame:
    """Units each SKU is expected to sell in the 28 days from ``cut``, beside those it did sell.

    The forecast is the SKU's mean over the ``periods`` periods of 28 days before
    ``cut``, which varies less than the last period alone. SKUs first sold
    after ``cut`` have no row. NULL quantities count as 0.
    """
    cut = datetime.fromisoformat(cut) if isinstance(cut, str) else cut
    start, end = cut - timedelta(days=periods * PERIOD_DAYS), cut + timedelta(days=PERIOD_DAYS)
    dated = kept.where(F.col("date") < ts_literal(end)).select("id", "date")
    lines = items.where(F.col("sku").isNotNull()).select(F.col("order_id").alias("id"), "sku", "qty").join(dated, "id")
    past, recent = F.col("date") < ts_literal(cut), F.col("date") >= ts_literal(start)
    sold = lines.groupBy("sku").agg(
        F.count_if(past).alias("past_lines"),
        F.coalesce(F.sum(F.when(past & recent, F.col("qty"))), F.lit(0)).alias("past_qty"),
        F.coalesce(F.sum(F.when(~past, F.col("qty"))), F.lit(0)).alias("actual_qty"),
    )
    forecast = F.greatest(F.lit(0.0), F.col("past_qty") / F.lit(float(periods)))
    return sold.where("past_lines > 0").select("sku", forecast.alias("forecast_qty"), "actual_qty")


# DuckDB statement of the pairs (as_of 2025-01-01, days 90, min_orders 2).
BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
    SELECT DISTINCT k.basket, i.sku
    FROM (SELECT row_number() OVER () AS basket, id FROM ({DEDUP_ORDERS_SQL})) k
    JOIN order_items i ON i.order_id = k.id
    WHERE i.sku IS NOT NULL
),
holding AS (SELECT sku, COUNT(*) AS n FROM held GROUP BY sku),
total AS (SELECT COUNT(DISTINCT basket) AS n FROM held),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS orders
    FROM held a JOIN held b ON a.basket = b.basket AND a.sku < b.sku
    GROUP BY a.sku, b.sku
    HAVING COUNT(*) >= 2
)
SELECT sku_a, sku_b, orders,
       orders / total.n AS support,
       orders / a.n AS confidence_ab,
       orders / b.n AS confidence_ba,
       (orders / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN holding a ON a.sku = sku_a JOIN holding b ON b.sku = sku_b, total
"""

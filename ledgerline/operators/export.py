"""The order-line export and its building blocks.

period filter -> best version per business order -> seller names -> order
lines -> line margin -> export columns. The period filter runs before the
best-version rule, so a version outside the period can never win.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF, DEFAULT_DAYS
from ledgerline.functions.columns import line_margin, period_start, ts_literal
from ledgerline.schemas import MONEY


def within_days(
    df: DataFrame,
    days: int = DEFAULT_DAYS,
    as_of: datetime | str = DEFAULT_AS_OF,
    column: str = "date",
) -> DataFrame:
    """Rows dated at or after ``as_of`` minus ``days`` x 24 hours; no upper bound.

    The cutoff is a literal, so the comparison reaches the Parquet scan as a
    pushed filter. NULL dates fail the comparison and are dropped.
    """
    return df.where(F.col(column) >= ts_literal(period_start(as_of, days)))


def best_version_order() -> list[Column]:
    """Ranking of the versions of one order, best first.

    Versions with a delivery time beat versions without; among delivered ones
    the latest delivery wins (update time not considered), otherwise the
    latest update wins; the lowest id breaks the remaining ties.
    """
    return [
        F.col("delivered_at").isNull().asc(),
        F.coalesce(F.col("delivered_at"), F.col("updated_at")).desc_nulls_last(),
        F.col("id").asc(),
    ]


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order_by``.

    A top-1 row_number filter: Catalyst plans it as a partial WindowGroupLimit
    before the shuffle and a final one after it, so even a very hot key sends
    at most one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedup_orders(versions: DataFrame, key: str = "external_id") -> DataFrame:
    """One row per business order: the best of its versions."""
    return keep_first(versions, [key], best_version_order())


def join_sellers(versions: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach ``seller`` (the seller name) to every version; unknown ids give NULL.

    The seller dimension does not grow with order volume; Spark broadcasts it
    when its estimated size is under the broadcast threshold and otherwise
    runs a sort-merge join whose hot seller partitions AQE splits.
    """
    s = sellers.select(F.col("id").alias("_seller_key"), F.col("name").alias("seller"))
    return versions.join(s, versions["seller_id"] == s["_seller_key"], "left").drop("_seller_key")


def join_items(versions: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (version, matching line); a version without lines keeps one row.

    Written as an inner join of the lines plus a search for versions without
    any, instead of one left outer join: adaptive execution can split a skewed
    partition on either side of an inner join, whereas the line side of a left
    outer join cannot be split. The versions, fewer than the lines, are the
    hash table of the join, so lines pass by unsorted and a task's memory
    follows its versions, not its lines.
    """
    i = items.select(F.col("order_id").alias("_item_order"), "sku", "qty", "revenue", "cost")
    matched = versions.hint("shuffle_hash").join(i, versions["id"] == i["_item_order"], "inner").drop("_item_order")
    bare = without_lines(versions, items).select(
        *versions.columns,
        F.lit(None).cast("string").alias("sku"),
        F.lit(None).cast("bigint").alias("qty"),
        F.lit(None).cast(MONEY).alias("revenue"),
        F.lit(None).cast(MONEY).alias("cost"),
    )
    return matched.unionByName(bare)


def without_lines(versions: DataFrame, items: DataFrame) -> DataFrame:
    """Versions that no line refers to.

    The order ids of the lines pass by a hash table of the versions. An anti join would
    hold or sort the ids of all lines instead.
    """
    ids = items.select(F.col("order_id").alias("_item_order"))
    joined = versions.hint("shuffle_hash").join(ids, versions["id"] == ids["_item_order"], "left")
    return joined.where(F.col("_item_order").isNull()).drop("_item_order")


def export_columns(lines: DataFrame) -> DataFrame:
    """The eleven export columns, in published order, with the line margin."""
    return lines.select(
        F.col("id").alias("order_id"),
        "date",
        "channel",
        "seller",
        "external_id",
        "sku",
        "qty",
        "revenue",
        "cost",
        line_margin().alias("margin"),
        "status",
    )


def order_lines(
    versions: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    days: int = DEFAULT_DAYS,
    as_of: datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """The order-line export: recent orders, best version each, lines, sellers, margin."""
    kept = dedup_orders(within_days(versions, days, as_of))
    return export_columns(join_items(join_sellers(kept, sellers), items))


def export_projection(versions: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """The export over every distinct version: no period filter, no best-version rule."""
    return export_columns(join_items(join_sellers(versions.distinct(), sellers), items))


def sort_export(lines: DataFrame) -> DataFrame:
    """The export in published order: date, order id, then SKU with NULL first."""
    return lines.orderBy(
        F.col("date").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("sku").asc_nulls_first(),
    )


def export_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that turn the export ``old`` into ``new``: op, the export's columns and how many copies.

    Copies are counted on both sides at once, so a row costs one shuffle and
    a hot row is reduced before it; NULLs are equal to each other.
    """
    both = old.withColumn("_copies", F.lit(-1)).unionByName(new.withColumn("_copies", F.lit(1)))
    changed = both.groupBy(*old.columns).agg(F.sum("_copies").alias("_copies")).where("_copies != 0")
    op = F.when(F.col("_copies") > 0, F.lit("insert")).otherwise(F.lit("delete"))
    return changed.select(op.alias("op"), *old.columns, F.abs("_copies").alias("copies"))


def lines_with_margin(items: DataFrame) -> DataFrame:
    """Every order line with its margin; quantity plays no part."""
    return items.select("order_id", "sku", "qty", "revenue", "cost", line_margin().alias("margin"))



# DuckDB statements of what the export jobs return, over the tables registered
# under their own names, with as_of 2025-01-01 and days 90. Tests compare the
# Spark jobs with them.
PERIOD_FILTER_SQL = """
SELECT * FROM order_versions
WHERE date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY
"""

DEDUP_ORDERS_SQL = f"""
SELECT id, external_id, date, channel, seller_id, status, updated_at, delivered_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY external_id
        ORDER BY delivered_at IS NULL,
                 COALESCE(delivered_at, updated_at) DESC NULLS LAST,
                 id
    ) AS rn
    FROM (SELECT DISTINCT * FROM ({PERIOD_FILTER_SQL}))
)
WHERE rn = 1
"""

ORDER_LINES_SQL = f"""
SELECT d.id AS order_id, d.date, d.channel, s.name AS seller, d.external_id,
       i.sku, i.qty, i.revenue, i.cost,
       CAST(i.revenue - i.cost AS DECIMAL(18,2)) AS margin, d.status
FROM ({DEDUP_ORDERS_SQL}) d
LEFT JOIN order_items i ON i.order_id = d.id
LEFT JOIN sellers s ON s.id = d.seller_id
"""

EXPORT_PROJECTION_SQL = """
SELECT d.id AS order_id, d.date, d.channel, s.name AS seller, d.external_id,
       i.sku, i.qty, i.revenue, i.cost,
       CAST(i.revenue - i.cost AS DECIMAL(18,2)) AS margin, d.status
FROM (SELECT DISTINCT * FROM order_versions) d
LEFT JOIN order_items i ON i.order_id = d.id
LEFT JOIN sellers s ON s.id = d.seller_id
"""

LINE_MARGIN_SQL = """
SELECT order_id, sku, qty, revenue, cost, CAST(revenue - cost AS DECIMAL(18,2)) AS margin
FROM order_items
"""

JOIN_ITEMS_SQL = f"""
SELECT d.id AS order_id, d.external_id, i.sku, i.qty, i.revenue, i.cost
FROM ({DEDUP_ORDERS_SQL}) d
LEFT JOIN order_items i ON i.order_id = d.id
"""

JOIN_SELLERS_SQL = """
SELECT v.id, v.external_id, v.seller_id, s.name AS seller
FROM (SELECT DISTINCT * FROM order_versions) v
LEFT JOIN sellers s ON s.id = v.seller_id
"""

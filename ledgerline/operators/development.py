"""How figures changed as later order versions came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import money_sum


def margin_development(versions: DataFrame, items: DataFrame, first: str, last: str) -> DataFrame:
    """Orders and margin per order month and channel, as known at the end of each month.

    ``first`` and ``last`` are months such as 2024-01. An order's best version
    of each month in which it was updated comes first, which leaves a row per
    order and month at most; a version then stands from its month until a better one
    replaces it. So versions are shuffled once, not once for each report month.
    """
    begin, end = (F.lit(f"{m}-01").cast("date") for m in (first, last))
    known = versions.where(F.col("date").isNotNull() & (F.col("updated_at") < F.add_months(end, 1).cast("timestamp_ntz")))
    rank = F.struct(
        F.col("delivered_at").isNotNull(),
        F.coalesce("delivered_at", "updated_at"),
        F.col("id").isNull(),
        -F.col("id"),
        F.struct("id", "date", "channel").alias("row"),
    )
    month = F.greatest(F.trunc("updated_at", "month"), begin).alias("month")
    monthly = known.groupBy("external_id", month).agg(F.max(rank).alias("best"))
    by_month = Window.partitionBy("external_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), end)
    standing = monthly.select("month", until.alias("until"), F.max("best").over(by_month).alias("best")).select("month", "until", "best.row.*")

    margins = items.groupBy(F.col("order_id").alias("id")).agg(F.sum(F.col("revenue") - F.col("cost")).alias("margin"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    reported = standing.join(margins, "id", "left").select(months, F.trunc("date", "month").alias("order_month"), "channel", "margin")
    return reported.groupBy("report_month", "order_month", "channel").agg(
        F.count("*").alias("orders"), money_sum("margin").cast("decimal(28,2)").alias("margin")
    )


# DuckDB statement of the same, for 2024-01 to 2024-12.
MARGIN_DEVELOPMENT_SQL = """
WITH months AS (
    SELECT CAST(m AS DATE) AS report_month
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
),
kept AS (
    SELECT * FROM (
        SELECT m.report_month, v.*, row_number() OVER (
            PARTITION BY m.report_month, v.external_id
            ORDER BY v.delivered_at IS NULL, COALESCE(v.delivered_at, v.updated_at) DESC NULLS LAST, v.id
        ) AS rn
        FROM months m JOIN (SELECT DISTINCT * FROM order_versions) v ON v.updated_at < m.report_month + INTERVAL 1 MONTH
        WHERE v.date IS NOT NULL
    )
    WHERE rn = 1
),
margins AS (SELECT order_id, SUM(revenue - cost) AS margin FROM order_items GROUP BY order_id)
SELECT report_month, CAST(date_trunc('month', date) AS DATE) AS order_month, channel,
       COUNT(*) AS orders, COALESCE(SUM(margin), 0) AS margin
FROM kept LEFT JOIN margins ON order_id = id
GROUP BY ALL
"""

"""Order version history: rule disagreements and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.export import best_version_order, keep_first


def dedup_rule_disagreements(versions: DataFrame) -> DataFrame:
    """Orders whose delivered-first best version is not their latest-updated version.

    Both picks are top-1 per key (partial WindowGroupLimit before the
    shuffle); the two results are joined on the key.
    """
    distinct = versions.distinct()
    kept = keep_first(distinct, ["external_id"], best_version_order()).select(
        "external_id", F.col("id").alias("kept_id"), F.col("status").alias("kept_status")
    )
    latest = keep_first(
        distinct, ["external_id"], [F.col("updated_at").desc_nulls_last(), F.col("id").asc()]
    ).select("external_id", F.col("id").alias("latest_id"), F.col("status").alias("latest_status"))
    return (
        kept.join(latest, "external_id")
        .where(F.col("kept_id") != F.col("latest_id"))
        .select("external_id", "kept_id", "latest_id", "kept_status", "latest_status")
    )


def neighbour(df: DataFrame, key: str, order: list[str], value: str, direction: str = "previous") -> DataFrame:
    """``df`` with ``_neighbour``: ``value`` of the previous or next row of the same key, NULL at the ends.

    ``order`` starts with a timestamp. Each key is cut into blocks of an hour, which are windowed on their
    own, so the rows of a very large key spread over many tasks. Only the first and last row of each block go on to
    a window over the whole key, where the row before a block's first is the last of the block before.
    Rows equal in ``order`` follow their other columns.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    step = F.lag if direction == "previous" else F.lead
    time, ranked = F.col(order[0]), [*order, *(c for c in df.columns if c not in (key, *order))]
    blocks = df.withColumn("_block", F.struct(time.cast("date").alias("day"), F.hour(time).alias("hour")))
    block = Window.partitionBy(key, "_block").orderBy(*ranked)
    rows = blocks.select(
        *df.columns,
        step(value).over(block).alias("_inside"),
        F.lag(F.lit(1)).over(block).isNull().alias("_first"),
        F.lead(F.lit(1)).over(block).isNull().alias("_last"),
    )
    at_end = F.col("_first") | F.col("_last")
    outermost = F.col("_first" if direction == "previous" else "_last")
    across = step(value).over(Window.partitionBy(key).orderBy(*ranked))
    inner = rows.where(~at_end).select(*df.columns, F.col("_inside").alias("_neighbour"))
    ends = rows.where(at_end).select(*df.columns, F.when(outermost, across).otherwise(F.col("_inside")).alias("_neighbour"))
    return inner.unionByName(ends)


def status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of (status, next status) between consecutive versions of an order.

    Versions are ordered by update time, then id; exact repeats count once.
    """
    distinct = versions.select("external_id", "id", "updated_at", "status").distinct()
    # Packed, a NULL status of a next version differs from no next version.
    packed = distinct.withColumn("_packed", F.struct("status"))
    pairs = neighbour(packed, "external_id", ["updated_at", "id"], "_packed", "next").where(F.col("_neighbour").isNotNull())
    return (
        pairs.groupBy(F.col("status").alias("from_status"), F.col("_neighbour.status").alias("to_status"))
        .agg(F.count("*").alias("transitions"))
    )


# Lifecycle position of each known status; cancelled may follow any status.
LIFECYCLE = {"created": 1, "paid": 2, "prod_started": 3, "shipped": 4, "delivered": 5}


def status_regressions(versions: DataFrame) -> DataFrame:
    """Consecutive versions of an order whose status moves back in the lifecycle.

    Versions (exact repeats once) are ordered by update time, then id. A
    pair regresses when both statuses are known lifecycle stages and the
    later one comes earlier in the lifecycle (for example shipped, then
    paid). The previous version comes from :func:`neighbour`, which splits a
    hot order across partitions.
    """
    order = ["updated_at", "id"]
    distinct = versions.select("external_id", "id", "updated_at", "status").distinct()
    packed = distinct.withColumn("_prev_key", F.struct("id", "status", "updated_at"))
    with_prev = neighbour(packed, "external_id", order, "_prev_key", "previous")
    rank = F.create_map(*[x for k, v in LIFECYCLE.items() for x in (F.lit(k), F.lit(v))])
    prev = F.col("_neighbour")
    return with_prev.where(
        prev.isNotNull() & (rank[F.col("status")] < rank[prev["status"]])
    ).select(
        "external_id",
        prev["id"].alias("from_id"),
        prev["status"].alias("from_status"),
        F.col("id").alias("to_id"),
        F.col("status").alias("to_status"),
        F.col("updated_at").alias("to_updated_at"),
    )


def status_paths(versions: DataFrame, pattern: tuple[str, ...] = ("paid", "cancelled")) -> DataFrame:
    """Whole status histories of orders, how many orders have each, and whether ``pattern`` occurs in them.

    Versions (exact repeats once) are ordered by update time, then id. Unknown and missing statuses become '?', and
    a status that repeats the one before is left out. The pattern's statuses must occur in its order, with or without others between.
    Repeats go before the rest of a history is gathered, so an order re-sent very often stays small.
    """
    order = ["updated_at", "id"]
    known = F.when(F.col("status").isin(*LIFECYCLE, "cancelled"), F.col("status")).otherwise("?")
    steps = versions.distinct().select("external_id", *order, known.alias("status"))
    changed = neighbour(steps, "external_id", order, "status", "previous").where(~F.col("_neighbour").eqNullSafe(F.col("status")))
    gathered = F.sort_array(F.collect_list(F.struct(*order, "status")))
    paths = changed.groupBy("external_id").agg(gathered["status"].alias("steps")).groupBy("steps").agg(F.count("*").alias("orders"))
    # How many of the pattern's statuses have been met so far; the next one to meet follows them.
    wanted = F.array(*map(F.lit, pattern))
    met = F.aggregate("steps", F.lit(0), lambda n, step: n + F.coalesce(F.get(wanted, n) == step, F.lit(False)).cast("int"))
    return paths.select(F.array_join("steps", " > ").alias("path"), "orders", (met == len(pattern)).alias("matches"))


# DuckDB statements of what the history jobs return.
STATUS_PATHS_SQL = """
WITH v AS (
    SELECT DISTINCT external_id, id, updated_at, CASE
        WHEN status IN ('created', 'paid', 'prod_started', 'shipped', 'delivered', 'cancelled') THEN status
        ELSE '?' END AS status
    FROM (SELECT DISTINCT * FROM order_versions)
),
p AS (SELECT *, lag(status) OVER (PARTITION BY external_id ORDER BY updated_at, id) AS before FROM v),
o AS (
    SELECT external_id, string_agg(status, ' > ' ORDER BY updated_at, id) AS path
    FROM p WHERE before IS DISTINCT FROM status GROUP BY external_id
)
SELECT path, COUNT(*) AS orders, path LIKE '%paid%cancelled%' AS matches FROM o GROUP BY path
"""

DEDUP_RULE_DISAGREEMENTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_versions),
k AS (
    SELECT external_id, id, status, row_number() OVER (
        PARTITION BY external_id
        ORDER BY delivered_at IS NULL, COALESCE(delivered_at, updated_at) DESC NULLS LAST, id) AS rn
    FROM v
),
l AS (
    SELECT external_id, id, status, row_number() OVER (
        PARTITION BY external_id ORDER BY updated_at DESC NULLS LAST, id) AS rn
    FROM v
)
SELECT k.external_id, k.id AS kept_id, l.id AS latest_id, k.status AS kept_status,
       l.status AS latest_status
FROM k JOIN l ON l.external_id = k.external_id AND l.rn = 1
WHERE k.rn = 1 AND k.id <> l.id
"""

STATUS_REGRESSIONS_SQL = """
WITH v AS (SELECT DISTINCT external_id, id, updated_at, status FROM order_versions),
p AS (
    SELECT external_id, id, updated_at, status,
           lag(id) OVER w AS from_id, lag(status) OVER w AS from_status
    FROM v WINDOW w AS (PARTITION BY external_id ORDER BY updated_at NULLS FIRST, id)
),
r AS (
    SELECT * FROM (VALUES ('created', 1), ('paid', 2), ('prod_started', 3), ('shipped', 4), ('delivered', 5))
        AS t(status, pos)
)
SELECT p.external_id, p.from_id, p.from_status, p.id AS to_id, p.status AS to_status,
       p.updated_at AS to_updated_at
FROM p JOIN r a ON a.status = p.from_status JOIN r b ON b.status = p.status
WHERE b.pos < a.pos
"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT external_id, id, updated_at, status FROM order_versions),
p AS (
    SELECT status AS from_status,
           lead(status) OVER (PARTITION BY external_id ORDER BY updated_at NULLS FIRST, id) AS to_status,
           lead(id) OVER (PARTITION BY external_id ORDER BY updated_at NULLS FIRST, id) AS next_id
    FROM v
)
SELECT from_status, to_status, COUNT(*) AS transitions FROM p
WHERE next_id IS NOT NULL GROUP BY from_status, to_status
"""

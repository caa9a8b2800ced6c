"""Data-quality checks, the pass/fail gate and table profiles.

The four report checks read the export; the profiles read the stored
tables. Every check is a filter or a hash aggregate, so none of them moves a
whole group into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions.columns import ts_literal
from ledgerline.operators.export import DEDUP_ORDERS_SQL, ORDER_LINES_SQL
from ledgerline.schemas import STATUSES

# Names of the four report checks, in report order.
CHECKS = ["qty_le_0", "margin_lt_0", "missing_refs", "duplicate_external_ids"]


class QualityGateFailed(RuntimeError):
    """Raised by :func:`enforce_gate` when the checks found issues."""


def qty_le_0(lines: DataFrame) -> DataFrame:
    """Export lines with a zero or negative quantity; NULL passes."""
    return lines.where(F.col("qty") <= 0).select("order_id", "external_id", "sku", "qty", "status")


def margin_lt_0(lines: DataFrame) -> DataFrame:
    """Export lines sold below cost; zero and NULL margins pass."""
    return lines.where(F.col("margin") < 0).select(
        "order_id", "external_id", "sku", "revenue", "cost", "margin", "status"
    )


def missing_refs(lines: DataFrame) -> DataFrame:
    """Export lines with no seller, or a NULL or exactly empty channel (no trimming)."""
    cond = F.col("seller").isNull() | F.col("channel").isNull() | (F.col("channel") == "")
    return lines.where(cond).select("order_id", "external_id", "seller", "channel", "status")


def duplicate_external_ids(lines: DataFrame) -> DataFrame:
    """Business order keys on more than one export row, with the row count."""
    return (
        lines.groupBy("external_id")
        .agg(F.count("*").alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def run_checks(lines: DataFrame) -> dict[str, DataFrame]:
    """The four report checks over the export, by name."""
    return {
        "qty_le_0": qty_le_0(lines),
        "margin_lt_0": margin_lt_0(lines),
        "missing_refs": missing_refs(lines),
        "duplicate_external_ids": duplicate_external_ids(lines),
    }


def gate_from_counts(spark, counts: Mapping[str, int]) -> DataFrame:
    """Gate table from already known check counts (e.g. rows written by a report)."""
    rows = [(name, int(counts[name])) for name in CHECKS]
    rows.append(("total_issues", sum(n for _, n in rows)))
    df = spark.createDataFrame(rows, "check string, issues bigint")
    return df.withColumn("passed", F.col("issues") == 0)


def quality_gate(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Issue count of each check, their total, and passed = (issues = 0) per row.

    Each count is a global aggregate of its check; a line found by two checks
    counts twice.
    """
    per_check = None
    for name in CHECKS:
        row = checks[name].agg(F.count("*").alias("issues")).select(
            F.lit(name).alias("check"), "issues"
        )
        per_check = row if per_check is None else per_check.unionByName(row)
    total = per_check.agg(F.sum("issues").cast("bigint").alias("issues")).select(
        F.lit("total_issues").alias("check"), "issues"
    )
    return per_check.unionByName(total).withColumn("passed", F.col("issues") == 0)


def gate_from_lines(lines: DataFrame) -> DataFrame:
    """The gate table straight from the export in one pass.

    One hash aggregate per business key gives the key's row count (for the
    duplicate check) and its rows failing each row check; a global aggregate
    then adds them up. Counts equal those of :func:`quality_gate`.
    """
    missing = F.col("seller").isNull() | F.col("channel").isNull() | (F.col("channel") == "")
    per_key = lines.groupBy("external_id").agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("qty") <= 0).alias("_qty"),
        F.count_if(F.col("margin") < 0).alias("_margin"),
        F.count_if(missing).alias("_missing"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("qty_le_0"),
        F.coalesce(F.sum("_margin"), F.lit(0)).cast("bigint").alias("margin_lt_0"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing_refs"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("duplicate_external_ids"),
    )
    checks = [*CHECKS, "total_issues"]
    total = sum((F.col(c) for c in CHECKS), F.lit(0).cast("bigint"))
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("check"), (F.col(c) if c in CHECKS else total).alias("issues"))
            for c in checks
        ]
    )
    return totals.select(F.inline(rows)).withColumn("passed", F.col("issues") == 0)


def enforce_gate(total_issues: int) -> None:
    """Fail the run when the checks found any issue."""
    if total_issues > 0:
        raise QualityGateFailed(f"data-quality checks found {total_issues} issue rows")


def duplicate_external_ids_raw(versions: DataFrame) -> DataFrame:
    """Keys on more than one stored version row, with row and distinct-id counts."""
    return (
        versions.groupBy("external_id")
        .agg(F.count("*").alias("cnt"), F.countDistinct("id").alias("versions"))
        .where(F.col("cnt") > 1)
    )


def orphan_items(items: DataFrame, versions: DataFrame) -> DataFrame:
    """Order lines whose order_id matches no stored version id (anti join)."""
    ids = versions.select(F.col("id").alias("order_id")).distinct()
    return items.join(ids, "order_id", "left_anti")


def unknown_seller_orders(versions: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct versions naming a non-NULL seller id that is not in the seller table."""
    known = sellers.select(F.col("id").alias("seller_id")).distinct()
    return (
        versions.where(F.col("seller_id").isNotNull())
        .select("id", "external_id", "seller_id")
        .distinct()
        .join(known, "seller_id", "left_anti")
        .select("id", "external_id", "seller_id")
    )


def repeated_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and extra copies per table (NULL equal to NULL)."""
    out = None
    for name, df in tables.items():
        counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        row = counted.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count("*").cast("bigint").alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def future_dated_orders(versions: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct versions with an order, update or delivery time after ``as_of``."""
    t = ts_literal(as_of)
    flags = {
        "future_date": F.coalesce(F.col("date") > t, F.lit(False)),
        "future_update": F.coalesce(F.col("updated_at") > t, F.lit(False)),
        "future_delivery": F.coalesce(F.col("delivered_at") > t, F.lit(False)),
    }
    return (
        versions.select("id", "external_id", "date", "updated_at", "delivered_at")
        .withColumns(flags)
        .where(F.col("future_date") | F.col("future_update") | F.col("future_delivery"))
        .distinct()
    )


def timestamp_order_violations(versions: DataFrame) -> DataFrame:
    """One row per distinct version and violated time rule, in a single pass."""
    rules = F.array(
        F.when(F.col("updated_at") < F.col("date"), F.lit("updated_before_date")),
        F.when(F.col("delivered_at") < F.col("date"), F.lit("delivered_before_date")),
        F.when(
            F.col("delivered_at").isNotNull()
            & ~F.coalesce(F.col("status") == "delivered", F.lit(False)),
            F.lit("delivered_without_status"),
        ),
    )
    return (
        versions.select("id", "external_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
        .distinct()
    )


def status_domain_check(versions: DataFrame, statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Each raw status value with its row count, whether it is known, and its likely meaning."""
    cleaned = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    known = F.col("status").isin(list(statuses))
    canonical = F.when(known, F.col("status")).when(cleaned.isin(list(statuses)), cleaned)
    return (
        versions.groupBy("status")
        .agg(F.count("*").alias("rows"))
        .select(
            "status",
            "rows",
            F.coalesce(known, F.lit(False)).alias("known"),
            canonical.alias("canonical"),
        )
    )


def channel_variants(versions: DataFrame) -> DataFrame:
    """Each raw channel value with its row count and the channel it stands for."""
    cleaned = F.lower(F.regexp_replace(F.col("channel"), r"^[ \t]+|[ \t]+$", ""))
    return (
        versions.groupBy("channel")
        .agg(F.count("*").alias("rows"))
        .withColumn("canonical", F.when(cleaned != "", cleaned))
    )


def version_counts(versions: DataFrame) -> DataFrame:
    """How many business orders have 1, 2, ... distinct version ids."""
    per_order = versions.groupBy("external_id").agg(F.countDistinct("id").alias("versions"))
    return per_order.groupBy("versions").agg(F.count("*").alias("orders"))


def schema_contract(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]],
    primary_keys: Mapping[str, str],
) -> DataFrame:
    """Violations of not-null and primary-key rules, one row per rule, zeros included.

    Not-null counts are one aggregate per table; a primary-key violation is
    a key value that occurs on more than one row.
    """
    out = None
    for table, df in tables.items():
        cols = list(required.get(table, []))
        if cols:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
            stacked = counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.lit("not_null").alias("rule"),
                                F.col(c).cast("bigint").alias("violations"),
                            )
                            for c in cols
                        ]
                    )
                )
            )
            out = stacked if out is None else out.unionByName(stacked)
        pk = primary_keys.get(table)
        if pk:
            dup = (
                df.where(F.col(pk).isNotNull())
                .groupBy(pk)
                .agg(F.count("*").alias("_n"))
                .where(F.col("_n") > 1)
                .agg(F.count("*").cast("bigint").alias("violations"))
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(pk).alias("column_name"),
                    F.lit("primary_key").alias("rule"),
                    "violations",
                )
            )
            out = dup if out is None else out.unionByName(dup)
    return out


# Declared rules of the three stored tables.
REQUIRED_COLUMNS = {
    "sellers": ["id", "name"],
    "order_versions": ["id", "external_id", "date", "channel", "status", "updated_at"],
    "order_items": ["order_id", "sku", "qty", "revenue", "cost"],
}
PRIMARY_KEYS = {"sellers": "id", "order_versions": "id"}


def contract_violations(contract: DataFrame) -> int:
    """Total violations of a schema-contract table (a small aggregate returned to the driver)."""
    return int(contract.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0])


def enforce_contract(contract: DataFrame) -> None:
    """Abort a load when any declared rule is violated."""
    n = contract_violations(contract)
    if n > 0:
        raise ValueError(f"schema contract violated by {n} rows or keys")


# Statuses after which an order is still expected to move on.
OPEN_STATUSES = ["created", "paid", "prod_started", "shipped"]


def stalled_orders(kept: DataFrame, as_of: datetime | str = DEFAULT_AS_OF, stale_days: int = 14) -> DataFrame:
    """Kept versions still open (created, paid, in production or shipped) with no update for a while.

    A version is stalled when its status is one of :data:`OPEN_STATUSES`
    exactly and its updated_at lies ``stale_days`` x 24 hours or more before
    ``as_of``. days_since_update is the gap in days (fractional).
    """
    t = ts_literal(as_of)
    gap_days = F.timestamp_diff("SECOND", F.col("updated_at"), t) / F.lit(86400.0)
    return (
        kept.where(F.col("status").isin(OPEN_STATUSES))
        .withColumn("days_since_update", gap_days)
        .where(F.col("days_since_update") >= F.lit(float(stale_days)))
        .select(
            F.col("id").alias("order_id"), "external_id", "channel", "status", "updated_at", "days_since_update"
        )
    )


# DuckDB statements of what the check and profile jobs return (as_of 2025-01-01, days 90).
QTY_LE_0_SQL = f"""
SELECT order_id, external_id, sku, qty, status FROM ({ORDER_LINES_SQL}) WHERE qty <= 0
"""

MARGIN_LT_0_SQL = f"""
SELECT order_id, external_id, sku, revenue, cost, margin, status
FROM ({ORDER_LINES_SQL}) WHERE margin < 0
"""

MISSING_REFS_SQL = f"""
SELECT order_id, external_id, seller, channel, status
FROM ({ORDER_LINES_SQL}) WHERE seller IS NULL OR channel IS NULL OR channel = ''
"""

DUPLICATE_EXTERNAL_IDS_SQL = f"""
SELECT external_id, COUNT(*) AS cnt FROM ({ORDER_LINES_SQL}) GROUP BY external_id HAVING COUNT(*) > 1
"""

QUALITY_GATE_SQL = f"""
WITH c AS (
    SELECT 'qty_le_0' AS "check", (SELECT COUNT(*) FROM ({QTY_LE_0_SQL})) AS issues
    UNION ALL SELECT 'margin_lt_0', (SELECT COUNT(*) FROM ({MARGIN_LT_0_SQL}))
    UNION ALL SELECT 'missing_refs', (SELECT COUNT(*) FROM ({MISSING_REFS_SQL}))
    UNION ALL SELECT 'duplicate_external_ids', (SELECT COUNT(*) FROM ({DUPLICATE_EXTERNAL_IDS_SQL}))
)
SELECT "check", issues, issues = 0 AS passed FROM c
UNION ALL SELECT 'total_issues', SUM(issues), SUM(issues) = 0 FROM c
"""

DUPLICATE_EXTERNAL_IDS_RAW_SQL = """
SELECT external_id, COUNT(*) AS cnt, COUNT(DISTINCT id) AS versions
FROM order_versions GROUP BY external_id HAVING COUNT(*) > 1
"""

ORPHAN_ITEMS_SQL = """
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_versions v WHERE v.id = i.order_id)
"""

UNKNOWN_SELLER_ORDERS_SQL = """
SELECT DISTINCT id, external_id, seller_id FROM order_versions v
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.id = v.seller_id)
"""

REPEATED_ROWS_SQL = """
WITH c AS (
    SELECT 'sellers' AS table_name, (SELECT COUNT(*) FROM sellers) AS rows,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows
    UNION ALL
    SELECT 'order_versions', (SELECT COUNT(*) FROM order_versions),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_versions))
    UNION ALL
    SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS extra_copies FROM c
"""

SCHEMA_CONTRACT_SQL = """
SELECT 'sellers' AS table_name, 'id' AS column_name, 'not_null' AS rule,
       COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM sellers
UNION ALL SELECT 'sellers', 'name', 'not_null', COUNT(*) FILTER (WHERE name IS NULL) FROM sellers
UNION ALL SELECT 'order_versions', 'id', 'not_null', COUNT(*) FILTER (WHERE id IS NULL) FROM order_versions
UNION ALL SELECT 'order_versions', 'external_id', 'not_null',
    COUNT(*) FILTER (WHERE external_id IS NULL) FROM order_versions
UNION ALL SELECT 'order_versions', 'date', 'not_null', COUNT(*) FILTER (WHERE date IS NULL) FROM order_versions
UNION ALL SELECT 'order_versions', 'channel', 'not_null',
    COUNT(*) FILTER (WHERE channel IS NULL) FROM order_versions
UNION ALL SELECT 'order_versions', 'status', 'not_null',
    COUNT(*) FILTER (WHERE status IS NULL) FROM order_versions
UNION ALL SELECT 'order_versions', 'updated_at', 'not_null',
    COUNT(*) FILTER (WHERE updated_at IS NULL) FROM order_versions
UNION ALL SELECT 'order_items', 'order_id', 'not_null',
    COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'sku', 'not_null', COUNT(*) FILTER (WHERE sku IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'qty', 'not_null', COUNT(*) FILTER (WHERE qty IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'revenue', 'not_null',
    COUNT(*) FILTER (WHERE revenue IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'cost', 'not_null', COUNT(*) FILTER (WHERE cost IS NULL) FROM order_items
UNION ALL SELECT 'sellers', 'id', 'primary_key',
    (SELECT COUNT(*) FROM (SELECT id FROM sellers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
UNION ALL SELECT 'order_versions', 'id', 'primary_key',
    (SELECT COUNT(*) FROM (SELECT id FROM order_versions WHERE id IS NOT NULL
                           GROUP BY id HAVING COUNT(*) > 1))
"""

FUTURE_DATED_ORDERS_SQL = """
SELECT DISTINCT id, external_id, date, updated_at, delivered_at,
       COALESCE(date > TIMESTAMP '2025-01-01', false) AS future_date,
       COALESCE(updated_at > TIMESTAMP '2025-01-01', false) AS future_update,
       COALESCE(delivered_at > TIMESTAMP '2025-01-01', false) AS future_delivery
FROM order_versions
WHERE date > TIMESTAMP '2025-01-01' OR updated_at > TIMESTAMP '2025-01-01'
   OR delivered_at > TIMESTAMP '2025-01-01'
"""

TIMESTAMP_ORDER_VIOLATIONS_SQL = """
SELECT DISTINCT id, external_id, 'updated_before_date' AS rule FROM order_versions WHERE updated_at < date
UNION
SELECT DISTINCT id, external_id, 'delivered_before_date' FROM order_versions WHERE delivered_at < date
UNION
SELECT DISTINCT id, external_id, 'delivered_without_status' FROM order_versions
WHERE delivered_at IS NOT NULL AND (status IS NULL OR status <> 'delivered')
"""

STATUS_DOMAIN_CHECK_SQL = """
SELECT status, COUNT(*) AS rows,
       COALESCE(status IN ('created', 'paid', 'prod_started', 'shipped', 'delivered', 'cancelled'), false)
           AS known,
       CASE
           WHEN status IN ('created', 'paid', 'prod_started', 'shipped', 'delivered', 'cancelled') THEN status
           WHEN lower(trim(status, ' ' || chr(9) || chr(10) || chr(13)))
                IN ('created', 'paid', 'prod_started', 'shipped', 'delivered', 'cancelled')
               THEN lower(trim(status, ' ' || chr(9) || chr(10) || chr(13)))
       END AS canonical
FROM order_versions GROUP BY status
"""

CHANNEL_VARIANTS_SQL = """
SELECT channel, COUNT(*) AS rows, NULLIF(lower(trim(channel, ' ' || chr(9))), '') AS canonical
FROM order_versions GROUP BY channel
"""

VERSION_COUNTS_SQL = """
SELECT versions, COUNT(*) AS orders
FROM (SELECT external_id, COUNT(DISTINCT id) AS versions FROM order_versions GROUP BY external_id)
GROUP BY versions
"""

ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT id AS order_id, external_id, status FROM ({DEDUP_ORDERS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = d.id)
"""

STALLED_ORDERS_SQL = f"""
SELECT id AS order_id, external_id, channel, status, updated_at,
       epoch(TIMESTAMP '2025-01-01 00:00:00' - updated_at) / 86400.0 AS days_since_update
FROM ({DEDUP_ORDERS_SQL})
WHERE status IN ('created', 'paid', 'prod_started', 'shipped')
  AND epoch(TIMESTAMP '2025-01-01 00:00:00' - updated_at) / 86400.0 >= 14
"""

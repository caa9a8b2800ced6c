"""Streams of order lines and versions over several runs and micro-batches, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerline import schemas
from ledgerline.streaming import jobs


def _land(spark, path, schema, rows):
    """Land one file; fields that a row doesn't name are NULL."""
    table = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    table.coalesce(1).write.mode("append").parquet(path)


def _line(order_id, sku, revenue=2):
    return {"order_id": order_id, "sku": sku, "qty": 1, "revenue": Decimal(revenue), "cost": Decimal(1)}


def test_lines_and_versions_meet_once_in_any_order(spark, scratch):
    lines, versions, checkpoint = f"{scratch}/lines", f"{scratch}/versions", f"{scratch}/checkpoint"
    runs = [
        # Line 9 has no version; version 2 comes a run after its line, the line of version 3 a run after it.
        ([[_line(1, "a"), _line(9, "x")], [_line(2, "b"), _line(1, "a")]], [[{"id": 1}], [{"id": 3}]]),
        ([[_line(3, "c")]], [[{"id": 2}, {"id": 2}], [{"id": 4}]]),
        ([[_line(1, "d")], [_line(4, "e")]], []),
    ]
    for landed_lines, landed_versions in runs:
        for rows in landed_lines:
            _land(spark, lines, schemas.ORDER_ITEMS, rows)
        for rows in landed_versions:
            _land(spark, versions, schemas.ORDER_VERSIONS, [{"external_id": f"o{r['id']}", **r} for r in rows])
        got = jobs.stream_items_enrich(spark, lines, versions, f"{scratch}/target", checkpoint, batch_bytes=1)
    pairs = sorted((r.order_id, r.external_id, r.sku) for r in got.collect())
    assert pairs == [(1, "o1", "a"), (1, "o1", "a"), (1, "o1", "d"), (2, "o2", "b"), (2, "o2", "b"), (3, "o3", "c"), (4, "o4", "e")]
    # Rows that wait for the other side lie in logs, not in the state that executors hold in memory.
    assert not os.path.exists(f"{checkpoint}/state")


def test_summary_takes_off_superseded_versions(spark, scratch):
    day = dt.datetime(2024, 12, 1)

    def version(key, order, seller, **times):
        return {"id": key, "external_id": order, "date": day, "channel": "web", "seller_id": seller, **times}

    items = spark.createDataFrame([tuple(_line(k, "a", 10 * k).values()) for k in range(1, 7)], schemas.ORDER_ITEMS)
    sellers = spark.createDataFrame([(1, "one"), (2, "two")], schemas.SELLERS)
    runs = [
        # Versions 1 and 2 have no times at all; the lower id is the better one.
        [[version(2, "p", 1), version(1, "p", 1)], [version(3, "q", 1, updated_at=day)]],
        # Order q moves to another seller, then a late version that is no better arrives, and version 3 again.
        [[version(4, "q", 2, updated_at=day, delivered_at=day)], [version(5, "q", 1, updated_at=day + dt.timedelta(9))], [version(3, "q", 1, updated_at=day)]],
        [[version(6, "p", 2, updated_at=day)]],
    ]
    expected = [{"one": (40, 2)}, {"one": (10, 1), "two": (40, 1)}, {"two": (100, 2)}]
    for landed, sums in zip(runs, expected):
        for rows in landed:
            _land(spark, f"{scratch}/landing", schemas.ORDER_VERSIONS, rows)
        got = jobs.stream_sales_summary(spark, f"{scratch}/landing", items, sellers, f"{scratch}/target", f"{scratch}/checkpoint", batch_bytes=1)
        assert {r.seller: (r.revenue_sum, r.orders_count) for r in got.collect()} == sums

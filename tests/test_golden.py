"""Hand-computed small fixture: export, summary, channel margin, funnel, checks and gate.

The rows are made up for the test; each one pins one rule of the export
(inclusive cutoff, filter before dedup, delivered-first ranking, unknown
seller, future order, orphan line).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.operators import export, quality, sales

AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0)
DAYS = 30


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def fixture(spark):
    sellers = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], schemas.SELLERS)
    v = [
        (1, "A", "2024-03-05T10:00:00", "site", 1, "delivered", "2024-03-06T10:00:00", "2024-03-10T10:00:00"),
        (2, "A", "2024-03-04T10:00:00", "site", 1, "delivered", "2024-03-05T10:00:00", "2024-03-12T10:00:00"),
        (3, "A", "2024-03-06T10:00:00", "ozon", 2, "cancelled", "2024-03-20T10:00:00", None),
        (4, "B", "2024-03-07T10:00:00", "ozon", 2, "paid", "2024-03-08T10:00:00", None),
        (5, "B", "2024-03-07T11:00:00", "ozon", 2, "shipped", "2024-03-09T10:00:00", None),
        (6, "C", "2024-03-01T11:59:59", "site", 1, "delivered", "2024-03-02T10:00:00", "2024-03-15T10:00:00"),
        (7, "C", "2024-03-01T12:00:00", "b24", 2, "created", "2024-03-02T10:00:00", None),
        (8, "D", "2024-03-10T10:00:00", "site", 99, "shipped", "2024-03-11T10:00:00", None),
        (9, "E", "2024-04-02T10:00:00", "ozon", 1, "prod_started", "2024-04-03T10:00:00", None),
        (10, "F", "2024-01-10T10:00:00", "site", 1, "cancelled", "2024-01-11T10:00:00", None),
        (11, "G", "2024-01-12T10:00:00", "b24", 2, "shipped", "2024-01-13T10:00:00", None),
    ]
    versions = spark.createDataFrame(
        [(i, e, ts(d), c, s, st, ts(u), ts(dl)) for i, e, d, c, s, st, u, dl in v], schemas.ORDER_VERSIONS
    )
    it = [
        (1, "TB-1000", 1, "500.00", "100.00"),
        (2, "TB-1001", 2, "300.00", "200.00"),
        (2, "CH-1002", 1, "80.00", "100.00"),
        (5, "ST-1003", 0, "0.00", "0.00"),
        (8, "WD-1004", 1, "150.00", "100.00"),
        (9, "DR-1005", -1, "-130.00", "-100.00"),
        (77, "SH-1006", 1, "10.00", "5.00"),
    ]
    items = spark.createDataFrame(
        [(o, s, q, Decimal(r), Decimal(c)) for o, s, q, r, c in it], schemas.ORDER_ITEMS
    )
    return versions, items, sellers


def test_export(fixture):
    versions, items, sellers = fixture
    lines = export.sort_export(export.order_lines(versions, items, sellers, DAYS, AS_OF))
    got = [(r.order_id, r.external_id, r.channel, r.seller, r.sku, r.margin) for r in lines.collect()]
    assert got == [
        (7, "C", "b24", "Beta", None, None),
        (2, "A", "site", "Alpha", "CH-1002", Decimal("-20.00")),
        (2, "A", "site", "Alpha", "TB-1001", Decimal("100.00")),
        (5, "B", "ozon", "Beta", "ST-1003", Decimal("0.00")),
        (8, "D", "site", None, "WD-1004", Decimal("50.00")),
        (9, "E", "ozon", "Alpha", "DR-1005", Decimal("-30.00")),
    ]


def test_summary_and_margin(fixture):
    versions, items, sellers = fixture
    lines = export.order_lines(versions, items, sellers, DAYS, AS_OF)
    summary = [tuple(r) for r in sales.sort_summary(sales.sales_summary(lines)).collect()]
    d = Decimal
    assert summary == [
        ("b24", "Beta", d("0.00"), d("0.00"), d("0.00"), 0, 1),
        ("ozon", "Alpha", d("-130.00"), d("-100.00"), d("-30.00"), 1, 1),
        ("ozon", "Beta", d("0.00"), d("0.00"), d("0.00"), 1, 1),
        ("site", "Alpha", d("380.00"), d("300.00"), d("80.00"), 2, 1),
    ]
    margins = [tuple(r) for r in sales.rank_channels(sales.margin_by_channel(lines)).collect()]
    assert margins == [("site", d("130.00")), ("b24", d("0.00")), ("ozon", d("-30.00"))]


def test_checks_and_gate(fixture):
    versions, items, sellers = fixture
    lines = export.order_lines(versions, items, sellers, DAYS, AS_OF)
    checks = quality.run_checks(lines)
    assert sorted(r.order_id for r in checks["qty_le_0"].collect()) == [5, 9]
    assert sorted(r.order_id for r in checks["margin_lt_0"].collect()) == [2, 9]
    assert [r.order_id for r in checks["missing_refs"].collect()] == [8]
    assert [tuple(r) for r in checks["duplicate_external_ids"].collect()] == [("A", 2)]
    gate = {r.check: (r.issues, r.passed) for r in quality.quality_gate(checks).collect()}
    assert gate["total_issues"] == (6, False)
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce_gate(gate["total_issues"][0])


def test_ranking_ties_go_to_lowest_id(spark):
    # Made-up versions with equal delivery or update times.
    t = dt.datetime(2024, 12, 1)
    rows = [
        (5, "K", t, "site", 1, "delivered", t, t),
        (3, "K", t, "site", 1, "delivered", t, t),
        (4, "K", t, "site", 1, "delivered", dt.datetime(2024, 12, 2), t),
        (9, "L", t, "site", 1, "paid", t, None),
        (8, "L", t, "site", 1, "paid", t, None),
    ]
    df = spark.createDataFrame(rows, schemas.ORDER_VERSIONS)
    kept = {r.external_id: r.id for r in export.dedup_orders(df).collect()}
    assert kept == {"K": 3, "L": 8}
    again = {r.external_id: r.id for r in export.dedup_orders(export.dedup_orders(df)).collect()}
    assert again == kept


def test_negative_days_rejected(fixture):
    versions, items, sellers = fixture
    with pytest.raises(ValueError):
        export.order_lines(versions, items, sellers, -1, AS_OF)


def test_gate_from_lines_equals_gate_of_checks(fixture):
    versions, items, sellers = fixture
    lines = export.order_lines(versions, items, sellers, DAYS, AS_OF)
    a = sorted(map(tuple, quality.gate_from_lines(lines).collect()))
    b = sorted(map(tuple, quality.quality_gate(quality.run_checks(lines)).collect()))
    assert a == b


def test_transitions_of_a_key_cut_into_blocks(spark):
    from ledgerline.operators import history

    # One made-up order with many versions over several hours.
    t0 = dt.datetime(2024, 1, 1)
    statuses = ["created", "paid", "prod_started", "shipped", "delivered"]
    rows = [(i, "HOT", t0, "site", 1, statuses[i % 5], t0 + dt.timedelta(minutes=i), None) for i in range(1, 401)]
    rows += [(1000 + i, f"K{i}", t0, "site", 1, "paid", t0 + dt.timedelta(hours=i), None) for i in range(50)]
    df = spark.createDataFrame(rows, schemas.ORDER_VERSIONS)
    got = {(r.from_status, r.to_status): r.transitions for r in history.status_transitions(df).collect()}
    expected = {}
    for a, b in zip(rows[:399], rows[1:400]):
        expected[(a[5], b[5])] = expected.get((a[5], b[5]), 0) + 1
    assert got == expected


def test_seller_history_of_an_id_cut_into_blocks(spark):
    from ledgerline.operators import sellers as sellers_ops

    # Made-up fed seller rows: one id renamed back and forth many times, a few quiet ids.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("f%03d" % i, t0 + dt.timedelta(hours=i), 2, 7, ["Oak", "Oak", "Pine"][i % 3]) for i in range(300)]
    rows += [("g%03d" % i, t0 + dt.timedelta(hours=i), 2, 100 + i, "Solo") for i in range(20)]
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no long, id long, name string")
    got = sorted(tuple(r) for r in sellers_ops.seller_history(df).where("id = 7").collect())
    expected = []
    prev = None
    for f, t, n, i, name in rows[:300]:
        if name != prev:
            expected.append([7, name, t, None])
            prev = name
    for a, b in zip(expected, expected[1:]):
        a[3] = b[2]
    expected = sorted((i, name, start, end, end is None) for i, name, start, end in expected)
    assert got == expected
    assert sellers_ops.seller_history(df).where("id >= 100").count() == 20


def test_reconciliation_gap_is_the_sellerless_lines(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline.plans import batch

    lines = batch.order_lines(spark, sf001)
    gap = {r.channel: r.unmatched_margin for r in batch.margin_reconciliation(spark, sf001).collect()}
    sellerless = {
        r.channel: r.m
        for r in lines.where(F.col("channel").isNotNull() & F.col("seller").isNull())
        .groupBy("channel")
        .agg(F.sum("margin").alias("m"))
        .collect()
    }
    for channel, value in gap.items():
        assert value == (sellerless.get(channel) or Decimal("0.00"))

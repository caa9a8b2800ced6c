"""Approximate jobs within their stated error bounds; the sample is repeatable."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ledgerline.plans import batch


def test_heavy_skus(spark, sf001):
    got = {r.sku: r.approx_lines for r in batch.approx_top_skus(spark, sf001).collect()}
    skus = pq.read_table(f"{sf001}/order_items.parquet", columns=["sku"]).column("sku").to_pylist()
    counts = {}
    for s in skus:
        counts[s] = counts.get(s, 0) + 1
    must = {s for s, n in counts.items() if n >= 0.01 * len(skus)}
    may = {s for s, n in counts.items() if n >= 0.009 * len(skus)}
    assert must <= set(got) <= may
    for s, v in got.items():
        assert abs(v - counts[s]) <= 0.02 * counts[s]


def test_export_join_keeps_versions_without_lines(spark, sf001):
    lines = batch.order_lines(spark, sf001)
    bare = lines.where(F.col("sku").isNull()).count()
    assert bare == batch.orders_without_items(spark, sf001).count()

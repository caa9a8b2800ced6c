"""Sets of SKUs bought together, against all intersections of baskets."""

from __future__ import annotations

import math
import random
from collections import Counter

from ledgerline.operators import export
from ledgerline.plans import batch
from ledgerline.sources import tables


def _expected(baskets, min_orders):
    """A closed set is what some of the baskets have in common."""
    baskets = [frozenset(b) for b in baskets if b]
    closed = set(baskets)
    fresh = set(baskets)
    while fresh:
        fresh = {a & b for a in fresh for b in baskets} - closed
        closed |= fresh
    single, n = Counter(sku for b in baskets for sku in b), len(baskets)
    out = {}
    for skus in closed:
        orders = sum(skus <= b for b in baskets)
        if len(skus) >= 3 and orders >= min_orders:
            out[tuple(sorted(skus))] = (orders, orders / n, orders / n / math.prod(single[s] / n for s in skus))
    return out


def _check(df, expected):
    got = {tuple(r.skus): r[1:] for r in df.collect()}
    assert got.keys() == expected.keys()
    for skus, values in expected.items():
        assert got[skus][0] == values[0]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[skus], values))


def test_sets_of_stored_orders(spark, sf0001):
    kept = {r.id: set() for r in export.dedup_orders(tables.order_versions(spark, sf0001)).collect()}
    for r in tables.order_items(spark, sf0001).collect():
        if r.order_id in kept:
            kept[r.order_id].add(r.sku)
    _check(batch.frequent_sku_sets(spark, sf0001), _expected(kept.values(), 2))

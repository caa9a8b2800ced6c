"""Periods of steady margin against a search over all ways to cut a series."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from ledgerline.operators import breaks
from ledgerline.plans import batch
from tests.helpers import duck

DAILY_SQL = """
WITH kept AS (
  SELECT * FROM order_versions
  QUALIFY row_number() OVER (PARTITION BY external_id
    ORDER BY (delivered_at IS NULL), COALESCE(delivered_at, updated_at) DESC, id) = 1
)
SELECT seller_id, CAST(date AS DATE) AS day, CAST(SUM(revenue - cost) AS DOUBLE) AS margin
FROM kept JOIN order_items ON order_id = id
WHERE seller_id IS NOT NULL AND date IS NOT NULL AND revenue IS NOT NULL AND cost IS NOT NULL
GROUP BY ALL ORDER BY ALL
"""


def _total(x, starts):
    parts = np.split(x, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * math.log(len(x)) * x.var() * (len(parts) - 1)


def _best(x, shortest):
    """All cuts tried, in the order that settles ties: fewest runs, then earliest cuts."""
    best, least = [0], _total(x, [0])
    for k in range(1, len(x) // shortest):
        for cuts in itertools.combinations(range(shortest, len(x)), k):
            starts = [0, *cuts]
            if min(np.diff([*starts, len(x)])) >= shortest and _total(x, starts) < least - 1e-9 * max(least, 1):
                best, least = starts, _total(x, starts)
    return best


def test_runs_equal_a_search_over_all_cuts():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 6, 13, 14, 15, 22, 28):
        for shortest in (3, 7):
            level = np.repeat(rng.integers(-4, 5, n // 5 + 1) * 10, 5)[:n]
            for x in (level + rng.integers(0, 3, n), level, np.full(n, 0.1)):
                if n // shortest <= 5:
                    assert breaks.steady_runs(x.astype(float), shortest) == _best(x.astype(float), shortest), (n, shortest, x)
    # Cuts after 7 and after 8 days are equally good.
    even = np.array([0.0] * 7 + [5.0] + [10.0] * 7)
    assert breaks.steady_runs(even) == [0, 7]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_runs_cover_each_sellers_days_once(spark, folder, request):
    path = request.getfixturevalue(folder)
    series = {}
    for seller, day, margin in duck(path, DAILY_SQL)[1]:
        series.setdefault(seller, []).append((day, margin))
    got = {}
    for r in batch.seller_margin_breaks(spark, path).orderBy("seller_id", "first_day").collect():
        got.setdefault(r.seller_id, []).append(r)
    assert got.keys() == series.keys()
    for seller, runs in got.items():
        days, at = series[seller], 0
        for r in runs:
            part = days[at : at + r.days]
            assert (part[0][0], part[-1][0]) == (r.first_day, r.last_day)
            assert r.avg_margin == pytest.approx(sum(m for _, m in part) / len(part), abs=1e-6)
            at += r.days
        assert at == len(days) and (len(runs) == 1 or min(r.days for r in runs) >= 7)

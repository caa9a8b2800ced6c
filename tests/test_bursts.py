"""Bursts of order updates: late, repeated and tied versions, over several runs of the stream."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline import schemas
from ledgerline.streaming import jobs

START = dt.datetime(1969, 12, 31, 23)


def _bursts(versions, gap):
    """Expected rows: each seller's times in order, cut where more than the gap lies between."""
    out = []
    for seller in {s for s, _ in versions.values() if s is not None}:
        times = sorted(t for s, t in versions.values() if s == seller)
        run = [times[0]]
        for t in times[1:]:
            if t - run[-1] > gap:
                out.append((seller, run[0], run[-1], len(run)))
                run = []
            run.append(t)
        out.append((seller, run[0], run[-1], len(run)))
    return sorted(out)


def test_bursts_do_not_depend_on_arrival(spark, scratch):
    rng = random.Random(8)
    # Made-up versions around gaps of exactly ten minutes and a microsecond more, before and after 1970.
    versions, at = {}, START
    for k in range(400):
        at += rng.choice([dt.timedelta(0), dt.timedelta(minutes=10), dt.timedelta(minutes=10, microseconds=1), dt.timedelta(seconds=90)])
        versions[k] = (rng.choice([1, 1, 1, 2, None]), at)
    ids = [*versions, *rng.sample(range(400), 50)]
    rng.shuffle(ids)
    rows = [(k, f"order {k}", None, None, versions[k][0], None, versions[k][1], None) for k in ids]
    names = "id external_id date channel seller_id status updated_at delivered_at".split()
    for part in (rows[:150], rows[150:]):
        columns = [dict(zip(names, r)) for r in part]
        spark.createDataFrame([tuple(r[f.name] for f in schemas.ORDER_VERSIONS) for r in columns], schemas.ORDER_VERSIONS).write.mode("append").parquet(f"{scratch}/landing")
        got = jobs.stream_seller_bursts(spark, f"{scratch}/landing", f"{scratch}/target", f"{scratch}/checkpoint", batch_bytes=1)
    assert sorted(map(tuple, got.select("seller_id", "started_at", "ended_at", "versions").collect())) == _bursts(versions, dt.timedelta(minutes=10))

"""Feed loads, quarantine, upserts, seller refresh and history against plain Python versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import feeds
from ledgerline.sources import feed as feedparse
from tests.conftest import data_root
from tests.helpers import normalize
from tests.test_feed_parse import python_parse

FOLDERS = ["sf0.01", "odd"]


def _received(data_dir):
    return {r["file_name"]: r["received_at"] for r in pq.read_table(f"{data_dir}/feed_lines.parquet").to_pylist()}


def _lines(data_dir):
    return {(r["file_name"], r["line_no"]): r["line"] for r in pq.read_table(f"{data_dir}/feed_lines.parquet").to_pylist()}


def valid_rows(data_dir, kind):
    rec = _received(data_dir)
    return [(f, rec[f], n) + vals for f, n, vals, reason in python_parse(f"{data_dir}/feed_lines.parquet", kind)
            if reason is None]


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("kind", sorted(feedparse.KINDS))
def test_loads(spark, data_dir, kind):
    got = feeds.load_kind(spark, data_dir, kind)
    again = feeds.load_kind(spark, data_dir, kind)
    assert got.count() == again.count()
    assert normalize(map(tuple, got.collect())) == normalize(valid_rows(data_dir, kind))


def test_quarantine(spark, data_dir):
    lines = _lines(data_dir)
    expected = []
    for kind in feedparse.KINDS:
        for f, n, _, reason in python_parse(f"{data_dir}/feed_lines.parquet", kind):
            if reason is not None:
                expected.append((f, n, lines[(f, n)], reason))
    got = feeds.feed_quarantine(spark, data_dir)
    assert normalize(map(tuple, got.collect())) == normalize(expected)


def test_upsert_order_versions(spark, data_dir):
    stored = set(tuple(r.values()) for r in pq.read_table(f"{data_dir}/order_versions.parquet").to_pylist())
    best = {}

    def consider(row, rank):
        key = row[0]
        cand = ((row[6] is not None, row[6]),) + rank
        if key not in best or cand > best[key][0]:
            best[key] = (cand, row)

    for row in stored:
        consider(row, (0, None, "", -1))
    for r in valid_rows(data_dir, "orders"):
        f, rec, n = r[0], r[1], r[2]
        consider(r[3:], (1, rec, f, n))
    got = feeds.upsert_order_versions(spark, data_dir)
    expected = [v[1] for v in best.values()]
    assert normalize(map(tuple, got.collect())) == normalize(expected)


def test_upsert_order_items(spark, data_dir):
    stored = [tuple(r.values()) for r in pq.read_table(f"{data_dir}/order_items.parquet").to_pylist()]
    fed = valid_rows(data_dir, "order_items")
    latest = {}
    for f, rec, n, *vals in fed:
        key = vals[0]
        if key not in latest or (rec, f) > latest[key]:
            latest[key] = (rec, f)
    replaced = [tuple(vals) for f, rec, n, *vals in fed if latest[vals[0]] == (rec, f)]
    kept = [r for r in stored if r[0] not in latest]
    got = feeds.upsert_order_items(spark, data_dir)
    assert normalize(map(tuple, got.collect())) == normalize(kept + replaced)


def test_refresh_sellers(spark, data_dir):
    stored = set(tuple(r.values()) for r in pq.read_table(f"{data_dir}/sellers.parquet").to_pylist())
    fed = valid_rows(data_dir, "sellers")
    latest = {}
    for f, rec, n, sid, name in fed:
        if sid not in latest or (rec, f, n) > latest[sid][0]:
            latest[sid] = ((rec, f, n), name)
    expected = [r for r in stored if r[0] not in latest] + [(k, v[1]) for k, v in latest.items()]
    got = feeds.refresh_sellers(spark, data_dir)
    assert normalize(map(tuple, got.collect())) == normalize(expected)


def test_seller_history(spark, data_dir):
    fed = sorted(valid_rows(data_dir, "sellers"), key=lambda r: (r[3], r[1], r[0], r[2]))
    expected = []
    by_id = {}
    for f, rec, n, sid, name in fed:
        by_id.setdefault(sid, []).append((rec, name))
    for sid, rows in by_id.items():
        periods = []
        for rec, name in rows:
            if not periods or periods[-1][1] != name:
                periods.append([rec, name])
        for i, (start, name) in enumerate(periods):
            end = periods[i + 1][0] if i + 1 < len(periods) else None
            expected.append((sid, name, start, end, end is None))
    got = feeds.seller_history(spark, data_dir)
    assert normalize(map(tuple, got.collect())) == normalize(expected)


def test_file_summary(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/feed_lines.parquet").to_pylist()
    rec = {r["file_name"]: r["received_at"] for r in rows}
    expected = {f: [f, None, rec[f], f.endswith("_resend.csv"), 0, 0, 0, 0] for f in rec}
    for kind in feedparse.KINDS:
        for f, n, _, reason in python_parse(f"{data_dir}/feed_lines.parquet", kind):
            e = expected[f]
            e[1] = kind
            e[4] += 1
            e[5] += reason is None
            e[6] += reason == "field_count"
            e[7] += reason is not None and reason.startswith("null:")
    got = feeds.feed_file_summary(spark, data_dir)
    assert normalize(map(tuple, got.collect())) == normalize([tuple(v) for v in expected.values()])

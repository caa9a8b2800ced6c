"""Order activity and names at order time, against DuckDB and plain Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import activity, asof, history, sales
from ledgerline.plans import batch, feeds
from ledgerline.sources import storage, tables
from tests.helpers import assert_same, duck

START = dt.datetime(2024, 5, 1)


def _later(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_value_at_takes_the_last_change(spark):
    rng = random.Random(11)
    # One key holds most rows, and some changes fall on the time of a row. Keys and times are made up.
    rows = [(k, rng.choice([7, 7, 7, 1, 2, None]), rng.choice([None, *range(0, 4000, 7)])) for k in range(1500)]
    changes = {(key, t): rng.choice(["a", "b", None]) for key in (7, 1, 3) for t in rng.sample(range(0, 4000, 7), 40)}
    left = spark.createDataFrame([(k, key, _later(t), "own") for k, key, t in rows], "id int, owner bigint, at timestamp_ntz, since string")
    right = spark.createDataFrame([(key, _later(t), v) for (key, t), v in changes.items()], "owner bigint, since timestamp_ntz, name string")
    got = {r.id: r for r in asof.value_at(left, "owner", "at", right, "since", "name").collect()}
    assert len(got) == len(rows) and got[0].since == "own"
    for k, key, t in rows:
        before = [(at, v) for (other, at), v in changes.items() if other == key and t is not None and at <= t]
        assert got[k].name == ((max(before, key=lambda x: x[0])[1],) if before else None)
    assert asof.value_at(left.limit(0), "owner", "at", right, "since", "name").count() == 0
    assert asof.value_at(left, "owner", "at", right.limit(0), "since", "name").where("name is null").count() == len(rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_seller_name_at_order(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r.id, r.date, r.seller_id): r for r in batch.seller_name_at_order(spark, data_dir).collect()}
    versions = {(r.id, r.date, r.seller_id) for r in tables.order_versions(spark, data_dir).collect()}
    periods, stored = {}, {}
    for r in feeds.seller_history(spark, data_dir).collect():
        periods.setdefault(r.id, []).append(r)
    for r in tables.sellers(spark, data_dir).collect():
        if r.name is not None:
            stored[r.id] = min(stored.get(r.id, r.name), r.name)
    assert got.keys() == versions
    renamed = 0
    for (_, date, seller), r in got.items():
        held = [p for p in periods.get(seller, []) if date and p.valid_from <= date and (p.valid_to is None or date < p.valid_to)]
        name = None if date is None or seller is None else held[0].name if held else stored.get(seller)
        current = [p for p in periods.get(seller, []) if p.is_current]
        assert r.seller == name
        assert r.renamed == bool(name is not None and current and current[0].name != name)
        renamed += r.renamed
    assert renamed


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_activity_equals_its_statements(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(batch.time_to_delivery(spark, data_dir), data_dir, activity.TIME_TO_DELIVERY_SQL)
    assert_same(batch.open_orders_over_time(spark, data_dir), data_dir, activity.OPEN_ORDERS_OVER_TIME_SQL)
    assert_same(batch.status_paths(spark, data_dir), data_dir, history.STATUS_PATHS_SQL)
    assert_same(batch.margin_percentiles(spark, data_dir), data_dir, sales.MARGIN_PERCENTILES_SQL)
    columns, exact = duck(data_dir, activity.DISTINCT_ORDERS_BY_RANGE_SQL)
    df = batch.distinct_orders_by_range(spark, data_dir)
    got = {r[0]: r[1:] for r in df.collect()}
    assert df.columns == columns and len(got) == len(exact)
    for day, *counts in exact:
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(got[day], counts))


def test_stored_sketches_answer_any_range_and_take_new_days(spark, sf0001, scratch):
    batch.distinct_orders_by_range(spark, sf0001)
    stored = storage.latest(spark, batch.sketch_root(spark, sf0001))
    versions = tables.order_versions(spark, sf0001)
    (got,) = activity.distinct_orders_between(stored, "2024-03-05", "2024-06-20").first()
    exact = versions.where("updated_at >= '2024-03-05' and updated_at < '2024-06-21'").select("external_id").distinct().count()
    assert abs(got - exact) <= 0.05 * exact
    assert activity.distinct_orders_between(stored, "1999-01-01", "1999-02-01").first() == (0.0,)
    cut = F.col("updated_at") < F.lit("2024-06-01T12:00:00").cast("timestamp_ntz")
    old = storage.refresh(activity.daily_sketches(versions.where(cut)), f"{scratch}/old")
    merged = activity.merged_sketches(old, activity.daily_sketches(versions.where(~cut)))
    estimate = F.hll_sketch_estimate("sketch").alias("n")
    assert sorted(merged.select("day", estimate).collect()) == sorted(stored.select("day", estimate).collect())
    before = F.col("day") < "2024-06-01"
    assert sorted(merged.where(before).collect()) == sorted(old.where(before).collect())


def test_patterns_occur_in_order(spark):
    # Made-up histories, one letter for each status.
    names = {"c": "created", "p": "paid", "s": "shipped", "x": "cancelled", "?": "lost", "n": None}
    rows = [(key, k, _later(k), names[c]) for key, path in enumerate(["cpx", "cxp", "ppsspx", "n?c", "x", "pcxx"]) for k, c in enumerate(path)]
    versions = spark.createDataFrame(rows, "external_id int, id int, updated_at timestamp_ntz, status string")
    got = {tuple(r) for r in history.status_paths(versions.unionByName(versions)).collect()}
    assert got == {
        ("created > paid > cancelled", 1, True),
        ("created > cancelled > paid", 1, False),
        ("paid > shipped > paid > cancelled", 1, True),
        ("? > created", 1, False),
        ("cancelled", 1, False),
        ("paid > created > cancelled", 1, True),
    }
    assert history.status_paths(versions, ("paid", "paid")).where("matches").count() == 1

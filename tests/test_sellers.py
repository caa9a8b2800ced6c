"""Seller name collisions and identity groups against plain Python versions."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import batch
from tests.conftest import data_root
from tests.helpers import normalize


def name_key(name):
    return re.sub(r"\s+", " ", name.strip()).lower()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sellers(request):
    path = os.path.join(data_root(), request.param)
    return path, pq.read_table(f"{path}/sellers.parquet").to_pylist()


def test_name_collisions(spark, sellers):
    path, rows = sellers
    groups = {}
    for r in rows:
        if r["name"] is None or r["id"] is None:
            continue
        g = groups.setdefault(name_key(r["name"]), (set(), set()))
        g[0].add(r["id"])
        g[1].add(r["name"])
    expected = [(k, tuple(sorted(ids)), len(names)) for k, (ids, names) in groups.items() if len(ids) >= 2]
    got = [(r.name_key, tuple(r.seller_ids), r.variants) for r in batch.seller_name_collisions(spark, path).collect()]
    assert normalize(got) == normalize(expected)


def test_identity_groups(spark, sellers):
    path, rows = sellers
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r["id"] is not None:
            parent.setdefault(r["id"], r["id"])
    holder = {}
    for r in rows:
        if r["id"] is None or r["name"] is None:
            continue
        k = name_key(r["name"])
        if k in holder:
            a, b = find(holder[k]), find(r["id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            holder[k] = r["id"]
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    expected = []
    for ids in members.values():
        for i in ids:
            expected.append((i, min(ids), len(ids)))
    got = [tuple(r) for r in batch.seller_identity_groups(spark, path).collect()]
    assert normalize(got) == normalize(expected)


def test_identity_groups_along_a_long_chain(spark):
    from ledgerline import schemas
    from ledgerline.operators import sellers as sellers_ops

    # Made-up sellers: ids 1..12 linked in a chain, each id stored under two names
    # (its own link and the next one), plus one unlinked id and one NULL name.
    rows = []
    for i in range(1, 13):
        rows.append((i, f"Link {i}"))
        rows.append((i, f"link {i + 1} "))
    rows += [(50, "Alone"), (51, None)]
    df = spark.createDataFrame(rows, schemas.SELLERS)
    got = {r.id: (r.group_id, r.group_size) for r in sellers_ops.seller_identity_groups(df).collect()}
    assert all(got[i] == (1, 12) for i in range(1, 13))
    assert got[50] == (50, 1) and got[51] == (51, 1)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _misspelt(rows):
    ids = {}
    for i, name in rows:
        if name is not None and name_key(name):
            ids.setdefault(name_key(name), set()).add(i)
    out = []
    for a in ids:
        for b in ids:
            if a < b and abs(len(a) - len(b)) <= 2 and (d := _edits(a, b)) <= (2 if min(len(a), len(b)) >= 8 else 1):
                out.append((a, b, d, tuple(sorted(ids[a])), tuple(sorted(ids[b]))))
    return out


def test_misspelt_names(spark, sellers):
    path, rows = sellers
    got = [tuple(r) for r in batch.misspelt_seller_names(spark, path).collect()]
    assert normalize(got) == normalize(_misspelt([(r["id"], r["name"]) for r in rows]))


def test_misspelt_names_of_any_length(spark):
    import random

    from ledgerline import schemas
    from ledgerline.operators import sellers as sellers_ops

    # Made-up names of 1 to 200 characters, each with versions that have up to three typing errors.
    rng = random.Random(5)
    names = [None, "", "  ", "a", "b", "ab"]
    for n in [1, 2, 3, 6, 7, 8, 9, 10, 30, 58, 59, 60, 61, 62, 63, 64, 65, 200] * 3:
        name = "".join(rng.choice("abé😀я") for _ in range(n))
        names.append(name)
        for errors in (1, 2, 2, 3):
            typed = list(name)
            for _ in range(errors):
                at = rng.randrange(len(typed) + 1)
                typed[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
            names.append("".join(typed))
    rows = [(k // 2, name) for k, name in enumerate(names)] + [(500, names[-1]), (500, names[-1])]
    got = [tuple(r) for r in sellers_ops.misspelt_seller_names(spark.createDataFrame(rows, schemas.SELLERS)).collect()]
    want = _misspelt(rows)
    assert len(want) > 100 and normalize(got) == normalize(want)

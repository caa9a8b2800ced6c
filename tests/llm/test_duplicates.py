"""Near duplicates of texts and vectors against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import xxhash

from ledgerline.llm import common, embeddings, simhash


def test_components_of_chains_and_repeated_links(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(50, 51), (51, 50), (50, 51), (60, 60), (None, 3)]
    got = dict(map(tuple, common.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{k: 1 for k in range(1, 41)}, 50: 50, 51: 50}


def test_cells_bring_every_pair_of_a_key_together(spark):
    df = spark.createDataFrame([(k % 2, k) for k in range(60)], "key int, row bigint")
    cells: dict = {}
    for r in common.in_cells(df, ["key"], "row", 8).collect():
        cells.setdefault((r.key, r.cell), set()).add(r.row)
    assert max(map(len, cells.values())) < 30
    assert all(any({a, b} <= c for c in cells.values()) for a in range(60) for b in range(a % 2, 60, 2))


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    words = "Ab c DE f gé h i jkl m no".split()
    texts = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    texts += [t + " end" for t in texts[:10]] + texts[:5] + [None, "", " \t\n", "one", "One two", "x " * 50_000]
    rows = [(k, t, "extra") for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")).collect()}
    prints = [_fingerprint(t) for t in texts]
    assert [int(got[k].fingerprint, 16) for k in range(len(texts))] == prints
    forest = common.Forest(len(texts))
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    forest.link(*map(np.array, zip(*pairs)))
    assert [got[k].component_id for k in range(len(texts))] == forest.roots.tolist()


def _groups(points: list[int], reach: int) -> dict[int, int]:
    """Smallest point that each point reaches over links of at most ``reach`` bits, by plain search."""
    home: dict[int, int] = {}
    for first in sorted(points):
        todo = [first]
        while todo:
            if (p := todo.pop()) not in home:
                home[p] = first
                todo += [q for q in points if q not in home and (p ^ q).bit_count() <= reach]
    return home


def test_small_leaves_link_the_same_fingerprints_as_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 1000).astype(np.uint64)
    near = base[:400].copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    # Fingerprints with one and the same upper half, which only the lower bits tell apart.
    alike = np.uint64(7 << 32) | rng.integers(0, 2**12, 300).astype(np.uint64)
    points = np.unique(np.concatenate([base, near, alike]))
    prints = spark.createDataFrame([(k,) for k in points.view(np.int64).tolist()], "fingerprint bigint")
    links = simhash.fingerprint_links(prints, 3, leaf=100, sample=5000).collect()
    linked: dict[int, set[int]] = {}
    for a, b in links:
        assert a != b
        linked.setdefault(a % 2**64, set()).add(b % 2**64)
        linked.setdefault(b % 2**64, set()).add(a % 2**64)
    reached: dict[int, int] = {}
    for first in points.tolist():
        todo = [first]
        while todo:
            if (p := todo.pop()) not in reached:
                reached[p] = first
                todo += linked.get(p, ())
    assert reached == _groups(points.tolist(), 3)


def test_trees_deal_few_copies_of_very_many_fingerprints():
    # A sample stands for a billion fingerprints: leaves of 320,000 get 32 of 100,000.
    points = np.random.default_rng(5).integers(0, 2**63, 100_000).astype(np.uint64)
    copies = 0
    for half in simhash.halves(points):
        tree = simhash.grow(half, 32, 1)
        sizes = [len(at) for _, at in simhash.leaves(tree, half, 1)]
        copies += sum(sizes) / len(points)
        assert max(sizes) <= 32
    assert copies < 20


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (1, "a b c d", 2), (1, "a b c d", 2), (5, "other words stand here", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    assert sorted(simhash.one_per_group(docs).collect(), key=str) == sorted(map(tuple, [rows[1], rows[3], rows[4]]), key=lambda r: str(docs.sparkSession.createDataFrame([r], docs.schema).first()))
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 16))
    x[100:200] = x[:100] + 0.2 * rng.standard_normal((100, 16))
    x[200:220] = x[0]
    rows = [(k, v.tolist(), int(k % 3 == 0) if k < 100 else None if k == 250 else int((k - 100) % 3 == 0)) for k, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0]]
    rows += [(300 + k, v, 1) for k, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit, label = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([-k if r is None else r for k, (_, _, r) in enumerate(rows[:300])])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    linked[250], linked[:, 250] = False, False
    np.fill_diagonal(linked, False)
    forest = common.Forest(300)
    forest.link(*np.nonzero(linked))
    assert [got[k].n_links for k in range(300)] == linked.sum(axis=1).tolist()
    assert [got[k].component_id for k in range(300)] == forest.roots.tolist()
    assert all(got[300 + k].n_links == 0 and got[300 + k].kept for k in range(len(odd)))


def test_close_vectors_share_filters_at_any_number_of_codewords():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.standard_normal(x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    for codewords in (16, 100, 1000):
        shared = (embeddings.decode(x, codewords)[:, :, None] == embeddings.decode(y, codewords)[:, None]).any(axis=(1, 2))
        assert shared.mean() > 0.97

"""Near-duplicate documents by SimHash fingerprints, paired through vantage-point trees.

A fingerprint has 64 bits, each set when over half of the hashes of a text's word
shingles have it set. Fingerprints that differ in few bits link their documents,
and linked documents form groups.

Of two fingerprints that differ in 3 bits, one 32-bit half differs in at most 1. So there is a
vantage-point tree for each half, grown on a sample: at each node, fingerprints whose half is
within a radius of a vantage point go inside, the others outside, and those so near the
boundary that a partner may lie on the other side go to both. By the triangle inequality,
each linked pair then shares a leaf of one of the trees. The narrow reach keeps the
boundaries thin, so few fingerprints are dealt to several leaves. Leaves are compared in separate
tasks, where the same division goes on in memory. A leaf returns only links that
connect its groups, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

# Shingles whose hashes are counted at a time, which bounds memory on very long texts.
_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 for a text without words."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends][: max(1, len(parts) - words + 1)]
    ends = ends[words - 1 :] or ends[-1:]
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), _AT_ONCE):
        spans = zip(starts[k : k + _AT_ONCE], ends[k : k + _AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of whole texts as a bigint column."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t, words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


class Ball:
    """A node of the tree: a vantage point, a radius and what lies inside and outside."""

    def __init__(self, centre: np.uint64, radius: int):
        self.centre, self.radius = centre, radius

    def split(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Masks of the points to compare inside and outside; near the boundary, both are set."""
        far = np.bitwise_count(points ^ self.centre)
        return far <= self.radius, far > self.radius - reach


def best_ball(points: np.ndarray, reach: int, rng: np.random.Generator) -> Ball | None:
    """Of some vantage points and radii, the ball that leaves the fewest comparisons; None if none helps."""
    best, least = None, 0.9 * len(points) ** 2
    for centre in rng.choice(points, min(12, len(points)), replace=False):
        below = np.cumsum(np.bincount(np.bitwise_count(points ^ centre), minlength=65))
        inside, outside = below, len(points) - np.concatenate([np.zeros(reach, int), below])[:65]
        cost = inside.astype(float) ** 2 + outside.astype(float) ** 2
        radius = int(cost.argmin())
        if cost[radius] < least:
            best, least = Ball(centre, radius), cost[radius]
    return best


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper and the lower 32 bits of fingerprints."""
    return points >> np.uint64(32), points & np.uint64(0xFFFFFFFF)


def grow(sample: np.ndarray, leaf: int, reach: int) -> list:
    """Tree over the sample as nested ``[ball, inside, outside]`` lists; a leaf is an empty list."""
    rng = np.random.default_rng(len(sample))

    def node(points: np.ndarray, depth: int) -> list:
        # A leaf's path through the tree is its name, a 64-bit number.
        ball = best_ball(points, reach, rng) if len(points) > leaf and depth < 60 else None
        return [ball, *(node(points[side], depth + 1) for side in ball.split(points, reach))] if ball else []

    return node(sample, 0)


def leaves(tree: list, points: np.ndarray, reach: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf that points reach, named by its path, and the indexes of its points."""
    todo = [(tree, np.arange(len(points)), path)]
    while todo:
        node, at, path = todo.pop()
        if node and len(at):
            inside, outside = node[0].split(points[at], reach)
            todo += [(node[1], at[inside], 2 * path), (node[2], at[outside], 2 * path + 1)]
        elif len(at):
            yield path, at


def close_links(points: np.ndarray, half: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points at most ``reach`` bits apart, of which ``half`` has at most half as many.

    Returns each linked point and the first of its group. Points whose halves are too alike to be
    divided by them are divided by all their bits.
    """
    forest, rng = common.Forest(len(points)), np.random.default_rng(0)
    todo = [np.arange(len(points))]
    while todo:
        at = todo.pop()
        for keys, near in ((half, reach // 2), (points, reach)):
            ball = best_ball(keys[at], near, rng) if len(at) > 128 else None
            if ball:
                todo += [at[side] for side in ball.split(keys[at], near)]
                break
        else:
            for k in range(0, len(at), 256):
                a, b = np.nonzero(np.bitwise_count(points[at[k : k + 256], None] ^ points[None, at[k:]]) <= reach)
                forest.link(at[k + a], at[k + b])
    linked = np.flatnonzero(forest.roots != np.arange(len(points)))
    return points[linked], points[forest.roots[linked]]


def fingerprint_links(prints: DataFrame, reach: int, leaf: int = 20_000, sample: int = 100_000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``reach`` bits apart.

    ``prints`` has one row per distinct ``fingerprint``. The trees are grown on a
    tenth of them, at most about ``sample``, until a leaf should get ``leaf`` of
    all; leaves that turn out larger are compared in blocks.
    """
    share = min(0.1, sample / max(prints.count(), 1))
    chosen = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 50)) < int(share * (1 << 50)))
    points = np.sort(chosen.select("fingerprint").toArrow().column(0).to_numpy()).view(np.uint64)
    trees = [grow(half, max(32, int(leaf * share)), reach // 2) for half in halves(points)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for k, half in enumerate(halves(points)):
                for path, at in leaves(trees[k], half, reach // 2):
                    names = [pa.array(np.full(len(at), x)) for x in (k, path)]
                    yield pa.record_batch([*names, pa.array(points[at].view(np.int64))], ["half", "leaf", "fingerprint"])

    def compare(cell: pa.Table) -> pa.Table:
        points = cell.column("fingerprint").to_numpy().view(np.uint64)
        a, b = close_links(points, halves(points)[cell.column("half")[0].as_py()], reach)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "half bigint, leaf bigint, fingerprint bigint")
    cells = common.in_cells(dealt, ["half", "leaf"], "fingerprint", 2 * leaf)
    return cells.select("half", "leaf", "cell", "fingerprint").groupBy("half", "leaf", "cell").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 3, reach: int = 3) -> DataFrame:
    """Fingerprint and group of each row of ``docs`` (doc_id, text): links join fingerprints up to ``reach`` bits apart.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``fingerprint`` (16
    lower-case hex digits), ``component_id`` (the smallest doc_id of the
    group) and ``group`` (its smallest fingerprint). Null and empty texts have fingerprint 0 and
    form a group with whatever else is near 0. Rows with a null doc_id belong to
    groups, but don't name them unless all others are null too.
    """
    rows = common.saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), words).alias("fingerprint")))
    prints = common.saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = common.components(fingerprint_links(prints, reach)).withColumnsRenamed({"node": "fingerprint", "component": "group"})
    grouped = prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("first_id").alias("component_id")), "group")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return rows.join(named.select("fingerprint", "group", "component_id"), "fingerprint").select("doc_id", "text_key", digits, "component_id", "group")


def one_per_group(docs: DataFrame, words: int = 3, reach: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the row with the smallest doc_id.

    Rows that share this doc_id and group, repeated rows among them, count as one document.
    """
    groups = near_duplicates(docs, words, reach).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("_first")).select("_first")
    keyed = docs.withColumn("_first", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return keyed.join(first, keyed["_first"].eqNullSafe(first["_first"]), "left_semi").dropDuplicates(["_first"]).drop("_first")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(common.read(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")

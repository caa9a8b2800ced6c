"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the unit sphere, and a vector falls into the filters whose
directions it is closest to. Close vectors share filters, so only vectors
that meet in a filter are compared. The directions are random product codes:
after a random rotation, the dimensions are cut into two blocks, each block has random codewords, and each
pair of codewords is a direction. That gives the square of the codewords as filters, while
a vector's own filters are found from its best codewords in each block. The cap around a
vector is as wide as it takes to hold a fixed number of directions, so that no vector is left without any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

# Product codes, each under a rotation of its own, and the filters a vector falls into in each.
CODES, FILTERS = 4, 4
# Vectors that a filter should get from a label whose vectors are spread evenly.
BUCKET = 32


def matrices(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By dimension: the indexes of usable vectors, and these scaled to length 1 in double precision.

    Null vectors, zero vectors and those with null or non-finite components are left out.
    """
    rows, sizes = np.arange(len(vectors)), vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = rows[sizes == size]
        x = vectors.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
        finite = np.isfinite(x).all(axis=1)
        at, x = at[finite], x[finite]
        x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), np.finfo(float).tiny)
        length = np.linalg.norm(x, axis=1)
        out[size] = at[length > 0], x[length > 0] / length[length > 0, None]
    return out


def decode(x: np.ndarray, codewords: int) -> np.ndarray:
    """Filter numbers of unit vectors ``x``, a row for each vector."""
    size, out = x.shape[1], []
    for code in range(CODES):
        rng = np.random.default_rng((size, code))
        turned = x @ np.linalg.qr(rng.standard_normal((size, size)))[0]
        total, number = np.zeros((len(x), 1)), np.zeros((len(x), 1), np.int64)
        for part in np.array_split(np.arange(size), min(2, size)):
            words = rng.standard_normal((codewords, len(part)))
            score = turned[:, part] @ (words / np.linalg.norm(words, axis=1, keepdims=True)).T
            # The best sums are made of the best codewords of each block.
            word = np.argpartition(-score, min(FILTERS, codewords) - 1, axis=1)[:, :FILTERS]
            total = (total[:, :, None] + np.take_along_axis(score, word, 1)[:, None]).reshape(len(x), -1)
            number = (number[:, :, None] * codewords + word[:, None]).reshape(len(x), -1)
        best = np.argpartition(-total, min(FILTERS, total.shape[1]) - 1, axis=1)[:, :FILTERS]
        out.append(np.take_along_axis(number, best, 1) + code * codewords**2)
    return np.sort(np.hstack(out), axis=1)


def filters(vector: Column, codewords: int) -> Column:
    """Sorted filter numbers of each vector; empty for vectors that can't be compared."""

    @F.arrow_udf("array<bigint>")
    def of(vectors: pa.Array) -> pa.Array:
        found = [(at[k : k + 1000], decode(x[k : k + 1000], codewords)) for at, x in matrices(vectors).values() for k in range(0, len(at), 1000)]
        at = np.concatenate([np.repeat(a, f.shape[1]) for a, f in found] or [np.empty(0, int)])
        number = np.concatenate([f.ravel() for _, f in found] or [np.empty(0, np.int64)])
        order = np.argsort(at, kind="stable")
        ends = np.searchsorted(at[order], np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(number[order]))

    return of(vector)


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that the rows of ``a`` and ``b`` have in common (padded with -1)."""
    shared = np.zeros(a.shape, bool)
    for k in range(b.shape[1]):
        shared |= (a == b[:, k, None]) & (a >= 0)
    return a[np.arange(len(a)), shared.argmax(axis=1)]


def _compare(cells: pa.Table, least: float) -> pa.Table:
    """For each vector of each cell, the links found there first and one link to its group."""
    cells = cells.combine_chunks()
    column = {name: cells.column(name).to_numpy() for name in ("node", "copies", "filter", "block", "cell_key", "one_block")}
    lists = cells.column("filters").combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    padded = np.full((len(lengths), lengths.max(initial=1)), -1, np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    out = []
    for at, x in matrices(cells.column("embedding").combine_chunks()).values():
        order = np.argsort(column["cell_key"][at], kind="stable")
        at, x = at[order], x[order]
        edges = np.flatnonzero(np.diff(column["cell_key"][at], prepend=-1, append=-1))
        for lo, hi in zip(edges[:-1], edges[1:]):
            rows, y = at[lo:hi], x[lo:hi]
            # The rows of this length may all be of one block in a cell that two blocks share.
            block, one_block = column["block"][rows], column["one_block"][rows[0]]
            forest, found = common.Forest(len(rows)), np.zeros(len(rows), np.int64)
            for k in range(0, len(rows), 256):
                a, b = np.nonzero(y[k : k + 256] @ y[k:].T >= least)
                a, b = a[a < b] + k, b[a < b] + k
                if not one_block:
                    a, b = a[block[a] != block[b]], b[block[a] != block[b]]
                for j in range(0, len(a), 100_000):
                    p, q = a[j : j + 100_000], b[j : j + 100_000]
                    forest.link(p, q)
                    first = _first_shared(padded[rows[p]], padded[rows[q]]) == column["filter"][rows[p]]
                    np.add.at(found, p[first], column["copies"][rows[q[first]]])
                    np.add.at(found, q[first], column["copies"][rows[p[first]]])
            linked = np.flatnonzero((found > 0) | (forest.roots != np.arange(len(rows))))
            out.append((column["node"][rows[linked]], found[linked], column["node"][rows[forest.roots[linked]]]))
    node, found, other = (np.concatenate(x) for x in zip(*out)) if out else [np.empty(0, np.int64)] * 3
    return pa.table({"node": node, "found": found, "other": other})


def near_duplicates(vectors: DataFrame, least: float = 0.93, limit: int = 4000) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least``.

    ``vectors`` has vec_id, embedding and label. Returns one row per row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest vec_id of all rows reachable by links) and ``kept`` (whether
    that is its own). Rows without a label, and vectors that are null, zero
    or hold null or non-finite components, link with nothing; vectors of different dimension
    neither. Equal vectors of a label are compared once and counted as often as they occur.
    A few links near the threshold may be missed, where two vectors share no filter.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    alike = vectors.where(F.col("label").isNotNull()).groupBy("label", "embedding")
    distinct = alike.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = common.saved(distinct.withColumn("node", F.monotonically_increasing_id()))
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    codewords = max(16, int(np.ceil((most * FILTERS / BUCKET) ** 0.5)))
    listed = distinct.withColumn("filters", filters(F.col("embedding"), codewords))
    listed = common.saved(listed.withColumn("usable", F.size("filters") > 0))
    dealt = listed.select("*", F.explode("filters").alias("filter"))
    cells = common.in_cells(dealt, ["label", "filter"], "node", limit)
    cells = cells.withColumn("cell_key", F.xxhash64("label", "filter", "cell").bitwiseAND(F.lit(2**63 - 1)))
    parts = max(1, listed.count() * CODES * FILTERS // 20_000)
    found = common.saved(
        cells.withColumn("part", F.pmod("cell_key", F.lit(parts)))
        .select("part", "cell_key", "node", "copies", "embedding", "filters", "filter", "block", (F.col("cell.i") == F.col("cell.j")).alias("one_block"))
        .groupBy("part")
        .applyInArrow(lambda t: _compare(t.drop_columns("part"), least), "node bigint, found bigint, other bigint")
    )
    groups = common.components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = (
        listed.join(found.groupBy("node").agg(F.sum("found").alias("found")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = counted.join(counted.groupBy("component").agg(F.min("first_id").alias("group_id")), "component")
    named = named.where("usable").select("label", "embedding", "copies", "found", "group_id")
    links = F.coalesce(F.col("copies") - 1 + F.coalesce("found", F.lit(0)), F.lit(0)).cast("bigint")
    component = F.coalesce("group_id", "vec_id")
    return vectors.join(named, ["label", "embedding"], "left").select(
        "vec_id", links.alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every stored embedding."""
    return near_duplicates(common.read(spark, data_dir, "embeddings"))

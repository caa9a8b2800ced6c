"""Helpers that several corpus operators share."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import ensure_checkpoint_dir, work_root
from ledgerline.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus, with the columns its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that lost executors don't recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder: smaller than a checkpoint, and of a size that Spark knows."""
    path = f"{work_root(df.sparkSession)}/ledgerline/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled(docs: DataFrame, labels: DataFrame, target: str, each: int, longest: int) -> DataFrame:
    """A bounded sample of ``docs`` to learn from: up to ``each`` rows of each class of ``labels[target]``.

    Rows whose crc32(doc_id as text) is divisible by 5 are held out. Of the others, the first in
    the order of a hash of doc_id are taken, so every run takes the same. A doc_id counts
    once; one with both labels, an empty text or a text over ``longest`` characters is left out.
    """
    usable = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).groupBy("doc_id")
    usable = usable.agg(F.min(target).alias("label"), F.max(target).alias("other")).where("label = other").drop("other")
    picked = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(each) for k in (0, 1)]
    texts = docs.where(F.length("text").between(1, longest))
    # The broadcast side has at most 2 * each rows.
    return texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").dropDuplicates(["doc_id"])


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """The model that ``fit`` makes of a bounded sample, in the order of doc_id.

    It is trained in one task, so the driver only holds the finished model.
    """

    def train(rows: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(fit(rows.sort_by("doc_id")))]})

    trained = sample.groupBy().applyInArrow(train, "model binary").first()
    return pickle.loads(trained.model) if trained else fit(sample.limit(0).toArrow())


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-case words of texts: where each text's words end, each word's number, and the distinct words."""
    parts = pc.split_pattern_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), r"[^\p{L}\p{M}\p{N}]+")
    words, ends = parts.flatten(), np.cumsum(parts.value_lengths().to_numpy())
    real = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[ends]
    coded = words.filter(real).dictionary_encode()
    return ends, coded.indices.to_numpy(), coded.dictionary


class Forest:
    """Connected components of points 0..n-1; ``roots`` has each point's smallest connected point."""

    def __init__(self, n: int):
        self.roots = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.roots[a], self.roots[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.roots, np.maximum(x, y), np.minimum(x, y))
            while (self.roots != (up := self.roots[self.roots])).any():
                self.roots = up


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: one row ``(node, component)`` per linked node.

    ``component`` is the smallest node that links reach. Each round points
    every node's neighbours at its smallest neighbour, first over the larger
    neighbours and then over the smaller ones, until nothing changes; a long
    chain takes a number of rounds that grows with the logarithm of its length.
    A round shuffles links only and is written to the checkpoint folder. Links with
    a null end are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.where(F.col("a") > F.col("b")).where(links["a"].isNotNull() & links["b"].isNotNull()).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where(F.col("a") != F.col("b"))
        edges = saved(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def in_cells(df: DataFrame, keys: Sequence[str], row: str, limit: int) -> DataFrame:
    """Deal the rows of each key to cells of about ``limit`` rows in which all of the key's rows meet in pairs.

    A key with up to ``limit`` rows gets one cell. A larger one is cut into
    blocks by the hash of column ``row``, and each pair of blocks shares a
    cell. Adds ``block`` and ``cell``: the rows of one block meet in the cell
    ``(block, block)`` as well as in those they share with other blocks.
    """
    half = max(1, limit // 2)
    sizes = df.groupBy(*keys).agg(F.when(F.count("*") > limit, F.ceil(F.count("*") / half)).otherwise(1).cast("int").alias("_blocks"))
    dealt = df.join(sizes, list(keys)).withColumn("block", F.pmod(F.xxhash64(row), "_blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    return dealt.select("*", other).withColumn(
        "cell", F.struct(F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"))
    ).drop("_blocks", "_other")

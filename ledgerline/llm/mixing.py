"""Mixing sources to target weights by systematic sampling.

Each source gets a target size. Its documents stand in a row, each takes up as much of a line as copies are
expected of it, and one random offset lays a grid of integers over the line: a
document is emitted once for each grid point that falls on its stretch. Documents stand in order of
size, so every stretch of the line yields its share of small and large ones and a source comes out near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import common


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source of ``sizes`` (source, source_size).

    Sources in the order of their names (by code point, null last) get the weights in turn and divide
    ``share`` times the total size by weight. None gets over ``most`` times its own size; the
    excess goes to the others by weight, until none is above. So each source gets its weight times one
    level, or its limit. Sources reach their limits in the order of ``size / weight``; what is left
    then, over the weights left, rises while sources are at their limits and falls afterwards, so
    the highest is the level.
    """
    # There is a row for each source, not for each document, so one ordered window holds them all.
    named = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    named = named.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int")))
    by_need = Window.orderBy(F.col("source_size") / F.col("_weight"), "_rank")
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    taken = most * F.coalesce(F.sum("source_size").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("_weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    named = named.withColumn("_level", (share * F.sum("source_size").over(everything) - taken) / rest)
    level = F.max("_level").over(everything) * F.col("_weight")
    return named.withColumn("target", F.least(level, most * F.col("source_size"))).drop("_rank", "_weight", "_level")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 42, run: int = 2000) -> DataFrame:
    """The rows of ``docs`` with the number of copies that the mix takes of each.

    Adds ``size`` (words of the text, 0 for null), ``source_size``, ``target``
    (both of the row's source) and ``copies``, at most ``most`` rounded up; columns of ``docs`` with these names, or
    with names that begin with ``_mix_``, are replaced. A null source is a source like
    others; one without words has target 0 and gives no copies. The random offset depends on ``seed`` and the source, so
    reruns agree. The line of each source is laid out in runs of about
    ``run`` documents of similar size, each numbered in a task of its own, so no source has to fit into one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    # A class holds sizes that differ by less than a fifth. The order within it is random.
    rows = docs.withColumn("size", size).withColumns({
        "_mix_name": F.coalesce("source", F.lit("")),
        "_mix_null": F.col("source").isNull(),
        "_mix_class": F.floor(F.log2(F.col("size") + 1) * 4),
        "_mix_order": F.xxhash64(F.lit(seed), "doc_id", "text"),
    })
    source, group = ["_mix_name", "_mix_null"], ["_mix_name", "_mix_null", "_mix_class"]
    keys = common.saved(rows.select(*group, "_mix_order", "size"))
    classes = keys.groupBy(*group).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    # As a stored table of known size, it is sent to the documents while it is small, so that they aren't dealt by class.
    classes = common.stored(classes.withColumn("_mix_runs", F.ceil(F.col("n") / run).cast("int")))
    names = classes.groupBy(*source).agg(F.sum("size").alias("source_size"))
    sized = targets(names.withColumn("source", F.when(~F.col("_mix_null"), F.col("_mix_name"))), weights, share, most).drop("source")

    runs, in_run = classes.select(*group, "_mix_runs"), F.pmod("_mix_order", "_mix_runs").alias("_mix_run")
    before = Window.partitionBy(*source).orderBy("_mix_class", "_mix_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.join(runs, group).groupBy(*group, in_run).agg(F.count("*").alias("n"))
    starts = starts.withColumn("_mix_start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n").join(sized, source)

    # Offsets are multiples of 2**-20, which keeps their sums with whole numbers exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), *source), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.row_number().over(Window.partitionBy(*group, "_mix_run").orderBy("_mix_order"))
    placed = rows.drop("source_size", "target", "copies").join(runs, group).withColumn("_mix_run", F.pmod("_mix_order", "_mix_runs"))
    # Without this, the window would reuse the join's partitions, which hold whole classes.
    placed = placed.repartition(*group, "_mix_run")
    placed = placed.withColumn("_mix_at", rank).join(starts, [*group, "_mix_run"])
    at = F.col("_mix_at") + F.col("_mix_start")
    copies = F.floor(offset + rate * at) - F.floor(offset + rate * (at - 1))
    return placed.withColumn("copies", copies).drop(*(c for c in placed.columns if c.startswith("_mix_")))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns."""
    copies = mix(docs).where(F.col("copies") > 0).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copies.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix(common.read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", taken)

"""Benchmark passages in training texts, found with spaced seeds.

A seed is a fixed mask over word positions: it hashes some positions and ignores those between, so
a passage with some words replaced still shares seeds with its original. Texts and benchmark items are
joined on their seeds. Where they share one, they are laid over each other at that offset, and the
words that agree are counted. The masks below find every
item of 10, 15 or 20 words in which up to a fifth of the words have been replaced.
Items of fewer than 8 words have shorter masks of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

# Word positions that each seed compares.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 4, 6, 7), (0, 1, 2, 3, 4))
# Those for short items, with the fewest and most words of such items. From 5 words on, one may be replaced.
SHORT = {(0,): (1, 1), (0, 1): (2, 2), (0, 1, 2): (3, 7), (0, 1, 3): (5, 5)}
# A Bloom filter of 2**26 bits, 8 MB for a benchmark of any size, tells which seeds can't be in it. These bits of a seed, counted from the right, begin its two places.
BITS, PLACES = 26, (38, 12)

PARTS = pa.list_(pa.struct([
    ("words", pa.list_(pa.int32())),
    ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))),
]))
PARTS_SQL = "array<struct<words: array<int>, seeds: array<struct<seed: bigint, at: int>>>>"


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words begin and end (one bound more than texts), and a 32-bit hash of each word."""
    ends, word, distinct = common.words_of(texts)
    code = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return np.concatenate([[0], ends]).astype(int), (code >> np.uint64(32)).astype(np.uint32)[word]


def seeds(word: np.ndarray, text: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the mask fits into one text, and the hashes of the words it compares there."""
    n = max(0, len(word) - mask[-1])
    at = np.flatnonzero(text[:n] == text[mask[-1] :])
    value = np.full(len(at), sum(1 << k for k in mask), np.uint64)
    for k in mask:
        value = (value + word[at + k].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return at, value


def _part(word: np.ndarray, value: np.ndarray, at: np.ndarray) -> dict:
    return {"words": word.view(np.int32), "seeds": [{"seed": s, "at": a} for s, a in zip(value.view(np.int64).tolist(), at.tolist())]}


def _item_parts(window: int):
    """Cuts items into parts of up to ``4 * window`` words, so that each stretch of ``window`` words lies in one, with all their seeds."""

    @F.arrow_udf(PARTS_SQL)
    def of(texts: pa.Array) -> pa.Array:
        bounds, words = hashed_words(texts)
        out = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            parts = []
            for start in range(low, max(low + 1, high - window), 3 * window):
                word = words[start : min(high, start + 4 * window)]
                masks = [m for m in (*MASKS, *SHORT) if m not in SHORT or SHORT[m][0] <= high - low <= SHORT[m][1]]
                found = [seeds(word, np.zeros(len(word)), mask) for mask in masks]
                parts.append(_part(word, np.concatenate([v for _, v in found]), np.concatenate([a for a, _ in found])))
            out.append(parts)
        return pa.array(out, PARTS)

    return of


def _text_parts(bits: np.ndarray, window: int):
    """Those parts of texts that hold seeds the benchmark may have, with these seeds. A stretch of ``1.5 * window`` words lies in one part."""
    size, step = 4 * window, 4 * window - 3 * window // 2

    def cut(texts: pa.Array) -> list[list[dict]]:
        bounds, words = hashed_words(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        found = []
        for mask in (*MASKS, *SHORT):
            at, value = seeds(words, text, mask)
            for place in PLACES:
                bit = value >> np.uint64(place) & np.uint64((1 << BITS) - 1)
                likely = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                at, value = at[likely], value[likely]
            found.append((at, value))
        at, value = (np.concatenate(x) for x in zip(*found))
        # A seed counts in each part that holds its first word: the last one that begins before it, and often the one before that.
        part = (at - bounds[text[at]]) // step
        twice = (part > 0) & (at - bounds[text[at]] - (part - 1) * step < size)
        at, value, part = np.concatenate([at, at[twice]]), np.concatenate([value, value[twice]]), np.concatenate([part, part[twice] - 1])
        order = np.lexsort((part, text[at]))
        at, value, part = at[order], value[order], part[order]
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(text[at]) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(at)]) if len(at) else ():
            k = text[at[low]]
            start = bounds[k] + part[low] * step
            out[k].append(_part(words[start : min(bounds[k + 1], start + size)], value[low:high], at[low:high] - start))
        return out

    @F.arrow_udf(PARTS_SQL)
    def of(texts: pa.Array) -> pa.Array:
        return pa.chunked_array([pa.array(cut(texts[k : k + 500]), PARTS) for k in range(0, len(texts), 500)], PARTS).combine_chunks()

    return of


def overlap(text: np.ndarray, item: np.ndarray, begins: np.ndarray, window: int) -> float:
    """Largest share of ``item``, or of ``window`` words in a row of it, that ``text`` repeats when the item is laid over it at ``begins``.

    Words put in or left out may shift the rest of an item by up to a fifth of its words.
    """
    n = min(window, len(item))
    begins = np.sort(begins)
    place = begins[:, None] + np.arange(len(item))
    inside = (place >= 0) & (place < len(text))
    same = inside & (text[np.where(inside, place, 0)] == item)
    until = np.searchsorted(begins, begins + n // 5, "right")
    total = np.cumsum([np.pad(same[k:end].any(0), (1, 0)) for k, end in enumerate(until)], axis=1)
    return float((total[:, n:] - total[:, :-n]).max()) / n


def _overlaps(window: int):
    @F.arrow_udf("double")
    def of(texts: pa.Array, items: pa.Array, begins: pa.Array) -> pa.Array:
        rows = zip(texts, items, begins)
        return pa.array([overlap(*(x.values.to_numpy() for x in row), window) for row in rows], pa.float64())

    return of


def leaks(docs: DataFrame, benchmark: DataFrame, key: str, share: float = 0.8, window: int = 50) -> DataFrame:
    """Benchmark items that texts hold: rows of ``key``, ``item_id`` and ``overlap``.

    ``docs`` has text and the column ``key``, which tells rows apart; ``benchmark`` has item_id and text. A text holds an item when it repeats at least ``share`` of
    the item's words in their places; of an item with more than ``window`` words,
    any stretch of ``window`` words will do. Case and punctuation don't count. An item that a text
    holds several times gives one row. Items without an item_id are found too, with a null in its place; null and empty texts and items match nothing.

    Only parts of texts that share a seed with the benchmark are stored and shuffled. Spark sends the benchmark's seeds to
    all tasks if their stored size is below its broadcast limit, and joins by shuffling, with frequent seeds split, if not.
    """
    parts = benchmark.select("item_id", "text").distinct().select("item_id", F.explode(_item_parts(window)("text")).alias("part"))
    parts = common.stored(parts.select("item_id", F.monotonically_increasing_id().alias("item"), "part.*"))
    known = parts.select("item", F.explode("seeds").alias("seed")).select("item", "seed.seed", F.col("seed.at").alias("place"))
    known = common.stored(known)

    places = [F.shiftrightunsigned("seed", place).bitwiseAND(F.lit((1 << BITS) - 1)) for place in PLACES]
    rows = known.select(F.explode(F.array(*places)).alias("bit")).groupBy(F.shiftright("bit", 15).alias("k"))
    rows = rows.agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros((1 << (BITS - 15), 4096), np.uint8)
    for row in rows.toLocalIterator():
        bits[row.k] = np.frombuffer(row.bits, np.uint8)

    texts = docs.select(F.col(key).alias("key"), F.explode(_text_parts(bits.ravel(), window)("text")).alias("part"))
    texts = common.stored(texts.select("key", F.monotonically_increasing_id().alias("piece"), "part.*"))
    hits = texts.select("piece", F.explode("seeds").alias("seed")).select("piece", "seed.seed", "seed.at").join(known, "seed")
    hits = hits.groupBy("piece", "item").agg(F.collect_set(F.col("at") - F.col("place")).alias("begins"))
    both = hits.join(texts.select("key", "piece", F.col("words").alias("text")), "piece").join(parts.select("item", "item_id", "words"), "item")
    found = both.select(F.col("key").alias(key), "item_id", _overlaps(window)("text", "words", "begins").alias("overlap"))
    return found.where(F.col("overlap") >= share).groupBy(key, "item_id").agg(F.max("overlap").alias("overlap"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, repeated ones included. Rows with a null or empty text stay."""
    digest = F.md5(docs["text"])
    held = common.stored(leaks(docs.select("text", digest.alias("digest")), benchmark, "digest").select("digest").distinct())
    return docs.join(held, digest == held["digest"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each document and benchmark item it holds, with the share of the item's words found."""
    return leaks(common.read(spark, data_dir, "documents"), common.read(spark, data_dir, "benchmark"), "doc_id")

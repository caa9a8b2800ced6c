"""Document quality by co-training two views of a document.

One classifier sees the text's content (its character trigrams), the other the page's metadata (language,
source, size and layout). Both start from a few labelled documents. In each round, each
marks the unlabelled documents it is surest of, and the other learns from these
too. Afterwards, both are calibrated on labelled documents they did not learn from, and
their log-odds are combined.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

TRIGRAMS = 1 << 16
NAMES = 64


def content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of lower-case texts, and where each text's end."""
    raw = pc.utf8_lower(texts.fill_null("")).cast(pa.binary())
    parts = [np.frombuffer(t, np.uint8).astype(np.uint32) for t in raw.to_pylist()]
    grams = [((p[:-2] * 0x9E3779B1 + p[1:-1]) * 0x85EBCA6B + p[2:]) * np.uint32(0xC2B2AE35) >> np.uint32(16) for p in parts]
    return np.concatenate(grams or [np.empty(0, np.uint32)]), np.cumsum([len(g) for g in grams], dtype=int)


def metadata(texts: pa.Array, lang: pa.Array, source: pa.Array) -> np.ndarray:
    """A row of numbers for each page: size and layout, then its hashed language and source."""
    texts = texts.fill_null("")
    size = pc.utf8_length(texts).to_numpy().astype(float)
    count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy().astype(float)
    split = pc.utf8_split_whitespace(texts)
    words, word = split.value_lengths().to_numpy(), split.flatten().dictionary_encode().indices.to_numpy()
    again = np.concatenate([[0], np.cumsum(np.diff(word, prepend=-1) == 0)])[np.concatenate([[0], np.cumsum(words)])]
    lines, capitals, marks = count("\n"), count(r"\p{Lu}"), count(r"[^\p{L}\p{M}\p{N}\s]")
    shares = [np.log((x + 1) / (size + 20)) for x in (lines, words, capitals, marks)]
    shares.append(np.log((np.diff(again) + 1) / (words + 20)))
    names = np.zeros((len(texts), 2 * NAMES))
    for k, column in enumerate((lang, source)):
        slot = {v: crc32(str(v).encode()) % NAMES + k * NAMES for v in column.unique().to_pylist()}
        names[np.arange(len(texts)), [slot[v] for v in column.to_pylist()]] = 0.3
    return np.column_stack([np.ones(len(texts)), np.log(size + 1) / 3, *shares, *(s**2 / 3 for s in shares), names])


def _descend(weights: np.ndarray, margin, back, y: np.ndarray, share: np.ndarray, steps: int) -> np.ndarray:
    """Logistic regression from ``weights`` on, with a step size for each weight."""
    past = np.zeros_like(weights)
    for _ in range(steps):
        grad = back((1 / (1 + np.exp(-np.clip(margin(weights), -30, 30))) - y) * share) + 1e-5 * weights
        past += grad**2
        weights = weights - 0.3 * grad / (np.sqrt(past) + 1e-12)
    return weights


def _balance(y: np.ndarray) -> np.ndarray:
    return np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))


@dataclass
class QualityModel:
    """Weights of both views, and how their log-odds combine."""

    grams: np.ndarray
    pages: np.ndarray
    combine: np.ndarray

    def views(self, texts: pa.Array, lang: pa.Array, source: pa.Array) -> np.ndarray:
        """Log-odds of good quality by content and by metadata, before calibration."""
        out = []
        for k in range(0, len(texts), 200):
            grams, ends = content(texts[k : k + 200])
            total = np.diff(np.concatenate([[0], np.cumsum(self.grams[grams])])[np.concatenate([[0], ends])])
            out.append(total / np.maximum(np.diff(ends, prepend=0), 1))
        return np.column_stack([np.concatenate(out or [np.empty(0)]), metadata(texts, lang, source) @ self.pages])

    def score(self, texts: pa.Array, lang: pa.Array, source: pa.Array) -> np.ndarray:
        """Probability that each document is of good quality."""
        odds = np.column_stack([self.views(texts, lang, source), np.ones(len(texts))]) @ self.combine
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(sample: pa.Table, rounds: int = 4, each: int = 200, steps: int = 60) -> QualityModel:
    """Co-train on ``sample`` (text, lang, source, label), whose null labels mark unlabelled documents.

    A fifth of the labelled rows only calibrates. In each round, each view
    hands the other up to ``each`` rows of each class. Without labels of both classes, every
    document gets a score of 1.
    """
    texts, lang, source = (sample.column(c).combine_chunks() for c in ("text", "lang", "source"))
    label = sample.column("label").combine_chunks().cast(pa.float64()).fill_null(-1).to_numpy()
    known = label >= 0
    aside = known & (np.cumsum(known) % 5 == 0)
    if len(set(label[aside])) < 2 or len(set(label[known & ~aside])) < 2:
        return QualityModel(np.zeros(TRIGRAMS), np.zeros(12 + 2 * NAMES), np.array([0, 0, 30.0]))
    # Text by text, so that memory follows the distinct trigrams.
    bags = [np.unique(content(texts[k : k + 1])[0], return_counts=True) for k in range(len(texts))]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(g) for g, _ in bags])
    grams = np.concatenate([g.astype(np.int32) for g, _ in bags])
    part = np.concatenate([(n / max(1, n.sum())).astype(np.float32) for _, n in bags])
    pages = metadata(texts, lang, source)
    mean, spread = pages.mean(axis=0), np.where(pages.std(axis=0) > 0, pages.std(axis=0), 1)
    mean[0] = 0  # the constant column stays
    pages = (pages - mean) / spread
    learnt = [np.where(aside, -1, label) for _ in range(2)]
    weights = [np.zeros(TRIGRAMS), np.zeros(pages.shape[1])]
    for step in range(rounds + 1):
        odds = []
        for view, y in enumerate(learnt):
            used = np.flatnonzero(y >= 0)
            share = _balance(y[used])
            if view:
                x = pages[used]
                weights[1] = _descend(weights[1], lambda w: x @ w, lambda e: x.T @ e, y[used], share, 5 * steps)
                odds.append(pages @ weights[1])
            else:
                at = np.flatnonzero(y[row] >= 0)
                r, g, p = np.searchsorted(used, row[at]), grams[at], part[at]
                weights[0] = _descend(
                    weights[0], lambda w: np.bincount(r, w[g] * p, len(used)), lambda e: np.bincount(g, e[r] * p, TRIGRAMS), y[used], share, steps
                )
                odds.append(np.bincount(row, weights[0][grams] * part, len(texts)))
        if step < rounds:
            for view in range(2):
                free = np.flatnonzero((learnt[1 - view] < 0) & ~aside)
                ranked = free[np.argsort(odds[view][free])]
                bar = np.median(np.abs(odds[view][known & ~aside]))
                low, high = ranked[:each], ranked[len(ranked) - min(each, len(ranked) // 2) :]
                learnt[1 - view][low[odds[view][low] < -bar]] = 0
                learnt[1 - view][high[odds[view][high] > bar]] = 1
    x = np.column_stack([*odds, np.ones(len(texts))])[aside]
    # Scores are meant to be probabilities, so calibration keeps the classes' true shares.
    combine = _descend(np.array([0.5, 0.5, 0.0]), lambda w: x @ w, lambda e: x.T @ e, label[aside], np.full(len(x), 1 / len(x)), 500)
    weights[1] = weights[1] / spread
    weights[1][0] -= mean @ weights[1]
    return QualityModel(*weights, combine)


def train(docs: DataFrame, labels: DataFrame, each: int = 1500, unlabelled: int = 1500, longest: int = 20_000) -> QualityModel:
    """Fit the model on at most ``2 * each`` labelled and about ``unlabelled`` other documents.

    None is over ``longest`` characters long. The unlabelled ones are those with the lowest hash of doc_id.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    known = common.labelled(docs, labels, "quality", each, longest).select("doc_id", "text", "lang", "source", F.col("label").cast("double"))
    ids = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").distinct().orderBy(F.xxhash64("doc_id")).limit(unlabelled)
    # The broadcast side has at most ``unlabelled`` rows.
    others = docs.where(F.length("text").between(1, longest)).join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    return common.fitted(known.unionByName(others.withColumn("label", F.lit(None).cast("double"))), fit)


def quality(text: Column, lang: Column, source: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that each whole document is of good quality; a null text counts as empty."""

    @F.arrow_udf("double")
    def of(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        return pa.array(model.score(text, lang, source))

    return of(text, lang, source)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more."""
    return docs.where(quality(F.col("text"), F.col("lang"), F.col("source"), train(docs, labels)) >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether the document passes."""
    docs = common.read(spark, data_dir, "documents")
    score = quality(F.col("text"), F.col("lang"), F.col("source"), train(docs, common.read(spark, data_dir, "labels")))
    return docs.select("doc_id", score.alias("score")).withColumn("good", F.col("score") >= 0.5)

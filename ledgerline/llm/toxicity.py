"""Toxicity scores from subword-bag embeddings.

Words are cut into character n-grams, whose embeddings are averaged over a passage of a few
words and go into a linear softmax with two classes. Misspelt and inflected insults share
most n-grams with those seen in training, and so score alike. A text is as
toxic as its most toxic passage, so one insult counts the same in a short text and a long
one. Embeddings and softmax are trained jointly by gradient descent in numpy, on a
bounded sample of labelled texts; each step learns from each text's currently most
toxic passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

BUCKETS = 1 << 17
PASSAGE = 4


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 3 to 5 characters of each word with its edges marked: word numbers and buckets."""
    text = np.frombuffer("".join(f"<{w}>" for w in words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy().astype(int) + 2)
    at, bucket, value = [], [], text.copy()
    for n in range(2, 6):
        value = value[:-1] * np.uint64(0x9E3779B97F4A7C15) + text[n - 1 :]
        if n > 2:
            whole = word[: len(value)] == word[n - 1 :]
            mixed = value[whole] * np.uint64(0xC2B2AE3D27D4EB4F)
            at.append(word[: len(value)][whole])
            bucket.append((mixed >> np.uint64(40)).astype(np.int32) % BUCKETS)
    return np.concatenate(at), np.concatenate(bucket)


def passages(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of passages of up to PASSAGE words, each within one text, and each passage's text."""
    starts = np.concatenate([[0], ends[:-1]])
    first = -(-(ends - starts) // PASSAGE)
    text = np.repeat(np.arange(len(ends)), first)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(first) - first, first)
    return starts[text] + rank * PASSAGE, text


@dataclass
class ToxicityModel:
    """``weights``: what each n-gram adds to the log-odds of its passage, before averaging; ``bias``: the rest."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        ends, code, words = common.words_of(texts)
        at, bucket = subwords(words)
        sums = np.bincount(at, self.weights[bucket], len(words))[code]
        counts = np.bincount(at, minlength=len(words))[code]
        start, text = passages(ends)
        means = np.add.reduceat(sums, start) / np.maximum(np.add.reduceat(counts, start), 1)
        top = np.full(len(ends), -np.inf)
        np.maximum.at(top, text, means)
        return 1 / (1 + np.exp(-np.clip(top + self.bias, -30, 30)))


def fit(texts: pa.Array, toxic: np.ndarray, size: int = 8, steps: int = 80, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Train embeddings of ``size`` dimensions and the softmax on whole texts with labels 0 and 1.

    Texts of both classes weigh the same in total. Without texts of both classes, every text gets score 0.
    """
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), -30.0)
    rng = np.random.default_rng(seed)
    ends, code, words = common.words_of(texts)
    word, bucket = subwords(words)
    order = np.argsort(word, kind="stable")
    word, bucket = word[order], bucket[order]
    edge = np.searchsorted(word, np.arange(len(words) + 1))
    counts = np.diff(edge)
    start, text = passages(ends)
    stop = np.minimum(start + PASSAGE, ends[text])
    n = np.maximum(np.add.reduceat(counts[code], start), 1)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())

    # Start from the passages whose words point most to the class of toxic texts.
    pair = np.unique(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) * len(words) + code)
    seen = [np.bincount(pair[toxic[pair // len(words)] == k] % len(words), minlength=len(words)) for k in (0, 1)]
    hint = np.log((seen[1] + 0.5) / toxic.sum()) - np.log((seen[0] + 0.5) / (1 - toxic).sum())
    hint = np.where(seen[1] > 1, hint, 0)
    value = np.maximum.reduceat(hint[code], start)

    embed, out = rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 0.1, (size, 2))
    bias, memory = np.zeros(2), [np.zeros((BUCKETS, size)), np.zeros((size, 2)), np.zeros(2)]
    for step in range(steps):
        if step >= 10:
            sums = np.bincount(word, (embed @ (out[:, 1] - out[:, 0]))[bucket], len(words))[code]
            value = np.add.reduceat(sums, start) / n
        ranked = np.lexsort((-value, text))
        top = ranked[np.flatnonzero(np.diff(text[ranked], prepend=-1))]
        used = np.concatenate([code[a:b] for a, b in zip(start[top], stop[top])])
        bag = np.repeat(np.arange(len(top)), stop[top] - start[top])
        lengths = counts[used]
        inner = np.repeat(edge[used] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        grams, bag = bucket[inner], np.repeat(bag, lengths)
        mean = np.stack([np.bincount(bag, embed[grams, k], len(top)) for k in range(size)], 1) / n[top, None]
        logits = mean @ out + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        wrong = (chance - np.eye(2)[toxic]) * share[:, None]
        back = (wrong @ out.T) / n[top, None]
        grads = [np.stack([np.bincount(grams, back[bag, k], BUCKETS) for k in range(size)], 1), mean.T @ wrong, wrong.sum(axis=0)]
        for part, grad, past in zip((embed, out, bias), grads, memory):
            past += grad**2
            part -= rate * grad / (np.sqrt(past) + 1e-12) * (grad != 0)
    return ToxicityModel(embed @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, each: int = 2500, longest: int = 20_000) -> ToxicityModel:
    """Fit the model on at most ``2 * each`` labelled texts of up to ``longest`` characters."""
    sample = common.labelled(docs.select("doc_id", "text"), labels, "toxic", each, longest)
    return common.fitted(sample, lambda rows: fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy().astype(int)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that each whole text is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(texts[k : k + 500]) for k in range(0, len(texts), 500)] or [np.empty(0)]))

    return of(text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores under 0.5."""
    return docs.where(toxicity(F.col("text"), train(docs, labels)) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = common.read(spark, data_dir, "documents")
    score = toxicity(F.col("text"), train(docs, common.read(spark, data_dir, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )

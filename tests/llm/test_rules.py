"""Quality rules against plain Python counts and exact binomial sums."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from math import comb

from pyspark.sql import functions as F

from ledgerline.llm import rules


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at: dict[tuple, list[int]] = {}
    for k in range(len(words) - 4):
        at.setdefault(tuple(words[k : k + 5]), []).append(k)
    repeated = {i for places in at.values() if len(places) > 1 for k in places for i in range(k, k + 5)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated), failed


def test_counts_equal_plain_ones(spark):
    rng = random.Random(7)
    # Made-up texts.
    texts = [None, "", " \n\t", "a b c d e", "a a a a a a", "a b c d e " * 2, "x\n x\nx\n\x0b\n\x0b\nx", "日本 🦜 #<é>\x85 \x1c \xa0", "w " * 30_000, " ".join(map(str, range(20_000)))]
    texts += ["".join(rng.choice("ab  \n\t|#") for _ in range(rng.randrange(120))) for _ in range(500)]
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, lang string, words int")
    got = rules.measured(docs).orderBy("doc_id").collect()
    assert [tuple(r)[2:8] for r in got] == [_expected(t) for t in texts]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 300), (3, 400), (19, 1000), (19, 950), (150, 9000), (5, 5), (0, 0)]
    rows = spark.createDataFrame([(float(k), float(n)) for k, n in cases], "k double, n double")
    p = Fraction(1, 50)
    for (k, n), (got,) in zip(cases, rows.select(rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()):
        exact = float(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))) if k < n * p else 1.0
        assert abs(got - exact) <= 1e-10 * exact


def test_cutoffs_remove_junk_and_keep_good_documents(spark):
    rng = random.Random(8)
    # Made-up words.
    words = "river stone cloud paper lamp green quiet under window music seven table".split()
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(2400)]
    junk = [" ".join(w + "%%%" for w in rng.choices(words, k=60)) for _ in range(300)]
    rows = [(k, t, ["en", None, "few"][0 if k % 9 else 1 + (k % 2)], "s") for k, t in enumerate(good + junk)]
    docs = spark.createDataFrame(rows + [(None, "a", "en", "s"), (1, None, "en", "s")], "doc_id bigint, text string, lang string, language string")
    labels = spark.createDataFrame([(k, int(k < 2400)) for k in range(2700)] + [(3, 0), (None, 1), (9999, 1), (4, None)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in rules.judged(docs, labels).where("kept").collect()}
    assert len(kept & set(range(2400))) >= 0.98 * 2400
    # Languages with too few labels for a certain cutoff keep everything.
    assert kept - set(range(2400)) == {k for k in range(2400, 2700) if k % 9 == 0}
    assert rules.judged(docs, labels.limit(0)).where("kept = base_failed").count() == 0
    assert rules.judged(docs.limit(0), labels).count() == 0

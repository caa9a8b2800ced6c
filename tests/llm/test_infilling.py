"""Fill-in-the-middle texts against cuts made with a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerline.llm import infilling


def _expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    i, j = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:i]), "".join(lines[i:j]), "".join(lines[j:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_lines_and_rebuilt(spark, monkeypatch):
    monkeypatch.setattr(infilling, "AT_ONCE", 1000)
    rng = random.Random(6)
    # Made-up texts; some hold marks or end in a part of one.
    texts = [None, "", "\n", "\n\n", "a", "a\n", "x <P> y\nz", "<S>", "a<\nP>b\n<M", "<\n<S\n", "\x0b\x8aĊ\r\n\x00\n", "日本\n語🦜\n" * 9, "line\n" * 50_000, "é" * 70_000]
    texts += ["".join(rng.choice("ab \n\n<PSM>é日🦜ଊ") for _ in range(rng.randrange(40))) for _ in range(600)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(None, "a\nb\nc", 1), (3, "\n\n", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, cut int")
    got = infilling.infilled(docs).withColumn("again", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, ((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got))) == sorted(
        map(repr, ((k, *_expected(k, t)) for k, t, _ in rows))
    )
    assert sorted((r.doc_id or 0, r.again) for r in got) == sorted((k or 0, t or "") for k, t, _ in rows)
    assert infilling.infilled(docs.limit(0)).count() == 0
    assert infilling.infilled(docs, rate=0).where("form != 'plain'").count() == 0

"""Token alignment against tokens placed one by one, with odd texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ledgerline.llm import alignment

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def _expected(texts):
    """The rules spelled out: whole texts, tokens placed by their bytes, and all links written out."""
    folder = os.environ["TOKENIZER_DIR"]
    left = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet, out, counts = alignment.byte_alphabet(), [], Counter()
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False)
        b = right.encode(text or "")
        names = [right.id_to_piece(i) for i in b]
        sides = [
            [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
            [(i, bytes([int(t[3:5], 16)]) if right.is_byte(i) else t.replace(SPACE, " ").encode()) for i, t in zip(b, names)],
        ]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            out.append(([], [], [], []))
            continue
        ends = []
        for side in sides:
            at, here = 0, []
            for _, t in side:
                at += len(t)
                here.append(at)
            ends.append(here)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for (i, _), e in zip(side, here) if lo < e <= hi] for side, here in zip(sides, ends)) for lo, hi in zip([0, *cuts], cuts)]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        out.append((sides[0], sides[1], groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for a, b, groups, links in out:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), len(links), digest, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)))
    return rows


def test_alignment_equals_tokens_placed_one_by_one(spark, tmp_path, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(5)
    # Made-up texts, some of them hard to cut.
    texts = [None, "", " ", "<|endoftext|> </s>", f"a{SPACE}b", "日本語 🦜🦜 ही́", "<0x0A>\x00\r\n\n x", "=" * 999, "can't  stop.\n\n  No\n", "word. " * 500]
    texts += ["".join(rng.choice("abethis A.,'s! \n\t  12_²é日🦜́<>|\x1c\x85") for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += texts[:30]
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id bigint, text string, pair int, block int").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(alignment, "OCCURRENCES", 50)
    got = alignment.document_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _expected(texts)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.document_alignment(spark, f"{tmp_path}/none").count() == 0


def test_small_blocks_change_nothing(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        models = f.read(), g.read()
    docs = spark.createDataFrame([(k % 7, f"Text {k} of many") for k in range(50)], "doc_id bigint, text string").coalesce(1)
    one, many = alignment.aligned(docs, *models), alignment.aligned(docs, *models, block_bytes=100)
    assert one.select("block").distinct().count() == 1 and many.select("block").distinct().count() > 5
    columns = [c for c in one.columns if c not in ("block", "pairs", "links")] + [F.array_sort("pairs")]
    assert sorted(one.select(columns).collect()) == sorted(many.select(columns).collect())

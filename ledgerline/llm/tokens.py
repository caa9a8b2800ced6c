"""Token counts of a byte-pair tokenizer, compiled to a finite-state transducer.

The tokenizer merges the best pair of neighbouring pieces until none is left. Two facts make that a
left-to-right automaton. A sequence of pieces is what the tokenizer returns exactly when
each two neighbours stay apart if tokenized together. And so the last token of
each prefix is the only piece that fits behind the last token of the prefix before it.
A state therefore holds, for each position from which a piece may still grow over the
next character, the last token up to there and how many tokens fewer there were. Reading a character
leads to one next state and adds a fixed number to the count, which may be
negative where tokens merge. States and transitions are compiled when a text first needs them.

Texts are cut into chunks before each space that follows another character, and around line breaks. No piece
spans such a cut, so a chunk leads from every state to the same state with the same count. Maps like that
compose by adding their counts, for all chunks of a batch in one prefix sum.
"""

from __future__ import annotations

import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Entries (states, transitions, looked-up pairs of pieces and chunks) after which a process empties its tables, which are
# filled again as needed. An entry takes 100 to 200 bytes.
KEPT = 2_000_000
# Longer chunks are counted anew each time.
LONGEST_KEPT = 50


class Transducer:
    """Counts tokens of normalized text, in which SPACE stands for a space."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.heads = {p[:k] for p in scores for k in range(1, len(p))}
        self.joints = {p[k : k + 2] for p in scores for k in range(len(p) - 1)}
        self.longest = max(map(len, scores), default=1)
        if any(a != SPACE and b == SPACE or "\n" in a + b for a, b in self.joints):
            raise ValueError("this tokenizer has pieces that span words or lines")
        self.reset()

    def reset(self) -> None:
        # A state is a tuple of (characters since, last token there, tokens since), nearest first.
        self.states: dict[tuple, int] = {}
        self.known: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.chunks: dict[str, int] = {}
        self.kept = 0
        self.number(((0, "", 0),))
        self.apart = cache(self._apart)
        self.whole = cache(lambda piece: len(piece) == 1 or piece in self.scores and self.merged(piece) == [piece])

    def number(self, state: tuple) -> int:
        """The number of a state, which is a new one if the state is."""
        if state not in self.states:
            self.states[state] = len(self.known)
            self.known.append(state)
            self.moves.append({})
            self.kept += 1
        return self.states[state]

    def merged(self, text: str) -> list[str]:
        """The tokenizer's definition: merge the best pair, the first of equals, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _apart(self, left: str, right: str) -> bool:
        return left[-1:] + right[:1] not in self.joints or self.merged(left + right) == [left, right]

    def move(self, state: int, text: str, char: str) -> tuple[int, int]:
        """Next state and change of the count for ``char``, which stands behind ``text`` in its chunk."""
        for since, last, fewer in reversed(self.known[state]):
            piece = text[len(text) - since :] + char
            self.kept += 1
            # A character that no piece holds is a token by itself, or one for each of its bytes.
            if self.whole(piece) and self.apart(last, piece):
                break
        cost = 1 if len(piece) > 1 or piece in self.scores else len(char.encode())
        change = cost - fewer
        grow = [(n + 1, t, k + change) for n, t, k in self.known[state] if text[len(text) - n :] + char in self.heads]
        return self.number(((0, piece, 0), *grow)), change

    def count(self, chunk: str) -> int:
        """Tokens of a chunk."""
        if (total := self.chunks.get(chunk)) is None:
            state = total = 0
            for k, char in enumerate(chunk):
                step = self.moves[state].get(char)
                if step is None:
                    if self.kept > KEPT:
                        here = self.known[state]
                        self.reset()
                        state = self.number(here)
                    step = self.moves[state][char] = self.move(state, chunk[max(0, k - self.longest) : k], char)
                state = step[0]
                total += step[1]
            if self.kept > KEPT:
                self.reset()
            if len(chunk) <= LONGEST_KEPT:
                self.chunks[chunk] = total
                self.kept += 1
        return total


@cache
def compiled(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Transducer]:
    """The tokenizer of a model file's content and its transducer, kept by each Python process."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    return pieces, Transducer({pieces.id_to_piece(i): pieces.get_score(i) for i in plain})


def count_tokens(texts: list[str | None], model: bytes) -> np.ndarray:
    """Tokens of each text."""
    pieces, transducer = compiled(model)
    chunks = [re.findall(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", pieces.normalize(t)) if t else [] for t in texts]
    total = np.cumsum([0, *(transducer.count(c) for text in chunks for c in text)])
    return np.diff(total[np.cumsum([0, *map(len, chunks)])])


def token_count(text: Column, model: bytes) -> Column:
    """Tokens of each whole text as the sentencepiece BPE ``model`` (a file's content) makes them.

    Begin and end tokens don't count, special tokens' names in a text are ordinary text, and null
    and empty texts have 0 tokens.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        parts = [count_tokens(texts[k : k + 200].to_pylist(), model) for k in range(0, len(texts), 200)]
        return pa.array(np.concatenate(parts or [np.empty(0, np.int64)]), pa.int64())

    return of(text)


def document_tokens(spark: SparkSession, data_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over ``limit`` tokens.

    ``model`` is the path of a sentencepiece BPE model; by default, piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    content = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    counted = common.read(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), content).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Fill-in-the-middle training texts: a document's middle moves behind its prefix and suffix.

Cuts fall between lines. The UTF-8 bytes of a batch of texts are read as 64-bit words. Arithmetic on whole words marks
each line break in the top bit of its byte, and the marks of every word are counted and added up. The k-th break is then in
the word where the running count reaches k, and dropping the lower marks of that word leaves its place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
ONE = np.uint64(1)
# Bytes of text that are marked at once; a single longer text is marked whole.
AT_ONCE = 8 << 20


class Marks:
    """Marked bytes of a text, one in the top bit of each marked byte, with how many come before each word."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def count(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bytes are marked."""
        word, rest = np.divmod(end, 8)
        lower = (ONE << (rest * 8).astype(np.uint64)) - ONE
        return self.before[word] + np.bitwise_count(np.append(self.marks, np.uint64(0))[word] & lower)

    def place(self, k: np.ndarray) -> np.ndarray:
        """The byte behind the ``k``-th mark, counted from 1."""
        word = np.searchsorted(self.before, k) - 1
        marks, more = self.marks[word], k - self.before[word] - 1
        while (left := more > 0).any():
            marks = np.where(left, marks & (marks - ONE), marks)
            more = more - left
        return word * 8 + np.bitwise_count((marks & -marks) - ONE).astype(np.int64) // 8 + 1


def zero_bytes(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is zero; no carry passes from one byte to the next."""
    return ~((words & LOW) + LOW | words | LOW)


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, and the characters before two cuts.

    The cuts are made behind ``first % (n + 1)`` and ``second % (n + 1)`` of the n lines, the smaller one first.
    """
    data = [t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.large_binary())]
    edges = np.append(0, np.cumsum([len(d) for d in data], dtype=np.int64))
    raw = np.zeros(edges[-1] // 8 * 8 + 8, np.uint8)
    raw[: edges[-1]] = np.frombuffer(b"".join(data), np.uint8)
    words = raw.view("<u8")
    breaks = Marks(zero_bytes(words ^ np.uint64(0x0A0A0A0A0A0A0A0A)))
    # The bytes that continue a character have 10 as their top bits.
    inner = Marks(words & ~(words << ONE) & ~LOW)
    start, end = edges[:-1], edges[1:]
    ended = breaks.count(start)
    closed = breaks.count(end) - ended
    n = closed + ((end > start) & (raw[np.maximum(end, 1) - 1] != 0x0A))
    cuts = []
    for unit in np.sort([first % (n + 1), second % (n + 1)], axis=0):
        at = np.where(unit > closed, end, start)
        inside = (unit > 0) & (unit <= closed)
        at[inside] = breaks.place((ended + unit)[inside])
        cuts.append(at - start - (inner.count(at) - inner.count(start)))
    return n, cuts[0], cuts[1]


def line_cuts(text: Column, first: Column, second: Column) -> Column:
    """Struct ``n``, ``prefix``, ``both``: lines of a text and the characters before the first and the second cut."""

    @F.arrow_udf("n bigint, prefix bigint, both bigint")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(sizes // AT_ONCE)) + 1).tolist(), len(texts)]
        one, two = first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)
        parts = [cut_lines(texts[i:j], one[i:j], two[i:j]) for i, j in zip(edges, edges[1:])]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], ["n", "prefix", "both"])

    return cut(text, first, second)


def infilled(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every document as a fill-in-the-middle text.

    Two cuts between lines, drawn from the ``seed`` and ``doc_id``, split a text into prefix, middle and suffix. ``rate`` per cent of
    the texts are rearranged: ``suffix_first`` per cent of these as suffix, prefix, middle (form ``spm``), the others as
    prefix, suffix, middle (``psm``), each part behind its mark. Texts that are empty or hold a mark stay as they are (``plain``), and
    null counts as empty. A null ``doc_id`` draws like an empty one, and repeated rows get the same cuts.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark))
    plain = (text == "") | marked | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), line_cuts(text, draws[0], draws[1]).alias("cut"))
    size = F.length("text").cast("int")
    first, both = F.col("cut.prefix").cast("int"), F.col("cut.both").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, both - first)
    suffix = F.substring("text", both + 1, size)
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    rearranged = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(rearranged, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(rearranged, F.col("cut.both") - F.col("cut.prefix")).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`infilled` was given, rebuilt from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text rebuilt from it."""
    done = infilled(common.read(spark, data_dir, "documents"))
    again = restored(F.col("output"), F.col("form"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(again, 256).alias("restored_sha256"),
    )

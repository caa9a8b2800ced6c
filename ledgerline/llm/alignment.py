"""Alignment of the tokens that a byte-level and a sentencepiece tokenizer make of the same texts.

Both tokenizers report the span of each token: characters for the byte-level one, bytes for
sentencepiece. Where spans don't overlap they cut the text directly. Tokens that hold only a part of a
character share its span, or have an empty one, and are placed by the number of bytes they decode to. Byte offsets
at which tokens of both end cut the text into groups, and each two tokens of one group are linked.

Neither tokenizer has tokens that span the cuts of CHUNK, so each different chunk of some thousand
documents is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

# Cuts behind a word, before a space that follows something else, and behind a single line break.
CHUNK = regex.compile(r" ?\p{L}+(?!\w)|.+?(?:(?<=\p{L})(?!\w)|(?<=\S)(?= )|(?<=\S\n)(?=\S)|$)", regex.S)
SPACE = re.compile(r" (?<=\S )")
# Chunks encoded at once, and chunk occurrences whose links are added up at once.
AT_ONCE, OCCURRENCES = 20_000, 400_000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary.

    Bytes with a visible Latin-1 character stand for themselves, the others for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Two tokenizers: ``byte_level`` is the content of a tokenizers JSON file, ``pieces`` that of a sentencepiece model."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.left = tokenizers.Tokenizer.from_str(byte_level)
        self.left.encode_special_tokens = True
        alphabet = byte_alphabet()
        names = [self.left.id_to_token(i) or "" for i in range(self.left.get_vocab_size())]
        self.left_bytes = [bytes(alphabet[c] for c in name) if alphabet.keys() >= set(name) else name.encode() for name in names]
        self.right = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.right.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for i in range(len(self.right))]
        single = [self.right.is_byte(i) for i in range(len(names))]
        self.right_bytes = [bytes([int(n[3:5], 16)]) if one else n.encode() for n, one in zip(names, single)]
        plain = [n for i, n in enumerate(names) if not (single[i] or self.right.is_control(i) or self.right.is_unknown(i))]
        if any(len(CHUNK.findall(n)) > 1 or "\n" in n for n in plain):
            raise ValueError("this sentencepiece model has pieces that span words or lines")

    def left_tokens(self, chunks: list[str], starts: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, the chunk of each and the byte at which it ends, by the byte-level tokenizer."""
        found = self.left.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        ids, chunk = np.array(found.ids, np.int64), np.array(found.word_ids, np.int64)
        ends = np.fromiter((end for _, end in found.offsets), np.int64, len(ids))
        # Spans count characters; this is where each character of all chunks begins.
        at = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text))
        return ids, chunk, placed(at[np.searchsorted(at, starts)[chunk] + ends], chunk, ids, self.left_bytes)

    def right_tokens(self, chunks: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same by sentencepiece, whose spans count bytes."""
        # sentencepiece puts a space before each text. It stands for the chunk's own first space; a chunk without one,
        # or with nothing else, is kept apart by a line break, and the tokens of both are skipped.
        spaced = np.array([len(c) > 1 and c[0] == " " for c in chunks])
        texts = [c[1:] if own else "\n" + c for c, own in zip(chunks, spaced)]
        found = [x.pieces for x in self.right.encode(texts, return_type="proto", num_threads=1)]
        size = np.array([len(x) for x in found])
        ids = np.array([p.id for x in found for p in x], np.int64)
        ends = np.array([p.end for x in found for p in x], np.int64)
        chunk = np.repeat(np.arange(len(chunks)), size)
        kept = spaced[chunk] | (np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size) >= 2)
        ids, chunk, ends = ids[kept], chunk[kept], ends[kept]
        return ids, chunk, placed(starts[chunk] + np.where(spaced[chunk], 1, -1) + ends, chunk, ids, self.right_bytes)

    def aligned(self, chunks: list[str]) -> Groups:
        raw = [c.encode() for c in chunks]
        text, starts = b"".join(raw), np.array([0, *accumulate(map(len, raw))])
        sides = []
        whole = np.ones(len(chunks), bool)
        for (ids, chunk, ends), table in (
            (self.left_tokens(chunks, starts, text), self.left_bytes),
            (self.right_tokens(chunks, starts), self.right_bytes),
        ):
            decoded = [table[i] for i in ids]
            if b"".join(decoded) != text:
                cuts = np.searchsorted(chunk, np.arange(len(chunks) + 1))
                whole &= [b"".join(decoded[i:j]) == r for i, j, r in zip(cuts, cuts[1:], raw)]
            sides.append((ids, chunk, ends))
        return Groups(*((ids[whole[chunk]], ends[whole[chunk]]) for ids, chunk, ends in sides), starts[1:], whole)


def placed(spans: np.ndarray, chunk: np.ndarray, ids: np.ndarray, table: list[bytes]) -> np.ndarray:
    """The byte at which each token ends.

    That is the end of its span if no token beside it ends at the same place. Other tokens hold a part of a
    character, and their bytes are counted from the token before.
    """
    same = spans[1:] == spans[:-1]
    clear = np.append(chunk[1:] != chunk[:-1], True) | ~(np.append(same, False) | np.append(False, same))[: len(ids)]
    behind = np.cumsum(np.array([len(t) for t in table])[ids])
    known = np.maximum.accumulate(np.where(clear, np.arange(len(ids)), -1))
    return np.where(known < 0, behind, spans[known] + behind - behind[known])


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges with these starts and sizes, and which range each is from."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, starts[which] + np.arange(len(which)) - (np.cumsum(sizes) - sizes)[which]


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


class Groups:
    """Token groups of chunks: their text, numbers of tokens, groups and links, and the pairs of ids they link."""

    def __init__(self, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], ends: np.ndarray, whole: np.ndarray):
        met = np.searchsorted(right[1], left[1])
        cuts = left[1][np.append(right[1], -1)[met] == left[1]]
        self.whole, limits = whole, np.append(0, np.searchsorted(cuts, ends, "right"))
        self.n_groups = np.diff(limits)
        texts, tokens, distinct = [], [], []
        for ids, at in (left, right):
            group = np.searchsorted(cuts, at)
            edges = np.searchsorted(group, np.arange(len(cuts) + 1))
            names = list(map(str, ids.tolist()))
            texts.append([",".join(names[i:j]) for i, j in zip(edges.tolist(), edges[1:].tolist())])
            tokens.append(np.diff(edges[limits]))
            # An id counts once in its group, with the number of its tokens.
            keys, times = summed(group << 32 | ids, np.ones(len(ids), np.int64))
            distinct.append((keys >> 32, keys & 0xFFFFFFFF, times))
        groups = [f"{a}|{b}" for a, b in zip(*texts)]
        self.texts = [";".join(groups[i:j]) for i, j in zip(limits.tolist(), limits[1:].tolist())]
        self.n_left, self.n_right = tokens
        (group, a, a_times), (other, b, b_times) = distinct
        edges = np.searchsorted(other, np.arange(len(cuts) + 1))
        which, k = spread(edges[group], np.diff(edges)[group])
        self.pairs, self.links = a[which] << 32 | b[k], a_times[which] * b_times[k]
        self.n_pairs = np.diff(np.searchsorted(group[which], limits))
        self.n_links = np.diff(np.append(0, np.cumsum(self.links))[np.append(0, np.cumsum(self.n_pairs))])


class Words(dict[str, tuple[int, ...]]):
    """The numbers of each word's chunks; chunks are numbered as they appear."""

    def __init__(self) -> None:
        self.chunks: dict[str, int] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = tuple(self.chunks.setdefault(c, len(self.chunks)) for c in CHUNK.findall(" " + word))
        return found


@cache
def compiled(byte_level: str, pieces: bytes) -> Aligner:
    """The two tokenizers, kept by each Python process."""
    return Aligner(byte_level, pieces)


def align_texts(aligner: Aligner, texts: list[str | None]) -> Iterator[dict[str, pa.Array]]:
    """Columns n_left, n_right, n_groups, n_links, groups, pairs and links of the texts, a part of them at a time."""
    words = Words()
    codes = [np.fromiter(chain.from_iterable(map(words.__getitem__, SPACE.split(t) if t else ())), np.int32) for t in texts]
    chunks = list(words.chunks)
    del words
    parts = [aligner.aligned(chunks[k : k + AT_ONCE]) for k in range(0, len(chunks), AT_ONCE)]
    del chunks

    def joined(name: str) -> np.ndarray:
        return np.concatenate([getattr(p, name) for p in parts] or [np.empty(0, np.int64)])

    whole = joined("whole").astype(bool)
    names = [t for p in parts for t in p.texts]
    counts = {n: joined(n) for n in ("n_left", "n_right", "n_groups", "n_links")}
    known, pair = np.unique(joined("pairs"), return_inverse=True)
    links, n_pairs = joined("links"), joined("n_pairs")
    del parts
    starts = np.cumsum(n_pairs) - n_pairs
    sizes = np.cumsum([len(c) for c in codes])
    edges = [0, *(np.flatnonzero(np.diff(sizes // OCCURRENCES)) + 1).tolist(), len(codes)]
    for i, j in zip(edges, edges[1:]):
        held = [c if whole[c].all() else c[:0] for c in codes[i:j]]
        columns = {n: pa.array([int(values[c].sum()) for c in held], pa.int64()) for n, values in counts.items()}
        columns["groups"] = pa.array([";".join(map(names.__getitem__, c.tolist())) for c in held], pa.string())
        # How often each text has each chunk, then how often it has each pair of ids.
        of = np.repeat(np.arange(len(held)), [len(c) for c in held])
        keys, times = summed(of * len(whole) + np.concatenate(held or [of]), np.ones(len(of), np.int64))
        text, chunk = np.divmod(keys, max(1, len(whole)))
        which, k = spread(starts[chunk], n_pairs[chunk])
        keys, times = summed(text[which] * len(known) + pair[k], times[which] * links[k])
        text, k = np.divmod(keys, max(1, len(known)))
        offsets = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(held)))), pa.int32())
        for name, values in (("pairs", known[k]), ("links", times)):
            columns[name] = pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64()))
        yield columns


def aligned(docs: DataFrame, byte_level: str, pieces: bytes, block_bytes: int = 16 << 20) -> DataFrame:
    """Token groups of every document.

    ``byte_level`` is the content of a tokenizers JSON file, ``pieces`` that of a sentencepiece model. Each text is encoded
    whole with a space before it, and names of special tokens are ordinary text. Returns ``doc_id``; the numbers of tokens ``n_left``
    and ``n_right``, of groups and of links; ``groups``, the ids as text like ``a1,a2|b1;a3|b2,b3``; ``pairs``, the different linked
    pairs of ids (a in the upper 32 bits, b in the lower) with the ``links`` of each; and ``block``, the same for
    documents that were aligned together, up to ``block_bytes`` of text or a single longer one.

    Null and empty texts, and those that one of the tokenizers changes, have no tokens. Repeated rows each give a row, and other
    columns are left out. Blocks are named at random, so save the result before joining it with itself.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = compiled(byte_level, pieces)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(sizes // block_bytes)) + 1).tolist(), len(batch)]
            for i, j in zip(cuts, cuts[1:]):
                block = uuid.uuid4().hex
                for columns in align_texts(aligner, batch["text"][i:j].to_pylist()):
                    n = len(columns["groups"])
                    yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][i : i + n], **columns, "block": pa.array([block] * n, pa.string())})
                    i += n

    schema = "doc_id bigint, n_left bigint, n_right bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, links array<bigint>, block string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, schema)


def link_counts(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`aligned`, saved, with how common each document's links are.

    A pair of ids counts once for each document that links it. ``count_sum`` adds up the counts of a document's links;
    ``n_best`` is how many of them have the highest count of all pairs with their left id, ties included.
    The counts go to the documents by block, each pair once for each block that holds it.
    """
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = common.stored(counts.withColumn("left", F.shiftright("pair", 32)))
    highest = counts.groupBy("left").agg(F.max("count").alias("highest"))
    needed = rows.select(F.col("block").alias("holder"), F.explode("pairs").alias("pair")).distinct().join(counts, "pair").join(highest, "left")
    needed = needed.select("holder", "pair", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
    kept = [c for c in rows.columns if c not in ("pairs", "links", "block")]

    def add_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, links = docs["pairs"].combine_chunks(), docs["links"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        edges = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        docs = docs.select(kept)
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            docs = docs.append_column(name, pa.array(np.diff(np.append(0, np.cumsum(links * known[column].to_numpy()[at]))[edges])))
        return docs

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(kept).schema) + ", n_best bigint, count_sum bigint"
    return rows.groupBy("block").cogroup(needed.groupBy("holder")).applyInArrow(add_up, schema)


def document_alignment(spark: SparkSession, data_dir: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    The paths of the tokenizers default to byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    folder = Path(os.environ.get("TOKENIZER_DIR", ""))
    left = Path(byte_level or folder / "byte_bpe_50k.json").read_text(encoding="utf-8")
    right = Path(pieces or folder / "piece_bpe_32k.model").read_bytes()
    digest = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = aligned(common.read(spark, data_dir, "documents"), left, right)
    rows = common.stored(rows.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", digest, "pairs", "links", "block"))
    return link_counts(rows)

"""Quality rules whose cutoffs keep good documents with a stated certainty.

Each rule is a share or mean that is high in junk. Labelled documents set the cutoffs, separately for each
language. One part of the good ones proposes sets of cutoffs: of one or more rules, each with, say, 1 % of these documents
beyond it. The other part tests each set: how many good documents does it reject? From the exact binomial distribution follows
how likely so few would be if the true rate were over the permitted one. A set passes below the permitted error, divided by
the number of tests over all languages and sets (Bonferroni). So with the stated certainty no language loses more good
documents than permitted. Of the sets that pass, the one that tells most labelled documents apart applies. A language
without one keeps all documents.

Everything is Spark SQL. Each text is read once, and its few numbers are stored for the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

BLANKS, SYMBOLS, WINDOW = " \t\n\x0b\x0c\r", "#*$%&|<>", 5
# How many of the rules apply, in the order of scores(), and the share of good documents beyond the cutoff of each.
CANDIDATES = [(rules, level) for rules in (1, 3, 5) for level in (0.0, 0.002, 0.01)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, split at the ASCII white space characters."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that occurs twice or more, its first time included."""

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))

    def exact(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.struct(F.concat_ws(" ", *(F.get(w, i + k) for k in range(WINDOW))).alias("window"), i.alias("at"))
        )
        return let(F.sort_array(windows), lambda s: covered(F.sort_array(F.transform(F.filter(s, lambda x, k: twice(s, x, k)), lambda x: x["at"]))))

    def twice(s: Column, x: Column, k: Column) -> Column:
        return F.coalesce(F.get(s, k + 1)["window"] == x["window"], F.lit(False)) | F.coalesce(F.get(s, k - 1)["window"] == x["window"], F.lit(False))

    def covered(starts: Column) -> Column:
        own = let(starts, lambda p: F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def differ(w: Column) -> Column:
        return let(hashed(w), lambda h: F.size(F.array_distinct(h)) == F.size(h))

    # Texts whose windows all differ in their hashes repeat none; the others are compared word by word.
    return let(words, lambda w: F.when((F.size(w) <= WINDOW) | differ(w), 0).otherwise(exact(w)))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with their counts of words, characters, symbols, repeated lines and repeated words, and ``base_failed``.

    A text fails at once with under 10 words, or with over 20 % of its words in repeated windows. Null counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    counts = docs.select(
        "doc_id",
        "lang",
        let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        F.length(F.translate(text, BLANKS, "")).alias("chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"),
    )
    n, repeated = F.col("words.n"), F.col("words.repeated")
    return counts.select(
        "doc_id",
        "lang",
        n.cast("bigint").alias("n_words"),
        F.col("chars").cast("bigint").alias("word_chars"),
        F.col("symbols").cast("bigint").alias("n_symbols"),
        F.col("lines.repeated").cast("bigint").alias("n_dup_lines"),
        repeated.cast("bigint").alias("n_repeat_words"),
        ((n < 10) | (F.lit(100).cast("bigint") * repeated > F.lit(20).cast("bigint") * n)).alias("base_failed"),
        F.col("lines.n").cast("bigint").alias("n_lines"),
    )


def scores() -> Column:
    """One score per rule, all higher for junk: symbols, repeated lines, repeated words, and words too long or too short."""
    word = F.try_divide("word_chars", "n_words")
    shares = [F.try_divide("n_symbols", "word_chars"), F.try_divide("n_dup_lines", "n_lines"), F.try_divide("n_repeat_words", "n_words"), word, -word]
    return F.array(*(F.coalesce(s.cast("double"), F.lit(0.0)) for s in shares))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n! by Stirling's series, which is exact to rounding from 9 on; smaller n are raised by 8 factors."""
    x = n + 9.0
    # Half the logarithm of 2 pi, then the series in odd powers of 1 / x.
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727
    for power, divisor in ((1, 12), (3, -360), (5, 1260), (7, -1680)):
        series = series + 1 / (divisor * F.pow(x, F.lit(power)))
    for k in range(1, 9):
        series = series - F.log(n + float(k))
    return series


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The chance of ``k`` or fewer hits in ``n`` draws that each hit with chance ``rate``; 1 unless k < n * rate.

    Adds up the terms from k downwards. They shrink so fast that those over 10 * sqrt(n) below k don't change the sum.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    steps = F.sequence(F.lit(0), F.least(k, F.ceil(10 * F.sqrt(n))).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)
        return F.struct(term.alias("term"), (so_far["sum"] + so_far["term"]).alias("sum"))

    return F.when(k < n * rate, first * F.aggregate(steps, start, add, lambda x: x["sum"])).otherwise(1.0)


def beyond(scores: Column, cutoffs: Column) -> Column:
    """Whether a document has any score over its cutoff."""
    return F.exists(F.zip_with(scores, cutoffs, lambda s, c: s > c), lambda x: x)


def cutoffs(scored: DataFrame, labels: DataFrame, permitted: float, error: float) -> DataFrame:
    """Per ``language``, the best ``cutoffs`` that pass their test, with the good documents ``tested`` and ``rejected``.

    Documents with contradicting labels are left out. A quarter of the good ones proposes cutoffs, the rest tests them.
    """
    label = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other").drop("other")
    known = scored.where(~F.col("base_failed")).join(label, "doc_id").select(
        F.col("lang").alias("language"), scores().alias("scores"), (F.col("quality") == 1).alias("good"), (F.crc32(F.col("doc_id").cast("string")) % 4 == 0).alias("proposes")
    )
    rules, sets, shares = range(5), range(len(CANDIDATES)), sorted({level for _, level in CANDIDATES})
    placed = [F.percentile_approx(F.col("scores")[r], [1 - share for share in shares], 10_000).alias(f"rule{r}") for r in rules]
    proposed = known.where("good and proposes").groupBy("language").agg(*placed)
    lists = [F.array(*(F.col(f"rule{r}")[shares.index(level)] if r < active else F.lit(float("inf")) for r in rules)) for active, level in CANDIDATES]
    proposed = proposed.select(F.col("language").alias("proposer"), F.array(*lists).alias("sets"))
    tested = known.where("not (good and proposes)").join(proposed, F.col("language").eqNullSafe(F.col("proposer")))
    out = [beyond(F.col("scores"), F.col("sets")[k]) for k in sets]
    tested = common.stored(
        tested.groupBy("language").agg(
            F.count_if("good").alias("tested"),
            F.first("sets").alias("cutoffs"),
            F.array(*(F.count_if(F.col("good") & o) for o in out)).alias("rejected"),
            F.array(*(F.count_if(~F.col("good") & o) for o in out)).alias("removed"),
        )
    )
    limit = error / max(1, tested.count() * len(CANDIDATES))
    each = tested.select("language", "tested", F.posexplode(F.arrays_zip("cutoffs", "rejected", "removed")).alias("place", "at")).select("*", "at.*")
    passed = each.where(binomial_tail(F.col("rejected").cast("double"), F.col("tested").cast("double"), permitted) <= limit)
    best = F.max_by(F.struct("cutoffs", "tested", "rejected"), F.struct(F.col("removed") - F.col("rejected"), -F.col("place")))
    return passed.groupBy("language").agg(best.alias("best")).select("language", "best.*")


def judged(docs: DataFrame, labels: DataFrame, permitted: float = 0.02, error: float = 0.05) -> DataFrame:
    """Every document's counts and whether the rules keep it.

    With certainty 1 - ``error``, the cutoffs reject at most the share ``permitted`` of the good documents of every language
    that pass the base rules. Null is a language of its own. Documents without an id are judged too but teach nothing, and so do
    labels of no document. Repeated rows are judged alike. Without labels, all documents that pass the base rules stay.
    """
    scored = common.stored(measured(docs))
    # A table of known size: Spark sends it to all tasks if it is small and joins by language otherwise.
    chosen = common.stored(cutoffs(scored, labels, permitted, error).select("language", "cutoffs"))
    found = scored.join(chosen, F.col("lang").eqNullSafe(F.col("language")), "left")
    kept = ~F.col("base_failed") & ~F.coalesce(beyond(scores(), F.col("cutoffs")), F.lit(False))
    return found.withColumn("kept", kept).drop("lang", "language", "cutoffs", "n_lines")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(common.read(spark, data_dir, "documents"), common.read(spark, data_dir, "labels"))

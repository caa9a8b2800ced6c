"""Main text of web pages, as the maximum-scoring subsequence of a page's words and tags.

Words score positive and opening tags negative, so text scores well and menus
don't. A linear scan finds the contiguous region with the highest total. The weights come from labelled pages, whose
main text is marked by an ``article`` element: a tag costs more the more often it
stands outside the main text. An element whose tag, class and id mostly mark text outside is left out
where it stands within the region, and its words cost a little instead. Within an article nothing costs, so it stays whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common

# Elements whose content is no text of the page.
_UNSEEN = "script|style|noscript|template|textarea|select|button|iframe|svg|title"
_ATTRIBUTES = r"(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+"
_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNSEEN})(?![^\s/>])(?:{_ATTRIBUTES}(?<=/)>|.*?(?:</\1\s*>|\Z))|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>|<[!?][^>]*+>|([^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements that hold parts of a page, and those that begin and end a block of text.
SECTIONS = frozenset("article aside body div dl fieldset footer form header main nav ol section table ul".split())
BLOCKS = SECTIONS | frozenset("address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hr li p pre td th tr".split())
# What sections are taken for before labelled pages say otherwise.
_ASIDE = re.compile(
    r"\b(aside|footer|form|header|nav|ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|menu|modal|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)\b"
)
# Of these, names that a chapter of an article may have as well, and the words for each link from which it reads as one.
_TOPIC = re.compile(r"menu|navigation|related|share|sharing|social|widget")
_PROSE = 15
# Names that say what a section has, not what it is.
_STATE = re.compile(r"(?:has|with|without|no)[-_].*|.*[-_](?:open|closed|enabled|disabled)")


@dataclass(slots=True)
class Part:
    """A text or an opening tag: ``sections`` are the sections it stands in, outermost first."""

    tag: str
    text: str
    sections: tuple[str, ...]
    block: int


def parts(html: str) -> Iterator[Part]:
    """Texts and opening tags of a page in order; end tags may be missing."""
    open_tags: list[tuple[str, str]] = []
    sections: tuple[str, ...] = ()
    block = 0
    for found in _PART.finditer(html):
        _, closing, tag, attributes, text = found.groups()
        if text:
            yield Part("", text, sections, block)
        elif tag:
            tag = tag.lower()
            block += tag in BLOCKS
            if tag in SECTIONS:
                if not closing:
                    names = sorted(n.lower() for name in _NAME.findall(attributes) for n in "".join(name).split())
                    open_tags.append((tag, " ".join([tag, *names])))
                elif (at := next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)) is not None:
                    del open_tags[at:]
                sections = tuple(name for _, name in open_tags)
            if not closing:
                yield Part(tag, " " if tag == "br" else "", sections, block)


def _tag(section: str) -> str:
    return section.partition(" ")[0]


def _marked(sections: tuple[str, ...]) -> bool:
    return any(_tag(s) == "article" for s in sections)


@dataclass
class PageModel:
    """Shares of words (by section) and of tags that lie outside the main text of labelled pages."""

    sections: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def outside(self, section: str) -> bool:
        tag, *names = section.split(" ")
        if tag in ("body", "main"):
            return False
        if tag == "article":  # Only a whole name makes an article a comment or an advert.
            return any(_ASIDE.fullmatch(n) for n in names)
        share = self.sections.get(section)
        if share is None:
            return bool(_ASIDE.search(" ".join([tag, *(n for n in names if not _STATE.fullmatch(n))]).replace("-", " ").replace("_", " ")))
        return share > 0.5

    def asides(self, sections: tuple[str, ...]) -> tuple[tuple[str, ...], ...]:
        """Those of the nested ``sections`` that mark text outside, each with the sections around it."""
        # A header in an article belongs to the article.
        return tuple(sections[: k + 1] for k, s in enumerate(sections) if self.outside(s) and not (_tag(s) == "header" and _marked(sections[:k])))

    def wrappers(self, words: Counter, signs: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
        """Sections that seem to mark text outside but enclose the main text.

        ``words`` counts the words in each place, and ``signs`` are the places of articles and main headings. Where all of these
        stand in such sections, and with more text than there is elsewhere, the sections around them are wrappers.
        """
        held: Counter = Counter()
        for sections, n in words.items():
            held[self.asides(sections)] += n
        around = {self.asides(s) for s in signs}
        around = [a for a in around if not any(_tag(s[-1]) in ("aside", "footer", "header", "nav") for s in a)]
        best = min(around, key=lambda a: (len(a), -held[a], a), default=())
        return set(best) if held[best] > held[()] else set()

    def chapters(self, words: Counter, links: Counter) -> set[tuple[str, ...]]:
        """Sections of an article that only seem to mark text outside by a name like "related", but hold prose."""
        held: dict[tuple[str, ...], list[int]] = {}
        for count, k in ((words, 0), (links, 1)):
            for sections, n in count.items():
                for s in self.asides(sections):
                    if _marked(s[:-1]) and _tag(s[-1]) in ("div", "section"):
                        held.setdefault(s, [0, 0])[k] += n
        named = {s: {n for n in re.split(r"[\s_-]+", s[-1])[1:] if _ASIDE.fullmatch(n)} for s in held}
        return {s for s, (n, linked) in held.items() if n >= _PROSE * max(1, linked) and named[s] and all(map(_TOPIC.fullmatch, named[s]))}

    def text(self, html: str | None) -> str:
        """Main text of a page: its blocks in page order, separated by an empty line."""
        words: Counter = Counter()
        links: Counter = Counter()
        signs: set[tuple[str, ...]] = set()
        found = list(parts(html or ""))
        for part in found:
            if part.tag in ("article", "main", "h1"):
                signs.add(part.sections)
            elif part.tag == "a":
                links[part.sections] += 1
            elif part.text.strip():
                words[part.sections] += len(part.text.split())
        wrappers = self.wrappers(words, signs) | self.chapters(words, links)
        places: dict[tuple[str, ...], tuple[bool, bool]] = {}
        total = best = 0.0
        region, start, seen = (0, 0), 0, []
        for part in found:
            if (place := places.get(part.sections)) is None:
                asides = [s for s in self.asides(part.sections) if s not in wrappers]
                # An article is the main text from end to end, so what is left out within it costs nothing.
                place = places[part.sections] = bool(asides), _marked(asides[0][:-1] if asides else part.sections)
            out, within = place
            if part.tag and part.tag != "br":
                total -= 0 if within else max(0.01, 0.6 * self.tags.get(part.tag, 0.1))
            elif part.text.strip() and not (out and within):
                total += len(part.text.split()) * (-0.1 if out else 1)
            if total <= 0:
                total, start = 0.0, len(seen) + 1
            seen.append(None if out or not part.text else part)
            if total > best:
                best, region = total, (start, len(seen))
        blocks: dict[int, list[str]] = {}
        for part in filter(None, seen[slice(*region)]):
            blocks.setdefault(part.block, []).append(part.text)
        return "\n\n".join(text for block in blocks.values() if (text := " ".join(unescape("".join(block)).split())))


def fit(pages: Iterable[str]) -> PageModel:
    """Weights from pages that mark their main text; other pages say nothing."""
    words, tags = (Counter(), Counter()), (Counter(), Counter())
    for html in pages:
        found = list(parts(html))
        if any(_marked(p.sections) for p in found):
            for part in found:
                inside = _marked(part.sections)
                if part.tag:
                    tags[inside][part.tag] += 1
                # Outside, the outermost section below the body is to blame.
                own = [s for s in part.sections if not s.startswith("body")]
                for section in set(own if inside else own[:1]) if part.text.strip() else ():
                    words[inside][section] += len(part.text.split())
    known = {s for s in words[0] | words[1] if not s.startswith("article")}
    share = lambda count, key: count[0][key] / (count[0][key] + count[1][key])
    return PageModel({s: share(words, s) for s in known}, {t: share(tags, t) for t in tags[0] | tags[1]})


def train(pages: DataFrame, sample: int = 300, longest: int = 100_000) -> PageModel:
    """Fit the model on at most ``sample`` pages that have an ``article`` and up to ``longest`` characters."""
    ids = pages.where((F.length("html") <= longest) & F.contains(F.lower("html"), F.lit("<article"))).select("page_id")
    ids = ids.distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    # The broadcast side has at most ``sample`` rows.
    rows = pages.where(F.length("html") <= longest).join(F.broadcast(ids), "page_id").dropDuplicates(["page_id"])
    return fit(r.html for r in rows.select("html").collect())


def main_text(html: Column, model: PageModel) -> Column:
    """Main text of whole pages; empty for null and for pages without any."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(p.as_py()) for p in pages], pa.string())

    return of(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = common.read(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), train(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))

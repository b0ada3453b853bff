"""The main text of web pages, by containers that the pages of a host agree on.

Each page scores its containers by the text that stands in them.  The best one votes for its
path: the tags and classes from the root, with numbers made alike.  The votes are counted by
host, and every page is read again with the paths that its host prefers.  A preferred path has to
hold most of the text in the page's own best container, so a box of another layout never
stands for the article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.storage import written

# One match is a comment, an element whose content isn't page text, or a tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|title|textarea|noscript|template|iframe|select|button|svg|canvas)\b[^>]*(?<!/)>.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^<>\"']++|\"[^\"<]*\"|'[^'<]*')*+[^<>]*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([^\s\"'/=]++)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
NOT_SHOWN = re.compile(r"\bdisplay\s*:\s*none", re.IGNORECASE)

CONTAINERS = frozenset(
    "html body main article section div header footer nav aside form table tbody thead tfoot ul ol dl menu dialog figure details fieldset".split()
)
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre address hr figcaption summary caption legend".split())
# Elements beside the article, by tag and by a class, id or role.
ASIDE_TAGS = frozenset("nav aside footer form menu dialog fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup privacy promo "
    "promotion recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# A name of several parts, as "comment-list", counts if the others are among these. Others, as
# "has-sidebar" or "content-sidebar-wrap", tell of a layout around the article.
ASIDE_PARTS = ASIDE_WORDS | frozenset("area bar block body box buttons form header icons item links list posts section site title".split())
DEEPEST = 50
ARTICLE = re.compile(r"article|content|entry|main|post|story|text")


@lru_cache(maxsize=10_000)
def _is_aside(name: str) -> bool:
    """Whether a class, id or role names something beside the article; numbers in it don't count."""
    parts = {p for p in re.split(r"[-_]+", re.sub(r"\d[^-_]*", "", name)) if p}
    return parts <= ASIDE_PARTS and bool(parts & ASIDE_WORDS)


class Page:
    """The containers of a page, each with its path, and the blocks of text in them."""

    def __init__(self, source: str):
        self.paths = [""]
        self.names = [""]  # the last part of each path
        self.parents = [0]
        self.aside = [False]
        self.hidden = [False]
        self.articles: list[int] = []  # main and article elements that aren't comments or the like
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters inside links
        tags, stack, parts, linked, in_link = [""], [0], [], 0, False

        def end_block() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self.blocks.append((stack[-1], text, linked))
            parts.clear()
            linked = 0

        at = 0
        for m in TOKEN.finditer(source):
            if m.start() > at:
                parts.append(source[at : m.start()])
                linked += in_link * (m.start() - at)
            at = m.end()
            tag = (m["tag"] or "").lower()
            if tag == "a":
                in_link = not m["close"]
            elif tag in ("br", "td", "th"):
                parts.append(" ")
            elif tag in BLOCKS:
                end_block()
            elif tag in CONTAINERS:
                end_block()
                if not m["close"]:
                    self._open(tag, m["more"], stack[-1])
                    stack.append(len(self.paths) - 1)
                    tags.append(tag)
                elif tag in tags:
                    last = len(tags) - 1 - tags[::-1].index(tag)
                    del tags[last:], stack[last:]
        parts.append(source[at:])
        end_block()
        self._settle()

    def _open(self, tag: str, more: str, parent: int) -> None:
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(more)} if more else {}
        named_aside = any(_is_aside(name) for key in ("class", "id", "role") for name in named.get(key, "").lower().split())
        own_header = tag == "header" and not any(self.names[c].startswith(("article", "main")) for c in self._upwards(parent))
        classes = sorted({re.sub(r"\d+", "#", c) for c in named.get("class", "").lower().split()})
        above, name = self.paths[parent], ".".join([tag, *classes])
        if above.count(">") >= DEEPEST:  # a digest keeps deep paths short and apart
            above = f"#{hashlib.sha256(above.encode()).hexdigest()[:16]}"
        if tag == "main" or tag == "article" and not named_aside:
            self.articles.append(len(self.paths))
        self.paths.append(f"{above}>{name}")
        self.names.append(name)
        self.parents.append(parent)
        whole = tag in ("html", "body")
        self.hidden.append(not whole and ("hidden" in named or named.get("aria-hidden", "").lower() == "true" or bool(NOT_SHOWN.search(named.get("style", "")))))
        self.aside.append(tag in ASIDE_TAGS or own_header or named_aside and not whole and tag not in ("main", "article"))

    def _upwards(self, container: int) -> Iterator[int]:
        """The container and all that enclose it, but not the page itself."""
        while container:
            yield container
            container = self.parents[container]

    def _settle(self) -> None:
        """Let marks hold for all that a container encloses, but never for the article.

        Of several article elements, those count that are shown and have at least half the text
        of the longest, so that teasers stay beside it.
        """
        if self.articles and (any(self.aside) or any(self.hidden)):
            inside, unseen = [0] * len(self.paths), self.hidden.copy()
            for container, text, _ in self.blocks:
                inside[container] += len(text)
            for c in range(len(inside) - 1, 0, -1):
                inside[self.parents[c]] += inside[c]
            for c, parent in enumerate(self.parents):
                unseen[c] |= unseen[parent]
            texts = [c for c in self.articles if inside[c]]
            texts = [c for c in texts if not unseen[c]] or texts
            longest = max((inside[c] for c in texts), default=0)
            for c in texts:
                while c and 2 * inside[c] >= longest:
                    self.aside[c] = self.hidden[c] = False
                    c = self.parents[c]
        for c, parent in enumerate(self.parents):
            self.aside[c] |= self.hidden[c] or self.aside[parent]

    def best(self) -> str | None:
        """The path of the container with the most text: a block counts for the container that it
        stands in, half for the one above, and less inside links."""
        scores: dict[int, float] = defaultdict(float)
        for container, text, linked in self.blocks:
            if not self.aside[container]:
                worth = max(0, len(text) - 2 * linked)
                scores[container] += worth
                if container:
                    scores[self.parents[container]] += worth / 2
        for container in scores:
            last = self.names[container]
            scores[container] *= 2 if last.startswith(("article", "main")) else 1.25 if ARTICLE.search(last) else 1
        return self.paths[self._whole(max(scores, key=lambda c: (scores[c], -c)))] if scores else None

    def _whole(self, best: int) -> int:
        """The container of the whole article that ``best`` is the largest part of.

        That is the outermost article element around it, or the main element if that holds no other
        article. Without either, it grows over containers that are named like an article, or that
        only add further sections.
        """
        around = list(self._upwards(best))
        marked = [c for c in around if c in self.articles]
        articles = [c for c in marked if self.names[c].startswith("article")]
        if marked:
            mains = [c for c in marked if c not in articles]
            if not articles or mains and not self._other_articles(mains[-1], articles[-1]):
                return mains[-1]
            return articles[-1]
        for c in around[1:]:
            tag = self.names[c].partition(".")[0]
            if tag in ("html", "body"):
                break
            if ARTICLE.search(self.names[c]) or self._adds_sections(c, best):
                best = c
        return best

    def _holders(self, outer: int, inner: int) -> list[list[int]]:
        """For each block inside ``outer`` but outside ``inner``, the containers between it and ``outer``."""
        chains = (list(self._upwards(c)) for c, _, _ in self.blocks if not self.aside[c])
        return [chain[: chain.index(outer)] for chain in chains if outer in chain and inner not in chain]

    def _other_articles(self, outer: int, article: int) -> bool:
        return any(c in self.articles for chain in self._holders(outer, article) for c in chain)

    def _adds_sections(self, outer: int, best: int) -> bool:
        added = self._holders(outer, best)
        return bool(added) and all(chain and self.names[chain[-1]].startswith("section") for chain in added)

    def within(self, path: str) -> dict[int, str]:
        """The blocks inside the containers with this path, by their place in the page."""
        inside = [False] * len(self.paths)
        for c, own in enumerate(self.paths):
            inside[c] = own == path or bool(c and inside[self.parents[c]])
        return {i: text for i, (c, text, _) in enumerate(self.blocks) if inside[c] and not self.aside[c]}

    def text(self, preferred: Iterable[str] = ()) -> str:
        """The blocks of the main text, a line each: those of the first preferred path with most
        of the best container's text, else those of the best container."""
        best = self.best()
        if best is None:
            return ""
        own, there = self.within(best), set(self.paths)
        for path in preferred:
            found = self.within(path) if path in there else {}
            if 2 * sum(len(own[i]) for i in found.keys() & own.keys()) > sum(map(len, own.values())):
                return "\n".join(found.values())
        return "\n".join(own.values())


def host(url: Column) -> Column:
    """The host of a url in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def host_paths(pages: DataFrame, most: int = 8) -> DataFrame:
    """``(host, paths)``: the container paths that a host's pages vote for, best first.

    Votes are added up before they are shuffled, and each task passes on only its ``most`` best
    paths of a host, so a host may have any number of them. Only the ``most`` preferred paths are tried on
    a page; a page that has none of them uses its own best container, so none is lost. Pages
    without a host have nothing in common and don't vote.
    """

    @F.arrow_udf("string")
    def vote(sources: pa.Array) -> pa.Array:
        return pa.array([Page(x.as_py() or "").best() for x in sources], pa.string())

    hosted = pages.select(host(F.col("url")).alias("host"), "html").where("host != ''")
    votes = hosted.select("host", vote(F.col("html")).alias("path")).groupBy("host", "path").count()
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    best = votes.where("path IS NOT NULL").withColumn("place", place).where(F.col("place") <= most)
    return best.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias("paths"))


def with_main_text(pages: DataFrame, out: str = "main_text") -> DataFrame:
    """Add the main text of each page; ``pages`` has ``url`` and ``html``.

    Null and empty pages, and pages without text, give an empty text. Each page
    without a url stands alone. Repeated rows give equal texts.
    """
    paths = written(host_paths(pages), "main_text")

    @F.arrow_udf("string")
    def read(sources: pa.Array, preferred: pa.Array) -> pa.Array:
        return pa.array([Page(x.as_py() or "").text(p.as_py() or ()) for x, p in zip(sources, preferred, strict=True)], pa.string())

    own = pages.columns
    rows = pages.select(F.struct(*own).alias("row"), host(F.col("url")).alias("host"))
    found = rows.join(paths, "host", "left").select("row", read(F.col("row.html"), F.col("paths")).alias("text"))
    return found.select(*[F.col("row")[c].alias(c) for c in own if c != out], F.col("text").alias(out))

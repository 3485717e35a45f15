"""Main text of web pages from the container that a host's pages agree on.

Pages of one host share a layout, so the place of the main text is decided for
the host, not for each page. A first pass scores every page's containers by the
running text in them. Each container passes its score on to the outermost one
around it that adds article text but no part of the page's frame, such as menus
or sidebars, so headings and leads beside the longest box stay with it. The
generalised path of that container (tags and classes of the containers from the body
down, digits removed) gets the score as its share of the page's one vote. Spark adds
the votes per host. A second pass extracts every page again from the host's
winning path; a page without such a container uses its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms, reader comments,
scripts and styles are left out wherever they stand. Blocks such as paragraphs,
headings and list items become lines; white space inside them becomes one
space, and character references are decoded.

Edge cases: null or empty html, and pages without text, give an empty text;
missing end tags are tolerated; pages without a host vote together; equal votes
go to the first path in alphabetical order.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import small_batches, stored
from wordloom.llm.url_filter import url_host
from wordloom.operators.joins import small_side

# A quote only opens a value after an equals sign. The pattern never goes back, so its
# time grows with the length of a tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}

# Elements that never hold main text.
ASIDE_TAGS = {
    "head", "nav", "footer", "aside", "form", "noscript", "template", "svg", "button", "select",
    "dialog", "menu", "object", "canvas", "audio", "video", "fieldset",
}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
# A class or id names an aside if it has one of these words and otherwise only words
# for boxes: "related-posts" does, "related-work" and "with-sidebar" don't.
ASIDE_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
    "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert", "newsletter", "subscribe",
    "popup", "modal", "overlay", "sidebar", "aside", "menu", "nav", "navbar", "navigation", "breadcrumb",
    "breadcrumbs", "footer", "header", "masthead", "comment", "comments", "disqus", "reply", "replies",
    "respond", "share", "sharing", "social", "related", "recommended", "widget", "pagination", "login", "signup",
}

BOX_WORDS = {
    "area", "articles", "background", "bar", "block", "body", "bottom", "box", "button", "buttons", "container",
    "content", "desktop", "form", "global", "group", "icons", "inner", "item", "items", "left", "links", "list", "main",
    "media", "mobile", "news", "outer", "page", "panel", "posts", "primary", "right", "row", "secondary", "section",
    "site", "slot", "stories", "text", "toggle", "top", "unit", "user", "web", "wrap", "wrapper", "zone",
}

# Asides that frame a page: a container with more of them than the text inside it
# reaches beyond the article.
FRAME_TAGS = {"nav", "footer", "header", "aside"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary"}
FRAME_WORDS = {"sidebar", "aside", "menu", "nav", "navbar", "navigation", "footer", "header", "masthead"}

# Names of boxes that hold an article; a header in them belongs to the text.
ARTICLE_WORDS = {"article", "entry", "post", "story"}

# Elements that can contain the main text, and those that start a new line of it.
CONTAINERS = {"body", "div", "article", "main", "section", "td", "center"}
STRUCTURE = CONTAINERS | ASIDE_TAGS | {"html", "header", "table", "tr", "th", "ul", "ol", "dl", "figure", "blockquote"}
BLOCKS = STRUCTURE | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "address", "hr", "figcaption",
    "caption", "details", "summary", "hgroup", "tbody", "thead", "tfoot", "option", "legend",
}

# Parts of a table that end where the next one of their kind begins.
CELLS = {"td", "th"}
ROWS = {"tr", "tbody", "thead", "tfoot"}

# Containers that are told apart inside each other; text further down belongs to the last.
MAX_DEPTH = 64

# Void or empty elements never enclose anything, even if they are in the lists above.
VOID = {"hr", "br", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}

# What an element that is made for main text counts more than others, and what
# is left of a text's score one container further up.
MAIN_FACTOR = 3.0
MAIN_TAGS = {"article", "main"}
UPWARD = 0.5


def _names(attributes: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)}


def _labels(names: dict[str, str]) -> Iterator[set[str]]:
    """The words of every class and of the id."""
    for label in f"{names.get('class', '')} {names.get('id', '')}".split():
        yield {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", label) if len(w) > 1}


def _named(names: dict[str, str], wanted: set[str]) -> bool:
    """True if a class or the id says that the element is one of the wanted boxes."""
    for words in _labels(names):
        found = words & wanted
        # The header of a post is part of it, but its comments are not.
        boxes = BOX_WORDS | ASIDE_WORDS if found <= {"header"} else BOX_WORDS | ASIDE_WORDS | ARTICLE_WORDS
        if found and words <= boxes:
            return True
    return False


def _is_main(tag: str, names: dict[str, str]) -> bool:
    return tag in MAIN_TAGS or (tag not in {"html", "body"} and any(w & ARTICLE_WORDS for w in _labels(names)))


def _is_frame(tag: str, names: dict[str, str]) -> bool:
    return tag in FRAME_TAGS or names.get("role", "").lower() in FRAME_ROLES or _named(names, FRAME_WORDS)


def _is_aside(tag: str, names: dict[str, str], attributes: str, in_main: bool) -> bool:
    if tag in ASIDE_TAGS or (tag == "header" and not in_main):
        return True
    if names.get("role", "").lower() in ASIDE_ROLES or _HIDDEN.search(attributes):
        return True
    if tag in {"html", "body", "article", "main"}:
        return False
    return _named(names, ASIDE_WORDS - {"header"} if in_main else ASIDE_WORDS)


def _step(tag: str, names: dict[str, str]) -> str:
    classes = sorted({re.sub(r"\d+", "", c) for c in names.get("class", "").lower().split()} - {""})
    return ".".join([tag, *classes])


@dataclass
class _Element:
    tag: str
    containers: tuple[str, ...]
    aside: bool
    in_main: bool


class _Open:
    """The elements that are open, innermost last."""

    def __init__(self) -> None:
        self.elements = [_Element("", (), False, False)]
        self.tags: Counter[str] = Counter()

    @property
    def last(self) -> _Element:
        return self.elements[-1]

    def push(self, element: _Element) -> None:
        self.elements.append(element)
        self.tags[element.tag] += 1

    def close(self, tag: str) -> None:
        while self.tags[tag]:
            closed = self.elements.pop().tag
            self.tags[closed] -= 1
            if closed == tag:
                return

    def end_cells(self, tag: str) -> None:
        """Close the row or cell before one that begins, within the same table."""
        ended = CELLS if tag in CELLS else CELLS | {"tr"} if tag == "tr" else CELLS | ROWS if tag in ROWS else set()
        if not ended:
            return
        for k in range(len(self.elements) - 1, max(len(self.elements) - MAX_DEPTH, 0), -1):
            found = self.elements[k].tag
            if found == "table" or found in ROWS - ended:
                return
            if found in ended and (k == 1 or self.elements[k - 1].tag not in ended):
                while len(self.elements) > k:
                    self.tags[self.elements.pop().tag] -= 1
                return


def text_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The page's blocks of text outside of asides: the paths of the containers
    around each, outermost first, its text and how much of it is links. An aside
    that frames the page comes as a block without text."""
    inside = _Open()
    parts: list[str] = []
    size, linked, link_from, at = 0, 0, -1, 0
    last_end = html.rfind(">")

    def block():
        text = " ".join(unescape("".join(parts)).split())
        if text:
            yield inside.last.containers, text, linked

    while at < len(html):
        # Without another ">" the rest can't have a tag.
        m = _MARKUP.search(html, at) if at <= last_end or html.find("<!--", at) >= 0 else None
        if not inside.last.aside:
            parts.append(html[at : m.start() if m else len(html)])
            size += len(parts[-1])
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        closing = m[1] == "/"
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            if link_from >= 0:
                linked += size - link_from
            link_from = -1 if closing else size
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            yield from block()
            parts, size, linked, link_from = [], 0, 0, -1
            if (tag not in STRUCTURE and tag not in ROWS) or tag in VOID:
                continue
            if closing:
                inside.close(tag)
                continue
            inside.end_cells(tag)
            above = inside.last
            names = _names(m[3])
            in_main = above.in_main or _is_main(tag, names)
            is_aside = _is_aside(tag, names, m[3], in_main)
            if is_aside and not above.aside and _is_frame(tag, names):
                yield above.containers, "", 0
            containers = above.containers
            if tag in CONTAINERS and len(containers) < MAX_DEPTH:
                path = f"{containers[-1]}>" if containers else ""
                containers = (*containers, path + _step(tag, names))
            inside.push(_Element(tag, containers, above.aside or is_aside, in_main))
    yield from block()


def _made_for_main(path: str) -> bool:
    return path.rsplit(">", 1)[-1].split(".")[0] in MAIN_TAGS


def _widened(containers: tuple[str, ...], plain: dict[str, int], linked: dict[str, int], frames: dict[str, int]) -> str:
    """The outermost of nested containers that adds article text to the last one
    and nothing of the page's frame. The first element made for main text may
    have such asides of its own."""
    best = containers[-1]
    in_main = _made_for_main(best)
    for path in reversed(containers[:-1]):
        own = _made_for_main(path) and not in_main
        in_main = in_main or own
        more, links = plain[path] - plain[best], linked[path] - linked[best]
        if (frames[path] > frames[best] and not own) or links > more:
            break
        if more:
            best = path
    return best


def container_scores(html: str) -> dict[str, float]:
    """Score of a page's container paths; the scores add up to one."""
    scores: dict[str, float] = defaultdict(float)
    plain, links, frames = defaultdict(int), defaultdict(int), defaultdict(int)
    around: dict[str, tuple[str, ...]] = {}
    for containers, text, linked in text_blocks(html):
        unlinked = max(len(text) - linked, 0)
        weight = float(unlinked)
        for k in range(len(containers), 0, -1):
            path = containers[k - 1]
            around[path] = containers[:k]
            plain[path] += unlinked
            links[path] += linked
            frames[path] += not text
            scores[path] += weight * (MAIN_FACTOR if _made_for_main(path) else 1.0)
            weight *= UPWARD
    total = sum(scores.values())
    shares: dict[str, float] = defaultdict(float)
    for path, score in scores.items():
        if score:
            shares[_widened(around[path], plain, links, frames)] += score / total
    return dict(shares)


def main_text(html: str | None, path: str | None) -> str:
    """Text of the containers at ``path``, one line per block."""
    blocks = [block for block in text_blocks(html or "") if block[1]]
    if not any(path in containers for containers, _, _ in blocks):
        scores = container_scores(html or "")
        path = min(scores, key=lambda p: (-scores[p], p), default=None)
    if path is None:
        return "\n".join(text for _, text, _ in blocks)
    return "\n".join(text for containers, text, _ in blocks if path in containers)


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path that wins the vote of a host's pages."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                for path, share in container_scores(html.as_py() or "").items():
                    votes[host, path] += share
            yield pa.RecordBatch.from_pydict(
                {
                    "host": pa.array([h for h, _ in votes], pa.string()),
                    "path": pa.array([p for _, p in votes], pa.string()),
                    "votes": pa.array(list(votes.values()), pa.float64()),
                }
            )

    return (
        pages.select(url_host(F.col("url")).alias("host"), "html")
        .mapInArrow(vote, "host string, path string, votes double")
        .groupBy("host", "path")
        .agg(F.round(F.sum("votes"), 6).alias("votes"))
        .groupBy("host")
        .agg(F.min(F.struct(-F.col("votes"), "path")).alias("best"))
        .select("host", "best.path")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` (with ``url`` and ``html``) but ``html``, and ``text``,
    which replaces a column of that name.

    The winning paths go to the pages while their measured size allows it;
    beyond that pages are shuffled by host.
    """
    small_batches(pages.sparkSession)
    winners = small_side(
        stored(host_paths(pages), "host-paths").select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    )
    rest = [f for f in pages.schema.fields if f.name not in ("html", "text")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), path.as_py()) for html, path in zip(*batch.columns[-2:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(texts, pa.string())], names=[*(f.name for f in rest), "text"]
            )

    return (
        pages.join(winners, url_host(pages["url"]) == F.col("_host"), "left")
        .select(*(pages[f"`{f.name}`"] for f in rest), "html", "_path")
        .mapInArrow(extract, f"{schema}, text string")
    )

"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text. A small linear classifier gives each block
a cost for being kept or dropped, from where it stands (navigation, article,
form, ...), its share of links, its length and its punctuation. Those costs
are the block's capacities to source and sink; blocks that follow each other
or share a parent element are tied by further capacities that grow with their
closeness in the document tree. The minimum cut is the cheapest labelling, so
a short paragraph between long ones stays and a stray sentence in a menu goes.

Blocks whose own cost outweighs all their ties have the same label in every
minimum cut; they are settled first, and maximum flow decides the others.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns

#: As in browsers, a quote opens a value only after an equals sign; elsewhere it is a character like any other.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[a-z]+")

#: Elements whose content is not markup, and those that hold nothing.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "video", "audio", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run within a line; all others start a new block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mfrac", "mi", "mn", "mo", "mroot", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "semantics",
}
CLOSED_BY_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
DROPPED_ELEMENTS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "fieldset"}
KEPT_ELEMENTS = {"article", "main"}
#: Words in class, id and role that tell what an element is for.
DROPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "responses", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "topbar", "widget",
}
KEPT_NAMES = {"article", "content", "entry", "main", "post", "story"}
#: Words that a class adds to say which part of such an element it is.
LAYOUT_NAMES = {
    "area", "bar", "block", "body", "box", "button", "buttons", "container", "content", "form", "inner", "item", "items", "link", "links", "list",
    "outer", "panel", "row", "section", "slot", "text", "title", "unit", "wrap", "wrapper",
}
#: DOUBT is for parts of an article with a name that only partly speaks against them: text stays, lists of links go.
FIRM_DROP, DROP, PLAIN, DOUBT, KEEP = -7.0, -6.0, 0.0, 2.0, 4.0


class _Element:
    __slots__ = ("depth", "link", "name", "parent", "region")

    def __init__(self, name: str, parent: _Element | None, region: float):
        self.name, self.parent, self.region = name, parent, region
        self.depth = parent.depth + 1 if parent else 0
        self.link = name == "a" or bool(parent and name in INLINE and parent.link)


def _tells_all(attribute: str, value: str) -> bool:
    """Whether a whole name is one of DROPPED_NAMES, not just a word of it; ids are often made from headings, such as related-work."""
    if attribute == "id":
        words = _WORD.findall(value.lower())
        return len(words) == 1 and words[0] in DROPPED_NAMES
    parts = [set(_WORD.findall(part)) for part in value.lower().split()]
    return any(words & DROPPED_NAMES and words <= DROPPED_NAMES | LAYOUT_NAMES for words in parts)


def _hides(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    return "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or "display:none" in style


def _region(name: str, markup: str, parent: _Element) -> float:
    """What the element says about its text; dropped parts stay dropped, but an article may stand in a misnamed one."""
    if parent.region == FIRM_DROP or name in DROPPED_ELEMENTS:
        return FIRM_DROP
    attributes = {key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(markup)} if markup else {}
    if attributes and _hides(attributes) or name == "header" and parent.region <= PLAIN:
        return FIRM_DROP
    if attributes and name not in ("html", "body"):
        given = [(key, attributes[key]) for key in ("class", "id", "role") if key in attributes]
        names = {w for _, value in given for w in _WORD.findall(value.lower())}
        if names & DROPPED_NAMES:
            return DOUBT if parent.region > PLAIN and not any(_tells_all(*x) for x in given) else DROP
        if names & KEPT_NAMES and parent.region != DROP:
            return KEEP
    return KEEP if name in KEPT_ELEMENTS else parent.region


def blocks(html: str) -> list[tuple[str, float, _Element]]:
    """(text, share of linked characters, element) of every block with text, in page order."""
    found: list[tuple[str, float, _Element]] = []
    here = _Element("", None, PLAIN)
    parts: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                holder = here
                while holder.name in INLINE and holder.parent:
                    holder = holder.parent
                found.append((text, min(1.0, linked / len(text)), holder))
            parts.clear()
            linked = 0

    while at < len(html):
        tag = _MARKUP.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if here.link:
                linked += len(text.strip())
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close_block()
        if tag[1]:
            holder: _Element | None = here
            while holder and holder.name != name:
                holder = holder.parent
            if holder and holder.parent:
                here = holder.parent
        elif name in RAW:
            if not tag[3].endswith("/"):
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name not in VOID:
            if name not in INLINE:
                while here.parent and here.name in INLINE:
                    here = here.parent
                if name in CLOSED_BY_ITSELF and here.name == name and here.parent:
                    here = here.parent
            here = _Element(name, here, _region(name, tag[3], here))
    close_block()
    return found


def keep_score(text: str, links: float, region: float) -> float:
    """The classifier: above 0 a block costs more to drop than to keep."""
    length = min(2.0, 0.35 * log2(2 + text.count(" ")))
    return region + length - 1.0 - 4.0 * links + (0.5 if text[-1] in ".!?…。" else 0.0) - (2.0 if "©" in text else 0.0)


def _distance(a: _Element, b: _Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(scores: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (true: source side, taken where score > 0) with the least total of opposed scores and cut ties."""
    scores = list(scores)
    around: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), w in ties.items():
        around[a][b] = around[a].get(b, 0.0) + w
        around[b][a] = around[b].get(a, 0.0) + w
    label: list[bool | None] = [None] * len(scores)
    open_ = deque(range(len(scores)))
    while open_:  # a node that outweighs its ties is settled and pulls its neighbours
        i = open_.popleft()
        if label[i] is None and abs(scores[i]) >= sum(around[i].values()):
            label[i] = scores[i] > 0
            for j, w in around[i].items():
                scores[j] += w if label[i] else -w
                del around[j][i]
                open_.append(j)
            around[i] = {}
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {i: dict(around[i]) for i in rest}
        room[source], room[sink] = {i: scores[i] for i in rest if scores[i] > 0}, {}
        for i in rest:
            if scores[i] < 0:
                room[i][sink] = -scores[i]
        while True:  # shortest augmenting paths
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, w in room[i].items():
                    if w > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(room[i][j] for i, j in steps)
            for i, j in steps:
                room[i][j] -= flow
                room[j][i] = room[j].get(i, 0.0) + flow
        for i in rest:
            label[i] = i in came
    return [bool(x) for x in label]


def extract(html: str | None) -> str:
    """The page's main text: kept blocks in order, joined by a space; empty if there are none."""
    found = blocks(html or "")
    ties: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (_, _, element) in enumerate(found):
        if i:
            ties[i - 1, i] = 1.5 / (1 + _distance(found[i - 1][2], element))
        parent = id(element.parent or element)
        if parent in last and last[parent] != i - 1:
            ties[last[parent], i] = 0.5
        last[parent] = i
    kept = minimum_cut([keep_score(text, links, element.region) for text, links, element in found], ties)
    return " ".join(text for (text, _, _), keep in zip(found, kept, strict=True) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (with html) with text, the main text, and n_chars, its code points; a null page counts as empty."""

    def compute(html: pa.Array) -> list[pa.Array]:
        texts = [extract(x.as_py()) for x in html]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, [F.col("html")], "text string, n_chars long", compute)

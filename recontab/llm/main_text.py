"""The main text of web pages, by the ratios of their tag paths.

Every text node has a path of tags from the root.  Over a page, each path gets
the length of its text and its punctuation marks per element; both are smoothed
over neighbouring elements in page order and multiplied.  Paths above a threshold
hold prose; the article around them, or else what they have in common, is the
content, and all other blocks in it (headings, short paragraphs, lists, captions)
belong to it, as does a main heading before it.  Elements that are no prose by their
name or role (menus, forms, scripts, comments and so on) never count.
"""
from __future__ import annotations

import html
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from .batches import map_columns

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split())
_NOT_PROSE = frozenset(
    "nav header footer aside form button menu dialog fieldset head input option object audio video canvas".split())
# What a class, id or role says of an element: all parts of the name must be of these
# two kinds or tell a place, so that "has-sidebar" is no sidebar.
_EXTRA = (r"ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|comments?|disqus|respond|repl(?:y|ies)|cookies?|consent|gdpr|notice|popup|modal|"
          r"newsletter|subscribe|related|recommend[^\W_]*|login|signup")
_LAYOUT = (r"banner|sidebar|side|share|sharing|social|menu|nav[^\W_]*|breadcrumbs?|footer|header|masthead|pagination|pager|toolbar|"
           r"widget|search|complementary|contentinfo")
_PLACE = (r"\d+|site|page|main|global|post|posts|article|articles|entry|story|left|right|top|bottom|upper|lower|primary|secondary|"
          r"bar|box|block|area|section|list|links?|items?|icons?|buttons?|form|thread|container|wrapper|wrap|inner|outer|slot|unit|"
          r"text|title|info|body|law|policy|message|overlay|column|col|panel|google|user")
_ROLE = re.compile(rf"(?=(?:.*[_-])?(?:(?P<extra>{_EXTRA})|{_LAYOUT})(?:[_-]|$))(?:(?:{_EXTRA}|{_LAYOUT}|{_PLACE})(?:[_-]+|$))+$", re.I)
_TITLE = re.compile(r"(?:post|article|entry|story)[_-]+header$", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ENDS_P = frozenset(
    "address article blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split())
_SPACE = re.compile(r"\s+")


class _Path:
    """A path of tags from the root; equal paths of a page are one object."""

    __slots__ = ("parent", "article", "below")

    def __init__(self, tag: str = "", parent: "_Path | None" = None) -> None:
        self.parent, self.below = parent, {}
        # The outermost article around the path, if any.
        self.article: _Path | None = parent and (parent.article or (self if tag in ("article", "main") else None))

    def down(self, tag: str, paths: "list[_Path]") -> "_Path":
        if tag not in self.below:
            self.below[tag] = _Path(tag, self)
            paths.append(self.below[tag])
        return self.below[tag]


class _Element:
    __slots__ = ("tag", "path", "prose", "block", "role", "holder", "outer")

    def __init__(self, tag: str, path: _Path, parent: "_Element | None" = None, role: str = "") -> None:
        self.tag, self.path, self.role = tag, path, role
        # The header of an article has its title.
        named = tag in _NOT_PROSE and not (tag == "header" and path.article)
        self.prose = parent is None or parent.prose and not named
        self.block: _Element = parent.block if parent and tag in _INLINE else self
        self.outer: _Element | None = parent.holder if parent else None
        self.holder: _Element | None = self if role else self.outer  # the innermost element with a role


def _role(attributes: str) -> str:
    """``extra`` for what is added to an article, ``layout`` for parts of the site, or nothing."""
    names = [n for value in _NAMED.findall(attributes) for n in value.strip("\"'").split()]
    found = [m for m in map(_ROLE.match, names) if m and not _TITLE.match(m[0])]
    return "extra" if any(m["extra"] for m in found) else "layout" if found else ""


def _blocks(page: str) -> tuple[list[tuple[_Element, str, int]], list[_Element], list[_Path]]:
    """Blocks of text in page order: innermost block element, text, characters in links.

    Then the elements with a role and all paths, outer ones first.
    """
    paths = [_Path()]
    root = _Element("", paths[0])
    stack, blocks, parts, roles = [root], [], [], []
    places = defaultdict(list)  # where each tag is open in the stack
    links = at = 0

    def close_block() -> None:
        nonlocal parts, links
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            blocks.append((stack[-1].block, text, links))
        parts, links = [], 0

    def pop_to(tag: str, stop: frozenset[str]) -> None:
        if not places[tag] or any(places[t] and places[t][-1] > places[tag][-1] for t in stop):
            return
        k = places[tag][-1]
        if any(e.tag not in _INLINE for e in stack[k:]):
            close_block()
        for e in stack[k:]:
            places[e.tag].pop()
        del stack[k:]

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text = html.unescape(page[at:m.start()])
            parts.append(text)
            if any(e.tag == "a" for e in stack[-4:]):
                links += len(text.strip())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            pop_to(tag, frozenset(("table", "article", "body")) if tag in _INLINE or tag in ("p", "li") else frozenset())
        elif tag in _VOID:
            if tag == "hr":
                close_block()
            parts.append(" ")
        else:
            if tag not in _INLINE:
                close_block()
                if tag in _ENDS_P:
                    pop_to("p", frozenset(("table", "td", "article", "body", "button")))
                elif tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    pop_to(tag, frozenset(("ul", "ol", "dl", "table")))
            role = _role(m[4]) if m[4] and tag not in ("html", "body") else ""
            element = _Element(tag, stack[-1].path.down(tag, paths), stack[-1], role)
            if role:
                roles.append(element)
            places[tag].append(len(stack))
            stack.append(element)
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    close_block()
    return blocks, roles, paths


def _marks(text: str) -> int:
    return sum(map(text.count, ".,;:!?。、，؟।"))


def _prose(blocks: list[tuple[_Element, str, int]], roles: list[_Element]) -> list[tuple[_Element, str, int]]:
    """The blocks in no element that is something else by its name or role.

    A role does not count where the element has most of the page's prose, unless
    that is an addition such as comments, without the main heading.
    """
    blocks = [b for b in blocks if b[0].prose]
    held, titled = defaultdict(int), set()
    for element, text, links in blocks:
        held[element.holder] += max(0, len(text) - links)
        if element.tag == "h1":
            titled.add(element.holder)
    most = sum(held.values()) / 2
    for e in reversed(roles):
        held[e.outer] += held[e]
        if e in titled:
            titled.add(e.outer)
    out = set()
    for e in roles:
        if e.outer in out or held[e] <= most or e.role == "extra" and e not in titled:
            out.add(e)
    return [b for b in blocks if b[0].holder not in out]


def _below(holders: set[_Path], paths: list[_Path]) -> set[_Path]:
    """The paths that begin with one of ``holders``."""
    found = set()
    for p in paths:
        if p in holders or p.parent in found:
            found.add(p)
    return found


def _common(some: list[_Path], paths: list[_Path]) -> _Path:
    """The longest path that all of these begin with."""
    count = dict.fromkeys(some, 1)
    for p in reversed(paths):
        if count.get(p) == len(some):
            return p
        if p in count:
            count[p.parent] = count.get(p.parent, 0) + count[p]
    return paths[0]


def main_text(page: str | None) -> str:
    """The blocks of a page that hold its article, joined by line feeds."""
    blocks, roles, paths = _blocks(page or "")
    blocks = _prose(blocks, roles)
    if not blocks:
        return ""
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for element, text, links in blocks:
        nodes[element.path] += 1
        length[element.path] += max(0, len(text) - links)
        marks[element.path] += _marks(text) if links < len(text) else 0
    ratio = np.array([[length[e.path] / nodes[e.path], (1 + marks[e.path]) / nodes[e.path]] for e, _, _ in blocks])
    wide = np.pad(ratio, ((1, 1), (0, 0)), mode="edge")
    smooth = (wide[:-2] + 2 * wide[1:-1] + wide[2:]) / 4
    fused = smooth.prod(axis=1)
    of_path: dict[_Path, float] = {}
    for (element, _, _), score in zip(blocks, fused):
        of_path[element.path] = max(score, of_path.get(element.path, 0.0))
    scores = np.array(list(of_path.values()))
    threshold = min(scores.std(), scores.max())
    telling = [p for p, s in of_path.items() if s >= threshold and length[p]]
    parents = {p.parent or p for p in telling}
    content = parents | {p.article for p in telling if p.article}
    apart = [p for p in parents if not p.article]
    wide = _below(content | ({_common(apart, paths)} if apart else set()), paths)
    # Lists of links belong to an article, but not to a page as a whole.
    top = paths[0].below
    whole = [paths[0], top.get("html"), top.get("body"), top["html"].below.get("body") if "html" in top else None]
    narrow = _below(content.difference(whole), paths)
    chosen = [e.path in (wide if links < len(text) else narrow) for e, text, links in blocks]
    # A main heading before the content belongs to it, with what stands between.
    first = chosen.index(True) if any(chosen) else 0
    headings = [k for k, (e, _, _) in enumerate(blocks) if e.tag == "h1"]
    if headings and headings[0] < first and not any(chosen[k] for k in headings):
        start = max(k for k in headings if k < first)
        chosen[start:first] = [links < len(text) for _, text, links in blocks[start:first]]
    return "\n".join(text for (_, text, _), keep in zip(blocks, chosen) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Extract the article of every page from its whole HTML.

    Returns id, URL, ``text`` (empty if there is none) and ``n_chars``.  A null
    page has no text.  Character references are decoded, white space within a
    block becomes one space, and blocks are joined by one line feed.  Repeated
    rows are read each; other columns are ignored.
    """
    types = dict(pages.dtypes)

    def start():
        def step(keys, urls, bodies):
            texts = [main_text(b) for b in bodies]
            return {id_col: keys, url_col: urls, "text": texts, "n_chars": [len(t) for t in texts]}
        return step

    return map_columns(pages.select(id_col, url_col, html_col),
                       f"`{id_col}` {types[id_col]}, `{url_col}` {types[url_col]}, text string, n_chars bigint", start)

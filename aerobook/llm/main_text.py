"""Main text of web pages, found by scoring the containers of the element tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from aerobook.llm.common import arrow_schema

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.I | re.S)
# Elements inside a line of text, as are those with a hyphen in their name; any other one begins and ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names inside these tell of a word or a piece of code, not of what stands beside the article.
RUNNING_TEXT = frozenset(["p", "pre", *HEADINGS])
NEVER_TEXT = frozenset("nav header footer aside form menu dialog button".split())
CLOSED_BY_BLOCK = frozenset(["p"])
REPEATABLE = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
# Words in class, id or role that hint at what stands beside an article. "has-sidebar" only tells of a layout,
# and page builders call every part of a page "...-widget-...".
BESIDE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:"
    r"(?P<firm>ads?|advert\w*|sponsor\w*|promo\w*|related|recommend\w*|comments?|disqus|replies|respond|cookies?|consent)|"
    r"(?P<head>header|masthead|banner)|nav\w*|menu|breadcrumbs?|footer|sidebar|share|sharing|social|notice|popup|modal|newsletter|"
    r"subscribe|signup|login|pagination|pager|(?<![_-])widget|complementary|contentinfo|search)(?=$|[\s_-])", re.I)
# Words in class or id of an element that holds a whole article.
CONTENT = re.compile(r"(?:^|[\s_-])(?:(article|post|entry|story)|content|main)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class Element:
    """``hint`` is 0 for an element that may hold the article, 1 for one that hardly does, 2 for one that
    does only if the page has next to no other text; ``hints`` is the largest on the way down to it."""

    __slots__ = ("tag", "parent", "hidden", "hint", "hints", "in_article", "content", "own_header")

    def __init__(self, tag: str, parent: "Element | None", attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        named = tag not in ("html", "body", "article", "main")
        self.hidden = bool(parent and parent.hidden or named and attributes and HIDDEN.search(attributes))
        found = [y for x in NAMED.findall(attributes) for y in CONTENT.finditer(" ".join(x))] if tag in ("div", "section", "td") else []
        self.content = bool(found)
        # "content" and "main" may also name what holds the whole page with its header.
        self.own_header = self.in_article or bool(parent and parent.own_header) or any(x[1] for x in found)
        self.hint = _hint(tag, attributes, self.own_header) if named else 0
        self.hints = max(self.hint, parent.hints if parent else 0)

    def line(self) -> Iterator["Element"]:
        """The element and all that it stands in, from the inside out."""
        node = self
        while node:
            yield node
            node = node.parent


def _hint(tag: str, attributes: str, own_header: bool) -> int:
    if tag in NEVER_TEXT and not (tag == "header" and own_header):  # an article's own header holds its title
        return 1 if tag in ("form", "header") else 2
    if not attributes or tag in HEADINGS:  # the id of a heading repeats its words
        return 0
    found = [x for names in NAMED.findall(attributes) for x in BESIDE.finditer(" ".join(names))]
    return max((2 if x["firm"] else 1 for x in found if not (x["head"] and own_header)), default=0)


def text_blocks(page: str) -> list[tuple[Element, str, int]]:
    """Visible blocks of text in page order: (container, text, characters inside links)."""
    here = Element("html", None)
    blocks: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not here.hidden:
            blocks.append((here, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(tags: list[str]) -> None:
        """End the innermost open element of these; a cell or an item of an outer table or list stays open."""
        nonlocal here
        node = here
        while node.parent and node.tag not in tags:
            if node.tag in ("table", "ul", "ol", "dl", "article", "section", "div") and len(tags) > 1:
                return
            node = node.parent
        if node.parent:
            here = node.parent

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(html.unescape(raw))
            linked += len(parts[-1].strip()) * in_link

    for found in TOKEN.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        tag, ends = found[3].lower(), bool(found[2])
        if tag in INLINE or "-" in tag:
            if tag == "a":
                in_link = not ends
            if tag == "br":
                parts.append(" ")
            elif not ends and tag not in VOID and found[4]:
                inner = Element(tag, here, found[4])
                named = inner.hint and not any(x.tag in RUNNING_TEXT for x in here.line())
                if named or inner.hidden and not here.hidden:  # an element in a line that isn't part of it
                    end_block()
                    here = inner
            elif ends and here.tag == tag:
                end_block()
                here = here.parent
            continue
        end_block()
        in_link = False
        if ends:
            node = here
            while node and node.tag != tag:
                node = node.parent
            if node and node.parent:
                here = node.parent
            continue
        if here.tag in CLOSED_BY_BLOCK:
            here = here.parent
        if tag in REPEATABLE:
            close(["", *REPEATABLE[tag].split()])
        if tag not in VOID:
            here = Element(tag, here, found[4])
    add(page[at:])
    end_block()
    return blocks


def best_container(blocks: list[tuple[Element, str, int]]) -> tuple[Element | None, dict[Element, float]]:
    """The container with the best score, and the scores: much text, many commas and few links."""
    score: dict[Element, float] = {}
    size: dict[Element, list[int]] = {}
    for element, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        holder = element.parent if element.tag not in ("article", "main", "section", "div", "body", "html") else element
        share = 1.0
        for node in (holder or element).line():
            if share > 0.2:
                score[node] = score.get(node, 0) + points * share
                share /= 2
            sizes = size.setdefault(node, [0, 0])
            sizes[0] += len(text)
            sizes[1] += linked
    worth = {x: points * (1 - size[x][1] / size[x][0]) for x, points in score.items()}
    return max(worth, key=worth.get, default=None), worth


def article_blocks(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks that don't stand beside the article. A hint doesn't count for what holds the article itself."""
    plain = [x for x in blocks if not x[0].hints]
    if len(plain) == len(blocks):
        return blocks
    best, worth = best_container(plain)
    least = worth[best] if best else 0
    holds: set[Element] = set()
    inner = [x for x in blocks if x[0].in_article and x[0].hints < 2]
    if inner and not any(x[0].in_article for x in plain):
        holds.update(best_container(inner)[0].line())
    other, worth = best_container(blocks)
    if not plain or worth[other] > least * (10 if other.hints == 2 else 4):
        holds.update(other.line())
    return [x for x in blocks if not x[0].hints or all(not e.hint or e in holds for e in x[0].line())]


def whole_article(best: Element, blocks: list[tuple[Element, str, int]]) -> set[Element]:
    """Elements that hold the article around its best container, all their blocks included.

    That is the outermost article, main or content element, with the articles beside it that aren't mostly links. A page without
    any gives the container and, at each level above it, what doesn't consist mostly of links.
    """
    line = list(best.line())
    for marks in (lambda x: x.tag in ("article", "main"), lambda x: x.content):
        if found := [x for x in line if marks(x)]:
            top = found[-1]
            beside = {e: [0, 0] for x in blocks for e in x[0].line() if e.tag == "article" and e.parent is top.parent}
            for element, text, linked in blocks:
                for e in element.line():
                    if e in beside:
                        beside[e][0] += len(text)
                        beside[e][1] += linked
            return {top} | {e for e, (chars, linked) in beside.items() if 2 * linked < chars}
    path, sizes = set(line), {}
    for element, text, linked in blocks:
        branch = next((x for x in element.line() if x.parent in path and x not in path), element)
        size = sizes.setdefault(branch, [0, 0])
        size[0] += len(text)
        size[1] += linked
    return {best} | {x for x, (chars, linked) in sizes.items() if x not in path and 2 * linked < chars}


def main_text(page: str | None) -> str:
    """The article of a page: all blocks that belong to it, in page order."""
    blocks = article_blocks(text_blocks(page or ""))
    best, worth = best_container(blocks)
    if not best:
        return ""
    kept = whole_article(best, blocks)
    plain = [x for x in blocks if not x[0].hints]
    if len(plain) < len(blocks):  # what no name speaks against stays, unless it is next to nothing
        other, scores = best_container(plain)
        if other and scores[other] * 10 > worth[best]:
            kept |= whole_article(other, plain)
    return "\n\n".join(text for element, text, _ in blocks if any(x in kept for x in element.line()))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per page: id, url, its main text and n_chars. Null or empty html gives an empty text.

    Rows are handled one by one, so repeated rows give repeated results.
    """
    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (id_col, url_col)]
    ddl = ", ".join([*kinds, "text string", "n_chars long"])
    schema = arrow_schema(pages.sparkSession, ddl)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())], schema=schema)

    return pages.select(id_col, url_col, html_col).mapInArrow(extract, ddl)

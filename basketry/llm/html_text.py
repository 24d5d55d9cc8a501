"""Main text of web pages by scoring the tree of elements.

Each paragraph has points for its length and its commas. It passes them to the elements
around it, in full to the nearest and less to those further out. An element's score is
discounted by the share of its text that is in links. If the element with the best score is
in an article or a main element, that is kept with those siblings of its kind that score well,
too. On other pages all text around the best element is kept, however short, unless it is
mostly links. Text is returned in page order, without lists of links. Menus, headers, footers, sidebars, notices, adverts, forms and comments are left
out by their tag, role, class or id.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from basketry.llm.batches import pieces

#: Elements whose content is code or data, up to their end tag.
RAW = {
    "script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "object", "select", "annotation",
    "annotation-xml",
}
#: Elements that never hold main text.
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", "fieldset", "audio", "video"}
LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
#: Words in a class or an id that mark what isn't main text.
LEFT_OUT_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices"
    " popup promo promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription toolbar widget".split()
)
#: Such words also count with a word for what holds them, as in "commentlist".
LEFT_OUT_HOLDERS = re.compile(
    r"(ad|advert|breadcrumb|comment|cookie|footer|menu|nav|newsletter|promo|related|share|sidebar|social|sponsor|widget)s?"
    r"(area|bar|block|box|container|form|holder|list|section|thread|wrap|wrapper)s?"
)
#: With one of these words, a class names the content or says something about its surroundings.
CONTENT_WORDS = {"article", "body", "content", "main", "page", "post", "story", "text", "wrapper", "has", "no", "with", "without"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr"
    " math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that pass their text's points on instead of being scored themselves.
PARAGRAPHS = {"p", "pre", "blockquote", "li", "td", "th", "tr", "dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption"}
#: A start tag of the key ends an open element of the same set.
ENDED_BY = {t: {t} for t in ("p", "li", "option", "tr")} | {t: {"dd", "dt"} for t in ("dd", "dt")} | {t: {"td", "th"} for t in ("td", "th")}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/)?(?P<tag>[a-z][a-z0-9:-]*+)|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
#: The rest of a tag, in which a quoted value may hold any character.
REST_OF_TAG = re.compile(r"""([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>""")
#: Quotes that never end are looked for in so many tags of a page; then its tags end at the first ">".
BROKEN_TAGS = 20
#: How far points are passed on. Elements further out would get less than a thousandth.
POINTS_REACH = 500
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An open or closed element, its place in the tree, and its points."""

    tag: str
    parent: Element | None
    left_out: bool = False
    score: float = 0.0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0

    def around(self) -> Iterator[Element]:
        """This element and those that hold it, from the inside out."""
        at: Element | None = self
        while at:
            yield at
            at = at.parent


@dataclass(eq=False)
class Block:
    """Text without an element's border in it. Its doubtful characters are in a link if that ends properly."""

    text: str
    at: Element
    n_link_chars: int
    n_doubtful: int


def is_left_out(tag: str, attrs: str) -> bool:
    """Whether an element is marked as something other than main text."""
    if tag in LEFT_OUT:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name, *values in NAMED.findall(attrs):
        for value in "".join(values).split():
            if name.lower() == "role":
                if value.lower() in LEFT_OUT_ROLES:
                    return True
            else:
                words = {w.lower() for w in WORD.findall(value)}
                marked = words & LEFT_OUT_WORDS or any(map(LEFT_OUT_HOLDERS.fullmatch, words))
                if marked and not words & CONTENT_WORDS:
                    return True
    return False


class Page:
    """The elements of a page, each after the one that holds it, and its blocks of text.

    A link without an end ends with its block, or else it would take in the rest of the page.
    """

    def __init__(self, source: str):
        self.at = Element("html", None)
        self.elements = [self.at]
        self.blocks: list[Block] = []
        self.in_link = False
        self.doubtful: list[Block] = []
        self._begin_block()
        self._parse(source)
        self._close_block()
        self._sum_up()

    def _parse(self, source: str) -> None:
        end, broken = 0, 0
        while token := TOKEN.search(source, end):
            rest, tag_end = None, token.end()
            if token["tag"]:
                rest = REST_OF_TAG.match(source, tag_end) if broken < BROKEN_TAGS else None
                broken += rest is None
                tag_end = rest.end() if rest else source.find(">", tag_end) + 1
            if not tag_end:
                # No tag ends after this.
                break
            self._text(source[end : token.start()])
            end = tag_end
            if token["tag"]:
                tag = token["tag"].lower()
                if tag in RAW and not token["end"]:
                    closed = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(source, end)
                    end = closed.end() if closed else len(source)
                elif tag not in RAW:
                    self._tag(tag, bool(token["end"]), source[token.end() : tag_end - 1])
        self._text(source[end:])

    def _begin_block(self) -> None:
        self.parts: list[str] = []
        self.n_link_chars = self.n_doubtful = 0
        self.link_is_older = self.in_link

    def _text(self, text: str) -> None:
        if text and not self.at.left_out:
            self.parts.append(text)
            if self.in_link and self.link_is_older:
                self.n_doubtful += len(text)
            elif self.in_link:
                self.n_link_chars += len(text)

    def _close_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.at, self.n_link_chars, self.n_doubtful))
            if self.n_doubtful:
                self.doubtful.append(self.blocks[-1])
        self._begin_block()

    def _link(self, is_end: bool, attrs: str) -> None:
        if is_end and self.in_link:
            for block in self.doubtful:
                block.n_link_chars += block.n_doubtful
            self.n_link_chars += self.n_doubtful
        self.doubtful, self.n_doubtful, self.link_is_older = [], 0, False
        self.in_link = not is_end and "href" in attrs.lower()
        self.at.n_links += self.in_link

    def _tag(self, tag: str, is_end: bool, attrs: str) -> None:
        if tag == "a":
            self._link(is_end, attrs)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID or tag in INLINE and (is_end or not is_left_out(tag, attrs)):
            if not is_end or self.at.tag != tag:
                return
        self._close_block()
        ended = {tag} if is_end else ENDED_BY.get(tag, {"p"} if tag not in INLINE else set())
        scope = {"html"} if is_end else {"html", "ul", "ol", "table", "dl", "div", "article", "section", "body", "td", "th"} - ended
        for element in self.at.around():
            if element.tag in ended and element.parent:
                self.at = element.parent
                break
            if element.tag in scope:
                break
        if not is_end and not attrs.rstrip().endswith("/"):
            self.at = Element(tag, self.at, self.at.left_out or is_left_out(tag, attrs))
            self.elements.append(self.at)

    def _sum_up(self) -> None:
        for block in self.blocks:
            text, at = block.text, block.at
            block.n_link_chars = min(block.n_link_chars, len(text))
            at.n_chars += len(text)
            at.n_link_chars += block.n_link_chars
            points = 1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)
            for k, element in enumerate(islice((e for e in at.around() if e.tag not in PARAGRAPHS), POINTS_REACH)):
                element.score += points / (1, 2)[k] if k < 2 else points / (3 * k)
        for element in reversed(self.elements[1:]):
            element.parent.n_chars += element.n_chars
            element.parent.n_link_chars += element.n_link_chars
            element.parent.n_links += element.n_links


def worth(element: Element) -> float:
    """Score, discounted by the share of text in links."""
    return element.score * (1 - element.n_link_chars / max(1, element.n_chars))


def is_link_list(element: Element) -> bool:
    """Whether an element that groups others is a menu by its content: several links, and hardly anything else."""
    return element.tag not in PARAGRAPHS and element.n_links > 1 and element.n_link_chars > 0.75 * element.n_chars


def main_text(source: str | None) -> str:
    """Text of the main element of a page and of what belongs to it; blocks are joined by a space."""
    page = Page(source or "")
    if not page.blocks:
        return ""
    best = max((e for e in page.elements if e.n_chars and e.tag not in PARAGRAPHS), key=worth)
    # An article or a main element around the best one is the whole of what it is a part of.
    for element in best.around():
        if element.tag in ("article", "main"):
            best = element
    whole = best.tag in ("article", "main")
    holders = set(best.around())

    # For each element beside or in the best one: the outermost such element, and whether it is in a list of links.
    outermost: dict[Element, Element] = {}
    in_list: set[Element] = set()
    for element in page.elements:
        if element not in holders:
            outermost[element] = outermost.get(element.parent, element)
            if element.parent in in_list or is_link_list(element):
                in_list.add(element)

    def belongs(block: Block) -> bool:
        part = outermost.get(block.at)
        if block.at is best or part is not None and part.parent is best:
            return True
        if whole:
            return part is not None and part.parent is best.parent and part.tag == best.tag and worth(part) >= 0.2 * worth(best)
        if part:
            return part.n_link_chars <= 0.5 * part.n_chars
        return block.n_link_chars <= 0.5 * len(block.text)

    return " ".join(block.text for block in page.blocks if block.at not in in_list and belongs(block))


def _extract(batches: Iterator[pa.RecordBatch], html_index: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, html_index):
        texts = pa.array([main_text(source) for source in piece.column(html_index).to_pylist()], pa.string())
        others = [k for k in range(piece.num_columns) if k != html_index]
        names = [piece.schema.names[k] for k in others]
        yield pa.RecordBatch.from_arrays([*(piece.column(k) for k in others), texts], [*names, "text"])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """All columns of ``pages`` but the html, and ``text``, the main text of each page.

    Character references are decoded, white space inside a block is one space, and blocks
    are joined by one space in page order. A page that is null or has no text of its own
    gives an empty text. A ``text`` column is replaced. Repeated rows are kept; an empty table
    gives an empty result.
    """
    pages = pages.drop("text") if html_column != "text" else pages
    fields = [f for f in pages.schema.fields if f.name != html_column]
    schema = StructType([*fields, StructField("text", StringType())])
    return pages.mapInArrow(partial(_extract, html_index=pages.columns.index(html_column)), schema)

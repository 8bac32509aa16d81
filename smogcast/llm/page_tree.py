"""A page's block elements as a tree, with what tells main text from everything around it."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "title", "textarea", "select", "object", "annotation", "annotation-xml"}
_VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
    # Formulas are part of their sentence.
    "math", "semantics", "mi", "mn", "mo", "ms", "mtext", "mspace", "mrow", "mfrac", "msqrt", "mroot", "mstyle", "merror",
    "mpadded", "mphantom", "mfenced", "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts", "mprescripts",
    "mtable", "mtr", "mtd",
}
#: What an opening tag ends when it is still open: the tags, and the elements that stop the search.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
_AROUND_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "fieldset"}
_MAIN_TAGS = {"article", "main"}
#: Words in class names, ids and roles.
_AROUND_NAMES = set(
    "ad ads advert advertisement adverts aside author banner bar breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer form gdpr header login masthead menu meta modal nav "
    "navbar navigation newsletter notice overlay pager pagination popup promo promoted recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget".split()
)
_MAIN_NAMES = set("article body content entry main page post story text".split())


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    depth: int
    around: int
    main: int
    attributes: str
    children: int = 0
    place: int = 0
    chars: int = 0
    linked: int = 0
    marks: int = 0
    elements: int = 1
    blocks: int = 0


@dataclass(slots=True)
class Page:
    """Elements in document order, and the text blocks with the element that each lies in."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page. Unclosed and stray tags are put right as browsers do for paragraphs, lists and tables."""
    page = Page()
    elements = page.elements
    elements.append(Element("html", -1, 0, 0, 0, ""))
    open_: list[tuple[str, int]] = [("html", 0)]
    # How many elements of each tag are open, so that none is looked for in vain among very many.
    counts: Counter[str] = Counter()
    held: list[str] = []
    links = linked = 0

    def end_block() -> None:
        nonlocal linked
        if held:
            text = " ".join("".join(held).split())
            held.clear()
            if text:
                owner = open_[-1][1]
                page.blocks.append((owner, text))
                element = elements[owner]
                element.chars += len(text)
                element.linked += min(linked, len(text))
                element.marks += sum(map(text.count, ".,;:!?"))
                element.blocks += 1
        linked = 0

    position, length = 0, len(source)
    while position < length:
        found = _TAG.search(source, position)
        text = source[position : found.start() if found else length]
        if text:
            text = html.unescape(text) if "&" in text else text
            held.append(text)
            if links:
                linked += len(text)
        if not found:
            break
        position = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in _INLINE:
                links -= tag == "a" and links > 0
            elif counts[tag]:
                end_block()
                name = ""
                while name != tag:
                    name = open_.pop()[0]
                    counts[name] -= 1
                links = 0
            continue
        if tag in HIDDEN:
            if not found[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(source, position)
                position = close.end() if close else length
            continue
        if tag in _INLINE:
            if tag == "br":
                held.append(" ")
            links += tag == "a" and not links
            continue
        end_block()
        if tag in _VOID or tag in ("html", "body"):
            continue
        links = 0
        ends, stops = _ENDS.get(tag, ((), ()))
        for k in range(len(open_) - 1, 0, -1) if counts["p"] or any(counts[t] for t in ends) else ():
            if open_[k][0] in ends or open_[k][0] == "p":
                counts.subtract(name for name, _ in open_[k:])
                del open_[k:]
                break
            if open_[k][0] in stops:
                break
        parent = open_[-1][1]
        above = elements[parent]
        names = {t.lower() for value in _NAMED.findall(found[3]) for t in _TOKEN.findall(value)} if found[3] else set()
        elements.append(Element(
            tag, parent, above.depth + 1,
            above.around + (tag in _AROUND_TAGS) + len(names & _AROUND_NAMES),
            above.main + (tag in _MAIN_TAGS) + len(names & _MAIN_NAMES),
            found[3], place=above.children,
        ))
        above.children += 1
        if not found[3].endswith("/"):
            open_.append((tag, len(elements) - 1))
            counts[tag] += 1
    end_block()
    for element in reversed(elements[1:]):
        above = elements[element.parent]
        above.chars += element.chars
        above.linked += element.linked
        above.marks += element.marks
        above.elements += element.elements
        above.blocks += element.blocks
    return page


def features(page: Page) -> np.ndarray:
    """One row for each element: its own and its ancestors' names, its subtree, and its place among siblings."""
    whole = page.elements[0]
    rows = []
    for e in page.elements:
        above = page.elements[max(e.parent, 0)]
        rows.append((
            e.around, e.around - above.around, e.main, e.main - above.main,
            e.depth, e.place, e.place / max(above.children, 1), above.children, e.children,
            math.log1p(e.chars), e.chars / (whole.chars + 1), e.chars / (above.chars + 1), e.chars / e.elements,
            e.linked / (e.chars + 1), above.linked / (above.chars + 1), e.marks / (e.chars + 1),
            e.chars / (e.blocks + 1), e.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"), e.tag in ("li", "ul", "ol"),
        ))
    return np.array(rows, dtype=np.float64)

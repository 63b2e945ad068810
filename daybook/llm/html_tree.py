"""Parse HTML into elements and text runs in a single pass, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p li dt dd pre caption figcaption address".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body main article section div nav header footer aside form fieldset dialog menu ul ol dl"
    " table thead tbody tfoot tr td th blockquote figure details summary center hgroup hr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# End-tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noframes",
    )
}

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z) | [!?][^>]*+>?
       | (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. ``block`` and ``article`` are its nearest ancestor-or-self of each kind."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if tag in BLOCKS else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.in_code = bool(parent) and (
            parent.in_code or parent.tag in ("pre", "code")
        )
        self.in_link = (tag == "a" and "href" in attributes.lower()) or bool(
            parent and parent.in_link
        )


# The text between two block boundaries, as (containing element, text fragment) pairs.
Run = list[tuple[Element, str]]


def parse(page: str) -> tuple[list[Element], list[Run]]:
    """Return the elements in document order, synthetic root first, and the decoded text runs."""
    current = Element("html", "", None)
    elements, runs, open_by_tag = [current], [[]], defaultdict(list)

    def close(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            current = open_by_tag[current.tag].pop().parent

    position = 0
    while position < len(page):
        markup = _MARKUP.search(page, position)
        if text := page[position : markup and markup.start()]:
            runs[-1].append((current, html.unescape(_LONG_NUMBER.sub(r"&#\1", text))))
        if not markup:
            break
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in BLOCKS and runs[-1]:
            runs.append([])

        if tag == "br":
            runs[-1].append((current, " "))
        elif is_end_tag:
            if open_by_tag[tag] and (
                tag in BLOCKS or open_by_tag[tag][-1].block is current.block
            ):
                close(open_by_tag[tag][-1])
        elif not tag or tag in VOID or attributes[-2:] in ("/", " /", '"/', "'/"):
            continue
        elif tag in _RAW_ENDS:
            position = _RAW_ENDS[tag].search(page, position).end()
        else:
            while tag in BLOCKS and current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close(current.block)
            if (
                tag == "a"
                and open_by_tag[tag]
                and open_by_tag[tag][-1].block is current.block
            ):
                close(open_by_tag[tag][-1])
            current = Element(tag, attributes, current)
            elements.append(current)
            open_by_tag[tag].append(current)
    return elements, runs

"""Detect HTML boilerplate, such as menus, ads and comments, from a page's markup."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

from daybook.llm.html_tree import HEADINGS, PARAGRAPHS, Element, Run

# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select label template svg object"
    " audio video canvas".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner"
    " breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " dialog disqus footer gdpr header masthead menu modal nav navigation newsletter notice pager"
    " pagination popup promo related replies reply share sharing sidebar social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
# The subset that indicates third-party content, even when it is marked up as articles.
NON_ARTICLE_WORDS = frozenset("aside comments related replies sponsored".split())

# Tokens that indicate an article container, and qualifiers after which the next token describes
# only the layout or topic, as in "has-sidebar".
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
QUALIFIERS = frozenset("has no with without category tag".split())

_NAMES = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A boilerplate token with a position prefix or layout suffix, as in "topnav" or "commentlist".
_COMPOUND = re.compile(
    rf"(?:top|side|sub|site|page|main|user)?({'|'.join(sorted(BOILERPLATE_WORDS))})"
    r"(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)
_MAIN_ROLE = re.compile(r"""(?<![\w-])role\s*=\s*["']?main\b""", re.IGNORECASE)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDING = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
# A comment section heading in English, German, French or Spanish, with an optional count.
_COMMENT_HEADING = re.compile(
    r"(\d+ )?(?:reader |user )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r":?( \(?\d+\)?)?",
    re.IGNORECASE,
)


def find_boilerplate(elements: list[Element], runs: list[Run]) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    An element containing the page's ``main``, or an article with a headline, is treated as a
    wrapper rather than boilerplate unless it is marked as third-party content. So is a form around
    an article or headline, and a layout container named after its sidebar. An article's own header,
    which contains its title, counts as content.
    """
    headline_ancestors = _with_ancestors(node for node in elements if node.tag == "h1")
    article_ancestors = _with_ancestors(
        node for node in elements if node.tag == "article"
    )
    titled_articles = {node for node in headline_ancestors if node.tag == "article"}
    main_ancestors = _with_ancestors([*titled_articles, *filter(_is_main, elements)])
    content_ancestors = _with_ancestors(
        node.parent for node in headline_ancestors if is_content(node)
    )
    headings = _heading_texts(runs)
    anchors = set(_find_anchor_targets(headings))

    boilerplate = set(_find_comment_sections(elements, headings)) - main_ancestors
    for element in elements[1:]:
        if element.parent in boilerplate:
            boilerplate.add(element)
            continue
        tokens = (
            ()
            if element.in_code
            else _attribute_tokens(element, with_id=element not in anchors)
        )
        markers = BOILERPLATE_WORDS.intersection(tokens) | (
            BOILERPLATE_TAGS & {element.tag}
        )
        if element.tag == "article" and element.parent.article in titled_articles:
            markers |= {"reply"}
        if element in article_ancestors or element in headline_ancestors:
            markers -= {"form"}
        if element in content_ancestors:
            markers -= {"sidebar"}
        if "header" in markers and _is_article_header(
            element, headline_ancestors, article_ancestors
        ):
            markers -= {"header"}
        if element in main_ancestors:
            markers &= (
                NON_ARTICLE_WORDS
                if element.tag in ("div", "section", "aside")
                else set()
            )
        if markers or (element not in main_ancestors and _is_hidden(element)):
            boilerplate.add(element)
    return boilerplate


def is_content(element: Element) -> bool:
    """Return whether an element's tag or attributes mark it as a content container."""
    has_content_marker = not CONTENT_WORDS.isdisjoint(
        [element.tag, *_attribute_tokens(element)]
    )
    return has_content_marker and element.tag not in PARAGRAPHS


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _is_main(element: Element) -> bool:
    return (
        element.tag in ("main", "body")
        or _MAIN_ROLE.search(element.attributes) is not None
    )


def _is_article_header(
    header: Element, headline_ancestors: set[Element], article_ancestors: set[Element]
) -> bool:
    """Return whether a header belongs to the article rather than the site."""
    container = header.parent.block
    if container.tag == "article" or header not in headline_ancestors:
        return container.tag == "article"
    if header.article or not ARTICLE_WORDS.isdisjoint(_attribute_tokens(header)):
        return True
    is_article_like = container.tag == "main" or not ARTICLE_WORDS.isdisjoint(
        _attribute_tokens(container)
    )
    return (
        is_article_like
        and container not in article_ancestors
        and container.tag != "body"
    )


def _heading_texts(runs: list[Run]) -> dict[Element, str]:
    return {
        run[0][0].block: " ".join("".join(text for _, text in run).split())
        for run in runs
        if run and run[0][0].block.tag in HEADINGS
    }


def _find_anchor_targets(headings: dict[Element, str]) -> Iterator[Element]:
    """Yield headings and sections whose id is just the anchor slug of a multi-word heading."""
    for heading, text in headings.items():
        slug = "-".join(re.findall(r"\w+", text.lower()))
        for element in (heading, heading.parent) if "-" in slug else ():
            if (
                element.tag in (heading.tag, "section")
                and f'id="{slug}"' in element.attributes
            ):
                yield element


def _find_comment_sections(
    elements: list[Element], headings: dict[Element, str]
) -> Iterator[Element]:
    """Yield each comment heading and its siblings up to the next heading of equal or higher rank.

    A heading that has no count and is followed by a paragraph is skipped, since it starts an
    article section about comments.
    """
    has_count_by_heading = {
        heading: any(match.groups())
        for heading, text in headings.items()
        if heading.tag != "h1" and (match := _COMMENT_HEADING.fullmatch(text))
    }
    threads, open_threads = [], {}
    for element in elements if has_count_by_heading else ():
        thread = open_threads.get(element.parent)
        if element in has_count_by_heading:
            threads.append([element])
            open_threads[element.parent] = threads[-1]
        elif thread and element.tag in HEADINGS and element.tag <= thread[0].tag:
            del open_threads[element.parent]
        elif thread:
            thread.append(element)
    for heading, *replies in threads:
        if (
            has_count_by_heading[heading]
            or not replies
            or replies[0].tag not in PARAGRAPHS
        ):
            yield from (heading, *replies)


def _attribute_tokens(element: Element, with_id: bool = True) -> list[str]:
    if not element.attributes:
        return []
    attributes = _NAMES.findall(element.attributes)
    values = " ".join(
        value for attribute, value in attributes if with_id or attribute != "id"
    )
    tokens = ["", *map(str.lower, _NAME_WORDS.findall(values))]
    unqualified = (
        token for previous, token in pairwise(tokens) if previous not in QUALIFIERS
    )
    return [
        match[1] if (match := _COMPOUND.fullmatch(token)) else token
        for token in unqualified
    ]


def _is_hidden(element: Element) -> bool:
    if not (attributes := element.attributes):
        return False
    has_hidden_attribute = "hidden" in re.split(r"[\s=]", _QUOTED.sub("", attributes))
    return has_hidden_attribute or _HIDING.search(attributes) is not None

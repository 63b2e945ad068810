"""Extract the main text of web pages by scoring their element trees.

Elements identified as boilerplate by tag, role or class are dropped. Each remaining paragraph adds
points for its length and comma count to its ancestors, whose scores are discounted by link density.
The top-scoring container is kept, along with its headline and any siblings that continue its
content. If the page has an article with a headline and body text, only its containers are
candidates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.batches import prepare_text_batches, apply_text_udf
from daybook.llm.html_furniture import find_boilerplate, is_content
from daybook.llm.html_tree import HEADINGS, PARAGRAPHS, Element, parse

# List, table and quotation tags, which are treated as part of their enclosing container.
INNER_TAGS = frozenset("ul ol dl li dd table thead tbody tr blockquote figure".split())

# Divisors applied to a paragraph's points at each ancestor level, nearest container first.
LEVEL_DIVISORS = (1, 2, 6, 9, 12)
CONTENT_BONUS = 10
SIBLING_SHARE = 0.2
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8


def extract(pages: DataFrame) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by blank lines in document order. Pages are parsed in full, however long, deep or malformed.
    Null and boilerplate-only pages produce an empty string. Ties between containers go to the
    first. Duplicate rows are preserved, and empty input produces empty output. Large inputs are
    not shuffled.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in htmls.to_pylist()], htmls.type)

    return prepare_text_batches(pages, "html").withColumn(
        "text", apply_text_udf("html", extract_batch, "string")
    )


def main_text(page: str) -> str:
    elements, runs = parse(page)
    boilerplate = find_boilerplate(elements, runs)
    blocks, tree = [], ScoredTree(elements)
    for run in runs:
        parts = [(element, text) for element, text in run if element not in boilerplate]
        if text := " ".join("".join(text for _, text in parts).split()):
            link_chars = sum(
                len(" ".join(part.split()))
                for element, part in parts
                if element.in_link
            )
            blocks.append((parts[0][0].block, text))
            tree.add(*blocks[-1], link_chars)
    selected = tree.article() if blocks else ()
    return "\n\n".join(text for element, text in blocks if element in selected)


class ScoredTree:
    """Tracks the content score, text length and link text length of each element."""

    def __init__(self, elements: list[Element]) -> None:
        self._elements = elements
        self._has_blocks = {
            node.parent.block for node in elements[1:] if node.block is node
        }
        self._points = Counter()
        self._characters = Counter()
        self._linked = Counter()
        self._paragraphs = []

    def add(self, element: Element, text: str, link_chars: int) -> None:
        self._paragraphs.append(element)
        self._characters[element] += len(text)
        self._linked[element] += link_chars
        points = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",，、"))
        )
        is_container = (
            element in self._has_blocks or is_content(element) or not element.parent
        )
        containers = islice(_enclosing_blocks(element), 0 if is_container else 1, None)
        for divisor, container in zip(LEVEL_DIVISORS, containers):
            self._points[container] += points / divisor

    def article(self) -> set[Element]:
        """Return the main content elements. Call only after all paragraphs have been added."""
        for element in reversed(self._elements[1:]):
            self._characters[element.parent] += self._characters[element]
            self._linked[element.parent] += self._linked[element]
        articles = self._marked_articles()
        candidates = [
            node for node in self._points if node.article in articles
        ] or self._points
        best = max(candidates, key=self._score)
        containers = [
            node for node in _enclosing_blocks(best) if node.tag not in INNER_TAGS
        ]
        best = next(
            (node for node in containers if node.tag == "article"), containers[0]
        )

        selected = {best}
        for element in self._elements:
            if element.parent in selected:
                should_include = not self._is_menu(element)
            elif best in articles and element.tag != "article":
                should_include = False
            elif element.parent is best.parent:
                should_include = self._continues(element, best)
            else:
                should_include = self._is_twin(element, best)
            if should_include:
                selected.add(element)
        return selected | self._headline(selected, best)

    def _marked_articles(self) -> set[Element]:
        """Return articles with body text and an unlinked headline, which rules out teasers."""
        prose = [
            node
            for node in self._paragraphs
            if self._link_density(node) < PROSE_LINK_DENSITY
        ]
        titled_articles = {
            node.article for node in prose if node.tag == "h1" and node.article
        }
        return titled_articles & {
            node.article for node in prose if node.tag not in HEADINGS
        }

    def _headline(self, selected: set[Element], best: Element) -> set[Element]:
        """Return the ``h1`` just before untitled content if they share a block below ``body``."""
        start = next(
            (i for i, node in enumerate(self._paragraphs) if node in selected), 0
        )
        previous = self._paragraphs[start - 1]
        first = self._paragraphs[start]
        if (
            not start
            or previous.tag != "h1"
            or first.tag in HEADINGS
            or self._linked[previous]
        ):
            return set()
        common_ancestors = set(_enclosing_blocks(previous)).intersection(
            _enclosing_blocks(best)
        )
        return (
            {previous}
            if any(node.tag not in ("html", "body") for node in common_ancestors)
            else set()
        )

    def _link_density(self, element: Element) -> float:
        return self._linked[element] / max(self._characters[element], 1)

    def _score(self, element: Element) -> float:
        points = self._points[element] + CONTENT_BONUS * is_content(element)
        return points * (1 - self._link_density(element))

    def _continues(self, sibling: Element, best: Element) -> bool:
        is_prose = sibling.tag in PARAGRAPHS or sibling.tag in INNER_TAGS
        return self._link_density(sibling) < PROSE_LINK_DENSITY and (
            (is_prose and best.tag not in ("article", "main"))
            or (sibling.tag == best.tag == "section")
            or (sibling.attributes == best.attributes != "")
            or self._score(sibling)
            >= max(CONTENT_BONUS, SIBLING_SHARE * self._score(best))
        )

    def _is_twin(self, element: Element, best: Element) -> bool:
        """Return whether an element is content similar to ``best`` in a matching sibling wrapper."""
        best_parent, parent = best.parent, element.parent
        return (
            element.attributes == best.attributes != ""
            and (parent.parent, parent.attributes)
            == (best_parent.parent, best_parent.attributes)
            and self._link_density(element) < PROSE_LINK_DENSITY
            and self._points[element] >= SIBLING_SHARE * self._points[best]
        )

    def _is_menu(self, element: Element) -> bool:
        is_group = element.tag in ("div", "section", "ul", "ol", "table")
        return is_group and self._link_density(element) > MENU_LINK_DENSITY


def _enclosing_blocks(element: Element | None) -> Iterator[Element]:
    while element:
        yield element.block
        element = element.block.parent

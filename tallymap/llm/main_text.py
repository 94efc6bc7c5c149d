"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and little link text. Each element is scored with a link-adjusted density
and the sum of its children's densities. The container with the largest sum is the main container. The lowest density
on its path to the body is the threshold for including other parts of the article and dropping link lists inside it.

Tags and class, id and role names only weight those sums. Many sites wrap the article in a form, or in a div named like
a sidebar or widget, so suspected boilerplate is excluded only if the main container is elsewhere.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.html_tree import CONTAINERS, HEADINGS, TEXT_BLOCKS, Element, parse

# Density sum multipliers for containers marked up as content (<article> or <main>) and for those holding the title.
DECLARED_WEIGHT = 2
TITLE_WEIGHT = 3
# A container in suspected boilerplate is selected only if it far outscores the rest and is longer than a notice.
SUSPECT_WEIGHT = 0.2
NOTICE_CHARS = 250
BYLINE_CHARS = 60
# Another dense container is part of the article if it reaches this fraction of the main container's density sum and
# its link tag ratio is not much higher.
SECTION_SHARE = 0.5
EXTRA_LINK_SHARE = 0.15
# Without this floor, the log base would tend to 1 on a page with no links, making a short line as dense as a paragraph.
MIN_LINK_SHARE = 0.05


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's main ``text``, overwriting any existing ``text`` and keeping other columns.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Each row is
    processed in full and independently, so duplicates are preserved and empty input gives empty output. Null, empty
    and boilerplate-only pages produce an empty string. Malformed markup is repaired much as in a browser. If
    containers tie on density sum, the first becomes the main container.
    """

    @F.arrow_udf("string")
    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text((html.as_py() or b"").decode(errors="replace"))
                for html in htmls
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_batch(F.col("html").cast("binary"))).drop(
        "html"
    )


def main_text(html: str) -> str:
    elements = parse(html)
    page = _Page(elements)
    if page.suspect_posts():
        page = _Page(elements)
    if _clear_suspect_flags(elements, page.heart(SUSPECT_WEIGHT)):
        page = _Page(elements)
    return page.article()


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Return characters per tag, scaled by a log factor that grows as fewer characters and tags belong to links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_share * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


@dataclass
class _Counts:
    """Subtree statistics. Known and suspected boilerplate counts as link text, since it is not article content."""

    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    loose_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def link_tag_share(self) -> float:
        return self.link_tags / max(self.tags, 1)

    def is_like(self, main_counts: "_Counts") -> bool:
        is_large = self.density_sum >= SECTION_SHARE * main_counts.density_sum
        return (
            is_large
            and self.link_tag_share <= main_counts.link_tag_share + EXTRA_LINK_SHARE
        )


class _Page:
    def __init__(self, elements: list[Element]):
        self._elements = [element for element in elements if not element.is_unseen]
        self._counts = {element: _Counts() for element in self._elements}
        for element in reversed(self._elements):
            self._count(element)
        body_counts = self._counts[elements[0]]
        link_share = max(
            body_counts.link_chars / max(body_counts.chars, 1), MIN_LINK_SHARE
        )
        for element, counts in self._counts.items():
            counts.density = composite_density(
                counts.chars,
                counts.tags,
                counts.link_chars,
                counts.link_tags,
                link_share,
            )
            counts.density_sum += composite_density(
                counts.loose_chars, 0, 0, 0, link_share
            )
            if element.parent:
                self._counts[element.parent].density_sum += counts.density

    def heart(self, suspect_weight: float = 0) -> Element:
        """Return the main container: the one with the largest weighted density sum outside known boilerplate."""
        weights, scores = {None: 1}, {}
        for element, counts in self._counts.items():
            if element.parent in weights and not element.is_furniture:
                inherited_weight = (
                    1 if element.tag == "main" else weights[element.parent]
                )
                weights[element] = (
                    suspect_weight if element.is_suspect else inherited_weight
                )
                is_candidate = (
                    weights[element] == 1
                    or counts.chars > NOTICE_CHARS
                    or self._has_title(element)
                )
                if (element.tag in CONTAINERS or not element.parent) and is_candidate:
                    scores[element] = (
                        counts.density_sum * weights[element] * self._weight(element)
                    )
        return max(scores, key=scores.get)

    def article(self) -> str:
        path = set(_path_to_body(main := self.heart()))
        threshold = min(self._counts[element].density for element in path)
        return " ".join(
            "".join(
                self._pieces(self._parts_around(main, path, threshold), path, threshold)
            ).split()
        )

    def suspect_posts(self) -> bool:
        """Make suspects of the posts of unlabelled threads, and tell whether there were any.

        Two with linked bylines are a thread. With plain ones it takes three, and in an article those are its sections.
        """
        found = False
        for element in (
            element for element in self._elements if len(element.children) > 1
        ):
            bylines = {
                child: byline
                for child in self._with_text(element)
                if (byline := self._byline(child))
            }
            linked = [
                post
                for post, byline in bylines.items()
                if byline.link_chars == byline.chars
            ]
            for post in (
                bylines
                if len(bylines) > 2 and not element.in_article
                else linked if len(linked) > 1 else ()
            ):
                post.is_suspect = found = True
        return found

    def _count(self, element: Element) -> None:
        counts = self._counts[element]
        counts.loose_chars = sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        counts.chars += counts.loose_chars
        if element.is_furniture or element.is_suspect:
            counts.furniture_chars = counts.link_chars = counts.chars
        elif element.tag == "a":
            counts.link_chars = counts.chars
        if element.parent:
            parent_counts = self._counts[element.parent]
            parent_counts.chars += counts.chars
            parent_counts.link_chars += counts.link_chars
            parent_counts.furniture_chars += counts.furniture_chars
            parent_counts.tags += counts.tags + 1
            parent_counts.link_tags += counts.link_tags + (element.tag == "a")

    def _weight(self, container: Element) -> float:
        is_declared_content = container.in_article or container.tag == "main"
        return (
            TITLE_WEIGHT
            if self._has_title(container)
            else DECLARED_WEIGHT if is_declared_content else 1
        )

    def _has_title(self, container: Element) -> bool:
        return bool(container.parent) and any(
            child.tag == "h1" for child in self._with_text(container)
        )

    def _parts_around(
        self, main: Element, path: set[Element], threshold: float
    ) -> list[Element | str]:
        """Collect the main container and other article parts in document order by traversing dense elements."""
        parts, stack = [], [self._elements[0]]
        while stack:
            element = stack.pop()
            if isinstance(element, str):
                parts.append(element)
                continue
            counts = self._counts[element]
            is_sibling = element.parent is main.parent
            has_same_markup = (element.tag, element.style_class) == (
                main.tag,
                main.style_class,
            )
            is_dense = counts.density >= threshold
            is_continuation = has_same_markup and (
                element.tag == "section" or element.style_class and is_dense
            )
            in_same_article = (
                element not in path
                and element.parent in path
                and element.parent.in_article
            )
            if (
                element is main
                or in_same_article
                or is_sibling
                and (element.tag == "h1" or is_continuation)
            ):
                parts.append(element)
            elif is_dense:
                is_content = (
                    counts.is_like(self._counts[main])
                    or is_sibling
                    and element.tag in TEXT_BLOCKS
                )
                if is_content and element not in path:
                    parts.append(element)
                else:
                    include_text = element in path and element.in_article
                    stack += (
                        c
                        for c in reversed(element.children)
                        if _is_readable(c, with_text=include_text)
                    )
        return parts

    def _pieces(
        self, parts: list[Element | str], path: set[Element], threshold: float
    ) -> Iterator[str]:
        """Yield the text in ``parts`` with spaces around blocks, skipping flagged boilerplate and clutter."""
        stack = [item for part in reversed(parts) for item in (part, " ")]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif _is_readable(node) and (
                node in path or not self._is_clutter(node, threshold)
            ):
                separator = " " if node.block is node else ""
                stack += (separator, *reversed(node.children), separator)

    def _is_clutter(self, element: Element, threshold: float) -> bool:
        """Return whether an element is below the density threshold and has a boilerplate keyword or is a link list."""
        counts = self._counts[element]
        is_list = element.tag in ("div", "section", "ul", "ol", "table")
        is_mostly_links = counts.link_chars - counts.furniture_chars > 3 * (
            counts.chars - counts.link_chars
        )
        return counts.density < threshold and (
            bool(element.last_words) or is_list and is_mostly_links
        )

    def _byline(self, element: Element) -> _Counts | None:
        """Return the counts of a post's byline, if any: a short line, such as an author name, before its text blocks."""
        first, *rest = (
            self._with_text(element)
            if element.tag in ("div", "li", "article")
            else None
        ) or [element]
        counts = self._counts[first]
        is_name = counts.link_chars == counts.chars or first.tag not in TEXT_BLOCKS
        is_byline = (
            is_name
            and first.tag not in HEADINGS
            and counts.chars <= BYLINE_CHARS
            and not counts.furniture_chars
        )
        return (
            counts
            if is_byline and any(child.block is child for child in rest)
            else None
        )

    def _with_text(self, element: Element) -> list[Element]:
        return [
            child
            for child in element.children
            if _is_readable(child) and self._counts[child].chars
        ]


def _is_readable(node: Element | str, with_text: bool = False) -> bool:
    return (
        with_text
        if isinstance(node, str)
        else not (node.is_unseen or node.is_furniture or node.is_suspect)
    )


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _clear_suspect_flags(elements: list[Element], main: Element) -> bool:
    """Clear suspect flags on the main container, its ancestors and other elements with the same tag and names.

    Returns whether any flags were cleared.
    """
    get_signature = attrgetter("tag", "style_class", "last_words")
    signatures_to_clear = {
        get_signature(element) for element in _path_to_body(main) if element.is_suspect
    }
    for element in elements if signatures_to_clear else ():
        if get_signature(element) in signatures_to_clear:
            element.is_suspect, element.last_words = False, frozenset()
    return bool(signatures_to_clear)

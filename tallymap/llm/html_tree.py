"""Lenient HTML parser that builds an element tree annotated with visibility and boilerplate flags."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags are either text blocks or layout containers. All other tags are inline.
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
CONTAINERS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Tags that are boilerplate by definition, and keywords in a class, id or role that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# A name is classified by its last word, unless that is one of these generic layout words, in which case the other
# words decide: "ad-slot" is suspected boilerplate, but "social-history" is not.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content icons inner item items left links list media "
    "panel posts primary right secondary section slot stories text top unit wrap wrapper".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe the content, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Maps a start tag to the open blocks it implicitly closes. Any block also closes an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the element itself or its nearest block-level ancestor.

    ``is_furniture`` marks boilerplate identified by tag. ``is_suspect`` marks suspected boilerplate: a form, or an
    element whose class, id or role suggests boilerplate. ``last_words`` holds the last word of each class, id or role
    name that contains a boilerplate keyword.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    style_class: str = ""
    last_words: frozenset[str] = frozenset()
    is_furniture: bool = False
    is_suspect: bool = False
    is_unseen: bool = False
    in_article: bool = False
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> list[Element]:
    """Parse a page and return its elements in document order. The first is the body, the root of the tree."""
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment, whereas the standard library parser would fail on it.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        body = Element("body")
        body.block = body
        self.elements = [body]
        self._current = body
        self._open = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in TEXT_BLOCKS or tag in CONTAINERS
        if is_block:
            while (
                (open_tag := self._current.block.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._current.block)
        elif tag == "a":
            self.handle_endtag(tag)
        parent = self._current
        element = Element(
            tag, parent, is_unseen=parent.is_unseen or tag in _HIDDEN_TAGS
        )
        element.block = element if is_block or tag in ("br", "hr") else parent.block
        element.in_article = parent.in_article or tag == "article"
        if attrs or tag in _BOILERPLATE_TAGS or tag == "form":
            self._label(element, {name: value or "" for name, value in attrs})
        self.elements.append(element)
        parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag].append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            is_formatting = (
                element.block is not element and not element.is_unseen and tag != "a"
            )
            if not is_formatting or element.block is self._current.block:
                self._end(element)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        self._current.children.append(data)

    def _end(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _label(self, element: Element, attributes: dict[str, str]) -> None:
        element.style_class = attributes.get("class", "")
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            element.is_unseen = True
        if element.block is element and element.tag not in HEADINGS:
            names = _MODIFIER_CLASS_PATTERN.sub(
                "",
                " ".join(attributes.get(name, "") for name in ("class", "id", "role")),
            )
            # A header inside an article holds the article's title, so it is not boilerplate.
            exempt = {"header"} if element.in_article else set()
            tokenized_names = (
                [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
                for name in names.split()
            )
            last_words = {
                words[-1]
                for words in tokenized_names
                if _BOILERPLATE_WORDS.intersection(words) - exempt
            }
            element.is_furniture = element.tag in _BOILERPLATE_TAGS - exempt
            element.is_suspect = element.tag == "form" or any(
                last_words & w for w in (_BOILERPLATE_WORDS, _LAYOUT_WORDS)
            )
            element.last_words = frozenset(last_words)

"""Parse an HTML page into an element tree with text blocks, hash its subtrees, and extract its main text.

The parser tolerates any malformed markup. It runs in linear time without recursion, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches comments, declarations and raw text elements, which are skipped entirely, then any other tag.
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as "has-sidebar" that describe the page's state or topic rather than the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

ROOT_TAGS = ("", "html", "body")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p blockquote pre figcaption".split())
BLOCK_LEVEL_TAGS = PROSE_TAGS | frozenset("""
    address article aside body caption center dd details dialog div dl dt fieldset figure footer form header hgroup
    hr html legend li main menu nav ol section summary table tbody td tfoot th thead tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# For elements with optional end tags: (open tags they implicitly close, intervening containers that prevent it).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
# Boilerplate is identified by tag, or by a keyword in the element's class, id or role.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination paywall popup promo recommended related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
MAX_LINK_DENSITY = 0.6
MIN_HEADLINE_CONTAINER_RATIO = 1 / 3


@dataclass(eq=False)
class Element:
    """A tree node. ``place`` hashes its path from the root; ``digest`` hashes that path and all text in its subtree."""

    tag: str
    parent: Element | None
    place: int = 0
    digest: int = 0
    is_furniture: bool = False
    is_title_area: bool = False


class TextBlock(NamedTuple):
    element: Element
    text: str
    is_links: bool


class ParsedPage:
    """A parsed page. Only block-level elements are kept; inline elements just contribute or suppress their text."""

    def __init__(self, html: str):
        self.elements = [Element("", None)]
        self.blocks: list[TextBlock] = []
        # Stack of open tags: (tag name, nearest block-level element including itself, whether its text is hidden).
        self._open = [("", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(html[position:])
        self._close_from(1)
        self._end_block()

    def _depth(self, *tags: str) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            self._pieces.append(
                text := unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
            )
            self._link_chars += len(text.strip()) if self._depths["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            element.digest = xxh3_64_intdigest(text, element.digest)
            self.blocks.append(
                TextBlock(
                    element, text, self._link_chars > MAX_LINK_DENSITY * len(text)
                )
            )
        self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag, element, _ = self._open[-1]
            if tag in BLOCK_LEVEL_TAGS:
                self._end_block()
                if element.digest != element.place:
                    element.parent.digest = xxh3_64_intdigest(
                        str(element.digest), element.parent.digest
                    )
            self._depths[self._open.pop()[0]].pop()

    def _end(self, tag: str) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            self._end_block()
        depth = self._depth(tag)
        # As in browsers, a misnested </b> or </span> doesn't close the blocks opened inside it.
        if (
            tag in BLOCK_LEVEL_TAGS
            or self._open[depth][2]
            or self._open[depth][1] is self._open[-1][1]
            or tag == "a"
        ):
            self._close_from(depth)

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            self._end_block()
            self._close_from(self._depth("p"))
        if tag in IMPLIED_END_TAGS:
            siblings, containers = IMPLIED_END_TAGS[tag]
            self._close_from(
                self._depth(*siblings)
                if self._depth(*siblings) > self._depth(*containers)
                else 0
            )
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in BLOCK_LEVEL_TAGS and tag != "a"
        ):
            self._add_text(" " if tag == "br" else "")
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        names = (
            ""
            if tag in ROOT_TAGS
            else " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        words = [
            word.lower()
            for word in NAME_PART_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names))
        ]
        is_header = tag == "header" or "header" in words
        is_title_area = is_header and (
            self._depth("article", "main") > 0 or not ARTICLE_KEYWORDS.isdisjoint(words)
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or not BOILERPLATE_KEYWORDS.isdisjoint(words)
            or is_header > is_title_area
        )
        _, element, is_hidden = self._open[-1]
        is_hidden |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden |= (
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        if tag in BLOCK_LEVEL_TAGS:
            role = (
                attributes["role"]
                if attributes.get("role") in ("article", "main")
                else tag
            )
            path_hash = xxh3_64_intdigest(" ".join([role, *words[:1]]), element.place)
            element = Element(
                role, element, path_hash, path_hash, is_boilerplate, is_title_area
            )
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                element,
                is_hidden or (is_boilerplate and tag not in BLOCK_LEVEL_TAGS),
            )
        )

    def _chars_below(self, blocks: list[TextBlock]) -> dict[Element, int]:
        char_counts = dict.fromkeys(self.elements, 0)
        for block in blocks:
            char_counts[block.element] += len(block.text)
        for element in reversed(self.elements[1:]):
            char_counts[element.parent] += char_counts[element]
        return char_counts

    def _inside(self, roots: Collection[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self.elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _without_furniture(self, blocks: list[TextBlock]) -> list[TextBlock]:
        """Drop link lists, bylines and boilerplate, except for boilerplate elements that wrap the main content."""
        char_counts = self._chars_below(blocks)
        headline_chars = self._chars_below(
            [block for block in blocks if block.element.tag == "h1"]
        )
        in_main = self._inside(
            [element for element in self.elements if element.tag == "main"]
        )
        in_article = self._inside(
            [element for element in self.elements if element.tag == "article"]
        )
        main_chars = self._chars_below(
            [block for block in blocks if block.element in in_main]
        )

        def wraps_content(element: Element) -> bool:
            has_most_text = (
                headline_chars[element] > 0
                and 2 * char_counts[element] > char_counts[self.elements[0]]
            )
            contains_main = main_chars[element] > 0 and element.parent not in in_main
            return contains_main or (
                has_most_text
                and element.tag not in ("header", "nav", "aside", "footer")
            )

        boilerplate = self._inside(
            [
                element
                for element in self.elements
                if element.is_furniture and not wraps_content(element)
            ]
        )
        title_areas = self._inside(
            [element for element in self.elements if element.is_title_area]
        )

        def is_content(block: TextBlock) -> bool:
            element = block.element
            is_prose = element.tag == "h1" or (
                element.tag in PROSE_TAGS
                and (element in in_article or element in in_main)
            )
            is_byline = element in title_areas and element.tag not in HEADING_TAGS
            return (
                element not in boilerplate
                and not is_byline
                and (is_prose or not block.is_links)
            )

        return list(filter(is_content, blocks))

    def _article(self, blocks: list[TextBlock]) -> Element | None:
        """Return the best article or main element, falling back to the headline's nearest ancestor with enough text."""
        char_counts = self._chars_below(blocks)
        headline = [block for block in blocks if block.element.tag == "h1"][:1]
        headline_chars = self._chars_below(headline)
        min_chars = MIN_HEADLINE_CONTAINER_RATIO * (
            char_counts[self.elements[0]] - headline_chars[self.elements[0]]
        )
        candidates = [
            element
            for element in self.elements
            if headline_chars[element] or char_counts[element] > min_chars
        ]
        for tag in ("article", "main"):
            if matches := [element for element in candidates if element.tag == tag]:
                return max(
                    matches,
                    key=lambda element: (headline_chars[element], char_counts[element]),
                )
        ancestors = (
            element
            for element in reversed(self.elements)
            if headline_chars[element] and element.tag not in ROOT_TAGS
        )
        return next(
            (
                element
                for element in ancestors
                if char_counts[element] - headline_chars[element] >= min_chars
            ),
            None,
        )

    def content(self, template_keys: Collection[int] = ()) -> tuple[str, set[Element]]:
        """Return the main text, excluding subtrees in ``template_keys``, and the article's elements if one is found."""
        template_elements = self._inside(
            [
                element
                for element in self.elements
                if subtree_key(element) in template_keys
            ]
        )
        blocks = self._without_furniture(
            [block for block in self.blocks if block.element not in template_elements]
        )
        article = self._article(blocks)
        article_elements = self._inside([article] if article else [])
        headline = next((block for block in blocks if block.element.tag == "h1"), None)
        content_blocks = (
            block
            for block in blocks
            if not article or block.element in article_elements or block is headline
        )
        return "\n\n".join(block.text for block in content_blocks), article_elements


def subtree_key(element: Element) -> int:
    """Return the element's digest as a signed 64-bit integer."""
    return element.digest - 2**63

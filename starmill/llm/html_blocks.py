"""Parse a page's visible text into blocks linked to their elements in the document tree. Tolerates malformed HTML."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: void elements, elements whose text is ignored, block containers, and block boundaries.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union("""
    address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr legend li
    menu ol p pre summary table tbody tfoot th thead tr ul
    """.split())
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in tag names, classes, ids and roles that indicate an element's purpose.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer form masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_ARTICLE_KEYWORDS = frozenset({"article"})
_STORY_KEYWORDS = _ARTICLE_KEYWORDS | {"entry", "post", "story"}
_MAIN_KEYWORDS = _STORY_KEYWORDS | {"content", "main"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Region(IntEnum):
    """Page region inferred from the markup. An element can override its parent's region only with a higher value."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element in the document tree.

    `block_depth` is the depth of the nearest enclosing block element, including this one. `container` is the nearest
    container ancestor, excluding this one.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    depth: int = 0
    block_depth: int = 0
    region: Region = Region.UNMARKED
    called_furniture: bool = False
    in_link: bool = False
    in_content: bool = False
    unseen: bool = False
    chars: int = 0
    has_landmark: bool = False


class Block(NamedTuple):
    """The text between two block boundaries. `element` is the enclosing block element."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections (comments in HTML) and on overlong numeric character references.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_block()
    _propagate_regions(parser.elements)
    return parser.blocks


def _propagate_regions(elements: list[Element]) -> None:
    """Propagate regions from parents to children.

    Wrappers around the main content, such as a form or a `with-sidebar` element, are not treated as boilerplate.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.has_landmark |= element.has_landmark or element.tag in (
            "h1",
            "main",
        )
    for element in descendants:
        text_fraction = element.chars / max(root.chars, 1)
        wraps_content = element.has_landmark and (
            text_fraction > 0.5 or element.tag == "article"
        )
        wraps_content |= element.tag == "main" or (
            element.tag == "form" and text_fraction > 0.9
        )
        region = (
            Region.FURNITURE
            if element.called_furniture and not wraps_content
            else element.region
        )
        element.region = max(region, element.parent.region)


def _extract_name_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the tag name and the lowercase tokens of the class, id, role and itemprop attributes.

    Attributes on `<html>` and `<body>` are ignored because they describe the page layout.
    """
    if not attributes or tag in ("html", "body"):
        return {tag}
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return {
        tag,
        *(token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)),
    }


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._open = self.elements[:]
        self._depths_by_tag: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (
            self._open[-1].unseen and self._open[-1].tag not in _BLOCK_TAGS
        ):
            self.end_block()
            tags_to_close = (
                ("p", *_IMPLIED_END_TAGS.get(tag, "").split()) if tag != "br" else ()
            )
            while (
                block := self._open[self._open[-1].block_depth]
            ).tag in tags_to_close:
                self._close_from(block.depth)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        depth = len(self._open)
        attributes = dict(attrs)
        tokens = _extract_name_tokens(tag, attributes)
        region = (
            Region.ARTICLE
            if tokens & _ARTICLE_KEYWORDS
            else Region.MAIN if tokens & _MAIN_KEYWORDS else Region.UNMARKED
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        element = Element(
            tag,
            parent,
            container=parent if parent.tag in _CONTAINER_TAGS else parent.container,
            depth=depth,
            block_depth=depth if tag in _BLOCK_TAGS else parent.block_depth,
            region=region,
            # A header inside an article contains the headline, so it is not boilerplate.
            called_furniture=bool(tokens & _BOILERPLATE_KEYWORDS)
            or ("header" in tokens and not parent.in_content),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_content=parent.in_content
            or tag == "main"
            or bool(tokens & _STORY_KEYWORDS),
            unseen=parent.unseen or tag in _IGNORED_TAGS or bool(hidden),
        )
        self.elements.append(element)
        self._open.append(element)
        self._depths_by_tag[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths_by_tag[tag]
        current = self._open[-1]
        if tag in _BLOCK_TAGS and not (depths and self._open[depths[-1]].unseen):
            self.end_block()
        # A misnested inline end tag does not close a block element.
        if depths and (
            tag in _BLOCK_TAGS or current.unseen or depths[-1] > current.block_depth
        ):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unseen:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if current.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[self._open[-1].block_depth]
            element.chars += len(text)
            self.blocks.append(Block(text, self._link_chars / len(text), element))
        self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths_by_tag[self._open.pop().tag].pop()

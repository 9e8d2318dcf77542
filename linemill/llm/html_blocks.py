"""Segmentation of HTML pages into blocks of visible text, each linked to its DOM element."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# Void elements, elements whose content is not rendered as text, and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = _BOILERPLATE_TAGS | frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disclaimer disqus foot "
    "gdpr login masthead modal navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAIN_KEYWORDS = frozenset("content main".split())

# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class MarkupRole(IntEnum):
    """The role of a page region, inferred from its markup. ``FURNITURE`` means boilerplate."""

    FURNITURE = -1
    NONE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(eq=False, slots=True)
class Element:
    """A DOM tree node.

    ``furniture`` counts the boilerplate elements on the path from the root, and ``mark`` is the
    strongest role from the innermost of those down. ``box_depth`` is the depth of the nearest
    block-level element.
    """

    tag: str = ""
    parent: "Element | None" = None
    depth: int = 0
    box_depth: int = 0
    furniture: int = 0
    mark: MarkupRole = MarkupRole.NONE
    is_link: bool = False
    is_unseen: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """The text between block-level tags, with its link density and containing element."""

    text: str
    link_share: float
    element: Element


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace normalized.

    Unclosed tags and unmatched end tags are tolerated. One ``<br>`` becomes a space, and two
    consecutive ones end a block.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._path = [Element()]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_length = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                container := self._box()
            ).tag == "p" or container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(container.tag)
        if tag not in _VOID_TAGS:
            self._path.append(_create_child_element(self._path[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._link_length += len(data.strip()) if element.is_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(1, self._link_length / len(text)), self._box())
            )
        self._parts, self._link_length, self._after_break = [], 0, False

    def _line_break(self) -> None:
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _box(self) -> Element:
        return self._path[self._path[-1].box_depth]

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._path[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._path.pop()
            self._open[closed_tag] -= 1


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    role = _classify_element(tag, attributes, parent.mark)
    is_block = tag in _BLOCK_TAGS
    is_boilerplate = role is MarkupRole.FURNITURE
    style = attributes.get("style") or ""
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )
    return Element(
        tag,
        parent,
        depth=parent.depth + 1,
        box_depth=parent.depth + 1 if is_block else parent.box_depth,
        furniture=parent.furniture + is_boilerplate,
        mark=(
            role if is_boilerplate else max(role, parent.mark) if role else parent.mark
        ),
        is_link=(parent.is_link and tag != "a")
        or (tag == "a" and "href" in attributes),
        is_unseen=parent.is_unseen or is_hidden or (is_boilerplate and not is_block),
    )


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent_role: MarkupRole
) -> MarkupRole:
    keywords = (
        {tag} if tag in _BOILERPLATE_TAGS or tag in ("article", "main") else set()
    )
    # Ignore <html> and <body> attributes (page layout) and heading IDs (copies of the heading text).
    if attributes and tag not in ("html", "body"):
        attr_names = ("class", "role", "itemprop") + (
            () if tag in HEADING_TAGS else ("id",)
        )
        if attr_values := " ".join(filter(None, map(attributes.get, attr_names))):
            keywords.update(
                map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(
                        _MODIFIER_CLASS_PATTERN.sub("", attr_values)
                    ),
                )
            )
    if parent_role is MarkupRole.ARTICLE:
        keywords.discard("header")
    if keywords & _BOILERPLATE_KEYWORDS:
        return MarkupRole.FURNITURE
    if keywords & _ARTICLE_KEYWORDS:
        return MarkupRole.ARTICLE
    return MarkupRole.MAIN if keywords & _MAIN_KEYWORDS else MarkupRole.NONE

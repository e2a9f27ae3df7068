"""A lenient, linear-time HTML parser that builds a tree of elements and text blocks."""

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

# Tag names grouped by HTML element category.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block-level start tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

TAG = r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
COMMENT = r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?"
MARKUP = re.compile(f"{TAG}|{COMMENT}", re.DOTALL)
# Matches character references that may be too long to parse as integers. Eight digits already exceed the Unicode range.
LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


class Node:
    """An element or a text block. A text block holds the ``text`` between block boundaries and has no ``tag``.

    Nodes are numbered in document order, and a node's subtree spans from ``number`` to ``end`` (exclusive).
    The four character and tag counts initially exclude descendants.
    """

    __slots__ = (
        "tag",
        "attributes",
        "parent",
        "number",
        "end",
        "text",
        "chars",
        "link_chars",
        "tags",
        "link_tags",
    )

    def __init__(self, tag: str, attributes: str, parent: "Node | None", number: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = number
        self.end = number + 1
        self.text = ""
        self.chars = 0
        self.link_chars = 0
        self.tags = 0
        self.link_tags = 0


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = LONG_NUMERIC_CHARREF.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), text
        )
    return unescape(text)


class _TreeBuilder:
    """Builds the node tree. Inline elements get no nodes: they count toward their block and cannot extend past it."""

    def __init__(self):
        self.nodes = [Node("body", "", None, 0)]
        self.current = self.nodes[0]
        self.open_tags = Counter()
        self.run: list[str] = []
        self.link_chars = self.link_tags = 0
        # The element in which the current link was opened, and the inline element whose text is being skipped.
        self.link_owner: Node | None = None
        self.skipped_tag, self.skipped_depth = "", 0

    def add_text(self, text: str) -> None:
        if not self.skipped_depth:
            self.run.append(text := _decode_entities(text))
            if self.link_owner:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        self.skipped_depth = 0
        if self.run and (text := " ".join("".join(self.run).split())):
            block = Node("", "", self.current, len(self.nodes))
            block.text, block.chars, block.link_chars = (
                text,
                len(text),
                min(self.link_chars, len(text)),
            )
            block.tags = block.link_tags = self.link_tags
            self.nodes.append(block)
            self.link_chars = self.link_tags = 0
        self.run.clear()

    def _leave(self) -> str:
        closed_node, self.current = self.current, self.current.parent
        self.open_tags[closed_node.tag] -= 1
        if closed_node is self.link_owner:
            self.link_owner = None
        return closed_node.tag

    def open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        self.nodes.append(Node(tag, attributes, self.current, len(self.nodes)))
        self.current = self.nodes[-1]
        self.open_tags[tag] += 1

    def close_block(self, tag: str) -> None:
        self.end_block()
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass

    def pass_inline(
        self, tag: str, attributes: str, is_end_tag: bool, is_skipped: bool
    ) -> None:
        if self.skipped_depth:
            self.skipped_depth += (tag == self.skipped_tag) * (-1 if is_end_tag else 1)
        elif is_skipped:
            self.skipped_tag, self.skipped_depth = tag, 1
        elif tag == "a":
            # An anchor without an href is not a link, and legacy pages often leave it unclosed.
            opens_link = not is_end_tag and "href" in attributes.lower()
            self.link_owner = self.current if opens_link else None
            self.link_tags += opens_link


def parse_page(html: str, skip_inline: Callable[[str, str], bool]) -> list[Node]:
    """Parse a page into nodes in document order, starting with the body. Unclosed and unmatched tags are tolerated.

    Character references are decoded and whitespace is collapsed within each block. Text is dropped from scripts,
    styles, the title, comments, and inline elements for which ``skip_inline(tag, attributes)`` is true.
    """
    builder, position = _TreeBuilder(), 0
    while match := MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3]
        if tag in ("", "html", "head", "body"):
            continue
        if tag in RAW_TEXT_END_PATTERNS:
            position = (
                position
                if is_end_tag or attributes.endswith("/")
                else RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            )
        elif tag in ("br", "hr"):
            builder.add_text(" ")
        elif tag in VOID_TAGS:
            continue
        elif tag in INLINE_TAGS:
            builder.pass_inline(
                tag,
                attributes,
                is_end_tag,
                not is_end_tag and skip_inline(tag, attributes),
            )
        elif is_end_tag:
            builder.close_block(tag)
        else:
            builder.open_block(tag, attributes)
            if attributes.endswith("/"):
                builder.close_block(tag)
    builder.add_text(html[position:])
    builder.end_block()
    for node in reversed(builder.nodes[1:]):
        node.parent.end = max(node.parent.end, node.end)
    return builder.nodes

"""Detect page boilerplate that text density alone cannot distinguish from article content.

Menus, adverts, notices and reader comments are identified by their markup, their heading, or a comment-thread
structure of posts with bylines.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from dealmill.llm.html_tree import HEADINGS, Node

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply
    respond share sidebar social subscribe topbar""".split()
)
# Class/id keywords that indicate article content.
ARTICLE_WORDS = frozenset("article body content entry post story text".split())
# Class/id names that describe a page topic or state rather than the element's role.
MODIFIER_NAME_PATTERN = re.compile(
    r"(?:category|has|no|tag|with|without)[-_].*|.*[-_](?:closed|disabled|enabled|open)"
)
# Headings of comment, advert and related-content sections in English, German, French and Spanish.
BOILERPLATE_HEADINGS = frozenset(
    {
        "advertisement",
        "comment",
        "comments",
        "leave a comment",
        "leave a reply",
        "reader comments",
        "related articles",
        "related posts",
        "replies",
        "share this",
        "sponsored",
        "anzeige",
        "kommentar",
        "kommentare",
        "werbung",
        "commentaire",
        "commentaires",
        "publicité",
        "comentario",
        "comentarios",
        "publicidad",
    }
)
HEADING_STRIP_CHARS = "0123456789 ():"
BYLINE_CHARS = 80
# An article with at most this many characters outside its nested articles is treated as an introduction to them.
MIN_ARTICLE_CHARS = 400
POSTING_TIME = re.compile(r"\d:\d\d|\d[-./]\d\d?[-./]\d|\bago\b")
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(source)}
        if source
        else {}
    )


def is_explicit_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the markup explicitly marks an element as boilerplate or hidden."""
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    return "style" in attributes and bool(HIDDEN_STYLE.search(attributes["style"]))


def self_and_ancestor_ids(nodes: Iterable[Node]) -> set[int]:
    """Return the ids of the given nodes and all their ancestors."""
    node_ids = set()
    for node in nodes:
        while node and node.number not in node_ids:
            node_ids.add(node.number)
            node = node.parent
    return node_ids


def _name_words(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return {
        word.lower()
        for name in names
        if not MODIFIER_NAME_PATTERN.fullmatch(name)
        for word in NAME_WORD.findall(name)
    }


def is_inline_furniture(tag: str, source: str) -> bool:
    """Return whether an inline element is boilerplate. Only advert keywords apply, as inline ``comment`` marks code."""
    attributes = parse_attributes(source)
    return (
        is_explicit_boilerplate(tag, attributes)
        or bool(attributes)
        and not ADVERT_WORDS.isdisjoint(_name_words(attributes))
    )


def has_article_name(node: Node) -> bool:
    return not ARTICLE_WORDS.isdisjoint(_name_words(parse_attributes(node.attributes)))


def _role_words(
    node: Node, attributes: dict[str, str], first_block: Node | None
) -> set[str]:
    """Return an element's class/id keywords, ignoring section anchors like ``market-share`` that repeat the heading."""
    is_section = (
        first_block
        and first_block.parent.tag in HEADINGS
        and node.tag in ("section", first_block.parent.tag)
    )
    if is_section and "id" in attributes:
        anchor_words = _name_words({"id": attributes["id"]})
        if anchor_words - BOILERPLATE_WORDS and anchor_words == _name_words(
            {"id": first_block.text}
        ):
            return _name_words(attributes | {"id": ""})
    return _name_words(attributes)


def _first_and_last_blocks(
    nodes: list[Node],
) -> tuple[dict[int, Node], dict[int, Node]]:
    """Return the first and last text block of each node that contains text, keyed by node id."""
    first_blocks, last_blocks = {}, {}
    for node in reversed(nodes[1:]):
        if node.text:
            first_blocks[node.number] = last_blocks[node.number] = node
        if node.number in first_blocks:
            first_blocks[node.parent.number] = first_blocks[node.number]
            last_blocks.setdefault(node.parent.number, last_blocks[node.number])
    return first_blocks, last_blocks


def _find_boilerplate_by_heading(
    nodes: list[Node], first_blocks: dict[int, Node]
) -> set[int]:
    """Return the ids of containers that start with one of the ``BOILERPLATE_HEADINGS``."""
    container_ids = set()
    for node in nodes:
        if (
            node.text
            and node.chars <= BYLINE_CHARS
            and node.text.lower().strip(HEADING_STRIP_CHARS) in BOILERPLATE_HEADINGS
        ):
            container = node
            while container.parent and container.chars == node.chars:
                container = container.parent
            if first_blocks[container.number] is node and container.tag in (
                "div",
                "section",
            ):
                container_ids.add(container.number)
    return container_ids


def _find_article_sections(
    article_nodes: list[Node], first_blocks: dict[int, Node], flagged_ids: set[int]
) -> set[int]:
    """Return the ``flagged_ids`` followed by article content in a sibling with the same tag and heading level."""
    section_ids, later_signatures = set(), set()
    for node in reversed(article_nodes if flagged_ids else []):
        if (
            node.tag in ("div", "section")
            and node.number in first_blocks
            and first_blocks[node.number].parent.tag in HEADINGS
        ):
            signature = (
                node.parent.number,
                node.tag,
                first_blocks[node.number].parent.tag,
            )
            if node.number in flagged_ids and signature in later_signatures:
                section_ids.add(node.number)
            elif node.number not in flagged_ids and node.chars - node.link_chars > max(
                node.link_chars, BYLINE_CHARS
            ):
                later_signatures.add(signature)
    return section_ids


def _find_comment_posts(
    nodes: list[Node], first_blocks: dict[int, Node], last_blocks: dict[int, Node]
) -> set[int]:
    """Return the ids of siblings that start with a byline and either have a timestamp in it or end in the same link."""
    threads = defaultdict(list)
    for node in nodes:
        if node.tag not in ("article", "div", "li") or first_blocks.get(
            node.number
        ) is last_blocks.get(node.number):
            continue
        byline = first_blocks[node.number]
        last_block = last_blocks[node.number]
        if byline.chars <= BYLINE_CHARS and byline.parent.tag not in HEADINGS:
            if byline.link_chars and POSTING_TIME.search(byline.text):
                threads[node.parent.number, None].append(node.number)
            elif last_block.link_chars == last_block.chars:
                threads[node.parent.number, last_block.text].append(node.number)
    return {
        node_id
        for post_ids in threads.values()
        if len(post_ids) > 1
        for node_id in post_ids
    }


def _find_nested_articles(nodes: list[Node], title_ancestor_ids: set[int]) -> set[int]:
    """Return the ids of articles nested in a titled article with its own text, the HTML convention for comments."""
    nested_by_article, outer_article, nested_end = defaultdict(list), None, 0
    for node in nodes:
        if node.tag == "article" and node.number in title_ancestor_ids:
            outer_article = node
        elif (
            node.tag == "article"
            and outer_article
            and nested_end <= node.number < outer_article.end
        ):
            nested_by_article[outer_article].append(node)
            nested_end = node.end
    return {
        nested.number
        for outer_article, nested_articles in nested_by_article.items()
        if outer_article.chars - sum(nested.chars for nested in nested_articles)
        > MIN_ARTICLE_CHARS
        for nested in nested_articles
    }


def _find_article_headers(nodes: list[Node], title_ancestor_ids: set[int]) -> set[int]:
    """Return the ids of titled headers that have an article class/id or are siblings of the article's paragraphs."""
    paragraph_parents = {
        node.parent
        for node in nodes
        if node.tag == "p" and node.chars - node.link_chars > BYLINE_CHARS
    }
    headers = (
        nodes[node_id]
        for node_id in title_ancestor_ids
        if nodes[node_id].tag == "header"
    )
    return {
        header.number
        for header in headers
        if has_article_name(header)
        or header.parent.parent
        and header.parent in paragraph_parents
        and not header.link_chars
    }


def _find_article_end(nodes: list[Node]) -> int:
    """Return the end index of the container that holds the last ``h1`` along with some body text."""
    container = title = next(
        (node for node in reversed(nodes) if node.tag == "h1"), nodes[0]
    )
    while (
        container.parent
        and container.chars - container.link_chars <= title.chars + BYLINE_CHARS
        and container.tag != "article"
    ):
        container = container.parent
    return container.end


def remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Return the nodes that may be article content. Each input node must have its subtree's character counts.

    If the page has a ``main`` region, only a title is kept outside it. A form or an element with a boilerplate
    class/id can wrap the whole article, so it is kept if it contains that region, or the title and most of the
    page's non-link text. Article headers are also kept, as are posts with no preceding article, as in a forum.
    """
    attributes = [parse_attributes(node.attributes) for node in nodes]
    main_nodes = [
        node
        for node, node_attrs in zip(nodes, attributes)
        if node.chars and "main" in (node.tag, node_attrs.get("role"))
    ]
    main_nodes = [
        node
        for node in main_nodes
        if not is_explicit_boilerplate(node.tag, attributes[node.number])
    ]
    main_range = (
        range(main_nodes[0].number, max(node.end for node in main_nodes))
        if main_nodes
        else range(len(nodes))
    )
    main_ancestor_ids = self_and_ancestor_ids(main_nodes)
    title_ancestor_ids = self_and_ancestor_ids(
        node for node in nodes if node.tag == "h1"
    )
    heading_ancestor_ids = title_ancestor_ids or self_and_ancestor_ids(
        node for node in nodes if node.tag in HEADINGS
    )
    first_blocks, last_blocks = _first_and_last_blocks(nodes)
    flagged_ids = _find_boilerplate_by_heading(nodes, first_blocks)
    post_ids = _find_comment_posts(nodes, first_blocks, last_blocks)
    content_end = _find_article_end(nodes)
    flagged_ids -= title_ancestor_ids | _find_article_sections(
        nodes[:content_end], first_blocks, flagged_ids
    )
    comment_ids = _find_nested_articles(nodes, title_ancestor_ids) | {
        node_id for node_id in post_ids if node_id >= content_end
    }
    article_header_ids = _find_article_headers(nodes, title_ancestor_ids)

    non_link_chars, content_nodes, node_id, article_end = (
        nodes[0].chars - nodes[0].link_chars,
        [],
        0,
        0,
    )
    while node_id < len(nodes):
        node, node_attrs = nodes[node_id], attributes[node_id]
        words = (
            _role_words(node, node_attrs, first_blocks.get(node_id))
            if node_attrs
            else set()
        )
        is_header = node.tag == "header" or words in ({"header"}, {"site", "header"})
        is_page_header = (
            is_header and node_id >= article_end and node_id not in article_header_ids
        )
        has_boilerplate_label = (
            node_id in flagged_ids
            or node_attrs.get("aria-label", "").lower() in BOILERPLATE_HEADINGS
        )
        is_likely_boilerplate = (
            node.tag == "form"
            or is_page_header
            or has_boilerplate_label
            or words & BOILERPLATE_WORDS
        )
        has_title = node_id in (
            heading_ancestor_ids if node.tag == "form" else title_ancestor_ids
        )
        is_wrapper = (
            node_id in main_ancestor_ids
            or has_title
            and 2 * (node.chars - node.link_chars) > non_link_chars
        )
        is_outside_main = not (
            node_id in main_range
            or node_id in main_ancestor_ids
            or node_id in title_ancestor_ids
            or node.parent.tag == "h1"
        )
        is_boilerplate = (
            is_outside_main
            or node_id in comment_ids
            or is_explicit_boilerplate(node.tag, node_attrs)
        )
        if (
            is_boilerplate
            or is_likely_boilerplate
            and not (is_wrapper and node.tag != "header")
        ):
            node_id = node.end
            continue
        if node.tag in ("article", "main"):
            article_end = max(article_end, node.end)
        content_nodes.append(node)
        node_id += 1
    return content_nodes

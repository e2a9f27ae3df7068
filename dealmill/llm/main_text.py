"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links, while boilerplate has the opposite. Each node is scored by its
density and the sum of its children's densities. The node with the largest sum is the top candidate, and the
minimum density on the path from the body to that node is the threshold for including additional content.
"""

from itertools import pairwise
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from dealmill.llm.arrays import encode_utf8
from dealmill.llm.html_tree import HEADINGS, Node, parse_page
from dealmill.llm.page_furniture import (
    self_and_ancestor_ids,
    is_inline_furniture,
    has_article_name,
    remove_boilerplate,
)

# Elements that represent article text rather than layout containers.
PASSAGE_TAGS = frozenset("blockquote dd dl li ol p pre section ul".split())
# Minimum fraction of the largest density sum for a separate subtree to count as content.
PART_SHARE = 0.3
# Minimum fractions of the largest density sum for preferring the container or the article that holds the title.
TITLED_BOX_SHARE, TITLED_ARTICLE_SHARE = 0.8, 0.05
# Minimum link count and link density (fraction of characters in links) for an element to count as a link list.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8


def _aggregate_subtree_counts(nodes: list[Node]) -> None:
    """Replace each node's counts with the totals for its subtree, considering only ``nodes``."""
    for node in nodes:
        if node.tag:
            node.chars = node.link_chars = node.tags = node.link_tags = 0
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags


def composite_density(node: Node, page_link_density: float) -> float:
    """Return characters per tag, weighted to favour nodes with low link density relative to the page."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_weight = (
        node.chars / non_link_chars * node.link_chars + page_link_density * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    # The published formula divides by zero on a page without links, so assume at least one link character per node.
    return (
        node.chars
        / n_tags
        * log(inverse_link_ratio)
        / log(log(max(link_weight, 1) + e))
    )


def _find_top_candidate(
    nodes: list[Node],
    density: dict[int, float],
    density_sum: dict[int, float],
    subtree_best: dict[int, Node],
) -> Node:
    """Return the node with the largest density sum, unless a container with the page title scores high enough."""
    title_ancestor_ids = self_and_ancestor_ids(
        node for node in nodes if node.tag == "h1"
    )
    top_candidate = subtree_best[0]
    max_sum = density_sum[top_candidate.number]
    candidates = [
        subtree_best[node.number]
        for node in nodes
        if node.tag == "article" and node.number in title_ancestor_ids
    ]
    if candidates := [
        node
        for node in candidates
        if density_sum[node.number] >= TITLED_ARTICLE_SHARE * max_sum
    ]:
        return max(candidates, key=lambda node: density_sum[node.number])
    containers = (
        node
        for node in nodes
        if node.parent is top_candidate
        and node.number in title_ancestor_ids
        and node.tag != "h1"
    )
    return next(
        (
            node
            for node in containers
            if density[node.number] >= TITLED_BOX_SHARE * max_sum
        ),
        top_candidate,
    )


def _is_link_list(node: Node) -> bool:
    """Return whether an element is a menu or a container with just a single link, as is typical of ads."""
    is_single_link = node.tag == "div" and node.tags == node.link_tags == 1
    is_menu = node.tag not in ("", "p") and node.link_tags >= MENU_LINKS
    return (
        is_single_link or is_menu
    ) and node.link_chars >= MENU_LINK_SHARE * node.chars


def _find_related_content(
    nodes: list[Node], title: Node, main_node: Node
) -> list[Node]:
    """Find additional content by position, regardless of length, when the title precedes the main node in a container.

    This includes sections structured like the main node, everything from the title to the main node, and the
    passages that follow it. A title that is a link, or is followed by a menu or a single section heading, is treated
    as the site name and adds no content.
    """
    heading_tags = {
        node: child.tag
        for node, child in pairwise(nodes)
        if child.parent is node and child.tag in HEADINGS
    }
    signature = (
        main_node.parent,
        main_node.tag,
        main_node.attributes,
        heading_tags.get(main_node),
    )
    sections = [
        node
        for node, heading in heading_tags.items()
        if (node.parent, node.tag, node.attributes, heading) == signature
    ]
    sections = [node for node in sections if 2 * node.link_chars < node.chars]
    intro = [
        node
        for node in nodes
        if title.number <= node.number and node.end <= main_node.number
    ]
    has_menu = any(
        node.link_tags >= MENU_LINKS and _is_link_list(node) for node in intro
    )
    if title.link_chars or has_menu or len(sections) == 1:
        return []
    intro = [
        node
        for node in intro
        if node.parent.number < title.number or node.parent.end > main_node.number
    ]
    intro = [node for node in intro if not _is_link_list(node)]
    passage_parents = {node.parent for node in intro if node.tag in PASSAGE_TAGS}
    following = (
        node
        for node in nodes
        if node.number >= main_node.end and node.parent in passage_parents
    )
    return [
        *intro,
        *sections,
        *(
            node
            for node in following
            if node.tag in PASSAGE_TAGS and not node.link_chars
        ),
    ]


def _find_unrelated_nodes(
    nodes: list[Node], container: Node, main_node: Node
) -> set[Node]:
    """Find subtrees outside the article container whose attributes match neither it nor the main node."""
    unrelated = set()
    for node in nodes:
        is_outside = node.end <= container.number or node.number >= container.end
        is_dissimilar = node.parent in unrelated or node.attributes not in (
            "",
            main_node.attributes,
            container.attributes,
        )
        if is_outside and is_dissimilar and not has_article_name(node):
            unrelated.add(node)
    return unrelated


def _find_content_roots(nodes: list[Node], page_link_density: float) -> set[int]:
    """Return the root node numbers of the subtrees that hold the main content.

    The main node is the top candidate, or its container if the candidate is only a list, quote or section. An
    enclosing ``article`` element takes precedence, since it marks the content boundaries. Without one, each node
    that meets the threshold, from the body down, contributes its descendant with the largest density sum as a
    candidate. A candidate is included if it is structured like the main node, or scores high enough to rule out a
    short notice. Outside the container of the title and main node, a high score alone does not qualify a node with
    unrelated attributes.
    """
    density = {
        node.number: composite_density(node, page_link_density) for node in nodes
    }
    density_sum = dict.fromkeys(density, 0.0)
    subtree_best = {}
    for node in reversed(nodes):
        descendant = subtree_best.get(node.number)
        subtree_best[node.number] = best = (
            descendant
            if descendant and density_sum[descendant.number] > density_sum[node.number]
            else node
        )
        if parent := node.parent:
            density_sum[parent.number] += density[node.number]
            if (
                density_sum[best.number]
                >= density_sum[subtree_best.setdefault(parent.number, best).number]
            ):
                subtree_best[parent.number] = best

    path = [_find_top_candidate(nodes, density, density_sum, subtree_best)]
    while path[-1].parent:
        path.append(path[-1].parent)
    if article_ids := [node.number for node in path if node.tag == "article"]:
        return {article_ids[-1]}
    main_node = next(
        node for node in path if node.tag not in PASSAGE_TAGS or not node.parent.parent
    )
    threshold = min(density[node.number] for node in path)
    dense_ids = {0}
    for node in nodes[1:]:
        if node.parent.number in dense_ids and density[node.number] >= threshold:
            dense_ids.add(node.number)

    if not main_node.parent:
        # No container delimits the article, so only the threshold excludes divs with links, such as a legal notice.
        children = (
            node
            for node in nodes
            if node.parent is main_node and not _is_link_list(node)
        )
        return {
            node.number
            for node in children
            if node.number in dense_ids or node.tag != "div" or not node.link_tags
        }

    title = next(
        (
            node
            for node in reversed(nodes)
            if node.tag == "h1" and node.number < main_node.end
        ),
        nodes[0],
    )
    container = next(
        node for node in path if node.number <= min(title.number, main_node.number)
    )
    unrelated = _find_unrelated_nodes(nodes, container, main_node)

    def is_content(node: Node) -> bool:
        is_similar = node.attributes and (node.tag, node.attributes) == (
            main_node.tag,
            main_node.attributes,
        )
        is_sibling_passage = (
            node.parent is main_node.parent and node.tag in PASSAGE_TAGS
        )
        has_high_score = (
            density_sum[node.number] >= PART_SHARE * density_sum[subtree_best[0].number]
        )
        return (
            is_similar or is_sibling_passage or has_high_score and node not in unrelated
        )

    candidates = (
        subtree_best[node_id] for node_id in dense_ids - {node.number for node in path}
    )
    roots = [main_node, *filter(is_content, candidates)]
    if container.parent and title.end <= main_node.number:
        roots += _find_related_content(nodes, title, main_node)
    return {node.number for node in roots}


def article_text(html: str) -> str:
    """Return a page's content blocks and their preceding headings in document order, joined by spaces."""
    nodes = parse_page(html, is_inline_furniture)
    _aggregate_subtree_counts(nodes)
    page_link_density = nodes[0].link_chars / max(nodes[0].chars, 1)
    nodes = remove_boilerplate(nodes)
    _aggregate_subtree_counts(nodes)
    root_ids = _find_content_roots(nodes, page_link_density)

    blocks = []
    headings = []
    content_end = 0
    menu_end = 0
    for node in nodes:
        if node.number < content_end and _is_link_list(node):
            menu_end = max(menu_end, node.end)
        if node.number in root_ids:
            content_end = max(content_end, node.end)
        if not node.text or node.number < menu_end:
            continue
        if node.number < content_end:
            blocks += [node.text] if node.parent.tag == "h1" else [*headings, node.text]
            headings = []
        elif node.parent.tag in HEADINGS and not node.link_chars:
            headings.append(node.text)
        else:
            headings = []
    return " ".join(blocks)


def main_text(html: Column | str) -> Column:
    """Apply ``article_text`` to an HTML column. Nulls are treated as empty pages."""

    @arrow_udf("string")
    def extract_article_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            [article_text(page.as_py().decode()) for page in pages], pa.string()
        )

    return extract_article_text(encode_utf8(html))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each row's full ``html`` and its length ``n_chars``, replacing any such columns.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort
    basis, with no limit on nesting depth. All rows are preserved, including duplicates, and there is no shuffle.
    """
    return pages.withColumn("text", main_text("html")).withColumn(
        "n_chars", length("text").cast("long")
    )

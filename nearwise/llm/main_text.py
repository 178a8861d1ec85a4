"""Extract a page's article using the slots of its site's wrapper.

Not every slot is content: menus, ads and reader comments also vary between pages. The article is the
region whose slots contain the most non-template text per page across the site, plus its headline.
"""

from __future__ import annotations

from collections.abc import Iterator

from nearwise.llm.page_tree import BOILERPLATE_TAGS, HEADINGS, PROSE_TAGS, Block
from nearwise.llm.wrappers import Alignment, Node, match_trees, text_hash

_MENU_LINK_SHARE = 0.5
# A node with more instances per page than this is treated as a list item.
_REPEAT_RATIO_THRESHOLD = 1.2
_CONTAINER_TAGS = ("div", "section", "article")
_SITE_HEADERS = ("div header", "div site-header", "div logo")


def extract_article_text(page: Node, wrapper: Node | None) -> str:
    """Return the article's text blocks in document order, one per line.

    Nodes with no match in the wrapper are scored using only this page's statistics.
    """
    align(page, wrapper)
    paths = list(_iter_content_paths((page,)))
    body_path = max(paths, key=lambda path: _score_container(path[-1]))
    region_path = _find_article_region(body_path)

    # If the article itself recurs, the site's pages are duplicates and recurrence does not indicate template text.
    main_slot = max(
        _iter_prose_nodes(body_path[-1]), key=lambda node: node.learned.chars
    )
    blocks = sorted(
        _iter_content_blocks(
            region_path[-1],
            {node.label for node in body_path},
            main_slot.learned.recurring_share < 0.5,
        )
    )
    if blocks and not any(node.tag == "h1" for node in region_path[-1].walk()):
        blocks[:0] = _find_headline(paths, region_path, blocks[0].place)
    return "\n".join(block.text for block in blocks)


def align(page: Node, wrapper: Node | None) -> None:
    """Set each node's ``learned`` to its match in the wrapper, or to itself if it has none."""
    for node in page.walk():
        node.learned = node
    if wrapper:
        _apply_alignment(wrapper, page, match_trees(wrapper, page)[1])


def get_article_text_hashes(page: Node) -> list[int]:
    """Return the body text hashes of an aligned page. Duplicate articles match regardless of surrounding content."""
    body = max(
        (path[-1] for path in _iter_content_paths((page,))), key=_score_container
    )
    return [text for node in _iter_prose_nodes(body) for text in node.texts]


def iter_content_nodes(node: Node) -> Iterator[Node]:
    """Yield the node and its descendants, skipping boilerplate subtrees."""
    yield node
    for child in node.children:
        if not _is_boilerplate(child):
            yield from iter_content_nodes(child)


def _apply_alignment(wrapper_node: Node, node: Node, alignment: Alignment) -> None:
    node.learned = wrapper_node
    for wrapper_index, page_index, child_alignment in alignment:
        _apply_alignment(
            wrapper_node.children[wrapper_index],
            node.children[page_index],
            child_alignment,
        )


def _is_boilerplate(node: Node) -> bool:
    """Check for boilerplate. A form or a node named like "sidebar-layout" is exempt if it wraps the main content."""
    return node.is_frame and (
        node.tag in BOILERPLATE_TAGS
        or not any(descendant.tag in ("h1", "main") for descendant in node.walk())
    )


def _iter_content_paths(path: tuple[Node, ...]) -> Iterator[tuple[Node, ...]]:
    """Yield the path from the root to each non-boilerplate layout node."""
    yield path
    for child in path[-1].children:
        if child.tag not in PROSE_TAGS and not _is_boilerplate(child):
            yield from _iter_content_paths((*path, child))


def _iter_prose_nodes(node: Node) -> Iterator[Node]:
    """Yield the node and the descendants that form its body text: prose elements and repeated leaf containers."""
    yield node
    for child in node.children:
        is_repeated_leaf = not child.children and _is_repeated(child)
        if (child.tag in PROSE_TAGS or is_repeated_leaf) and not _is_boilerplate(child):
            yield from _iter_prose_nodes(child)


def _is_repeated(node: Node) -> bool:
    return (
        node.instances > 1
        or node.learned.instances > _REPEAT_RATIO_THRESHOLD * node.learned.pages
    )


def _score_container(container: Node) -> float:
    """Score a container by non-recurring, non-link text per page, penalizing repeated records such as comments."""
    total = 0.0
    for slot in (node.learned for node in _iter_prose_nodes(container)):
        total += (
            (slot.chars - slot.link_chars) * (1.01 - slot.recurring_share) / slot.pages
        )
    has_article_markup = container.tag in ("article", "main") or any(
        child.tag == "h1" for child in container.children
    )
    boost = 4 if has_article_markup else 1
    return (
        boost * total * (container.learned.pages / container.learned.instances) ** 0.5
    )


def _find_article_region(body_path: tuple[Node, ...]) -> tuple[Node, ...]:
    """Expand the best container to its enclosing ``<article>`` or, for a list item, to the list. Return the path."""
    for level in range(len(body_path), 0, -1):
        if body_path[level - 1].tag == "article":
            return body_path[:level]
    while len(body_path) > 1 and (
        _is_repeated(body_path[-1])
        or body_path[-1].tag == "section"
        and body_path[-1].label.endswith(" ")
    ):
        body_path = body_path[:-1]
    return body_path


def _iter_content_blocks(
    node: Node, body_labels: set[str], pages_differ: bool
) -> Iterator[Block]:
    if pages_differ and (template_texts := node.learned.template_texts):
        yield from (
            block for block in node.blocks if text_hash(block) not in template_texts
        )
    else:
        yield from node.blocks
    for child in node.children:
        if child.tag == "header":
            headings = (
                descendant
                for descendant in child.walk()
                if descendant.tag in HEADINGS and node.tag != "body"
            )
            yield from (block for heading in headings for block in heading.blocks)
        elif not (_is_boilerplate(child) or _is_menu(child)):
            if child.label in body_labels or not _is_widget(child, pages_differ):
                yield from _iter_content_blocks(child, body_labels, pages_differ)


def _is_widget(node: Node, pages_differ: bool) -> bool:
    """Return whether a container in the article has a template caption or repeated multi-field records (e.g. comments)."""
    if node.tag not in _CONTAINER_TAGS:
        return False

    def get_text_slots(container: Node) -> list[Node]:
        return [
            descendant for descendant in container.walk() if descendant.distinct_texts
        ]

    containers = (
        descendant
        for descendant in node.learned.walk()
        if descendant.tag in (*_CONTAINER_TAGS, "li")
    )
    has_records = any(
        container.instances > _REPEAT_RATIO_THRESHOLD * container.pages
        and len(get_text_slots(container)) > 1
        for container in containers
    )
    return has_records or (pages_differ and _has_caption(node))


def _has_caption(node: Node) -> bool:
    """Return whether a template node in this subtree contains recurring text on this page.

    Boilerplate is checked against its wrapper node only, regardless of the page's text.
    """
    if _is_boilerplate(node):
        return any(slot.is_template for slot in node.learned.walk())
    is_caption = (
        node.learned.is_template
        and not node.learned.template_texts.isdisjoint(node.texts)
    )
    return is_caption or any(map(_has_caption, node.children))


def _is_menu(node: Node) -> bool:
    """Detect menus by site-wide link density. Headings and paragraphs are exempt, as they can be a single link."""
    if node.tag in HEADINGS or node.label == "p ":
        return False
    slots = [descendant.learned for descendant in node.walk()]
    return sum(slot.link_chars for slot in slots) > _MENU_LINK_SHARE * sum(
        slot.chars for slot in slots
    )


def _find_headline(
    paths: list[tuple[Node, ...]], region_path: tuple[Node, ...], article_start: int
) -> list[Block]:
    """Find the last non-template heading before the article: a non-boilerplate ``<h1>``, or else any sibling heading."""
    candidates = []
    for *_, parent in (
        path
        for path in paths
        if path[-1].label not in _SITE_HEADERS or path[-1].learned.pages > 1
    ):
        is_region_parent = parent in region_path[-2:-1]
        for child in parent.children:
            in_header = child.tag == "header" and (
                parent.tag != "body" or child.learned.pages > 1
            )
            for heading in child.walk() if in_header else [child]:
                is_title = heading.tag == "h1" or (
                    is_region_parent and heading.tag in HEADINGS
                )
                if (
                    is_title
                    and not heading.learned.is_template
                    and not heading.link_chars
                ):
                    candidates += [
                        (heading.tag == "h1", block)
                        for block in heading.blocks
                        if block.place < article_start
                    ]
    return [max(candidates)[1]] if candidates else []

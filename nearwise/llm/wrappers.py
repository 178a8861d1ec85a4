"""Wrapper induction: the tree shared by a site's pages, with per-node content statistics.

Trees are aligned by simple tree matching (Yang, 1991). Each page is a single-page wrapper, and any two
wrappers can be merged, so a site's pages can be combined in any grouping. A node whose texts recur
across pages is template; one whose texts vary is a content slot. Merging builds the tree, and ``recurrence``
then counts each node's texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import groupby

from nearwise.llm.page_tree import PROSE_TAGS, Block, Element

# Number of frequent texts kept per node as alignment landmarks. They are not used for recurrence counts.
_LANDMARKS = 64

_UNNAMED_CONTAINERS = ("div ", "table ", "tr ", "td ")
_MIN_UNNAMED_LIST_LENGTH = 4


@dataclass(eq=False)
class Node:
    """A layout position, with totals over the ``pages`` that contain it. ``texts`` holds landmark counts by hash.

    ``recurring``, ``is_template`` and ``template_texts`` come from exact site-wide counts. In single-page
    wrappers only, ``texts`` is complete, ``blocks`` holds the text and ``learned`` is the matching site node.
    """

    label: str
    pages: int = 1
    instances: int = 1
    distinct_texts: int = 0
    chars: int = 0
    link_chars: int = 0
    texts: dict[int, int] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    is_frame: bool = False
    recurring: int = 0
    is_template: bool = False
    template_texts: frozenset[int] = frozenset()
    blocks: list[Block] = field(default_factory=list)
    learned: Node | None = None

    @classmethod
    def of(cls, elements: list[Element]) -> Node:
        """Build a wrapper from the elements at one layout position, such as all paragraphs of an article."""
        blocks = [block for element in elements for block in element.blocks]
        texts = dict.fromkeys(map(text_hash, blocks), 1)
        chars = sum(len(block.text) for block in blocks)
        link_chars = sum(block.link_chars for block in blocks)
        children = [cls.of(group) for group in _group_children(elements)]
        first = elements[0]
        totals = (1, len(elements), len(texts), chars, link_chars)
        return cls(first.label, *totals, texts, children, first.is_frame, blocks=blocks)

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    @property
    def recurring_share(self) -> float:
        """The fraction of this node's texts also found on other pages: near 1 for template, near 0 for a slot."""
        return self.recurring / max(self.distinct_texts, 1)

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def absorb(self, other: Node) -> None:
        """Merge in another wrapper of the same position, inserting unmatched children at their relative positions."""
        self._absorb(other, match_trees(self, other)[1])

    def _absorb(self, other: Node, alignment: Alignment) -> None:
        merged, start, other_start = [], 0, 0
        for idx, other_idx, child_alignment in alignment:
            self.children[idx]._absorb(other.children[other_idx], child_alignment)
            merged += [
                *self.children[start:idx],
                *other.children[other_start:other_idx],
                self.children[idx],
            ]
            start, other_start = idx + 1, other_idx + 1
        self.children = merged + self.children[start:] + other.children[other_start:]
        if len(alignment) < len(other.children):
            self.children.sort(key=_child_sort_key)

        self.pages += other.pages
        self.instances += other.instances
        self.distinct_texts += other.distinct_texts
        self.chars += other.chars
        self.link_chars += other.link_chars
        for text_digest, count in other.texts.items():
            self.texts[text_digest] = self.texts.get(text_digest, 0) + count
        if len(self.texts) > 2 * _LANDMARKS:
            self.texts = dict(self._landmarks())

    def _landmarks(self) -> list[tuple[int, int]]:
        return sorted(self.texts.items(), key=lambda entry: (-entry[1], entry[0]))[
            :_LANDMARKS
        ]

    def to_json(self, all_texts: bool = False) -> str:
        """Serialize every node's statistics and landmarks. Set ``all_texts`` to keep all of a single page's hashes."""

        def serialize(node: Node) -> list:
            totals = [
                node.label,
                node.pages,
                node.instances,
                node.distinct_texts,
                node.chars,
                node.link_chars,
            ]
            texts = list(node.texts.items()) if all_texts else node._landmarks()
            role = [node.is_frame, node.recurring, node.is_template]
            return [
                totals,
                texts,
                [serialize(child) for child in node.children],
                role,
                sorted(node.template_texts),
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, json_str: str) -> Node:
        def deserialize(
            totals: list, texts: list, children: list, role: list, template_texts: list
        ) -> Node:
            return cls(
                *totals,
                dict(texts),
                [deserialize(*child) for child in children],
                *role,
                frozenset(template_texts),
            )

        return deserialize(*json.loads(json_str))


# Index pairs of the matched children of two nodes, each with the alignment of their own children.
Alignment = list[tuple[int, int, "Alignment"]]


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def text_hash(block: Block) -> int:
    return digest(block.text)


def match_trees(left: Node, right: Node) -> tuple[float, Alignment]:
    """Recursively find the maximum-weight, order-preserving alignment of same-label children (simple tree matching).

    Each node pair has a base weight of 1, plus bonuses for shared text and similar length. The bonuses
    disambiguate unnamed siblings.
    """
    lengths = sorted((left.chars / left.pages, right.chars / right.pages))
    root_weight = (
        1
        + (not left.texts.keys().isdisjoint(right.texts.keys()))
        + lengths[0] / (2 * lengths[1] + 1)
    )
    best: list[tuple[float, Alignment]] = [(root_weight, [])] * (
        len(right.children) + 1
    )
    right_labels = {child.label for child in right.children}
    for left_idx, left_child in enumerate(left.children):
        if left_child.label not in right_labels:
            continue
        prev_best, best = best, best[:1]
        for right_idx, right_child in enumerate(right.children):
            candidate = (
                best[-1]
                if best[-1][0] >= prev_best[right_idx + 1][0]
                else prev_best[right_idx + 1]
            )
            if left_child.label == right_child.label:
                (prev_weight, pairs), (weight, child_pairs) = prev_best[
                    right_idx
                ], match_trees(left_child, right_child)
                if prev_weight + weight > candidate[0]:
                    candidate = (
                        prev_weight + weight,
                        [*pairs, (left_idx, right_idx, child_pairs)],
                    )
            best.append(candidate)
    return best[-1]


def _child_sort_key(node: Node | Element) -> str:
    """Sort prose elements by label, after layout elements, because their order within an article is arbitrary."""
    return node.label if node.tag in PROSE_TAGS else ""


def _group_children(parents: list[Element]) -> list[list[Element]]:
    """Group the children of ``parents`` by label.

    Unnamed containers under a single parent are more likely layout columns than list items. They are only
    grouped if they are adjacent and either contain only text or form a long run with the same structure.
    """

    def get_structure_key(child: Element) -> tuple[str, frozenset[str]]:
        return child.label, frozenset(inner.label for inner in child.children)

    groups: dict[str | Element, list[Element]] = {}
    for (label, inner_labels), run in groupby(
        (child for parent in parents for child in parent.children), get_structure_key
    ):
        run = list(run)
        if len(parents) > 1 or label not in _UNNAMED_CONTAINERS:
            groups.setdefault(label, []).extend(run)
        elif inner_labels and len(run) < _MIN_UNNAMED_LIST_LENGTH:
            groups |= {child: [child] for child in run}
        else:
            groups[run[0]] = run
    return sorted(groups.values(), key=lambda group: _child_sort_key(group[0]))

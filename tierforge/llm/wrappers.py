"""Wrapper induction: learn a tree of slots that describes the layout shared by a site's pages.

Each page is aligned with the wrapper by simple tree matching (Yang, 1991), and its unmatched nodes become new
slots, as in partial tree alignment (Zhai and Liu, 2005). Each slot tracks text frequencies across pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable
from dataclasses import dataclass, field

from tierforge.llm.dom import Block, Node

# Without a class these tags are layout containers, so small groups of same-shape siblings are keyed by position.
LAYOUT_TAGS = frozenset("div table td tr".split())
MAX_LAYOUT_SIBLINGS = 8

# Maximum distinct child shapes per node. Any overflow is assumed to be prose and is aligned as a single node.
MAX_SHAPES = 200

CONSTANT_RATIO = 0.75
UBIQUITOUS_SHARE, UBIQUITOUS_FROM_PAGES = 0.9, 3
MENU_LINK_RATIO = 0.8


@dataclass(eq=False)
class Slot:
    """A position in the site's layout, with statistics on the content observed there across pages."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Slot] = field(default_factory=list)
    repeats: bool = False
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    values: Counter = field(default_factory=Counter)
    texts: Counter = field(default_factory=Counter)

    def observe(self, node: Node) -> None:
        self.pages += 1
        self.repeats |= node.repeats
        if texts := tuple(block.text for block in node.blocks):
            self.values[texts] += 1
            self.texts.update(set(texts))
            self.chars += sum(map(len, texts))
            self.link_chars += sum(block.link_chars for block in node.blocks)

    @property
    def is_template(self) -> bool:
        """Whether the slot is boilerplate: it mostly holds values that recur across pages, or it is a link menu."""
        recurring_count = sum(count for count in self.values.values() if count > 1)
        return (
            recurring_count >= CONSTANT_RATIO * self.values.total() > 0 or self.is_menu
        )

    @property
    def is_menu(self) -> bool:
        return (
            self.tag not in ("h1", "p")
            and self.link_chars > MENU_LINK_RATIO * self.chars
        )

    def varying(self, blocks: list[Block]) -> list[Block]:
        """Filter out blocks that appear in this slot on nearly every page, or all blocks for a template slot."""
        if self.pages and self.is_template:
            return []
        boilerplate_threshold = max(
            UBIQUITOUS_SHARE * self.pages, UBIQUITOUS_FROM_PAGES
        )
        return [
            block for block in blocks if self.texts[block.text] < boilerplate_threshold
        ]


def merge_repeated_siblings(node: Node) -> Hashable:
    """Merge same-shape siblings, such as paragraphs or list items, in place and return the node's shape.

    This lets pages align regardless of length and makes the cost of matching depend only on the layout.
    """
    shapes = [merge_repeated_siblings(child) for child in node.children]
    shape_counts = Counter(shapes)
    merged_children = {}
    for position, (child, shape) in enumerate(zip(node.children, shapes)):
        is_positional = (
            child.tag in LAYOUT_TAGS
            and not child.names
            and shape_counts[shape] <= MAX_LAYOUT_SIBLINGS
        )
        first_sibling = merged_children.setdefault(
            (shape, position if is_positional else None), child
        )
        if first_sibling is not child:
            first_sibling.repeats = True
            for target, source in zip(first_sibling.walk(), child.walk()):
                target.blocks += source.blocks
                target.repeats |= source.repeats
    node.children = list(merged_children.values())
    if overflow := node.children[MAX_SHAPES:]:
        node.children[MAX_SHAPES:] = [
            Node(
                "p",
                blocks=[
                    block for child in overflow for block in _collect_text_blocks(child)
                ],
            )
        ]
    return (
        node.tag,
        node.names,
        node.declared,
        node.hinted,
        tuple(shape for shape, _ in merged_children),
    )


def align_page(wrapper: Slot, root: Node) -> dict[Node, Slot]:
    """Map each node of a page to a wrapper slot, inserting new slots into the wrapper for unmatched nodes."""
    slot_by_node, match_cache = {}, {}

    def align_subtree(slot: Slot, node: Node) -> None:
        slot_by_node[node] = slot
        child_matches = _match(slot, node, match_cache)[1]
        position = 0
        for child in node.children:
            if child in child_matches:
                position = slot.children.index(child_matches[child], position)
            else:
                slot.children.insert(position, Slot(child.tag, child.names))
            align_subtree(slot.children[position], child)
            position += 1

    align_subtree(wrapper, root)
    return slot_by_node


def _collect_text_blocks(node: Node) -> list[Block]:
    if node.declared or node.hinted:
        return []
    return [
        *node.blocks,
        *(block for child in node.children for block in _collect_text_blocks(child)),
    ]


def _match(slot: Slot, node: Node, cache: dict) -> tuple[int, dict[Node, Slot]]:
    """Return the best score and child matches from simple tree matching, which preserves order and ancestry."""
    if (slot, node) in cache:
        return cache[slot, node]
    scores = [[0] * (len(node.children) + 1)]
    for child_slot in slot.children:
        previous_row, row = scores[-1], [0]
        for column, child in enumerate(node.children):
            similarity = _match_score(child_slot, child)
            pair_score = (
                similarity
                and previous_row[column]
                + similarity
                + _match(child_slot, child, cache)[0]
            )
            row.append(max(row[column], previous_row[column + 1], pair_score))
        scores.append(row)

    child_matches = {}
    row = len(slot.children)
    column = len(node.children)
    while row and column:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            child_matches[node.children[column]] = slot.children[row]
    cache[slot, node] = scores[-1][-1], child_matches
    return cache[slot, node]


def _match_score(slot: Slot, node: Node) -> int:
    """Return a similarity score, or 0 for no match. Sites add page-specific classes, so one shared name is enough."""
    if slot.tag != node.tag:
        return 0
    return 2 if slot.names == node.names else int(not slot.names.isdisjoint(node.names))

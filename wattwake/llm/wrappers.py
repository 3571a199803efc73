"""Induce a site's wrapper from its pages' DOM trees and use it to extract each page's article.

A wrapper is a tree of slots. Each page is aligned with it by simple tree matching (Yang 1991), and unmatched nodes
are inserted as new, optional slots. Each slot records the texts aligned to it across pages. Slots with recurring
text are classified as template. Among the variable slots, the one with the most prose is the main content.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

from wattwake.llm.page_trees import FLOW_TAGS, TEXT_TAG, Node

# Thresholds for classifying a slot as template (fraction of recurring text) or as a menu (link density).
TEMPLATE_SHARE = 0.5
MENU_SHARE = 0.5
# A text is recurring if it appears in its slot on more than this fraction of the site's other distinct pages.
RECURRING_SHARE = 1 / 3
# Maximum difference between near-duplicates, as a fraction of their non-boilerplate text or of all their text.
EDITED_SHARE, EDITED_SHARE_OF_ALL = 0.2, 0.05
# Minimum fraction of pages, and minimum page count, for a single text in a variable slot to count as template.
CONSTANT_SHARE, CONSTANT_PAGES = 0.9, 4
# Above this many sibling groups, treat the siblings as one list: those whose name no other page shares group by tag.
_MAX_SIBLING_KINDS = 48
# Text in these tags counts as prose of the enclosing element.
_PROSE_TAGS = FLOW_TAGS | {TEXT_TAG, "dl", "figure", "h1", "hgroup", "ol", "ul"}
_TABLE_TAGS = {"table", "tbody", "td", "tfoot", "th", "thead", "tr"}


class Outline(NamedTuple):
    """A group of similar siblings, such as an article's paragraphs, collapsed into one node for alignment."""

    label: tuple[str, str]
    members: list[Node]
    children: list["Outline"]


@dataclass(eq=False)
class Slot:
    """A node in the wrapper of `site_pages` distinct pages, with statistics on the content aligned to it."""

    label: tuple[str, str]
    site_pages: int
    parent: "Slot | None" = None
    children: list["Slot"] = field(default_factory=list)
    originals: set[int] = field(default_factory=set)
    occurrences: int = 0
    link_chars: int = 0
    chars: int = 0
    pages_with: Counter = field(default_factory=Counter)

    @property
    def pages(self) -> int:
        """The number of distinct pages that populate the slot."""
        return len(self.originals)

    @cached_property
    def recurring_share(self) -> float:
        """The fraction of the slot's text that is constant or recurs on a large fraction of the site's pages."""
        page_threshold = 1 + RECURRING_SHARE * (self.site_pages - 1)
        text_counts = self.pages_with.items()
        recurring_chars = sum(
            len(text) * count
            for text, count in text_counts
            if count > page_threshold or self._is_constant(text)
        )
        return recurring_chars / max(
            sum(len(text) * count for text, count in text_counts), 1
        )

    @cached_property
    def prose(self) -> float:
        """Non-link characters per page. Recurring text keeps a small weight, for sites that repeat one article."""
        return (
            (self.chars - self.link_chars)
            * (1.05 - self.recurring_share)
            / max(self.pages, 1)
        )

    @cached_property
    def container(self) -> "Slot":
        """The nearest enclosing layout (non-prose) slot, which may be this slot itself."""
        return self.parent.container if self.label[0] in _PROSE_TAGS else self

    def lies_in(self, container: "Slot") -> bool:
        """Return whether the slot belongs to `container`, directly or through a nested table."""
        nearest = self.container
        return (
            nearest is container
            or nearest.label[0] in _TABLE_TAGS
            and nearest.parent.lies_in(container)
        )

    @property
    def is_template(self) -> bool:
        """Whether the slot consists mostly of recurring text or links."""
        return (
            self.recurring_share >= TEMPLATE_SHARE
            or self.link_chars > MENU_SHARE * self.chars
        )

    def always_holds(self, text: str) -> bool:
        """Return whether `text` is constant within an otherwise variable slot."""
        return self._is_constant(text) and self.recurring_share < TEMPLATE_SHARE

    def _is_constant(self, text: str) -> bool:
        return (
            self.pages >= CONSTANT_PAGES
            and self.pages_with[text] >= CONSTANT_SHARE * self.pages
        )


class Block(NamedTuple):
    """A block of page text outside the elements marked as boilerplate."""

    text: str
    slot: Slot
    article: Node | None  # the outermost enclosing article element
    is_headline: bool


class _Wording(NamedTuple):
    """The word bigrams of a page's non-boilerplate blocks, with character counts for those blocks and for all."""

    pairs: set[tuple[str, str]]
    own_chars: int
    chars: int

    def is_near(self, other: "_Wording") -> bool:
        """Return whether the two pages are near-duplicates."""
        dice_distance = 1 - 2 * len(self.pairs & other.pairs) / max(
            len(self.pairs) + len(other.pairs), 1
        )
        edited_chars = dice_distance * (self.own_chars + other.own_chars)
        return dice_distance <= EDITED_SHARE or edited_chars <= EDITED_SHARE_OF_ALL * (
            self.chars + other.chars
        )


def extract_articles(pages: list[Node]) -> list[str]:
    """Extract the article from each of a site's pages as newline-separated blocks.

    Duplicate and near-duplicate pages count once in the wrapper's statistics.
    """
    leaves = [list(_unmarked_leaves(page, _content_weight(page))) for page in pages]
    group_ids = _duplicate_group_ids(
        [tuple(leaf.text for leaf, _, _ in page_leaves) for page_leaves in leaves]
    )
    label_groups = {
        (label, group_id)
        for page, group_id in zip(pages, group_ids, strict=True)
        for label in _named_element_labels(page)
    }
    shared_labels = {
        label
        for label, count in Counter(label for label, _ in label_groups).items()
        if count > 1
    }
    wrapper = Slot(("body", ""), len(set(group_ids)))
    page_blocks = []
    for page_index, page in enumerate(pages):
        slot_by_node: dict[int, Slot] = {}
        _merge_into_slot(
            wrapper,
            _build_outline(wrapper.label, [page], shared_labels),
            {},
            slot_by_node,
            group_ids[page_index],
        )
        page_blocks.append(
            [
                Block(leaf.text, slot_by_node[leaf.number], *context)
                for leaf, *context in leaves[page_index]
            ]
        )
    return ["\n".join(_extract_article_blocks(blocks)) for blocks in page_blocks]


def simple_tree_matching(
    slot: Slot, outline: Outline, cache: dict
) -> tuple[int, list[tuple[int, int]]]:
    """Find the maximum node matching that preserves labels, parents and sibling order.

    Returns its size and the index pairs of the matched children. `cache` memoizes the result for each subtree pair.
    """
    if slot.label != outline.label:
        return 0, []
    key = id(slot), id(outline)
    if key not in cache:
        indices_by_label: dict[tuple[str, str], list[int]] = {}
        for j, child in enumerate(outline.children):
            indices_by_label.setdefault(child.label, []).append(j)
        rows = [
            [
                (j, simple_tree_matching(child, outline.children[j], cache)[0])
                for j in indices_by_label.get(child.label, ())
            ]
            for child in slot.children
        ]
        weight, pairs = _max_weight_chain(rows, len(outline.children))
        cache[key] = weight + 1, pairs
    return cache[key]


def _max_weight_chain(
    rows: list[list[tuple[int, int]]], num_columns: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the weight and cells of the maximum-weight chain that strictly increases in row and column.

    Each row is a sparse list of (column, weight). Runtime scales with the number of listed cells, so thousands of
    differently named siblings remain tractable.
    """
    # Fenwick tree of the maximum chain weights in later rows, indexed by starting column counted from the right.
    fenwick_tree = [0] * (num_columns + 1)
    starts_by_weight: dict[int, list[tuple[int, int, int]]] = {}
    for i in reversed(range(len(rows))):
        for j, weight in rows[i]:
            tail_weight, index = 0, num_columns - j - 1
            while index:
                tail_weight, index = max(tail_weight, fenwick_tree[index]), index & (
                    index - 1
                )
            starts_by_weight.setdefault(weight + tail_weight, []).append(
                (i, j, tail_weight)
            )
            index = num_columns - j
            while index <= num_columns:
                fenwick_tree[index] = max(fenwick_tree[index], weight + tail_weight)
                index += index & -index
    max_weight = tail_weight = max(starts_by_weight, default=0)
    chain, i, j = [], -1, -1
    while tail_weight:
        cells = [
            cell
            for cell in starts_by_weight[tail_weight]
            if cell[0] > i and cell[1] > j
        ]
        i, j, tail_weight = min(
            (cell for cell in cells if cell[1] == j + 1), default=cells[0]
        )
        chain.append((i, j))
    return max_weight, chain


def _duplicate_group_ids(contents: list[tuple[str, ...]]) -> list[int]:
    """Assign each page a group id that it shares with its duplicates and near-duplicates.

    Blocks present on nearly all pages are excluded, so a large template does not make different articles look similar.
    """
    distinct_contents = sorted(set(contents))
    page_counts = Counter(
        text for content in distinct_contents for text in set(content)
    )
    representatives: list[_Wording] = []
    group_ids = {}
    for content in distinct_contents:
        non_boilerplate = [
            text
            for text in content
            if page_counts[text] < CONSTANT_SHARE * len(distinct_contents)
        ]
        bigrams = set(pairwise(["", *" ".join(non_boilerplate).split()]))
        signature = _Wording(
            bigrams, sum(map(len, non_boilerplate)), sum(map(len, content))
        )
        group_ids[content] = next(
            (n for n, other in enumerate(representatives) if signature.is_near(other)),
            len(representatives),
        )
        if group_ids[content] == len(representatives):
            representatives.append(signature)
    return [group_ids[content] for content in contents]


def _named_element_labels(node: Node) -> Iterator[tuple[str, str]]:
    """Yield the (tag, name) label of every named descendant of `node`."""
    for child in node.children:
        if child.name:
            yield child.tag, child.name
        if child.children:
            yield from _named_element_labels(child)


def _build_outline(
    label: tuple[str, str], members: list[Node], shared_labels: set[tuple[str, str]]
) -> Outline:
    children = [child for member in members for child in member.children]
    return Outline(
        label,
        members,
        [
            _build_outline(*group, shared_labels)
            for group in _group_siblings(children, shared_labels)
        ],
    )


def _group_siblings(
    siblings: list[Node], shared_labels: set[tuple[str, str]]
) -> list[tuple[tuple[str, str], list[Node]]]:
    """Group text nodes and named elements by label, and unnamed elements into consecutive runs of the same structure.

    Labels in `shared_labels` are preserved regardless of the sibling count, so that they still match their slots.
    """

    def get_signature(node: Node) -> tuple:
        return (
            node.tag,
            node.name,
            frozenset((child.tag, child.name) for child in node.children),
        )

    groups: dict[tuple, list[Node]] = {}
    for run_index, ((tag, name, _), run) in enumerate(groupby(siblings, get_signature)):
        groups.setdefault(
            (tag, name, 0 if name or tag == TEXT_TAG else run_index), []
        ).extend(run)
    if len(groups) > _MAX_SIBLING_KINDS:
        groups = {}
        for node in siblings:
            label = node.tag, node.name
            groups.setdefault(
                label if label in shared_labels else (node.tag, ""), []
            ).append(node)
    return [(key[:2], members) for key, members in groups.items()]


def _merge_into_slot(
    slot: Slot,
    outline: Outline,
    cache: dict,
    slot_by_node: dict[int, Slot],
    group_id: int,
) -> None:
    """Merge a page's outline into `slot`, inserting unmatched children after their last matched sibling."""
    slot_by_node.update((member.number, slot) for member in outline.members)
    if group_id not in slot.originals:
        slot.originals.add(group_id)
        slot.occurrences += len(outline.members)
        if outline.label[0] == TEXT_TAG:
            slot.chars += sum(len(member.text) for member in outline.members)
            slot.link_chars += sum(member.link_chars for member in outline.members)
            slot.pages_with.update({member.text for member in outline.members})
    matched_slots = {
        j: slot.children[i] for i, j in simple_tree_matching(slot, outline, cache)[1]
    }
    position = 0
    for j, child in enumerate(outline.children):
        if j in matched_slots:
            position = slot.children.index(matched_slots[j], position)
        else:
            slot.children.insert(position, Slot(child.label, slot.site_pages, slot))
        _merge_into_slot(slot.children[position], child, cache, slot_by_node, group_id)
        position += 1


def _content_weight(node: Node) -> tuple[int, int]:
    """Count the non-link characters and the landmarks (`h1` and `main` elements) in a node's subtree."""
    chars = len(node.text) - node.link_chars
    landmarks = int(node.tag in ("h1", "main"))
    for child_chars, child_landmarks in map(_content_weight, node.children):
        chars = chars + child_chars
        landmarks = landmarks + child_landmarks
    return chars, landmarks


def _is_page_wrapper(node: Node, page_weight: tuple[int, int]) -> bool:
    """Return whether an element holds all landmarks and most prose, so its boilerplate mark only reflects layout."""
    chars, landmarks = _content_weight(node)
    return (
        node.tag != "header"
        and 0 < landmarks == page_weight[1]
        and 2 * chars > page_weight[0]
    )


def _unmarked_leaves(
    node: Node,
    page_weight: tuple[int, int],
    article: Node | None = None,
    in_headline: bool = False,
) -> Iterator[tuple[Node, Node | None, bool]]:
    """Yield each text node outside marked boilerplate, with its enclosing article element and a headline flag."""
    for child in node.children:
        if child.tag == TEXT_TAG:
            yield child, article, in_headline
        elif not child.marked or _is_page_wrapper(child, page_weight):
            enclosing_article = article or (child if child.tag == "article" else None)
            yield from _unmarked_leaves(
                child, page_weight, enclosing_article, in_headline or child.tag == "h1"
            )


def _find_main_container(blocks: list[Block]) -> Slot:
    """Return the container with the highest prose score.

    Repeated containers, such as comments, are penalized. Those in an article element or near a headline are boosted.
    """
    prose: Counter[Slot] = Counter()
    for slot, is_headline in dict.fromkeys(
        (block.slot, block.is_headline) for block in blocks
    ):
        prose[slot.container] += 0 if is_headline else slot.prose
    # A headline that is alone in its container is attributed to the parent element.
    headline_containers = {
        block.slot.container for block in blocks if block.is_headline
    }
    titled_containers = {
        container if prose[container] else container.parent
        for container in headline_containers
    }
    article_containers = {block.slot.container for block in blocks if block.article}

    def score_container(container: Slot) -> float:
        repeats = max(container.occurrences / max(container.pages, 1), 1)
        headline_boost = (
            3
            if container in titled_containers
            else 2 if container.parent in titled_containers else 1
        )
        return (
            prose[container]
            / math.sqrt(repeats)
            * headline_boost
            * (3 if container in article_containers else 1)
        )

    return max(prose, key=score_container)


def _extract_article_blocks(blocks: list[Block]) -> list[str]:
    """Return the article's text blocks, excluding template text.

    Uses the article element enclosing the main container, or else the range from the headline to the container's end.
    """
    if not blocks:
        return []
    main_container = _find_main_container(blocks)
    indices = [
        i for i, block in enumerate(blocks) if block.slot.lies_in(main_container)
    ]
    article_ids = {blocks[i].article.number for i in indices if blocks[i].article}
    indices += [
        i
        for i, block in enumerate(blocks)
        if block.article and block.article.number in article_ids
    ]
    first, last = min(indices), max(indices)
    # A title or lead paragraph may come just before the main container, directly inside its parent.
    while (
        first
        and not article_ids
        and blocks[first - 1].slot.container is main_container.parent
        and main_container.parent.parent
    ):
        first -= 1
    if not any(block.is_headline for block in blocks[first : last + 1]):
        headline_indices = (i for i in reversed(range(first)) if blocks[i].is_headline)
        first = next(
            (i for i in headline_indices if not blocks[i].slot.is_template), first
        )
    return [
        block.text
        for block in blocks[first : last + 1]
        if (
            block.slot.parent is main_container
            or block.is_headline
            or not block.slot.is_template
        )
        and not block.slot.always_holds(block.text)
    ]

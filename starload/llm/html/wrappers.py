"""Wrappers: the aligned trees of a host's pages, with aggregated per-slot statistics.

A single page is also a valid wrapper. Two wrappers are aligned by simple tree matching (Yang, 1991)
and merged by summing their counts, so merging can be distributed across tasks.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import xxhash

from starload.llm.html.dom import HEADING_TAGS, Block, Element

PROSE = "prose"
_PROSE_TAGS = HEADING_TAGS - {"h1"} | {"p", "pre", "blockquote"}
# Siblings with the same label are treated as a list and share a slot. These tags are exempt when
# there are only a few siblings, since they may be distinct page regions.
LAYOUT_TAGS = {"div", "center", "table", "tr", "td"}
_MAX_REGIONS = 8


@dataclass(frozen=True)
class WrapperRetention:
    """Host-wide thresholds for what a stored wrapper retains. The rest is treated as variable.

    Attributes:
        slot_pages: Minimum number of pages a slot must appear on, regardless of host size.
            At least two pages are needed to consider anything constant.
        text_share: A text is retained if it appears on more than this fraction of its slot's pages.
    """

    slot_pages: int = 2
    text_share: float = 0.5


def text_key(text: str) -> str:
    """Return the fingerprint (length and hash) that identifies a text in a wrapper."""
    return f"{len(text)}:{xxhash.xxh3_64_hexdigest(text.encode())}"


@dataclass(slots=True)
class Slot:
    """A node in a wrapper tree. ``texts`` maps each text key in this slot to its page count.

    ``blocks`` and ``repeats`` are set only for freshly parsed pages and are not serialized.
    """

    label: str
    pages: int
    chars: int
    link_chars: int
    texts: Counter
    children: list["Slot"]
    blocks: list[Block] = field(default_factory=list)
    repeats: bool = False

    @classmethod
    def of_page(cls, root: Element) -> Self:
        """Build a wrapper from a single page."""
        return cls._of_elements([root])

    @classmethod
    def _of_elements(cls, elements: list[Element]) -> Self:
        labeled_children = [
            (_get_element_label(child), child)
            for element in elements
            for child in element.children
        ]
        has_regions = len(elements) == 1 and len(labeled_children) <= _MAX_REGIONS
        groups = defaultdict(list)
        for index, (label, child) in enumerate(labeled_children):
            groups[index if has_regions and label in LAYOUT_TAGS else label].append(
                child
            )
        blocks = [block for element in elements for block in element.blocks]
        return cls(
            label=_get_element_label(elements[0]),
            pages=1,
            chars=sum(len(block.text) for block in blocks),
            link_chars=sum(block.link_chars for block in blocks),
            texts=Counter({text_key(block.text): 1 for block in blocks}),
            children=[cls._of_elements(group) for group in groups.values()],
            blocks=blocks,
            repeats=len(elements) > 1,
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a wrapper from the output of ``to_json``."""

        def build_slot(label, pages, chars, link_chars, texts, children) -> Self:
            child_slots = [build_slot(*child) for child in children]
            return cls(label, pages, chars, link_chars, Counter(texts), child_slots)

        return build_slot(*json.loads(text))

    def to_json(self) -> str:
        """Serialize the wrapper as nested JSON arrays."""

        def to_list(slot: Slot) -> list:
            children = [to_list(child) for child in slot.children]
            return [
                slot.label,
                slot.pages,
                slot.chars,
                slot.link_chars,
                slot.texts,
                children,
            ]

        return json.dumps(to_list(self), separators=(",", ":"))

    @property
    def tag(self) -> str:
        """The label without its class or id tokens."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def paths(self, parent_hash: int = 0) -> Iterator[tuple[int, "Slot"]]:
        """Yield (label path hash, slot) pairs for this slot and its descendants."""
        path_hash = xxhash.xxh3_64_intdigest(self.label.encode(), parent_hash) >> 1
        yield path_hash, self
        for child in self.children:
            yield from child.paths(path_hash)

    def partners(
        self, other: "Slot", matching: "Matching"
    ) -> Iterator[tuple["Slot", "Slot"]]:
        """Yield the pairs of slots that ``matching`` aligns between the two trees."""
        yield self, other
        for self_index, other_index, child_matching in matching.pairs:
            yield from self.children[self_index].partners(
                other.children[other_index], child_matching
            )

    def absorb(self, other: "Slot") -> None:
        """Merge in another wrapper, summing matched slots' counts and inserting the rest in order."""
        self._absorb(other, match_trees(self, other))

    def _absorb(self, other: "Slot", matching: "Matching") -> None:
        self.pages += other.pages
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.texts.update(other.texts)
        merged, self_next, other_next = [], 0, 0
        for self_index, other_index, child_matching in matching.pairs:
            self.children[self_index]._absorb(
                other.children[other_index], child_matching
            )
            merged += (
                other.children[other_next:other_index]
                + self.children[self_next : self_index + 1]
            )
            self_next = self_index + 1
            other_next = other_index + 1
        self.children = merged + self.children[self_next:] + other.children[other_next:]

    def forget_the_rare(self, retention: WrapperRetention) -> None:
        """Prune slots and texts too rare to be part of the template. Requires host-wide counts."""
        for slot in self.walk():
            slot.children = [
                child for child in slot.children if child.pages >= retention.slot_pages
            ]
        self.forget_varying_texts(retention)

    def forget_varying_texts(self, retention: WrapperRetention) -> None:
        """Drop infrequent texts from each slot without removing any slots."""
        for slot in self.walk():
            threshold = retention.text_share * slot.pages
            slot.texts = Counter(
                {key: count for key, count in slot.texts.items() if count > threshold}
            )


def _get_element_label(element: Element) -> str:
    if element.tag in _PROSE_TAGS:
        return ".".join([PROSE, *element.names])
    return ".".join([element.tag, *element.names])


class Matching(NamedTuple):
    """A tree alignment's score and matched children: (left index, right index, child matching)."""

    score: float
    pairs: tuple[tuple[int, int, "Matching"], ...]


def match_trees(left: Slot, right: Slot) -> Matching:
    """Return the maximum top-down matching of equal labels that preserves sibling order.

    Each matched pair scores 1, plus a bonus if the slots share a text. The bonus breaks ties
    between siblings with the same label when one of them is missing from some pages.
    """
    row = [Matching(0, ())] * (len(right.children) + 1)
    for left_index, left_child in enumerate(left.children):
        prev_row, row = row, row[:1]
        for right_index, right_child in enumerate(right.children):
            candidates = [row[-1], prev_row[right_index + 1]]
            if left_child.label == right_child.label:
                child_matching = match_trees(left_child, right_child)
                prefix = prev_row[right_index]
                pairs = (*prefix.pairs, (left_index, right_index, child_matching))
                candidates.append(Matching(prefix.score + child_matching.score, pairs))
            row.append(max(candidates, key=lambda candidate: candidate.score))
    has_common_text = not left.texts.keys().isdisjoint(right.texts)
    return Matching(row[-1].score + 1 + 0.5 * has_common_text, row[-1].pairs)

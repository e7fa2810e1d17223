"""Separate a page's main content from boilerplate using its host's wrapper (learned template)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from starload.llm.html.dom import Block
from starload.llm.html.wrappers import (
    LAYOUT_TAGS,
    PROSE,
    Matching,
    Slot,
    match_trees,
    text_key,
)


@dataclass(frozen=True)
class ContentRules:
    """Thresholds for separating content from boilerplate.

    Attributes:
        constant_share: minimum fraction of a slot's pages that must contain a text for it to
            count as constant.
        sure_pages: minimum page count to classify a headline, or one text among varying ones, as
            constant. For a whole slot, this is capped at the host's page count, with a floor of 2.
        menu_link_share: link density above which a slot is classified as a menu.
        article_share: minimum fraction of the parent's varying text needed to select a subtree as
            the main region when it has article markup, or both a headline and prose.
        region_share: the corresponding minimum fraction for any other subtree.
    """

    constant_share: float = 0.8
    sure_pages: int = 5
    menu_link_share: float = 0.7
    article_share: float = 0.25
    region_share: float = 0.7


def extract_page_text(page: Slot, wrapper: Slot | None, rules: ContentRules) -> str:
    """Return the content blocks of the page's main region, one per line.

    Falls back to single-page extraction if there is no wrapper or it yields no content.
    """
    for template in (wrapper, page) if wrapper else (page,):
        aligned = _Aligned.of(
            page, template, match_trees(page, template), template.pages, rules
        )
        nodes = aligned.main_region(rules).walk()
        if blocks := [block for node in nodes for block in node.content]:
            return "\n".join(block.text for block in sorted(blocks))
    return ""


@dataclass(frozen=True)
class _Aligned:
    """A page slot aligned with the host template, along with its content blocks.

    ``weight`` is the host's average number of varying characters per page in this subtree.
    """

    slot: Slot
    content: list[Block]
    weight: float
    children: list["_Aligned"]

    @classmethod
    def of(
        cls,
        slot: Slot,
        template: Slot,
        matching: Matching,
        host_pages: int,
        rules: ContentRules,
    ) -> Self:
        child_matches = {
            i: (template.children[j], submatch) for i, j, submatch in matching.pairs
        }
        children = [
            cls.of(
                child,
                *child_matches.get(index, (child, Matching(0, ()))),
                host_pages,
                rules,
            )
            for index, child in enumerate(slot.children)
        ]
        content, varying_chars = _find_content_blocks(slot, template, host_pages, rules)
        weight = varying_chars / template.pages + sum(
            child.weight for child in children
        )
        return cls(slot, content, weight, children)

    def walk(self) -> Iterator[Self]:
        yield self
        for child in self.children:
            yield from child.walk()

    def main_region(self, rules: ContentRules) -> Self:
        """Find the main content region by descending while one child clearly holds the article."""
        nodes = sorted(self.children, key=lambda node: -node.weight)
        if self.slot.tag == "article" or self.slot.repeats or not nodes:
            return self
        for node in nodes:
            if (
                node.weight >= rules.article_share * self.weight
                and node._looks_like_an_article()
            ):
                return node.main_region(rules)
        heaviest, *siblings = nodes
        has_adjacent_content = (
            self.content
            or any(node.slot.tag == PROSE and node.content for node in siblings)
            or any(node._has_a_headline() for node in siblings)
        )
        is_dominant = heaviest.weight >= rules.region_share * self.weight
        is_layout = heaviest.slot.tag in LAYOUT_TAGS or not siblings
        if is_dominant and is_layout and not has_adjacent_content:
            return heaviest.main_region(rules)
        return self

    def _has_a_headline(self) -> bool:
        return any(node.slot.tag == "h1" and node.content for node in self.walk())

    def _looks_like_an_article(self) -> bool:
        tags = {node.slot.tag for node in self.walk() if node.weight > 0}
        return bool(tags & {"article", "main"}) or {"h1", PROSE} <= tags


def _find_content_blocks(
    slot: Slot, template: Slot, host_pages: int, rules: ContentRules
) -> tuple[list[Block], int]:
    """Return the slot's non-boilerplate, non-menu blocks and their character count across pages."""
    if (
        slot.tag != "h1"
        and template.link_chars > rules.menu_link_share * template.chars
    ):
        return [], 0
    keys = [text_key(block.text) for block in slot.blocks]
    min_support = rules.constant_share * template.pages
    min_pages = (
        rules.sure_pages
        if slot.tag == "h1"
        else max(2, min(rules.sure_pages, host_pages))
    )
    if all(template.texts[key] >= max(min_support, min_pages) for key in keys):
        return [], 0
    constant_keys = {
        key for key in keys if template.texts[key] >= max(min_support, rules.sure_pages)
    }
    constant_chars = sum(
        int(key.partition(":")[0]) * template.texts[key] for key in constant_keys
    )
    # A varying slot that is mostly constant indicates near-duplicate articles, so keep all blocks.
    if 2 * constant_chars > template.chars:
        return slot.blocks, template.chars
    content = [
        block for block, key in zip(slot.blocks, keys) if key not in constant_keys
    ]
    return content, template.chars - constant_chars

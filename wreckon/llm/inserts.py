"""Detect unmarked boilerplate inside an article: ads, teasers and reader comments.

Like the article itself, their text varies between pages, so they are identified by the surrounding
template instead.
"""

import re
from collections.abc import Set
from itertools import takewhile

from wreckon.llm.dom import HEADING_TAGS, Block, Node, Page

# Generic containers that give their direct text no semantic meaning.
_CONTAINER_TAGS = frozenset({"div", "section"})

# Matches comment section headings in English, German, French, Spanish and Portuguese.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(?:reader )?(?:comments?|replies|responses|kommentare?|commentaires?|coment[aá]rios?)"
    r"( \(\d+\))?:?",
    re.IGNORECASE,
)

_MAX_BYLINE_LENGTH = 60
_MAX_PROMO_LENGTH = 200


def find_inline_boilerplate(
    page: Page,
    blocks: list[Block],
    body_regions: Set[Node],
    constants: Set[int],
    rotating: Set[int],
) -> set[Node]:
    """Return the boilerplate nodes in ``blocks`` for the article made up of ``body_regions``.

    Containers that start with a template label, rotating slots and short styled containers with a
    link count as boilerplate anywhere. After the last body text, so do entries with a byline and
    headings with no remaining content below them. Everything from the comments heading onward is
    also boilerplate.
    """
    body_indices = [
        i
        for i, block in enumerate(blocks)
        if block.node.region in body_regions and block.key not in constants
    ] or [len(blocks)]
    search_range = range(body_indices[0] + 1, len(blocks))
    cutoff = next(
        (i for i in search_range if _is_comments_heading(blocks[i], constants)), None
    )
    if cutoff is None:
        return _find_boilerplate_in_blocks(
            page, blocks, body_indices[-1], body_regions, constants, rotating
        )
    body_end = max(i for i in body_indices if i < cutoff)
    comments = {block.node for block in blocks[cutoff:]} - {
        block.node for block in blocks[:cutoff]
    }
    return comments | _find_boilerplate_in_blocks(
        page, blocks[:cutoff], body_end, body_regions, constants, rotating
    )


def _is_comments_heading(block: Block, constants: Set[int]) -> bool:
    """Return whether a block is the heading of the reader comments.

    An article may have its own section about comments, so the heading must be part of the template
    or include a comment count.
    """
    match = block.node.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(block.text)
    return bool(match) and (block.key in constants or any(match.groups()))


def _find_boilerplate_in_blocks(
    page: Page,
    blocks: list[Block],
    body_end: int,
    body_regions: Set[Node],
    constants: Set[int],
    rotating: Set[int],
) -> set[Node]:
    body_lineage = {node for region in body_regions for node in region.lineage()}
    visited = set(body_lineage)
    boilerplate_roots = set()
    promo_nodes = set()
    for i, block in enumerate(blocks):
        new_nodes = list(
            takewhile(lambda node: node not in visited, block.node.lineage())
        )
        visited.update(new_nodes)
        is_label = block.key in constants and block.node.tag in _CONTAINER_TAGS
        if (
            is_label
            or i > body_end
            and _is_byline(block, blocks[i + 1 : i + 2], new_nodes)
        ):
            boilerplate_roots.update(new_nodes[-1:])
        elif block.node.region not in body_lineage and _is_promo(block, rotating):
            promo_nodes.add(block.node)

    boilerplate = page.below(boilerplate_roots) | promo_nodes
    remaining = (
        block.node
        for block in reversed(blocks[body_end + 1 :])
        if block.node not in boilerplate
    )
    orphan_headings = takewhile(
        lambda node: node.tag in HEADING_TAGS and node.region not in body_lineage,
        remaining,
    )
    return boilerplate.union(orphan_headings)


def _is_byline(block: Block, next_blocks: list[Block], new_nodes: list[Node]) -> bool:
    """Return whether a block is a short line, such as a name, that starts an entry with text below it."""
    is_short_line = len(block.text) <= _MAX_BYLINE_LENGTH and block.node.tag in (
        *_CONTAINER_TAGS,
        "li",
    )
    return is_short_line and any(
        next_block.node.tag in (*_CONTAINER_TAGS, "p")
        and next_block.node.label != block.node.label
        and not set(new_nodes).isdisjoint(next_block.node.lineage())
        for next_block in next_blocks
    )


def _is_promo(block: Block, rotating: Set[int]) -> bool:
    node = block.node
    if node.region.tag in _CONTAINER_TAGS and node.region.slot in rotating:
        return True
    is_styled_container = node.tag in _CONTAINER_TAGS and node.style != ""
    return (
        is_styled_container
        and block.linked > 0
        and len(block.text) <= _MAX_PROMO_LENGTH
    )

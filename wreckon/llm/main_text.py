"""Extract a page's main text by applying its host's template and scoring the remaining regions."""

from collections import Counter
from collections.abc import Mapping, Set
from itertools import takewhile
from math import sqrt

from wreckon.llm.dom import HEADING_TAGS, PROSE_TAGS, Block, Node, Page
from wreckon.llm.inserts import find_inline_boilerplate

_DECLARED_CONTENT_BONUS = 8
_TITLE_BONUS = 3
_MENU_LINK_DENSITY = 0.6


def extract_main_text(
    page: Page,
    template_keys: Set[int],
    slot_sizes: Mapping[int, float],
    rotating_slots: Set[int] = frozenset(),
) -> str:
    """Return the article text around the best content region, with boilerplate removed.

    ``template_keys`` identifies the host's template blocks. ``slot_sizes`` gives each slot's
    typical amount of non-template text, so that a long advert does not outscore a short article.
    ``rotating_slots`` are the slots whose content comes from a small set of recurring texts.
    """
    boilerplate = _find_boilerplate_nodes(page, template_keys)
    candidate_blocks = [block for block in page.blocks if block.node not in boilerplate]
    link_lists = _find_link_lists(candidate_blocks)
    text_blocks = [block for block in candidate_blocks if block.node not in link_lists]
    content_blocks = [
        block for block in text_blocks if block.key not in template_keys
    ] or [block for block in text_blocks if block.node.in_content]
    if not content_blocks:
        return ""
    article, body = _expand_to_article(
        _find_best_content_region(page, content_blocks, slot_sizes),
        page,
        content_blocks,
    )
    article -= find_inline_boilerplate(
        page, candidate_blocks, body, template_keys, rotating_slots
    )
    return " ".join(block.text for block in content_blocks if block.node in article)


def _find_boilerplate_nodes(page: Page, template_keys: Set[int]) -> set[Node]:
    """Return nodes whose markup declares or suggests boilerplate, except the article's container.

    Some pages are wrapped entirely in a form or a ``sidebar-left`` element. Such a container is
    kept if it has a title and more non-template text of its own than lies outside all boilerplate.
    The outside text is weighted more heavily if it also has a title or declared content.
    """
    root, nearest_marked = page.nodes[0], {}
    for node in page.nodes:
        is_marked = node is root or node.is_furniture or node.looks_like_furniture
        nearest_marked[node] = node if is_marked else nearest_marked[node.parent]
    text_lengths = Counter({root: 0})
    titled_nodes = {root}
    content_markers = [node for node in page.nodes if node.declares_content]
    for block in page.blocks:
        if block.key in template_keys:
            continue
        if block.node.tag not in HEADING_TAGS:
            text_lengths[nearest_marked[block.node]] += len(block.text) - block.linked
        elif block.node.tag == "h1":
            titled_nodes.update(block.node.lineage())
            content_markers.append(block.node)
        else:
            titled_nodes.update(
                node for node in block.node.lineage() if node.tag == "form"
            )
    titled_nodes.update(
        ancestor
        for node in page.nodes
        if node.tag == "main"
        for ancestor in node.lineage()
    )
    if any(nearest_marked[node] is root for node in content_markers):
        text_lengths[root] *= _DECLARED_CONTENT_BONUS
    container = max(
        (
            node
            for node in text_lengths
            if node in titled_nodes and not node.is_furniture
        ),
        key=text_lengths.get,
    )
    exempt_nodes = {node for node in container.lineage() if not node.is_furniture}
    return page.below(set(nearest_marked.values()) - exempt_nodes)


def _find_link_lists(blocks: list[Block]) -> set[Node]:
    """Return the nodes in regions and lists with a high link density."""
    text_lengths, link_lengths = Counter(), Counter()
    containers = {}
    for block in blocks:
        container = next(
            node for node in block.node.lineage() if node.tag not in PROSE_TAGS
        )
        containers[block.node] = container
        text_lengths[container] += len(block.text)
        link_lengths[container] += block.linked
    return {
        node
        for node, container in containers.items()
        if link_lengths[container] > _MENU_LINK_DENSITY * text_lengths[container]
        and not container.declares_content
    }


def _find_best_content_region(
    page: Page, blocks: list[Block], slot_sizes: Mapping[int, float]
) -> Node:
    """Return the region that scores highest on its own and its slot's typical text length.

    Regions get a bonus for having both a title and body text, and for lying in a declared content
    element that is not repeated, as teasers and comments are.
    """
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.node.region] += len(block.text) - block.linked
    titled_regions = {block.node.region for block in blocks if block.node.tag == "h1"}
    titled_regions &= {
        block.node.region for block in blocks if block.node.tag not in HEADING_TAGS
    }
    content_path_counts = Counter(
        node.path for node in page.nodes if node.declares_content
    )
    teasers = page.below(
        {node for node in page.nodes if content_path_counts[node.path] > 1}
    )
    is_markup_reliable = not titled_regions or any(
        region.in_content for region in titled_regions
    )

    def score_region(region: Node) -> float:
        typical_length = slot_sizes.get(region.slot, text_lengths[region])
        bonus = _TITLE_BONUS if region in titled_regions else 1
        if is_markup_reliable and region.in_content and region not in teasers:
            bonus *= _DECLARED_CONTENT_BONUS
        return bonus * sqrt((1 + typical_length) * (1 + text_lengths[region]))

    return max(text_lengths, key=score_region)


def _expand_to_article(
    seed: Node, page: Page, blocks: list[Block]
) -> tuple[set[Node], set[Node]]:
    """Return the article's nodes and the regions known to belong to its body.

    Use the declared article enclosing the ``seed`` region if there is one. Otherwise, expand
    ``seed`` to include its related sections and title.
    """
    text_nodes = [block.node for block in blocks]
    titles = [node for node in text_nodes if node.tag == "h1"]
    sections = _find_related_sections(seed, page, titles)
    has_title = any(seed in title.lineage() for title in titles)
    body = {seed} if has_title else sections

    for node in seed.lineage():
        if node.declares_content and node.tag != "main":
            article_nodes = page.below({node})
            nested_articles = {
                other
                for other in article_nodes
                if other.tag == "article" and other is not node
            }
            title_regions = [title.region for title in titles if title in article_nodes]
            return article_nodes - page.below(nested_articles), body.union(
                title_regions[:1]
            )

    if has_title:
        return (
            page.below(sections if seed.style or seed.tag == "section" else body),
            body,
        )
    article_nodes = page.below(sections)
    preceding_nodes = list(
        takewhile(lambda node: node not in article_nodes, text_nodes)
    )
    title_indices = [
        index for index, node in enumerate(preceding_nodes) if node.tag == "h1"
    ]
    if title_indices:
        title, *rest = preceding_nodes[title_indices[-1] :]
        ancestors = set(seed.lineage()) - {page.nodes[0]}
        lead_nodes = [
            title,
            *(
                node
                for node in rest
                if node.tag in PROSE_TAGS
                and (node.region in ancestors or title.region in ancestors)
            ),
        ]
    else:
        lead_nodes = [
            node
            for node in preceding_nodes[-1:]
            if node.tag in HEADING_TAGS
            or node.tag in PROSE_TAGS
            and node.region.parent
            and node.region in seed.lineage()
        ]
    return article_nodes.union(lead_nodes), body.union(
        node.region for node in lead_nodes[:1] if node.region.parent
    )


def _find_related_sections(seed: Node, page: Page, titles: list[Node]) -> set[Node]:
    """Return regions with ``seed``'s path and style, among its siblings or under the same title."""
    if seed.tag in ("", "td") or seed.label == "div" and not seed.parent.parent:
        return {seed}
    title_ancestors = (
        {node for title in titles for node in title.lineage()} if seed.style else ()
    )
    containers = (
        node
        for node in seed.parent.lineage()
        if node in title_ancestors and node.parent
    )
    candidates = page.below({next(containers, seed.parent)})
    return {
        node
        for node in candidates
        if (node.path, node.style) == (seed.path, seed.style)
    }

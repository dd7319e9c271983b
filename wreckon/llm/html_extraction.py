"""Extract the main text of web pages using wrapper induction.

Each page is aligned with another page from the same host using simple tree matching, and Spark
aggregates the alignments. Nodes whose text consistently matches are treated as template, while
slots whose text consistently differs are content candidates. The result, one small wrapper per
host, is joined back to the pages.

Only page outlines are shuffled. To avoid skew, each host is salted into groups of bounded size, so
even a host with a third of all pages is spread across the cluster.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, assign, literal, project
from wreckon.llm import arrays
from wreckon.llm.dom import PROSE_TAGS, Page, Tree, match_trees
from wreckon.llm.frames import (
    append_computed_columns,
    map_batches,
    apply_with_isolated_columns,
)
from wreckon.llm.main_text import extract_main_text
from wreckon.operators.joins import LookupTable
from wreckon.sources import scratch

_AUTHORITY = literal(r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#]*?)(?::\d*)?(?:[/?#]|$)")
HOST = f"nullif(lower(regexp_extract(url, {_AUTHORITY})), '')"
_HTML = "make_valid_utf8(coalesce(CAST(html AS STRING), ''))"

_PAGES_PER_GROUP = 32

# A wrapper only includes features seen in at least this fraction of a host's alignments, which
# caps its size at 1 / _MIN_SHARE times the host's mean outline size.
_MIN_SHARE = 0.05

# Plain paragraphs also repeat across articles, so they need this many matches to count as template.
_MIN_PROSE_MATCHES = 3

# A slot is treated as rotating through a fixed pool of texts if its entire content matches in at
# least this many alignments.
_MIN_ROTATION_MATCHES = 2

# Kinds of evidence produced by an alignment.
_PAIR, _SLOT, _TEXT, _PROSE_TEXT, _EQUAL_SLOT = range(5)


def extract(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Append a ``text`` column with the article blocks from ``html``, joined by single spaces.

    ``wrappers`` is the output of :func:`induce_wrappers` and is induced from ``pages`` by default.
    A page without a wrapper (null ``url``, or the only page on its host) is extracted using its own
    structure alone. Null, empty or boilerplate-only HTML yields an empty string. All input rows are
    preserved, including duplicates, and an existing ``text`` column is replaced. If regions tie,
    the first is used.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers

    def with_text(df: DataFrame) -> DataFrame:
        joined_df = LookupTable(wrappers, ["host"]).attach(
            assign(df, host=HOST), "left"
        )
        input_expr = f"struct({_HTML} AS html, constants, slots, rotating)"
        return append_computed_columns(
            joined_df, _extract_main_texts, "text string", input_expr
        )

    return apply_with_isolated_columns(pages, with_text, "url", "html", adds=("text",))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return one wrapper row for each ``host`` with at least two dissimilar pages.

    ``constants`` holds the keys of blocks that match in most alignments. ``slots`` holds the mean
    ``size`` of the differing text in each ``slot``. ``rotating`` holds the slots whose entire text
    occasionally matches, such as ads. Duplicate pages provide no evidence of a template, so pairs
    that match in their largest slot are excluded.
    """
    pages = project(pages, host=HOST, html=_HTML).filter("host IS NOT NULL")
    group_counts = aggregate(
        pages, ["host"], groups=f"ceil(count(*) / {_PAGES_PER_GROUP})"
    )
    pages = LookupTable(group_counts.filter("groups > 1"), ["host"]).attach(
        pages, "left"
    )
    outlines = project(
        append_computed_columns(pages, _serialize_outlines, "outline string", "html"),
        "host",
        "outline",
        order="xxhash64(html)",
        group="pmod(xxhash64(html), coalesce(groups, 1))",
    )
    partitioned_df = outlines.dropDuplicates(["host", "group", "order"]).repartition(
        "host", "group"
    )
    evidence = map_batches(
        partitioned_df.sortWithinPartitions("host", "group", "order"),
        _align_adjacent_pages,
        "host string, kind int, key long, pairs long, size long",
    )
    evidence = aggregate(
        evidence, ["host", "kind", "key"], pairs="sum(pairs)", size="sum(size)"
    )
    evidence = scratch.materialize(evidence)
    totals = LookupTable(
        project(evidence.filter(f"kind = {_PAIR}"), "host", all_pairs="pairs"), ["host"]
    )
    is_constant = (
        f"2 * pairs > all_pairs AND (kind = {_TEXT}"
        f" OR kind = {_PROSE_TEXT} AND pairs >= {_MIN_PROSE_MATCHES})"
    )
    is_rotating = f"kind = {_EQUAL_SLOT} AND pairs >= {_MIN_ROTATION_MATCHES}"
    mean_size = "struct(key AS slot, size / pairs AS size)"
    return aggregate(
        totals.attach(evidence).filter(f"pairs >= {_MIN_SHARE} * all_pairs"),
        ["host"],
        constants=f"collect_list(key) FILTER (WHERE {is_constant})",
        slots=f"collect_list({mean_size}) FILTER (WHERE kind = {_SLOT})",
        rotating=f"collect_list(key) FILTER (WHERE {is_rotating})",
    )


def build_outline(page: Page) -> Tree:
    """Build a text-free tree with one node per slot, holding the keys and sizes of its blocks."""
    trees_by_slot = {}
    for node in page.nodes:
        if node.slot not in trees_by_slot:
            trees_by_slot[node.slot] = (node.label, (node.region.slot, []), [])
            if node.parent:
                trees_by_slot[node.parent.slot][2].append(trees_by_slot[node.slot])
    for block in page.blocks:
        trees_by_slot[block.node.slot][1][1].append(
            (block.key, len(block.text) - block.linked)
        )
    return trees_by_slot[page.nodes[0].slot]


def _serialize_outlines(htmls: pa.Array) -> list[list[str]]:
    return [
        [
            json.dumps(build_outline(Page(html)), separators=(",", ":"))
            for html in htmls.to_pylist()
        ]
    ]


def _align_adjacent_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for table in arrays.rebatch_by_group(batches, "host", "group"):
        pair_counts = Counter()
        sizes = Counter()
        previous = (None, None)
        for row in table.to_pylist():
            group_key = (row["host"], row["group"])
            tree = json.loads(row["outline"])
            if group_key == previous[0]:
                for kind, key, size in _evidence(tree, previous[1]):
                    pair_counts[row["host"], kind, key] += 1
                    sizes[row["host"], kind, key] += size
            previous = group_key, tree
        if pair_counts:
            yield [
                *map(list, zip(*pair_counts)),
                [*pair_counts.values()],
                [*sizes.values()],
            ]


def _evidence(tree: Tree, other: Tree) -> list[tuple[int, int, int]]:
    """Align two outlines and return the evidence as ``(kind, key, size)`` tuples."""
    text_matches = set()
    matching_sizes = Counter()
    differing_sizes = Counter()
    for (label, (region, blocks), _), (_, (_, other_blocks), _) in match_trees(
        tree, other
    ):
        other_keys = {key for key, _ in other_blocks}
        for key, size in blocks:
            (matching_sizes if key in other_keys else differing_sizes)[region] += size
            if key in other_keys:
                text_matches.add(
                    (_PROSE_TEXT if label in PROSE_TAGS else _TEXT, key, 0)
                )
    if _are_near_duplicates(matching_sizes, differing_sizes):
        return []
    slots = (
        (_SLOT, slot, differing_sizes[slot])
        for slot in matching_sizes | differing_sizes
    )
    equal_slots = (
        (_EQUAL_SLOT, slot, 0) for slot in matching_sizes if not differing_sizes[slot]
    )
    return [(_PAIR, 0, 0), *text_matches, *slots, *equal_slots]


def _are_near_duplicates(matching_sizes: Counter, differing_sizes: Counter) -> bool:
    """Return whether the matching text in one region far exceeds the differing text in any region."""
    return max(matching_sizes.values(), default=0) >= 3 * max(
        differing_sizes.values(), default=0
    )


def _extract_main_texts(pages: pa.Array) -> list[list[str]]:
    return [
        [
            extract_main_text(
                Page(page["html"]),
                set(page["constants"] or ()),
                {slot["slot"]: slot["size"] for slot in page["slots"] or ()},
                set(page["rotating"] or ()),
            )
            for page in pages.to_pylist()
        ]
    ]

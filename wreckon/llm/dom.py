"""A lenient HTML parser that builds a tree of blocks, and simple tree matching between trees."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh64_intdigest

# HTML tags grouped by parsing behavior. All other tags are inline and contribute only their text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd blockquote pre figcaption caption tr".split()
)
_TEXT_STRUCTURE_TAGS = PROSE_TAGS - {"tr"} | {"ul", "ol", "dl", "figure", "hgroup"}
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "legend main menu nav ol section summary table tbody td tfoot th thead ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select svg template object video audio canvas".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu topbar breadcrumb breadcrumbs crumbs pager pagination masthead "
    "header footer foot sidebar side aside rail widget related recommended popular trending tags "
    "cookie cookies consent gdpr notice alert disclaimer legal copyright popup modal newsletter "
    "subscribe signup login share sharing social comment comments reply replies respond responses "
    "discussion".split()
)
# Words that cancel a boilerplate keyword match, as in ``has-sidebar`` and ``post-header``.
_QUALIFIERS = frozenset("has with without no and".split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_TOKEN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 128
# Siblings with the same label are distinguished by position up to this limit; the rest share a slot.
_MAX_POSITION = 8


@dataclass(eq=False, slots=True)
class Node:
    """A block element. ``path`` hashes the labels from the root; ``slot`` also hashes positions.

    ``style`` is the first class name. ``label`` omits its digits, which may be page-specific.
    """

    tag: str
    label: str
    parent: "Node | None" = None
    path: int = 0
    slot: int = 0
    style: str = ""
    is_furniture: bool = False
    looks_like_furniture: bool = False
    declares_content: bool = False
    in_content: bool = False

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors."""
        node = self
        while node:
            yield node
            node = node.parent

    @property
    def region(self) -> "Node":
        """The nearest container at or above this node, skipping paragraphs, lists and the like."""
        return self.parent.region if self.tag in _TEXT_STRUCTURE_TAGS else self


@dataclass(slots=True)
class Block:
    """A run of text directly inside ``node``, with whitespace collapsed.

    ``linked`` is the length of its link text. ``key`` hashes the text and the node's label path.
    """

    node: Node
    text: str
    linked: int
    key: int


class Page:
    """A parsed page's ``nodes`` and text ``blocks``, in document order. Accepts any string."""

    def __init__(self, html: str):
        self.nodes, self.blocks = [Node("", "")], []
        self._open = self.nodes[:]
        self._siblings = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        offset = 0
        while token := _TOKEN.search(html, offset):
            self._add_text(html[offset : token.start()])
            offset = token.end()
            closing, tag, attributes = token.groups("")
            tag = tag.lower()
            if closing:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                end = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                    html, offset
                )
                offset = (
                    end.start()
                    if end
                    else offset if attributes.endswith("/") else len(html)
                )
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(html[offset:])
        self._end_block()

    def below(self, roots: set[Node]) -> set[Node]:
        """Return ``roots`` and all their descendants."""
        subtree_nodes = set(roots)
        for node in self.nodes:
            if node.parent in subtree_nodes:
                subtree_nodes.add(node)
        return subtree_nodes

    def _add_text(self, markup: str) -> None:
        if markup:
            self._parts.append(unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", markup)))
            self._linked += self._in_link * len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            node = self._open[-1]
            link_length = min(self._linked, len(text))
            self.blocks.append(
                Block(node, text, link_length, _hash_text(text, node.path))
            )
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and attributes.endswith("/")
            and tag != "a"
        ):
            self._add_text(" " if tag in ("br", "hr") else "")
            return
        self._in_link |= tag == "a"
        label, style, is_boilerplate, hints, declares_content = _classify_element(
            tag, attributes
        )
        if not (
            tag in _BLOCK_TAGS or is_boilerplate or hints or tag == self._open[-1].tag
        ):
            return
        self._end_block()
        while tag in _BLOCK_TAGS and self._open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._open.pop()
        del self._open[_MAX_DEPTH:]
        parent = self._open[-1]
        self._siblings[parent, label] += tag not in PROSE_TAGS
        position = min(self._siblings[parent, label], _MAX_POSITION)
        self._open.append(
            Node(
                tag,
                label,
                parent,
                path=_hash_text(label, parent.path),
                slot=_hash_text(f"{label}[{position}]", parent.slot),
                style=style,
                is_furniture=is_boilerplate,
                looks_like_furniture=bool(
                    hints - {"header"} if parent.in_content else hints
                ),
                declares_content=declares_content,
                in_content=declares_content or parent.in_content,
            )
        )
        self.nodes.append(self._open[-1])

    def _close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._end_block()
                if tag == "li" or tag not in PROSE_TAGS:
                    self._in_link = False
                del self._open[depth:]
                return
        self._add_text(" " if tag in ("p", "br") else "")


# Tree representation used for matching: (label, payload, children).
Tree = tuple[str, object, list["Tree"]]


def match_trees(left: Tree, right: Tree) -> list[tuple[Tree, Tree]]:
    """Find a maximum matching that preserves labels, ancestry and order.

    Uses simple tree matching (Yang, 1991).
    """
    if left[0] != right[0]:
        return []
    common = {child[0] for child in left[2]} & {child[0] for child in right[2]}
    rows, columns = (
        [child for child in tree[2] if child[0] in common] for tree in (left, right)
    )
    return (
        [(left, right), *_match_forests(rows, columns)] if common else [(left, right)]
    )


def _match_forests(
    rows: list[Tree], columns: list[Tree]
) -> Iterator[tuple[Tree, Tree]]:
    matches = [[match_trees(row, column) for column in columns] for row in rows]
    scores = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in reversed(range(len(rows))):
        for j in reversed(range(len(columns))):
            match_score = scores[i + 1][j + 1] + len(matches[i][j])
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1], match_score)
    i = j = 0
    while scores[i][j]:
        if matches[i][j] and scores[i][j] == scores[i + 1][j + 1] + len(matches[i][j]):
            yield from matches[i][j]
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str
) -> tuple[str, str, bool, frozenset[str], bool]:
    """Return an element's label, style, boilerplate flag, boilerplate hints and content flag."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    role = values.get("role", "").lower()
    hints = {tag} & {"header", "form"}
    for name in (
        [*classes, values.get("id", "")] if tag in _BLOCK_TAGS - PROSE_TAGS else classes
    ):
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & _ARTICLE_KEYWORDS:
            words.discard("header")
        if not words & _QUALIFIERS:
            hints |= words & _BOILERPLATE_KEYWORDS
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", "").lower())
    )
    return (
        ".".join([tag, *(re.sub(r"\d+", "", name) for name in classes[:1])]),
        "".join(classes[:1]),
        tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden,
        frozenset(hints),
        bool({tag, role} & {"article", "main"})
        or values.get("itemprop") == "articleBody",
    )


def _hash_text(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1

"""Parse HTML into a simplified DOM tree of the elements relevant to content extraction.

Malformed markup is repaired much as in a browser: end tags may be missing or unmatched, and the page may be truncated.
Parsing takes linear time and uses no recursion, regardless of nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
# Inline elements whose text may belong to the page's UI rather than to the surrounding sentence.
CONTROL_TAGS = frozenset(
    "audio button canvas label object option select svg template video".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "head": BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(("thead", "tbody"), {"tbody", "tfoot"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Keywords found in class, id and role attributes, grouped by hint type. "topic" keywords are ambiguous: they can
# indicate either boilerplate or the subject of a section.
HINT_WORDS = {
    "aside": """
        ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments complementary contentinfo
        footer masthead modal nav navbar newsletter pagination popup promo replies sidebar signup sponsor sponsored
        subscribe toolbar topbar widget
    """.split(),
    "topic": """
        alert consent cookie cookies copyright discussion gdpr login menu navigation notice related reply search share
        sharing social tags
    """.split(),
    "header": ["header"],
    "article": "article body content entry main post story text".split(),
}
BOILERPLATE_WORDS = HINT_WORDS["aside"] + HINT_WORDS["topic"]
# A keyword after a qualifier, as in "with-sidebar", describes the element's contents or topic rather than its role.
QUALIFIERS = "category has no tag with without".split()
_HINT_BY_WORD = {word: hint for hint, words in HINT_WORDS.items() for word in words}
# Hints that indicate boilerplate, strongest first.
_BOILERPLATE_MARKERS = ("hidden", "class aside", "id aside", "class topic", "id topic")

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*+(?<=/)>).*?(?:</\1[^>]*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An HTML element. ``names`` holds its class, id and role tokens; the character counts exclude descendants."""

    tag: str
    parent: int
    names: str = ""
    hints: frozenset[str] = frozenset()
    characters: int = 0
    link_characters: int = 0

    @property
    def mark(self) -> str | None:
        """The element's strongest boilerplate marker, if any."""
        return (
            next(
                (marker for marker in _BOILERPLATE_MARKERS if marker in self.hints),
                None,
            )
            if self.hints
            else None
        )


class TextRun(NamedTuple):
    """Text between two tags, with character references decoded. Runs with the same ``block`` id form one block."""

    block: int
    node: int
    text: str


@dataclass
class Page:
    """A parsed page. Nodes are in document order, so parents precede their children, under a synthetic root."""

    nodes: list[Node] = field(default_factory=lambda: [Node("page", -1)])
    runs: list[TextRun] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse HTML into block, control and hinted inline elements, discarding scripts, styles and comments."""
    parts = _MARKUP.split(html)
    builder = _PageBuilder()
    builder.add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return _simplify_page(builder.page)


def _simplify_page(page: Page) -> Page:
    """Drop elements without text, and collapse unhinted ones that contain all the text of a parent with the same tag.

    Visible inline elements within a sentence are also merged into their parent, regardless of class, id or role.
    """
    nonblank_runs = {(block, node) for block, node, text in page.runs if text.strip()}
    in_sentence = {
        node
        for block, node in nonblank_runs
        if (block, page.nodes[node].parent) in nonblank_runs
    }
    totals = [node.characters for node in page.nodes]
    for index in range(len(totals) - 1, 0, -1):
        totals[page.nodes[index].parent] += totals[index]
    nodes, index_map = page.nodes[:1], [0]
    for index, (node, total) in enumerate(zip(page.nodes[1:], totals[1:]), 1):
        new_idx = index_map[node.parent]
        is_phrase = (
            index in in_sentence
            and node.tag not in CONTROL_TAGS
            and "hidden" not in node.hints
        )
        if (
            not total
            or is_phrase
            or total == totals[node.parent]
            and node.tag == nodes[new_idx].tag
            and not node.hints
        ):
            nodes[new_idx].characters += node.characters
            nodes[new_idx].link_characters += node.link_characters
        else:
            node.parent, new_idx = new_idx, len(nodes)
            nodes.append(node)
        index_map.append(new_idx)
    return Page(
        nodes,
        [TextRun(block, index_map[node], text) for block, node, text in page.runs],
    )


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._block = 0
        # Stack of open elements: (tag, index of the node that receives its text, depth of the innermost block).
        self._open = [("page", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in BLOCK_TAGS:
            self._block += 1
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[depth := self._open[-1][2]][0], ()
            ):
                self._close_from(depth)
        if tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and not is_block
            and tag != "a"
        ):
            return
        _, node_index, block_depth = self._open[-1]
        names, hints = (
            _parse_attributes(attributes) if attributes else ("", frozenset())
        )
        if (
            is_block
            or tag in CONTROL_TAGS
            or not hints.isdisjoint(_BOILERPLATE_MARKERS)
        ):
            self.page.nodes.append(Node(tag, node_index, names, hints))
            node_index = len(self.page.nodes) - 1
        self._depths[tag].append(len(self._open))
        self._open.append(
            (tag, node_index, len(self._open) if is_block else block_depth)
        )

    def end(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        if depths := self._depths[tag]:
            if (
                tag in BLOCK_TAGS
                or tag in CONTROL_TAGS
                or tag == "a"
                or depths[-1] > self._open[-1][2]
            ):
                self._close_from(depths[-1])

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        node_index = self._open[-1][1]
        node = self.page.nodes[node_index]
        char_count = len(text.strip())
        node.characters += char_count
        if self._depths["a"]:
            node.link_characters += char_count
        self.page.runs.append(TextRun(self._block, node_index, text))

    def _close_from(self, depth: int) -> None:
        self._block += self._open[-1][2] >= depth
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Extract name tokens and hints. Hints from an id get their own prefix, as an id is often just a link anchor."""
    names, hints = [], set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words = [word.lower() for word in _NAME_WORD.findall(value)]
            unqualified_words = (
                word
                for prev_word, word in zip(["", *words], words)
                if prev_word not in QUALIFIERS
            )
            source = "id" if name == "id" else "class"
            hints.update(
                f"{source} {_HINT_BY_WORD[word]}"
                for word in unqualified_words
                if word in _HINT_BY_WORD
            )
            names += words
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value.lower())
        ):
            hints.add("hidden")
    return " ".join(names), frozenset(hints)

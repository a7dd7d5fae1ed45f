"""Extract the main text of web pages with a tree-structured conditional random field over their DOM elements.

Each element is labelled as boilerplate, article content, or a frame enclosing the article. Features come from its tag,
class names and subtree text, while parent-child potentials add context: a one-word paragraph inside the article is
kept, but a long one in the comments is dropped. An upward and a downward pass of sum-product message passing give each
element's probability of being content.

Names such as "sidebar" or "related" are ordinary features that the rest of the page can outweigh. Siblings that are
indistinguishable to the model share one variable, so repeated elements such as comments count as evidence only once.

Extraction needs no shuffle and produces one result per row. A page that is null, empty or has no article yields "".
Pages are read in full regardless of length or depth, and empty input produces an empty result.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fraudloom.llm.dom import (
    BOILERPLATE_WORDS,
    CONTROL_TAGS,
    HEADING_TAGS,
    Node,
    Page,
    TextRun,
    parse,
)
from fraudloom.llm.random_fields import ConditionalRandomField, Graph, fit, on_trees
from fraudloom.llm.udfs import map_texts
from fraudloom.operators.relational import sample_by_hash

BOILERPLATE, FRAME, CONTENT = range(3)

# Tags grouped by structural role ("part"). A child's part selects the potential for the edge from its parent.
_TAGS_BY_PART = {
    "prose": HEADING_TAGS
    | set("p pre blockquote figure figcaption caption summary li dt dd hgroup".split()),
    "list": {"ul", "ol", "dl", "table"},
    "cell": {"thead", "tbody", "tfoot", "tr", "td", "th"},
    "article": {"article", "main"},
    "header": {"header"},
    "aside": CONTROL_TAGS
    | {"nav", "aside", "footer", "form", "menu", "dialog", "head"},
    "shell": {"page", "html", "body"},
    "box": set(),
}
_PARTS = list(_TAGS_BY_PART)
# Edge type for a child whose class or id names suggest boilerplate, regardless of its part.
_MARKED_EDGE_OFFSET = len(_PARTS)
_PART_BY_TAG = {tag: part for part, tags in _TAGS_BY_PART.items() for tag in tags}

_BOILERPLATE_WORDS = frozenset(["©", *BOILERPLATE_WORDS])
_WORD = re.compile(r"\w+|©")
_LEAD_CHARACTERS = 40
_MIN_ARTICLE_LENGTH = 100


def train(examples_df: DataFrame, max_pages: int = 2000) -> ConditionalRandomField:
    """Fit the model on rows of ``html`` and the expected ``main_text``, which has one block per line.

    At most ``max_pages`` rows are sampled by hash and collected to the driver.
    """
    sample_df = sample_by_hash(
        examples_df.dropna(subset="html"), ["html", "main_text"], max_pages
    )
    pages = [
        (parse(html), text or "")
        for html, text in sample_df.select("html", "main_text").collect()
    ]
    return fit(
        [_build_training_example(page, text) for page, text in pages],
        CONTENT + 1,
        _MARKED_EDGE_OFFSET + 1,
        on_trees,
        penalty=0.5,
    )


def main_text(html: Column, model: ConditionalRandomField) -> Column:
    """Extract the article from each full page, one block per line in document order, with whitespace collapsed."""

    def extract_batch(sources: list[str]) -> list[str]:
        pages = list(map(parse, sources))
        graphs, node_mappings = zip(
            *(_merge_identical_siblings(_build_graph(page)) for page in pages)
        )
        content_masks = (
            marginals[node_mapping, CONTENT] >= 0.5
            for marginals, node_mapping in zip(model.marginals(graphs), node_mappings)
        )
        return [
            _render_content(page, mask.tolist())
            for page, mask in zip(pages, content_masks)
        ]

    return map_texts(html, extract_batch, pa.string())


@dataclass(slots=True)
class _SubtreeStats:
    """Subtree text statistics. ``prose`` counts non-link characters; ``unmarked`` also excludes likely boilerplate."""

    part: str
    characters: int
    prose: int
    unmarked: int
    near_prose: int
    headlines: int
    height: int = 0


def _compute_subtree_stats(nodes: Sequence[Node]) -> list[_SubtreeStats]:
    """Aggregate text statistics bottom-up for each node.

    ``near_prose`` counts unmarked prose in the node itself and in its leaf children.
    """
    subtree_stats = []
    for node in nodes:
        prose_length = node.characters - node.link_characters
        subtree_stats.append(
            _SubtreeStats(
                _classify_part(node),
                node.characters,
                prose_length,
                prose_length,
                prose_length,
                int(node.tag == "h1" and prose_length > 0),
            )
        )
    for node, stats in zip(reversed(nodes[1:]), reversed(subtree_stats)):
        parent_stats = subtree_stats[node.parent]
        parent_stats.characters += stats.characters
        parent_stats.prose += stats.prose
        parent_stats.headlines += stats.headlines
        parent_stats.height = max(parent_stats.height, stats.height + 1)
        if not _is_likely_boilerplate(node, stats):
            parent_stats.unmarked += stats.unmarked
            if not stats.height:
                parent_stats.near_prose += (
                    stats.unmarked if stats.part == "prose" else stats.unmarked // 2
                )
    return subtree_stats


def _is_likely_boilerplate(node: Node, stats: _SubtreeStats) -> bool:
    return not stats.headlines and (
        stats.part == "aside" or node.mark not in (None, "id topic")
    )


def _classify_part(node: Node) -> str:
    part = _PART_BY_TAG.get(node.tag, "box")
    if part != "box" or not node.hints or node.mark:
        return part
    return "header" if node.hints & {"class header", "id header"} else "article"


def _build_graph(page: Page) -> Graph:
    subtree_stats = _compute_subtree_stats(page.nodes)
    page_stats = subtree_stats[0]
    max_near_prose = max(stats.near_prose for stats in subtree_stats)
    sibling_counts = Counter(
        (node.parent, node.tag, node.names)
        for node, stats in zip(page.nodes, subtree_stats)
        if stats.height
    )
    listing_nodes = {
        parent
        for (parent, _, names), count in sibling_counts.items()
        if names and count > 1
    }
    graph = Graph([], [])
    regions = []
    boilerplate_prefix_nodes = _find_boilerplate_by_prefix(page)
    for index, (node, stats, position) in enumerate(
        zip(
            page.nodes,
            subtree_stats,
            _positions_relative_to_headline(page.nodes, subtree_stats),
        )
    ):
        part = stats.part
        region = regions[node.parent] if index else "page"
        is_aside = region == "aside" or _is_likely_boilerplate(node, stats)
        regions.append("aside" if is_aside else part if part == "article" else region)
        if index:
            graph.edges.append(
                (
                    node.parent,
                    index,
                    _MARKED_EDGE_OFFSET if node.mark else _PARTS.index(part),
                )
            )
        features = [
            f"{part} {node.tag}",
            f"{part} links={4 * (stats.characters - stats.prose) // max(stats.characters, 1)}",
            f"{part} {position} in {region}",
            f"{part} length={min(stats.characters.bit_length() // 2, 5)} single block={not stats.height}",
            *sorted(node.hints),
        ]
        if node.mark:
            features += [
                f"{node.mark} {'heading' if node.tag in HEADING_TAGS else part} in {region}",
                f"{node.mark.split()[-1]} heading={node.tag in HEADING_TAGS} headline={stats.headlines > 0}",
                f"{node.mark} {position}",
                f"marked share={min(4 * stats.prose // (page_stats.prose + 1), 3)} headline={stats.headlines > 0}",
                " and ".join(sorted(node.hints)),
            ]
        if part != "prose":
            share = 4 * stats.unmarked // (page_stats.unmarked + 1)
            density = 3 * stats.near_prose // max(max_near_prose, 1)
            features += [
                f"{part} share={min(share, 3)} headline={stats.headlines > 0}",
                f"{part} density={density} single block={not stats.height}",
                f"{part} repeated={sibling_counts[node.parent, node.tag, node.names] > 1} height={min(stats.height, 3)}",
                f"{part} listing={index in listing_nodes}",
                f"{part} announced={index in boilerplate_prefix_nodes and not stats.headlines}",
            ]
        graph.features.append(features)
    return graph


def _merge_identical_siblings(graph: Graph) -> tuple[Graph, list[int]]:
    """Deduplicate siblings whose subtrees have the same features. Return the merged graph and each node's new index."""
    signature_ids = [0] * len(graph.features)
    child_signatures = [set() for _ in graph.features]
    id_by_signature = {}
    for parent, child, _ in reversed(graph.edges):
        signature_ids[child] = id_by_signature.setdefault(
            (*graph.features[child], frozenset(child_signatures[child])),
            len(id_by_signature),
        )
        child_signatures[parent].add(signature_ids[child])
    merged = Graph(graph.features[:1], [])
    node_mapping = [0]
    index_by_key = {}
    for parent, child, edge_type in graph.edges:
        node_mapping.append(
            index_by_key.setdefault(
                (node_mapping[parent], signature_ids[child]), len(merged.features)
            )
        )
        if node_mapping[child] == len(merged.features):
            merged.features.append(graph.features[child])
            merged.edges.append((node_mapping[parent], node_mapping[child], edge_type))
    return merged, node_mapping


def _build_training_example(page: Page, expected_text: str) -> tuple[Graph, list[int]]:
    graph, node_mapping = _merge_identical_siblings(_build_graph(page))
    labels = dict(sorted(zip(node_mapping, _label_nodes(page, expected_text))))
    return graph, list(labels.values())


def _positions_relative_to_headline(
    nodes: Sequence[Node], subtree_stats: Sequence[_SubtreeStats]
) -> list[str]:
    """Classify each node's position relative to the headline and its nearest ancestor with article-length text."""
    headlines = [
        index
        for index, node in enumerate(nodes)
        if node.tag == "h1" and subtree_stats[index].headlines
    ]
    if not headlines:
        return [
            (
                "holds all"
                if stats.characters == subtree_stats[0].characters
                else "no headline"
            )
            for stats in subtree_stats
        ]
    headline = max(
        reversed(headlines),
        key=lambda index: subtree_stats[nodes[index].parent].unmarked
        > _MIN_ARTICLE_LENGTH,
    )
    positions = [
        (
            "holds headline"
            if stats.headlines
            else "before headline" if index < headline else "after headline"
        )
        for index, stats in enumerate(subtree_stats)
    ]
    container = headline
    while (
        container
        and subtree_stats[container].unmarked - subtree_stats[headline].prose
        < _MIN_ARTICLE_LENGTH
    ):
        container = nodes[container].parent
    end = next(
        (
            index
            for index in range(container + 1, len(nodes))
            if nodes[index].parent < container
        ),
        len(nodes),
    )
    positions[container], positions[end:] = "holds story", ["after story"] * (
        len(nodes) - end
    )
    return positions


def _find_boilerplate_by_prefix(page: Page) -> set[int]:
    """Return the nodes whose text starts like boilerplate, e.g. "3 comments", "We use cookies" or "© 2020"."""
    visited, matching_nodes = {-1}, set()
    for _, node, text in page.runs:
        if node not in visited and not text.isspace():
            has_boilerplate_prefix = not _BOILERPLATE_WORDS.isdisjoint(
                _WORD.findall(text[:_LEAD_CHARACTERS].lower())
            )
            while node not in visited:
                visited.add(node)
                if has_boilerplate_prefix:
                    matching_nodes.add(node)
                node = page.nodes[node].parent
    return matching_nodes


def _label_nodes(page: Page, expected_text: str) -> list[int]:
    """Label each node as boilerplate, frame or content based on the expected text.

    The smallest container holding all expected blocks is the article, and its ancestors are the frame. Blocks are
    matched in reverse order because duplicates of the headline usually appear before the article.
    """
    line_counts = Counter(expected_text.split("\n"))
    matched_nodes = set()
    del line_counts[""]
    for _, runs in groupby(reversed(page.runs), attrgetter("block")):
        block = list(runs)[::-1]
        outermost = min(run.node for run in block)
        for candidate_runs in (block, [run for run in block if run.node == outermost]):
            if line_counts[line := _join_text_runs(candidate_runs)]:
                line_counts[line] -= 1
                matched_nodes.update(run.node for run in candidate_runs)
                break
    match_counts = [int(index in matched_nodes) for index in range(len(page.nodes))]
    for index in range(len(match_counts) - 1, 0, -1):
        match_counts[page.nodes[index].parent] += match_counts[index]
    article_root = max(
        index
        for index, node in enumerate(page.nodes)
        if match_counts[index] == match_counts[0] and _classify_part(node) != "prose"
    )
    return [
        BOILERPLATE if not count else FRAME if index < article_root else CONTENT
        for index, count in enumerate(match_counts)
    ]


def _render_content(page: Page, is_content: Sequence[bool]) -> str:
    blocks = groupby(
        (run for run in page.runs if is_content[run.node]), attrgetter("block")
    )
    return "\n".join(filter(None, (_join_text_runs(runs) for _, runs in blocks)))


def _join_text_runs(runs: Iterable[TextRun]) -> str:
    return " ".join("".join(run.text for run in runs).split())

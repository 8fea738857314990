"""Per-node DOM features for the main-content extraction model."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from skytally.llm.dom import HEADING_TAGS, TEXT_NODE_TAG, Node, parse

# Tags treated as part of the prose rather than as text containers.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT_NODE_TAG,
    *"blockquote dd dl dt figcaption figure li ol p pre ul".split(),
}
_BOILERPLATE_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookies|subscribe|newsletter|sign (?:in|up)|log in|sponsored"
    r"|advertisement|privacy policy|\bcomments?\b|\breply\b|\b(?:says|wrote):",
    re.IGNORECASE,
)
_BOILERPLATE_MAX_CHARS = 200
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(?:\w+ ){0,2}(?:comments?|responses|replies)[ (\d):]*"
)


@dataclass
class PageFeatures:
    """Features of a page's non-empty nodes, parents before children. Only leaves have their own text."""

    parents: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


def extract_features(html: str) -> PageFeatures:
    """Extract each node's tag, hints, link density, size and position relative to the densest container.

    No classification happens here: the feature weights are learned during training.
    """
    nodes = parse(html)
    _mark_comment_sections(nodes)
    stats = _PageStats(nodes)
    densest = stats.densest()
    headline = stats.headline_before(densest)
    region = _find_content_region(nodes, densest)
    article_root = stats.story_around(region, headline)
    # On pages that name their boilerplate elements, the absence of such a hint suggests content.
    naming_style = "named" if sum(map(_has_boilerplate_hint, nodes)) > 1 else "unnamed"

    page, index_map = PageFeatures(), {-1: -1}
    for index, node in enumerate(nodes):
        if not stats.chars[index]:
            continue
        position = "/".join(
            stats.place(index, reference)
            for reference in (article_root, region, densest)
        )
        tag_feature = (
            f"text in {nodes[node.parent].tag}"
            if node.tag == TEXT_NODE_TAG
            else node.tag
        )
        link_feature = (
            f"links {bisect((0.1, 0.4, 0.8), stats.links[index] / stats.chars[index])}"
        )
        is_likely_boilerplate = stats.doubts[index] > stats.doubts[densest]
        features = [
            *(tag_feature, link_feature, f"{tag_feature} {link_feature}"),
            "suspect" if is_likely_boilerplate else f"clear {naming_style}",
            f"share {bisect((0.05, 0.25, 0.6), stats.chars[index] / stats.chars[0])}",
            *(f"hint {hint}" for hint in node.hints),
        ]
        if _has_boilerplate_hint(node):
            features.append("hint against")
        if stats.paragraphs[index] > 1:
            features.append(f"{naming_style} paragraphs")
        if index <= headline <= stats.last[index] or node.parent == headline >= 0:
            features.append("headline")
        if len(node.text) <= _BOILERPLATE_MAX_CHARS and _BOILERPLATE_PATTERN.search(
            node.text
        ):
            features.append("small print")
        index_map[index] = len(page.parents)
        page.parents.append(index_map[node.parent])
        page.features.append(
            [position, *features, *(f"{position} {feature}" for feature in features)]
        )
        page.texts.append(node.text)
    return page


class _PageStats:
    """Per-node subtree and ancestor aggregates, used to locate the main container and headline."""

    def __init__(self, nodes: Sequence[Node]):
        self.nodes = nodes
        self.chars = [len(node.text) for node in nodes]
        self.links = [node.link_chars for node in nodes]
        self.blocks = [int(node.tag == TEXT_NODE_TAG) for node in nodes]
        self.paragraphs = Counter(node.parent for node in nodes if node.tag == "p")
        self.last = list(range(len(nodes)))
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            for totals in (self.chars, self.links, self.blocks):
                totals[parent] += totals[index]
            self.last[parent] = max(self.last[parent], self.last[index])
        self.doubts = [0]
        for node in nodes[1:]:
            self.doubts.append(self.doubts[node.parent] + _has_boilerplate_hint(node))

    def place(self, index: int, reference: int) -> str:
        """Return a node's position relative to the reference node."""
        if index > reference:
            return "within" if index <= self.last[reference] else "after"
        return (
            "same"
            if index == reference
            else "around" if reference <= self.last[index] else "before"
        )

    def densest(self) -> int:
        """Return the container with the most non-link text of its own, weighted by inherited hints."""
        containers, in_content = [0], [False]
        scores, h1_containers = Counter(), set()
        for index, node in enumerate(self.nodes[1:], 1):
            in_content.append(in_content[node.parent] or "content" in node.hints)
            is_prose = node.tag in _PROSE_TAGS or (
                self.blocks[index] == 1 and not node.hints
            )
            containers.append(containers[node.parent] if is_prose else index)
            weight = 0.02 ** self.doubts[index] * (4 if in_content[index] else 1)
            scores[containers[index]] += (len(node.text) - node.link_chars) * weight
            if node.tag == "h1":
                h1_containers.add(containers[index])
        return max(
            scores,
            key=lambda index: scores[index] * (4 if index in h1_containers else 1),
            default=0,
        )

    def headline_before(self, container: int) -> int:
        """Return the index of the last `h1` before or inside the container, or -1 if there is none."""
        candidates = range(self.last[container] + 1)
        return max(
            (index for index in candidates if self.nodes[index].tag == "h1"), default=-1
        )

    def story_around(self, region: int, headline: int) -> int:
        """Expand the region to include the headline, unless the headline is likely boilerplate."""
        if headline >= 0 and self.doubts[headline] <= self.doubts[region]:
            while region > headline:
                region = self.nodes[region].parent
        return region


def _has_boilerplate_hint(node: Node) -> bool:
    return bool(node.hints) and "content" not in node.hints


def _mark_comment_sections(nodes: Sequence[Node]) -> None:
    """Set the "comments" hint on elements that start with a heading such as "3 comments"."""
    for index, (container, heading, text_node) in enumerate(
        zip(nodes[1:], nodes[2:], nodes[3:]), 1
    ):
        starts_with_heading = (
            heading.parent == index
            and heading.tag in HEADING_TAGS
            and heading.tag != "h1"
        )
        if starts_with_heading and _COMMENTS_HEADING_PATTERN.fullmatch(text_node.text):
            container.hints = frozenset(["comments"])


def _find_content_region(nodes: Sequence[Node], densest: int) -> int:
    """Return the container's enclosing article, else its parent if it is a repeated section, else itself."""
    ancestor = densest
    while ancestor > 0 and nodes[ancestor].tag != "article":
        ancestor = nodes[ancestor].parent
    if ancestor or not densest:
        return ancestor
    node = nodes[densest]
    num_matching = sum(
        (n.parent, n.tag, n.name) == (node.parent, node.tag, node.name) for n in nodes
    )
    return (
        node.parent
        if num_matching > 1 and (node.name or node.tag == "section")
        else densest
    )

"""Parse an HTML page into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

TEXT_NODE_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as body text.
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Open elements implicitly closed by each start tag. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# Keywords in an element's tag, class, id and role that hint at its purpose, by category.
_HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip",
    "frame": "banner colophon contentinfo copyright foot footer header legal masthead topbar",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar "
    "social tags teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification "
    "overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "advert": "ad ads adv advert advertisement advertising adverts promo sponsor sponsored",
    "comments": "comment comments discussion feedback replies reply respond responses thread",
    "byline": "author byline dateline meta",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes like `has-sidebar` describe the layout or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Node:
    """An element or text block. Nodes are listed in document order, parents before children."""

    tag: str
    parent: int
    name: str = ""
    hints: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes, root first. Malformed markup is repaired roughly as in a browser."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    builder.end_block()
    return builder.nodes


@lru_cache(maxsize=2**12)
def _extract_hints(tag: str, name: str) -> frozenset[str]:
    words = [
        tag,
        *map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", name)),
        ),
    ]
    hints = frozenset(_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD)
    # Other hints take precedence over "content": `comment-body` is classified as a comment.
    return hints - {"content"} or hints


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("#page", -1)]
        # Stack of open elements as (tag, node index). The index is None in ignored or hidden subtrees.
        self.open: list[tuple[str, int | None]] = [("#page", 0)]
        self.open_tags = Counter()
        self.link_depth = 0
        self.parts = []
        self.link_chars = 0
        self.inline_hints = frozenset()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        parent = self.open[-1][1]
        if parent is not None and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        name = " ".join(filter(None, map(attributes.get, _HINT_ATTRIBUTES)))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if parent is None or tag in _IGNORED_TAGS or is_hidden:
            self._push(tag, None)
        elif tag in _BLOCK_TAGS:
            self._push(tag, len(self.nodes))
            self.nodes.append(Node(tag, parent, name, _extract_hints(tag, name)))
        else:
            if tag == "a" and "href" in attributes:
                self.link_depth = len(self.open)
            if name and not self.parts:
                self.inline_hints |= _extract_hints(tag, name)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.open[-1][0] in HEADING_TAGS:
            tag = self.open[-1][0]
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None and (self.parts or not data.isspace()):
            self.parts.append(data)
            self.link_chars += len(data.strip()) if self.link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            link_chars = min(self.link_chars, len(text))
            parent = next(
                node_index
                for _, node_index in reversed(self.open)
                if node_index is not None
            )
            self.nodes.append(
                Node(TEXT_NODE_TAG, parent, "", self.inline_hints, text, link_chars)
            )
        self.parts, self.link_chars, self.inline_hints = [], 0, frozenset()

    def _push(self, tag: str, node_index: int | None) -> None:
        self.open.append((tag, node_index))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        if self.open[-1][1] is not None:
            self.end_block()
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag

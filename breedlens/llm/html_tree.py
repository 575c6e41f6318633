"""Parse possibly malformed HTML into a tree of text blocks in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
TITLE = "h1"

_TEXT = "#text"

# HTML element categories. Unlisted elements are treated as inline, and only their text is kept.
_SKIPPED_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
_MUTABLE_INLINE = frozenset({"a", "button", "ins", "label", "span"})
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS | {"p"}, _HEADING_TAGS),
}

# Tags, ARIA roles and words in class names or ids that conventionally indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form label menu nav "
    "alert alertdialog banner complementary contentinfo menubar navigation search".split()
)
_ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup related replies "
    "share sharing sidebar social subscribe toolbar widget".split()
)

_TOKEN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*'|) )*) (?:>|\Z)
           | !--(?: -?> | .*?(?:-->|\Z) )
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(\d{9,})")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}


class Block(NamedTuple):
    text: str
    mostly_links: bool


@dataclass(slots=True, eq=False)
class Node:
    """An element with ``children``, or a leaf with the ``blocks`` of adjacent same-label nodes."""

    tag: str
    label: str
    role: str | None = None
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    n_chars: int = 0
    holds_title: bool = False
    holds_main: bool = False
    opening: Block | None = None


@lru_cache(maxsize=4096)
def _describe(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's matching label (ignoring digits in its class or id) and its role."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    words = set(re.findall("[a-z]+", names))
    declared_roles = {tag, attrs.get("role")}
    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    boilerplate_names = (
        _BOILERPLATE_NAMES if tag in _BLOCK_TAGS - _HEADING_TAGS else _ADVERT_NAMES
    )
    if is_hidden or declared_roles & _BOILERPLATE_ELEMENTS or words & boilerplate_names:
        role = FURNITURE
    elif declared_roles & {ARTICLE, MAIN}:
        role = ARTICLE if ARTICLE in declared_roles else MAIN
    else:
        role = HEADER if HEADER in declared_roles | words else None
    first_name = re.sub(r"\d+", "", "".join(names.split()[:1]))
    return f"{tag}.{first_name}.{role}", role


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits. Truncate to eight, already out of range.
    return unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Node("body", "body")]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._muting_tag = ""
        self._muting_level = 0
        self._n_muting = 0

    def text(self, text: str) -> None:
        if text and not self._n_muting:
            self._pieces.append(text := _decode_entities(text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._open[-1].tag
            ) == "p" or current_tag in _IMPLIED_ENDS.get(tag, ()):
                self._close()
            self._open.append(Node(tag, *_describe(tag, attributes)))
            self._n_open[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif self._n_muting:
            self._n_muting += tag == self._muting_tag
        elif tag in _MUTABLE_INLINE and _describe(tag, attributes)[1] == FURNITURE:
            self._muting_tag, self._muting_level, self._n_muting = (
                tag,
                len(self._open),
                1,
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._n_open[tag] and self._close() != tag:
                pass
        elif self._n_muting:
            self._n_muting -= tag == self._muting_tag
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Block(text, 2 * self._link_chars > len(text))
            self._attach(
                Node(_TEXT, _TEXT, blocks=[block], n_chars=len(text), opening=block)
            )
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        node = self._open.pop()
        self._n_open[node.tag] -= 1
        self._in_link = False
        if len(self._open) < self._muting_level:
            self._n_muting = 0
        if node.children:
            if len(node.children) == 1 and node.children[0].tag == _TEXT:
                node.blocks = node.children.pop().blocks
            node.holds_title |= node.tag == TITLE
            node.holds_main |= node.role == MAIN or (
                node.role == ARTICLE and node.holds_title
            )
            self._attach(node)
        return node.tag

    def _attach(self, node: Node) -> None:
        parent = self._open[-1]
        parent.opening = parent.opening or node.opening
        parent.n_chars += node.n_chars
        parent.holds_title |= node.holds_title
        parent.holds_main |= node.holds_main
        last_child = parent.children[-1] if parent.children else None
        if (
            last_child
            and last_child.blocks
            and node.blocks
            and last_child.label == node.label
        ):
            last_child.blocks += node.blocks
            last_child.n_chars += node.n_chars
        else:
            parent.children.append(node)


def parse(html: str) -> Node:
    """Parse ``html`` into a tree of the block elements that contain text. Accepts any string."""
    builder, position = _TreeBuilder(), 0
    while token := _TOKEN.search(html, position):
        builder.text(html[position : token.start()])
        (closing_slash, tag, attributes), position = token.groups(""), token.end()
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(html, position).start()
    builder.text(html[position:])
    return builder.finish()

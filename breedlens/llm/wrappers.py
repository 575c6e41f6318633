"""Wrapper induction: infer a site's shared page template and use it to extract main content."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from hashlib import blake2b

from breedlens.llm.html_tree import ARTICLE, FURNITURE, HEADER, MAIN, TITLE, Block, Node

# Matching two sibling lists is O(m * n), so long lists are matched in blocks of this size.
_BLOCK_SIBLINGS = 24

# Minimum number and fraction of pages on which a text must appear to count as template text.
# The thresholds are stricter inside an element explicitly marked up as the article.
MIN_PAGES, MIN_SHARE = 2, 0.5
_MIN_PAGES_IN_ARTICLE = 5
_MIN_SHARE_IN_ARTICLE = 0.9
_MIN_LANDMARK_SHARE = 0.25
_DOMINANT_SHARE = 0.7
_LAYOUT_TAGS = ("div", "section", "form", "table", "tr", "td")

# Sentinel fingerprint emitted for every page with an article, so its count is the page total.
EVERY_PAGE = b""


@dataclass(slots=True, eq=False)
class Slot:
    """A position in a site's template tree, with the text blocks seen there across pages."""

    label: str
    children: list[Slot] = field(default_factory=list)
    opening: Block | None = None
    blocks: set[Block] = field(default_factory=set)
    link_balance: int = 0

    def count(self, blocks: Sequence[Block]) -> None:
        self.blocks.update(blocks)
        self.link_balance += sum(
            len(text) if is_link else -len(text) for text, is_link in blocks
        )


def _run_trampoline(call: Generator):
    """Run a generator that yields its recursive calls, since pages can exceed the recursion limit."""
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _pair_sibling_blocks(slots: range, nodes: range) -> list[tuple[range, range]]:
    """Pair fixed-size blocks from both ends until either range has at most two blocks left."""
    front, back, n = [], [], _BLOCK_SIBLINGS
    while min(len(slots), len(nodes)) > 2 * n:
        front.append((slots[:n], nodes[:n]))
        back.append((slots[-n:], nodes[-n:]))
        slots, nodes = slots[n:-n], nodes[n:-n]
    return [*front, (slots, nodes), *reversed(back)]


def _partition_siblings(
    slots: Sequence[Slot], nodes: Sequence[Node]
) -> Iterator[tuple[range, range]]:
    """Split two sibling lists into paired ranges, anchoring long lists on equal label and text."""
    i = j = 0
    if min(len(slots), len(nodes)) > 2 * _BLOCK_SIBLINGS:
        keys = (
            [(item.label, item.opening) for item in siblings]
            for siblings in (slots, nodes)
        )
        for next_i, next_j, length in SequenceMatcher(
            None, *keys
        ).get_matching_blocks()[:-1]:
            yield from _pair_sibling_blocks(range(i, next_i), range(j, next_j))
            i, j = next_i + length, next_j + length
            yield from _pair_sibling_blocks(range(next_i, i), range(next_j, j))
    yield from _pair_sibling_blocks(range(i, len(slots)), range(j, len(nodes)))


def match_trees(slot: Slot, node: Node) -> tuple[float, tuple]:
    """Find the maximum order-preserving, top-down matching (simple tree matching; Yang, 1991).

    Returns the score and a ``(slot index, node index, nested matches)`` tuple per matched child.
    A node scores an extra 0.5 if its text was already seen in the slot, which breaks ties between
    similar siblings. All children are considered, but for long sibling lists the matching is only
    optimal within each range.
    """
    return _run_trampoline(_match_subtrees(slot, node))


def _match_subtrees(slot: Slot, node: Node) -> Generator:
    total_score = 1 + (bool(node.blocks) and node.blocks[0] in slot.blocks) / 2
    pairs = []
    if not (slot.children and node.children):
        return total_score, ()
    for slots, nodes in _partition_siblings(slot.children, node.children):
        prev_row = [(0.0, ())] * (len(nodes) + 1)
        for i in slots:
            child_slot, row = slot.children[i], [prev_row[0]]
            for k, j in enumerate(nodes):
                best = prev_row[k + 1] if prev_row[k + 1][0] >= row[k][0] else row[k]
                if child_slot.label == node.children[j].label:
                    score, matches = yield _match_subtrees(child_slot, node.children[j])
                    if prev_row[k][0] + score > best[0]:
                        best = prev_row[k][0] + score, (
                            *prev_row[k][1],
                            (i, j, matches),
                        )
                row.append(best)
            prev_row = row
        total_score += prev_row[-1][0]
        pairs += prev_row[-1][1]
    return total_score, tuple(pairs)


def _digest(path: bytes, text: str) -> bytes:
    return blake2b(path + text.encode(errors="surrogatepass"), digest_size=16).digest()


def _hash_label_paths(page: Node) -> dict[Node, bytes]:
    """Map each node to a hash of its label path from the root, which is also its slot's path."""
    paths, queue = {page: b""}, [page]
    for node in queue:
        paths.update(
            (child, _digest(paths[node], child.label)) for child in node.children
        )
        queue += node.children
    return paths


def _leaf_fingerprints(
    path: bytes, blocks: Sequence[Block], in_article: bool
) -> list[bytes]:
    """Return one fingerprint per block of a leaf, or a single combined one inside an article."""
    texts = [f"{is_link:d}{text}" for text, is_link in blocks]
    return [
        _digest(path, text) for text in (["\n".join(texts)] if in_article else texts)
    ]


def _prune_boilerplate(
    node: Node,
    page_chars: int,
    filter_blocks: Callable[[Node, int], list[Block]],
    article_chars: int = 0,
) -> Generator:
    """Copy ``node`` without boilerplate elements, applying ``filter_blocks`` to each leaf."""
    if node.role in (ARTICLE, MAIN):
        article_chars = node.n_chars

    def should_keep(child: Node) -> bool:
        if child.role == FURNITURE or (child.role == HEADER and not article_chars):
            # Forms and elements with names like "with-sidebar" sometimes wrap the whole page.
            wraps_page = child.holds_title and 2 * child.n_chars > page_chars
            return child.holds_main or (
                wraps_page and child.tag in ("div", "form", "section")
            )
        return True

    pruned = []
    for child in filter(should_keep, node.children):
        pruned.append(
            (yield _prune_boilerplate(child, page_chars, filter_blocks, article_chars))
        )
    children = [child for child in pruned if child.n_chars]
    blocks = filter_blocks(node, article_chars) if node.blocks else []
    return replace(
        node,
        children=children,
        blocks=blocks,
        n_chars=sum(child.n_chars for child in children)
        + sum(len(text) for text, _ in blocks),
        holds_title=node.tag == TITLE or any(child.holds_title for child in children),
    )


def _find_outermost(
    nodes: Sequence[Node], predicate: Callable[[Node], bool]
) -> Iterator[Node]:
    stack = list(reversed(nodes))
    while stack:
        if predicate(node := stack.pop()):
            yield node
        else:
            stack += reversed(node.children)


def _find_landmarks(nodes: Sequence[Node], role: str) -> Iterator[Node]:
    return _find_outermost(nodes, lambda node: node.role == role)


def _find_dominant_child(node: Node) -> Node | None:
    if all(child.tag in _LAYOUT_TAGS for child in node.children):
        for child in node.children:
            is_dominant = (
                child.children and child.n_chars >= _DOMINANT_SHARE * node.n_chars
            )
            if is_dominant and child.holds_title == node.holds_title:
                return child
    return None


def _find_main_nodes(page: Node) -> list[Node]:
    """Find the main content nodes, preferring article and main landmarks.

    Falls back to the innermost container with the title and most of the text.
    """
    landmark_chars = {}
    for role in (ARTICLE, MAIN):
        landmarks = list(_find_landmarks([page], role))
        if titled_nodes := [node for node in landmarks if node.holds_title]:
            return titled_nodes
        landmark_chars[role] = sum(node.n_chars for node in landmarks)
        if landmark_chars[role] > _MIN_LANDMARK_SHARE * page.n_chars:
            return landmarks
    while dominant := _find_dominant_child(page):
        page, siblings = dominant, [
            child for child in page.children if child is not dominant
        ]
        for role in (ARTICLE, MAIN):
            landmark_chars[role] -= sum(
                node.n_chars for node in _find_landmarks(siblings, role)
            )
            if landmark_chars[role] > _MIN_LANDMARK_SHARE * page.n_chars:
                return list(_find_landmarks([page], role))
    return [page]


def _read(page: Node, filter_blocks: Callable[[Node, int], list[Block]]) -> str:
    main = _find_main_nodes(
        _run_trampoline(_prune_boilerplate(page, page.n_chars, filter_blocks))
    )
    leaves = _find_outermost(main, lambda node: bool(node.blocks))
    return "\n".join(block.text for leaf in leaves for block in leaf.blocks)


def _drop_link_blocks(node: Node, article_chars: int) -> list[Block]:
    if article_chars or node.tag == TITLE:
        return node.blocks
    return [block for block in node.blocks if not block.mostly_links]


def collect_template_evidence(page: Node) -> tuple[bytes, list[bytes]]:
    """Return the article's digest and a fingerprint per candidate template (path, text) pair.

    Count each digest only once: the same article at another URL is not evidence of a template.
    """
    paths = _hash_label_paths(page)
    fingerprints = {EVERY_PAGE}

    def filter_and_fingerprint(node: Node, article_chars: int) -> list[Block]:
        blocks = _drop_link_blocks(node, article_chars)
        fingerprints.update(_leaf_fingerprints(paths[node], blocks, article_chars > 0))
        return blocks

    article = _read(page, filter_and_fingerprint)
    return _digest(b"", article), sorted(fingerprints) if article else []


class Wrapper:
    """A site template built by merging page trees, with each page node mapped to a slot.

    ``fingerprint_counts`` holds the site-wide page count per fingerprint. If omitted, the counts
    are computed from ``pages``.
    """

    def __init__(
        self,
        pages: Sequence[Node],
        fingerprint_counts: Mapping[bytes, int] | None = None,
    ) -> None:
        self._root = Slot("body")
        self._slot_of: dict[Node, Slot] = {}
        self._path_of: dict[Node, bytes] = {}
        self._pages_by_mark = Counter(fingerprint_counts)
        seen_digests: set[bytes] = set()
        for page in pages:
            article_digest, fingerprints = collect_template_evidence(page)
            self._merge(page, counts=article_digest not in seen_digests)
            self._path_of.update(_hash_label_paths(page))
            if fingerprint_counts is None and article_digest not in seen_digests:
                self._pages_by_mark.update(fingerprints)
            seen_digests.add(article_digest)
        self._n_pages = self._pages_by_mark[EVERY_PAGE]

    def _merge(self, page: Node, counts: bool) -> None:
        """Align a page with the template tree and insert new slots for unmatched nodes."""
        queue = deque([(self._root, page, match_trees(self._root, page)[1])])
        while queue:
            slot, node, matches = queue.popleft()
            self._slot_of[node] = slot
            if counts and node.blocks:
                slot.count(node.blocks)
            matched = {j: (i, child_matches) for i, j, child_matches in matches}
            slot_idx = n_inserted = 0
            for j, child in enumerate(node.children):
                if j in matched:
                    slot_idx, child_matches = matched[j][0] + n_inserted, matched[j][1]
                else:
                    slot.children.insert(
                        slot_idx, Slot(child.label, opening=child.opening)
                    )
                    n_inserted, child_matches = n_inserted + 1, ()
                queue.append((slot.children[slot_idx], child, child_matches))
                slot_idx += 1

    def _varying(self, node: Node, article_chars: int) -> list[Block]:
        """Return a leaf's blocks, excluding template text and navigation menu entries."""
        slot = self._slot_of[node]
        blocks = _drop_link_blocks(node, article_chars)
        fingerprints = _leaf_fingerprints(
            self._path_of[node], blocks, article_chars > 0
        )
        if article_chars:
            threshold = max(
                _MIN_PAGES_IN_ARTICLE, _MIN_SHARE_IN_ARTICLE * self._n_pages
            )
            is_minor = node.tag != TITLE and 2 * node.n_chars < article_chars
            return (
                []
                if is_minor and self._pages_by_mark[fingerprints[0]] >= threshold
                else blocks
            )
        if slot.link_balance > 0 and node.tag != TITLE:
            return []
        threshold = max(MIN_PAGES, MIN_SHARE * self._n_pages)
        return [
            block
            for block, fp in zip(blocks, fingerprints)
            if self._pages_by_mark[fp] < threshold
        ]

    def main_text(self, page: Node) -> str:
        """Extract the main text, one block per line, from a page used to build this wrapper."""
        return _read(page, self._varying)

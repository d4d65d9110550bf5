"""Parse a page into a tree of block-level elements and text nodes.

All operations are iterative, so the recursion limit does not restrict nesting depth.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from clipyard.llm.markup import CLOSE, OPEN, PLAIN, PROSE_TAGS, SUSPECT

TEXT_LABEL = "#text"

# Weight of a nested container's text in its parent's prose score.
_NESTED_WEIGHT = 0.3

# Shorter texts, such as dates and counters, may differ between duplicates of an article.
_SIGNIFICANT_TEXT_CHARS = 40

_LANDMARK_TAGS = frozenset(("article", "h1", "main"))
_CHECKSUM_FACTOR = 1_000_003
_CHECKSUM_MASK = 2**63 - 1


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """An element or text node, with totals aggregated over its subtree.

    ``path`` hashes the labels and roles from the root to an element; text nodes use their parent's.
    ``prose`` scores the non-link text outside boilerplate, with nested containers down-weighted.
    """

    label: str
    tag: str
    role: int
    path: int
    number: int
    parent: "Node | None"
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    linked_chars: int = 0
    prose: float = 0.0
    checksum: int = 0
    first_text: "Node | None" = None
    landmarks: frozenset[str] = frozenset()

    @property
    def is_named(self) -> bool:
        return self.label != self.tag

    @property
    def is_box(self) -> bool:
        return self.tag != TEXT_LABEL and self.tag not in PROSE_TAGS

    @property
    def weight(self) -> float:
        """The fraction of this node's prose score that is added to its parent's."""
        return 0 if self.role != PLAIN else _NESTED_WEIGHT if self.is_box else 1

    def walk(
        self, predicate: Callable[["Node"], bool] = lambda _: True
    ) -> Iterator["Node"]:
        """Yield this node and its descendants in document order.

        A descendant that fails ``predicate`` is skipped along with its subtree.
        """
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += filter(predicate, reversed(node.children))

    def lineage(self) -> list["Node"]:
        """Return the nodes from the root down to and including this node."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes[::-1]

    def _add_to_parent(self) -> None:
        parent = self.parent
        parent.children.append(self)
        parent.chars += self.chars
        parent.linked_chars += self.linked_chars
        parent.prose += self.prose * self.weight
        parent.checksum = (
            parent.checksum * _CHECKSUM_FACTOR + self.checksum
        ) & _CHECKSUM_MASK
        parent.first_text = parent.first_text or self.first_text
        if self.landmarks:
            parent.landmarks |= self.landmarks


def parse_page(tokens: Iterable[tuple]) -> list[Node]:
    """Build the page tree and return its nodes in document order, root first."""
    nodes = [current := Node("page", "page", PLAIN, 0, 0, None)]
    for kind, value, detail in tokens:
        if kind == OPEN:
            path = xxh3_64_intdigest(value.encode(), current.path + detail) >> 1
            current = Node(
                value, value.partition(".")[0], detail, path, len(nodes), current
            )
            if current.tag in _LANDMARK_TAGS:
                current.landmarks = frozenset([current.tag])
            nodes.append(current)
        elif kind == CLOSE:
            current._add_to_parent()
            current = current.parent
        else:
            node = Node(
                TEXT_LABEL,
                TEXT_LABEL,
                PLAIN,
                current.path,
                len(nodes),
                current,
                text=value,
            )
            node.chars, node.linked_chars, node.prose = (
                len(value),
                detail,
                len(value) - detail,
            )
            node.checksum, node.first_text = (
                xxh3_64_intdigest(value.encode()) >> 1,
                node,
            )
            node._add_to_parent()
            nodes.append(node)
    return nodes


def get_candidate_texts(page: Node) -> list[Node]:
    """Return the text nodes that may belong to the article, based on markup alone."""
    return [node for node in page.walk(lambda node: node.role <= SUSPECT) if node.text]


def fingerprint_article(text_nodes: list[Node]) -> int:
    """Compute a fingerprint of an article's text nodes for deduplication."""
    significant = [
        node for node in text_nodes if node.prose >= _SIGNIFICANT_TEXT_CHARS
    ] or text_nodes
    return sum(node.checksum for node in significant) % 2**31

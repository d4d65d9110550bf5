"""Article extraction from a single page using its host's wrapper (learned template).

For each template path, the wrapper records text length, link density and whether the text varies
across pages. The article is the element with the most variable prose across the host, so a short
article is found even next to long comments. A label such as "sidebar" is only a negative prior,
which these statistics can outweigh. Template text, links, boilerplate, and containers structured
like ads or comments are removed from the article.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

from clipyard.llm.markup import (
    FURNITURE,
    HEADING_TAGS,
    MAIN_TAGS,
    NUMBER_PLACEHOLDER,
    PLAIN,
    SUSPECT,
)
from clipyard.llm.page_tree import Node
from clipyard.llm.wrappers import (
    LIST_LENGTH,
    N_WITNESSES,
    Term,
    match_children,
    build_template,
)

# Down-weight constant text so it is selected only if the host has almost no other content.
_BOILERPLATE_WEIGHT = 0.001
# Score multiplier for article elements and elements with a title.
_ARTICLE_WEIGHT = 2.0
# Weight for prose under a boilerplate-like label, unless the label also suggests content.
_SUSPECT_WEIGHT = 0.25
# A sibling with the same label continues the article if it exceeds this fraction of its score.
_PART_RATIO = 0.3
_MAX_LINK_DENSITY = 0.7
# Constant text is template text if it appears on at least this fraction of a layout's pages.
_TEMPLATE_RATIO = 0.2
# A text-only container is excluded if it is shorter than this fraction of the surrounding prose.
_ASIDE_RATIO = 0.15
# Upper bound on the average length of a comment's byline (author or date).
_BYLINE_CHARS = 40

# Labels of elements that may wrap a page's content, and of small containers within an article.
_CONTAINER_LABEL_RE = re.compile(
    "^form|article|content|entry|layout|main|page|post|story", re.IGNORECASE
)
_PART_LABEL_RE = re.compile(
    r"[._-](abstract|caption|intro|lead|lede|paragraph|quote|standfirst|subtitle|summary)#?$"
)
# Article title labels on sites that reserve h1 for the site name.
_TITLE_LABEL_RE = re.compile(
    r"h[23]\.((article|entry|post|story)[_-]*)?(title|headline)"
)
# Tags that introduce the following content. Their text is kept even if it is constant.
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"} | {"caption", "dt", "th"}


class WrapperEntry(NamedTuple):
    """The template fragment and recurring-text checksums for one path in a wrapper."""

    part: Term
    recurring: Collection[int] = ()


def _is_link(block: Node | Term) -> bool:
    return block.linked_chars > _MAX_LINK_DENSITY * block.chars


def _is_plain(node: Node) -> bool:
    return node.role == PLAIN


def _is_prose_with_heading(node: Node) -> bool:
    tags = [child.tag for child in node.children]
    return tags.count("p") > 1 and not HEADING_TAGS.isdisjoint(tags)


def _node_signature(node: Node) -> Hashable:
    return node.label, node.role, frozenset(child.label for child in node.children)


def _get_ancestor_levels(body: Node) -> list[list[Node]]:
    """Return each element from the root to the body, grouped with its repeats (e.g. sections)."""
    root, *descendants = body.lineage()
    levels = [[root]]
    for node in descendants:
        signature = _node_signature(node)
        candidates = (child for parent in levels[-1] for child in parent.children)
        matches = [
            other
            for other in candidates
            if other.label == node.label and _node_signature(other) == signature
        ]
        may_be_columns = not node.is_named or NUMBER_PLACEHOLDER in node.label
        is_list = (
            len(levels[-1]) > 1 or len(matches) >= LIST_LENGTH or not may_be_columns
        )
        levels.append(matches if is_list else [node])
    return levels


class ArticleExtractor:
    """Extracts the article from a page's nodes, given a lookup of its host's wrapper entries."""

    def __init__(
        self, nodes: list[Node], get_entry: Callable[[int], WrapperEntry | None]
    ):
        self._nodes = nodes
        self._page = nodes[0]
        self._place_at = get_entry
        self._terms: dict[Node, Term] = {}
        self._parts: dict[Node, Term] = {}
        # Containers on these paths are kept regardless of label or structure.
        self._body_paths: set[int] = set()
        self._template_count = 0.0
        self._readable = list(self._page.walk(lambda node: node.role != FURNITURE))
        self._repeats = self._count_repeats()
        self._varying = self._varying_prose()

    def article(self) -> list[str]:
        """Return the article's text blocks in document order."""
        body = self._body()
        lineage = body.lineage()
        levels = _get_ancestor_levels(body)
        self._body_paths = {node.path for node in lineage}
        depth = len(levels) - 1
        sizes = list(map(len, levels))
        while depth and (
            sizes[depth] > sizes[depth - 1] or self._goes_on(lineage[depth])
        ):
            depth -= 1
        depth = max(
            (i for i, node in enumerate(lineage) if node.tag == "article"),
            default=depth,
        )
        # Pages share this layout if they have all the containers on the path to the article.
        n_layout_pages = min(self._usual(node).count for node in lineage[: depth + 1])
        self._template_count = _TEMPLATE_RATIO * n_layout_pages
        blocks = self._content(levels[depth])
        if blocks and (title := self._title(lineage[depth], blocks[0].number)):
            lead = (
                block
                for block in self._lead(lineage[depth])
                if block.number > title.number
            )
            blocks[:0] = [
                title,
                *(block for block in lead if block.number < blocks[0].number),
            ]
        return [block.text for block in blocks]

    def _part(self, element: Node) -> Term:
        """Return the wrapper's fragment for an element, or build one from the element if missing."""
        if element not in self._parts:
            entry = self._place_at(element.path)
            self._parts[element] = entry.part if entry else build_template(element)
        return self._parts[element]

    def _usual(self, node: Node) -> Term:
        """Return a node's template term, matched by path if named, otherwise by sibling alignment."""
        if node.is_named or not node.parent:
            return self._part(node)
        if node not in self._terms:
            self._terms |= match_children(node.parent, self._part(node.parent))
        return self._terms[node]

    def _count_repeats(self) -> dict[Node, float]:
        """Count occurrences of each constant text, using 0 if it appears in too few articles."""
        repeats = {}
        for node in self._readable:
            term = self._usual(node)
            entry = node.text and self._place_at(node.path)
            if entry and node.checksum in entry.recurring:
                repeats[node] = math.inf
            elif term.constant == node.checksum and term.count > 1:
                count = term.count if len(term.witnesses) >= N_WITNESSES else 0
                repeats[node] = max(count, repeats.get(node.parent, 0))
            elif node.parent in repeats:
                repeats[node] = repeats[node.parent]
        return repeats

    def _varying_prose(self) -> dict[Node, float]:
        prose = defaultdict(float)
        for node in reversed(self._readable):
            if node.text:
                prose[node] = node.prose * (
                    _BOILERPLATE_WEIGHT if node in self._repeats else 1
                )
            prose[node.parent] += prose[node] * node.weight
        return prose

    def _is_template(self, block: Node) -> bool:
        return self._repeats.get(block, 0) >= max(self._template_count, 1)

    def _prose(self, node: Node) -> float:
        """Return the host's mean prose for a node, scaled by the variable fraction on this page."""
        term = self._usual(node)
        return (
            term.prose
            / term.count
            * (self._varying[node] / node.prose if node.prose else 1)
        )

    def _score(self, node: Node) -> float:
        is_article_like = node.tag == "article" or any(
            child.tag == "h1" for child in node.children
        )
        return self._prose(node) * (_ARTICLE_WEIGHT if is_article_like else 1)

    def _body(self) -> Node:
        """Return the container with the most variable prose, penalizing boilerplate-like labels."""
        candidates = [node for node in self._in_the_open() if node.is_box]
        best = max(candidates, key=self._score)
        main_nodes = [node for node in candidates if node.tag in MAIN_TAGS]
        main_ancestors = (
            node for node in reversed(best.lineage()) if node.tag in MAIN_TAGS
        )
        suspect_scores = dict(
            self._suspects_in(next(main_ancestors, (*main_nodes, self._page)[0]))
        )
        best_suspect = max(suspect_scores, key=suspect_scores.get, default=best)
        return (
            best_suspect
            if suspect_scores.get(best_suspect, 0) > self._prose(best)
            else best
        )

    def _suspects_in(self, scope: Node) -> Iterator[tuple[Node, float]]:
        """Yield (container, weighted prose) under suspect labels, if seen in enough articles."""
        priors = {}
        for node in scope.walk(lambda node: node.role <= SUSPECT and not node.text):
            if node.role == SUSPECT:
                label_prior = (
                    1 if _CONTAINER_LABEL_RE.search(node.label) else _SUSPECT_WEIGHT
                )
                priors[node] = min(label_prior, priors.get(node.parent, 1))
            elif node.parent in priors:
                priors[node] = priors[node.parent]
            if (
                node in priors
                and node.is_box
                and len(self._usual(node).witnesses) >= N_WITNESSES
            ):
                yield node, priors[node] * self._prose(node)

    def _goes_on(self, node: Node) -> bool:
        """Return whether a sibling with the same label has enough prose to continue the article."""
        min_score = _PART_RATIO * self._score(node)
        siblings = [
            other for other in node.parent.children if other.label == node.label
        ]
        return (
            node.label not in ("div", "td")
            and sum(self._score(n) > min_score for n in siblings) > 1
        )

    @cached_property
    def _has_plain_content(self) -> bool:
        plain_nodes = self._page.walk(_is_plain)
        return any(
            node.tag in MAIN_TAGS or (node.text and not _is_link(node))
            for node in plain_nodes
        )

    def _is_furniture(self, node: Node) -> bool:
        """Return whether a node is boilerplate. A label alone does not exclude the main content."""
        if node.role in (PLAIN, FURNITURE):
            return node.role == FURNITURE
        if (
            node.path in self._body_paths
            or "main" in node.landmarks
            or self._is_shell(node)
        ):
            return False
        if "h1" not in node.landmarks or node.tag == "header":
            return True
        return "article" not in node.landmarks and 2 * node.chars < self._page.chars

    def _is_shell(self, node: Node) -> bool:
        """Return whether a node wraps the article of a page that would otherwise have no text."""
        if self._has_plain_content or not _CONTAINER_LABEL_RE.search(node.label):
            return False
        root, *descendants = node.walk(_is_plain)
        return any(
            map(
                _is_prose_with_heading, [root] if node.tag == "article" else descendants
            )
        )

    def _in_the_open(self) -> Iterator[Node]:
        return self._page.walk(lambda node: not self._is_furniture(node))

    def _content(self, elements: Iterable[Node]) -> list[Node]:
        """Collect the article's text blocks from the given elements."""
        blocks = []
        stack = [child for element in elements for child in element.children][::-1]
        while stack:
            node = stack.pop()
            if node.text:
                if node.parent.tag in HEADING_TAGS or not (
                    _is_link(node) or self._is_menu_item(node)
                ):
                    blocks.append(node)
            elif not (self._is_furniture(node) or self._is_insert(node)):
                stack += reversed(node.children)
            elif node.role == SUSPECT and "head" in node.label:
                stack += reversed(list(self._headlines_in(node)))
        return self._without_template(blocks)

    def _is_menu_item(self, block: Node) -> bool:
        """Return whether a short block is usually a link on this host, like an active menu item."""
        return block.chars < _BYLINE_CHARS and _is_link(self._usual(block))

    def _headlines_in(self, header: Node) -> Iterator[Node]:
        def is_headline(node: Node) -> bool:
            return node.tag in HEADING_TAGS or bool(_PART_LABEL_RE.search(node.label))

        for node in filter(
            is_headline, header.walk(lambda node: not is_headline(node.parent))
        ):
            yield from node.children

    def _without_template(self, blocks: list[Node]) -> list[Node]:
        """Drop template text, except for subheadings that introduce a retained block."""
        retained, next_tag = [], None
        for block in reversed(blocks):
            tag = block.parent.tag
            is_empty_section = next_tag is None or (
                next_tag in HEADING_TAGS and next_tag <= tag
            )
            if not self._is_template(block) or (
                tag in _SUBHEADING_TAGS and not is_empty_section
            ):
                retained.append(block)
                next_tag = tag
            elif tag in HEADING_TAGS:
                next_tag = None
        return retained[::-1]

    def _is_insert(self, node: Node) -> bool:
        """Return whether a container in the article is structured like an ad or a user comment.

        Matches nested articles, and named containers that have a constant caption other than a
        section heading, hold only short text between paragraphs, or repeat with a byline.
        """
        if node.path in self._body_paths:
            return False
        if (
            node.tag not in ("div", "section")
            or not node.is_named
            or not node.first_text
        ):
            return node.tag == "article"
        first = node.first_text
        if self._is_template(first):
            return node.tag == "div" and first.parent.tag not in ("h2", "h3", "th")
        if _PART_LABEL_RE.search(node.label):
            return False
        node_term = self._part(node)
        parent_term = self._part(node.parent)
        if all(child.text for child in node.children):
            paragraphs = [
                term for term in parent_term.children if term.label in ("p", "p.named")
            ]
            return node_term.chars < _ASIDE_RATIO * sum(
                term.prose for term in paragraphs
            )
        has_heading = first.parent.tag in HEADING_TAGS or first.parent.tag in (
            "caption",
            "td",
            "th",
        )
        has_byline = node_term.first_chars < min(
            node_term.chars, _BYLINE_CHARS * node_term.count
        )
        return node_term.count > parent_term.count and has_byline and not has_heading

    def _lead(self, region: Node) -> list[Node]:
        """Return the article body's sibling paragraphs if their parent also contains the title."""
        parent = region.parent
        if parent in (None, self._page) or region.tag in MAIN_TAGS:
            return []
        has_title = any(child.tag == "h1" for child in parent.children)
        paragraphs = [
            child for child in parent.children if child.tag == "p" and _is_plain(child)
        ]
        return self._content(paragraphs) if has_title else []

    def _title(self, region: Node, body_start: int) -> Node | None:
        """Find the last title before an article with no h1, skipping constant ones in boilerplate."""
        if "h1" in region.landmarks:
            return None
        content_nodes = set(self._in_the_open())
        siblings = (region.parent or region).children
        titles = [node for node in self._nodes[:body_start] if node.tag == "h1"]
        titles += [node for node in siblings if _TITLE_LABEL_RE.fullmatch(node.label)]
        for title in sorted(titles, key=lambda node: -node.number):
            if title in content_nodes or self._usual(title).constant is None:
                if blocks := [
                    block
                    for block in self._content([title])
                    if block.number < body_start
                ]:
                    return blocks[-1]
        return None

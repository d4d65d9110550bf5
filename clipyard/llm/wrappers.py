"""Wrapper induction: union-free regular expressions over the tokens of pages sharing a template.

Wrappers are inferred by alignment (Crescenzi, Mecca and Merialdo, 2001). Each page starts as a
wrapper that matches only itself. Aligning two wrappers yields one that matches whatever either did:

- constant text that differs between them becomes a *slot*;
- extra occurrences of the same kind of element become a *repeated* group;
- anything else present on only one side becomes *optional*.

Since wrappers merge with each other, results from different tasks can be tree-reduced.

Two elements align only if they have the same path of names from the root. A wrapper is therefore
stored in *parts*, one per path, each holding the expression for the children of the elements at
that path. A named child appears by its tag only, since it has its own part. This keeps a part's
alphabet fixed and its length bounded, regardless of how many pages and names a host has.
"""

import json
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, fields
from difflib import SequenceMatcher
from itertools import chain
from operator import attrgetter

from clipyard.llm.page_tree import TEXT_LABEL, Node

# Minimum number of distinct articles that must share a text for it to count as template text.
N_WITNESSES = 3

# Minimum number of matching unnamed elements that form a list. Two could just be layout columns.
LIST_LENGTH = 3

# Maximum same-name terms in a part to treat as layout. Any more collapse into one repeated group.
_MOST_ALIKE = 8

_name = attrgetter("label", "role")
_shape_key = attrgetter("label", "role", "lead")
_content = attrgetter("label", "role", "lead", "constant")


@dataclass(eq=False, slots=True)
class Term:
    """An element or text node in an expression, with totals over all nodes seen at its position."""

    label: str
    role: int
    # For an unnamed box, the tag of its first child.
    lead: str | None
    chars: int
    linked_chars: int
    first_chars: int
    prose: float
    # The text checksum, if the text has never varied, and a sample of the articles it appeared in.
    constant: int | None
    witnesses: Sequence[int]
    count: int = 1
    optional: bool = False
    repeated: bool = False
    # Whether this term is in the same repeated group as the previous term.
    joined: bool = False
    # Only the root term of a part has children.
    children: Sequence["Term"] = ()

    @classmethod
    def of(cls, node: Node, witnesses: Sequence[int] = ()) -> "Term":
        label, lead = node.tag, None
        if node.is_named:
            label += ".named"
        elif node.is_box:
            lead = node.children[0].tag if node.children else ""
        first_chars = node.first_text.chars if node.first_text else 0
        text_stats = node.chars, node.linked_chars, first_chars, node.prose
        return cls(label, node.role, lead, *text_stats, node.checksum, witnesses)

    def absorb(self, other: "Term") -> None:
        """Merge another term's statistics and flags into this one."""
        self.count += other.count
        self.chars += other.chars
        self.linked_chars += other.linked_chars
        self.first_chars += other.first_chars
        self.prose += other.prose
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.constant != other.constant:
            self.constant = None
        if len(self.witnesses) < N_WITNESSES and self.witnesses != other.witnesses:
            self.witnesses = sorted({*self.witnesses, *other.witnesses})[:N_WITNESSES]

    def to_json(self) -> str:
        return json.dumps(
            self, default=attrgetter(*(field.name for field in fields(self)))
        )

    @classmethod
    def from_json(cls, text: str) -> "Term":
        *field_values, children = json.loads(text)
        return cls(*field_values, [cls(*child) for child in children])

    def expression(self) -> str:
        """Render this part as a regex over ``<tag>``, ``<tag.named>`` and ``#text``."""
        groups: list[list[Term]] = []
        for term in self.children:
            if not (term.joined and groups):
                groups.append([])
            groups[-1].append(term)

        def format_term(term: Term) -> str:
            return TEXT_LABEL if term.label == TEXT_LABEL else f"<{term.label}>"

        def format_group(group: list[Term]) -> str:
            if len(group) > 1:
                return "(" + "".join(f"({format_term(term)})?" for term in group) + ")+"
            (term,) = group
            quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
            return (
                f"({format_term(term)}){quantifier}"
                if quantifier
                else format_term(term)
            )

        return "".join(map(format_group, groups))


def build_template(element: Node, witnesses: Sequence[int] = ()) -> Term:
    """Build the wrapper part for a single element, collapsing its repeated children."""
    part = Term.of(element, witnesses)
    part.children, _ = _fold_children(element, witnesses)
    return part


def generalize_template(part: Term, other: Term) -> None:
    """Generalize ``part`` in place to also match ``other``, whose terms it may reuse and mutate."""
    part.absorb(other)
    if len(part.children) == len(other.children) == 1:
        (left,), (right,) = part.children, other.children
        if _name(left) == _name(right):
            left.absorb(right)
            return
    merged: list[Term] = []
    # Index in the merged list of each side's most recent term.
    last_indices = [0, 0]
    for left, right in align_terms(part.children, other.children):
        term = left or right
        joined = (left and left.joined, right and right.joined)
        if left and right:
            left.absorb(right)
            merged.append(left)
        elif merged and _shape_key(merged[-1]) == _shape_key(term):
            merged[-1].absorb(term)
            merged[-1].repeated = True
        else:
            term.optional = True
            merged.append(term)
        for side, side_term in enumerate((left, right)):
            if joined[side]:
                _group_terms(merged[last_indices[side] :])
            if side_term:
                last_indices[side] = len(merged) - 1
    if len(merged) > _MOST_ALIKE:
        merged, _ = _fold_repeats(merged, _name, lambda _: _MOST_ALIKE + 1)
    part.children = merged


def match_children(element: Node, part: Term) -> dict[Node, Term]:
    """Map each child to its matching term in ``part``, falling back to the child's own term."""
    is_single_slot = [term.label for term in part.children] == [TEXT_LABEL]
    if is_single_slot and all(child.text for child in element.children):
        return dict.fromkeys(element.children, part.children[0])
    folded, child_terms = _fold_children(element)
    terms_by_shape = {_shape_key(term): term for term in reversed(part.children)}
    aligned = {
        right: left for left, right in align_terms(part.children, folded) if right
    }
    return {
        child: aligned[child_term]
        or terms_by_shape.get(_shape_key(child_term), child_term)
        for child, child_term in zip(element.children, child_terms)
    }


def align_terms(
    left: Sequence[Term],
    right: Sequence[Term],
    keys: Sequence[Callable[[Term], Hashable]] = (_content, _shape_key, _name),
) -> Iterable[tuple[Term | None, Term | None]]:
    """Align two term sequences, pairing unmatched terms with None.

    Terms are matched on the strictest key first, then the gaps on progressively looser keys.
    """
    if not (keys and left and right):
        return chain(((term, None) for term in left), ((None, term) for term in right))
    left_names = list(map(_name, left))
    right_names = list(map(_name, right))
    if left_names == right_names and len(set(left_names)) == len(left):
        return zip(left, right)
    # Terms whose name is unique on both sides can be matched by name alone.
    name_counts = Counter(left_names) | Counter(right_names)
    key_sequences = (
        [
            keys[0](term) if name_counts[_name(term)] > 1 else _name(term)
            for term in side
        ]
        for side in (left, right)
    )
    pairs = []
    for opcode, a, a_end, b, b_end in SequenceMatcher(
        None, *key_sequences
    ).get_opcodes():
        segments = left[a:a_end], right[b:b_end]
        pairs += (
            zip(*segments) if opcode == "equal" else align_terms(*segments, keys[1:])
        )
    return pairs


def _group_terms(terms: list[Term]) -> None:
    """Mark adjacent terms as one repeated group."""
    terms[0].repeated = True
    for term in terms[1:]:
        term.repeated = term.joined = True


def _fold_children(
    element: Node, witnesses: Sequence[int] = ()
) -> tuple[list[Term], list[Term]]:
    terms = [Term.of(child, witnesses) for child in element.children]
    if len(terms) < 2:
        return terms, terms
    return _fold_repeats(
        terms, _shape_key, lambda term: 2 if term.lead is None else LIST_LENGTH
    )


def _fold_repeats(
    terms: list[Term],
    key_func: Callable[[Term], Hashable],
    min_repeats: Callable[[Term], int],
) -> tuple[list[Term], list[Term]]:
    """Collapse the terms from a repeating key's first to last occurrence into a repeated group.

    Return the remaining terms and, for each input term, the term it was merged into.
    """
    keys = list(map(key_func, terms))
    key_counts = Counter(keys)
    first_indices = {}
    group_ends = {}
    folded = []
    merge_targets = []
    for key, term in zip(keys, terms):
        if key in first_indices and key_counts[key] >= min_repeats(term):
            folded[first_indices[key]].absorb(term)
            group_ends[first_indices[key]] = len(folded)
        else:
            first_indices[key] = len(folded)
            folded.append(term)
        merge_targets.append(folded[first_indices[key]])
    for start, end in group_ends.items():
        _group_terms(folded[start:end])
    return folded, merge_targets

"""Wrapper induction: learn union-free regular expressions over HTML tags by alignment (after Crescenzi et al., 2001).

Tags nest, so an expression is stored as a tree. The initial wrapper is a page's own token stream. Aligning another
stream with it resolves each mismatch: differing text becomes a slot, tags present on only one side become optional, and
consecutive repeats of a sequence become a repeated group. Slots also track statistics on the texts they matched.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

TEXT, ANY_CLASS = "#text", ".*"

# An element with more children than this has no fixed layout, and is generalised to accept them in any order.
MAX_SIBLINGS = 96

# Without a class, two elements with one of these tags are similar only if their subtrees are.
GENERIC_LABELS = frozenset({"div", "section", "table", "tr", "td"})


@dataclass
class Part:
    """A node in the wrapper tree: either an element with child ``parts``, or a text slot.

    ``loops`` holds the ``[start, stop)`` ranges of children that repeat as a group. ``pages`` counts the pages that
    contain this node. For a slot, ``fills``, ``chars`` and ``linked`` count its text blocks, characters and link
    characters, and ``content`` is a checksum of its text as long as that is identical on all pages. ``blocks`` holds
    the indices of a page's text blocks in the slot, and is not serialised.
    """

    label: str
    role: str = ""
    parts: list["Part"] = field(default_factory=list)
    loops: list[tuple[int, int]] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    fills: int = 0
    chars: int = 0
    linked: int = 0
    content: int | None = None
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Part"]:
        """Yield this node and all its descendants in document order."""
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += reversed(part.parts)

    def expression(self) -> str:
        """Render the wrapper as a string such as ``<ul>(<li>#text</li>)+</ul>``. Constant text appears as ``#fixed``."""
        if self.label == TEXT:
            pattern = "#fixed" if self.pages > 1 and self.content is not None else TEXT
        else:
            children = [part.expression() for part in self.parts]
            for start, stop in self.loops:
                children[start], children[stop - 1] = (
                    f"({children[start]}",
                    f"{children[stop - 1]})+",
                )
            pattern = f"<{self.label}{self.role and ' '}{self.role}>{''.join(children)}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({pattern}){quantifier}" if quantifier else pattern

    def to_json(self) -> str:
        def serialise(part: Part) -> list:
            stats = [
                part.optional,
                part.repeated,
                part.pages,
                part.fills,
                part.chars,
                part.linked,
                part.content,
            ]
            return [
                part.label,
                part.role,
                [serialise(child) for child in part.parts],
                part.loops,
                *stats,
            ]

        return json.dumps(serialise(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, json_str: str) -> "Part":
        def deserialise(
            label: str, role: str, parts: list, loops: list, *stats
        ) -> Part:
            return cls(
                label,
                role,
                [deserialise(*child) for child in parts],
                [tuple(loop) for loop in loops],
                *stats,
            )

        return deserialise(*json.loads(json_str))


def collapse_repeats(element: Part) -> None:
    """Collapse each consecutively repeated sequence of the element's children into one repeated group."""
    collapsed: list[Part] = []
    for part in element.parts:
        if collapsed and _is_similar(collapsed[-1], part):
            generalise(collapsed[-1], part).repeated = True
        else:
            collapsed.append(part)
    element.parts = parts = []
    # A repeated group can only end at a label bigram that has been seen before.
    ends_by_bigram = defaultdict(set)
    for part in collapsed:
        parts.append(part)
        previous_ends = ends_by_bigram[
            parts[-2].label if len(parts) > 1 else None, part.label
        ]
        widths = sorted(
            len(parts) - end
            for end in previous_ends
            if len(parts) <= 2 * end <= 2 * len(parts) - 4
        )
        previous_ends.add(len(parts))
        for width in widths:
            if all(
                _is_similar(parts[index - width], parts[index])
                for index in range(-width, 0)
            ):
                for first, second in zip(
                    parts[-2 * width : -width], parts[-width:], strict=True
                ):
                    generalise(first, second)
                del parts[-width:]
                valid_loops = [loop for loop in element.loops if loop[1] <= len(parts)]
                element.loops = _merge_intervals(
                    [*valid_loops, (len(parts) - width, len(parts))]
                )
                break


def generalise(wrapper: Part, sample: Part) -> Part:
    """Generalise ``wrapper`` in place so that it also matches ``sample``, taking ownership of the sample's nodes."""
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.pages += sample.pages
    if wrapper.label != sample.label:
        wrapper.label = wrapper.tag + ANY_CLASS
    if wrapper.label == TEXT:
        wrapper.fills += sample.fills
        wrapper.chars += sample.chars
        wrapper.linked += sample.linked
        wrapper.blocks += sample.blocks
        if wrapper.content != sample.content:
            wrapper.content = None
        return wrapper

    parts = []
    wrapper_indices = []
    sample_indices = []
    for wrapper_part, sample_part in align(wrapper.parts, sample.parts):
        if wrapper_part:
            wrapper_indices.append(len(parts))
        if sample_part:
            sample_indices.append(len(parts))
        parts.append(
            generalise(wrapper_part, sample_part)
            if wrapper_part and sample_part
            else wrapper_part or sample_part
        )
        parts[-1].optional |= not (wrapper_part and sample_part)
    sides = (wrapper_indices, wrapper.loops), (sample_indices, sample.loops)
    wrapper.loops = _merge_intervals(
        [
            (indices[start], indices[stop - 1] + 1)
            for indices, loops in sides
            for start, stop in loops
        ]
    )
    wrapper.parts = parts
    return wrapper


def align(left: list[Part], right: list[Part]) -> list[tuple[Part | None, Part | None]]:
    """Align two sequences in order, maximising total similarity. Unmatched nodes are paired with None."""
    keys = [[(part.label, part.role) for part in side] for side in (left, right)]
    if keys[0] == keys[1]:
        return list(zip(left, right, strict=True))
    if min(len(left), len(right)) > MAX_SIBLINGS:
        return _align_by_matching_blocks(left, right, SequenceMatcher(None, *keys))
    left_paths = [_collect_paths(part) for part in left]
    right_paths = [_collect_paths(part) for part in right]
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            gain = (fit := label_fit(left[i], right[j])) and fit * (
                1 + 2 * _jaccard_similarity(left_paths[i], right_paths[j])
            )
            scores[i][j] = max(
                scores[i + 1][j], scores[i][j + 1], scores[i + 1][j + 1] + gain
            )
    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        skip_left = i < len(left) and scores[i][j] == scores[i + 1][j]
        skip_right = (
            not skip_left and j < len(right) and scores[i][j] == scores[i][j + 1]
        )
        pairs.append((None if skip_right else left[i], None if skip_left else right[j]))
        i, j = i + (not skip_right), j + (not skip_left)
    return pairs


def _align_by_matching_blocks(
    left: list[Part], right: list[Part], matcher: SequenceMatcher
) -> list[tuple[Part | None, Part | None]]:
    """Align on the longest matching blocks. Only used for two very wide elements within the same page."""
    pairs = []
    for opcode, i, left_end, j, right_end in matcher.get_opcodes():
        if opcode == "equal":
            pairs += zip(left[i:left_end], right[j:right_end], strict=True)
        else:
            pairs += [
                *((part, None) for part in left[i:left_end]),
                *((None, part) for part in right[j:right_end]),
            ]
    return pairs


def collapse_wide_elements(wrapper: Part) -> Part:
    """Collapse each element with more than ``MAX_SIBLINGS`` children into one repeated group of optional children.

    The group has one child per frequent label, plus one wildcard-class child per tag. This keeps elements from growing
    with the number of pages on the host, while the wrapper still matches every page.
    """
    for element in wrapper.walk():
        if len(element.parts) > MAX_SIBLINGS:
            label_counts, merged = Counter(), {}
            for part in element.parts:
                label_counts[part.label] += part.pages
            frequent_labels = {
                TEXT,
                *(
                    label
                    for label, count in label_counts.most_common(MAX_SIBLINGS // 3)
                    if count > 1
                ),
            }
            for part in element.parts:
                part.label, part.optional = (
                    part.label
                    if part.label in frequent_labels
                    else part.tag + ANY_CLASS
                ), True
                key = part.label, part.role
                merged[key] = generalise(merged[key], part) if key in merged else part
            element.parts, element.loops = list(merged.values()), [(0, len(merged))]
    return wrapper


def label_fit(first: Part, second: Part) -> float:
    """Return 1 if labels and roles are equal, 0.25 if they match only through a wildcard class, and 0 otherwise."""
    if first.role != second.role:
        return 0
    if first.label == second.label:
        return 1
    return 0.25 * (first.tag == second.tag and ANY_CLASS in first.label + second.label)


def _is_similar(first: Part, second: Part) -> bool:
    if first.label != second.label or first.role != second.role:
        return False
    return (
        first.label not in GENERIC_LABELS
        or _jaccard_similarity(_collect_paths(first), _collect_paths(second)) > 0.7
    )


def _collect_paths(element: Part) -> set[tuple[str, str, str]]:
    return {
        (part.label, child.label, child.role)
        for part in element.walk()
        for child in part.parts
    }


def _jaccard_similarity(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first or second else 1


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(intervals):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged

"""Longest common prefix (LCP) interval tree over sorted suffixes.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Sentinel for the byte before a suffix that cannot be extended to the left. Never counts as a match, even with itself.
DIVERSE = -1


class Suffix(NamedTuple):
    text: bytes
    left: int
    doc_id: int
    name: bytes


@dataclass(slots=True)
class LcpInterval:
    """The range ``[begin, end)`` of all suffixes that share a given prefix of ``length`` bytes."""

    length: int
    begin: int
    end: int
    left: int
    first_doc: int
    last_doc: int

    def adopt(self, child: LcpInterval) -> None:
        self.end = child.end
        self.left = self.left if self.left == child.left else DIVERSE
        self.first_doc, self.last_doc = min(self.first_doc, child.first_doc), max(
            self.last_doc, child.last_doc
        )


def common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def iter_subtrees(
    suffixes: Iterable[Suffix], min_length: int
) -> Iterator[tuple[list[Suffix], list[int]]]:
    """Split sorted suffixes into groups wherever the LCP of adjacent suffixes is below ``min_length`` bytes.

    Each group is yielded with its LCP array: the LCP length of each suffix and the next, and 0 for the last.
    """
    group, lcp_array = [], []
    for suffix in suffixes:
        lcp = common_prefix_length(group[-1].text, suffix.text) if group else 0
        if lcp >= min_length:
            lcp_array.append(lcp)
        elif group:
            yield group, [*lcp_array, 0]
            group, lcp_array = [], []
        group.append(suffix)
    if group:
        yield group, [*lcp_array, 0]


def iter_maximal_intervals(
    suffixes: Sequence[Suffix], lcp_array: Sequence[int]
) -> Iterator[LcpInterval]:
    """Yield the maximal repeats that span multiple documents, each before any repeat that is a prefix of it.

    Intervals are traversed bottom-up in a single pass with a stack. An interval's string is always right-maximal
    (extending it would lose an occurrence); it is maximal if the bytes preceding its occurrences also differ.
    """
    stack: list[LcpInterval] = []
    for index, (suffix, next_lcp) in enumerate(zip(suffixes, lcp_array)):
        child = LcpInterval(
            len(suffix.text),
            index,
            index + 1,
            suffix.left,
            suffix.doc_id,
            suffix.doc_id,
        )
        while stack and stack[-1].length > next_lcp:
            stack[-1].adopt(child)
            child = stack.pop()
            if child.left == DIVERSE and child.first_doc < child.last_doc:
                yield child
        if stack and stack[-1].length == next_lcp:
            stack[-1].adopt(child)
        else:
            stack.append(
                LcpInterval(
                    next_lcp,
                    child.begin,
                    child.end,
                    child.left,
                    child.first_doc,
                    child.last_doc,
                )
            )

"""A table of sentence pieces in a double-array trie, matched with numpy.

Pieces mark a space as ``▁``.  No piece holds a ``▁`` behind another character
or a line break, so a text may be cut before its spaces and around line breaks
and each segment handled once, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = "▁"
SEGMENT = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def segments(text: str) -> list[str]:
    """The text behind a leading space, in the segments it is encoded by."""
    return SEGMENT.findall(SPACE + text.replace(" ", SPACE)) if text else []


def blocks(texts: list[str], size: int = 4_000_000) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``size`` characters, so that the
    memory needed follows the longest text and not the number of rows."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def column_blocks(texts: pa.StringArray, size: int = 1_000_000) -> Iterator[pa.StringArray]:
    """The column in order, in slices of about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        held = ends[start - 1] if start else 0
        end = min(int(np.searchsorted(ends, held + size)) + 1, len(texts))
        yield texts.slice(start, end - start)
        start = end


def joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """``parts`` as one column of the type ``kind``, also without any."""
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


#: a byte that UTF-8 has no use for
CUT = b"\xff"


def column_segments(texts: pa.StringArray) -> pa.ListArray:
    """What :func:`segments` finds in each text, as bytes with plain spaces, and
    some empty segments between."""
    plain = pc.replace_substring(pc.fill_null(texts, "").cast(pa.binary()), SPACE.encode(), b" ")
    plain = pc.if_else(pc.equal(pc.binary_length(plain), 0), b"", pc.binary_join_element_wise(b" ", plain, b""))
    cut = pc.replace_substring(pc.replace_substring(plain, b"\n", CUT + b"\n" + CUT), b" ", CUT + b" ")
    # several spaces stay together
    while pc.any(pc.match_substring(cut, b" " + CUT + b" ")).as_py():
        cut = pc.replace_substring(cut, b" " + CUT + b" ", b"  ")
    return pc.split_pattern(cut, CUT)


#: bytes of the UTF-8 character that starts with a byte; 0 inside a character
CHARACTER = np.zeros(256, np.int64)
CHARACTER[:0x80], CHARACTER[0xC0:0xE0], CHARACTER[0xE0:0xF0], CHARACTER[0xF0:] = 1, 2, 3, 4


class PieceTrie:
    """Double-array trie over the UTF-8 bytes of the pieces.

    The child of node ``s`` by byte ``c`` is ``base[s] + c`` if ``check`` there
    is ``s``; ``piece`` holds the index of the piece that ends in a node, or -1.
    """

    def __init__(self, pieces: list[str]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for index, piece in enumerate(pieces):
            node = 0
            for byte in piece.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = index
        size = 3 * len(children) + 512
        self.base, self.check, self.piece = (np.full(size, -1, np.int32) for _ in range(3))
        taken = bytearray(size)
        taken[0] = 1
        slot_of = [0] * len(children)
        bases: dict[int, int] = {}
        tail = gap = 1
        # nodes with several children are laid end to end, as closely as they
        # fit; those with a single child then fill the gaps
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            codes = sorted(children[node])
            if not codes:
                break
            if len(codes) == 1:
                gap = taken.find(0, gap)
                at = max(gap, codes[0])
                at = taken.find(0, at)
            else:
                at = max(tail, codes[0])
            while any(taken[at - codes[0] + c] for c in codes):
                at = taken.find(0, at + 1)
            if len(codes) > 1:
                tail = max(tail, at - 32)
            bases[node] = at - codes[0]
            for c in codes:
                taken[at - codes[0] + c] = 1
                slot_of[children[node][c]] = at - codes[0] + c
        for node, slot in enumerate(slot_of):
            self.piece[slot] = ends[node]
            if node in bases:
                self.base[slot] = bases[node]
                self.check[[slot_of[c] for c in children[node].values()]] = slot
        self.longest = max(map(len, (p.encode() for p in pieces)), default=0)

    def matches(self, text: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (start, length, piece) that begins at one of ``starts`` in the
        bytes ``text`` and ends by the start's entry in ``ends``."""
        found = []
        at, end, node = starts, ends, np.zeros(len(starts), np.int32)
        for length in range(1, self.longest + 1):
            more = at + length <= end
            at, end, node = at[more], end[more], node[more]
            child = self.base[node] + text[at + (length - 1)]
            inside = (self.base[node] >= 0) & (self.check[child] == node)
            at, end, node = at[inside], end[inside], child[inside]
            if not len(at):
                break
            hit = self.piece[node] >= 0
            found.append((at[hit], np.full(int(hit.sum()), length), self.piece[node[hit]]))
        return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))


class Segments:
    """The bytes of distinct segments, each followed by room for its last
    prefix, and the pieces found in them, ordered by distance from the
    segment's start, so that one numpy step handles one distance in all
    segments."""

    def __init__(self, trie: PieceTrie, distinct: list[str]):
        raw = [s.encode() for s in distinct]
        self.size = np.fromiter(map(len, raw), np.int64, len(raw))
        self.first = np.concatenate([[0], np.cumsum(self.size + 1)[:-1]]).astype(np.int64)
        self.text = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
        self.last = self.first + self.size
        # bytes from the segment's start, and to its end
        within = np.arange(len(self.text), dtype=np.int32) - np.repeat(self.first.astype(np.int32), self.size + 1)
        last = np.repeat(self.last.astype(np.int32), self.size + 1)
        inside = np.ones(len(self.text), bool)
        inside[self.last] = False
        starts = np.flatnonzero((CHARACTER[self.text] > 0) & inside)
        at, length, piece = trie.matches(self.text, last[starts], starts)
        alone = np.ones(len(self.text), bool)
        alone[at[length == CHARACTER[self.text[at]]]] = False
        # a character that is no piece is spelled in bytes: piece -1
        lost = starts[alone[starts]]
        at = np.concatenate([at, lost])
        length = np.concatenate([length, CHARACTER[self.text[lost]]])
        piece = np.concatenate([piece, np.full(len(lost), -1)])
        steps = within[at]
        if len(steps) and steps.max() < 1 << 16:
            steps = steps.astype(np.uint16)  # sorted by radix
        order = np.argsort(steps, kind="stable")
        self.at, self.length, self.piece, steps = at[order], length[order], piece[order], steps[order].astype(np.int64)
        self.bounds = np.flatnonzero(np.diff(steps, prepend=-1, append=-1)) if len(steps) else np.zeros(0, np.int64)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(start, end, piece) of the pieces by ascending distance; within one
        step no two pieces end at the same place."""
        for a, b in zip(self.bounds[:-1], self.bounds[1:]):
            yield self.at[a:b], self.at[a:b] + self.length[a:b], self.piece[a:b]

"""Packing documents into training sequences by harmonic length classes.

Whole sequences are cut from a document first.  What is left, at most a sequence
long, belongs to class k if k pieces like it fit into a sequence, but not k + 1.
A sequence takes exactly k pieces of class k, so a worker fills its sequences
without looking for room and without the other workers.  The gap that stays
behind them is filled from the beginning of the next document.  Documents are thus
cut for a gap only, about once for each sequence, and no sequence needs padding.

At the end of a worker's documents some sequences are not full.  Their pieces are
joined into full ones, and the last into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.byte_bpe import encoder, tokenizer_folder

END_ID = 1
#: bytes per id
WIDTH = 4
BATCH_BYTES = 16_000_000


class Piece(NamedTuple):
    """``length`` tokens of a document from ``start`` on."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens and the rest."""
        at = length * WIDTH
        return self._replace(length=length, ids=self.ids[:at]), self._replace(
            start=self.start + length, length=self.length - length, ids=self.ids[at:]
        )


def joined(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of ``pieces`` one after another, cut where a sequence is full;
    what is left at the end fills sequences of falling powers of two."""
    pieces = list(pieces)[::-1]
    whole, rest = divmod(sum(p.length for p in pieces), capacity)
    for size in [capacity] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]:
        sequence = []
        while size:
            piece = pieces.pop()
            if piece.length > size:
                piece, behind = piece.cut(size)
                pieces.append(behind)
            sequence.append(piece)
            size -= piece.length
        yield sequence


def filled(documents: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """The sequences of one worker's ``documents``.  At most one sequence of each
    class is held, and one that has a gap."""
    open_ones: dict[int, list[Piece]] = defaultdict(list)
    with_gap: list[Piece] = []
    gap = 0
    for document in documents:
        rest = document
        if gap:
            piece, rest = rest.cut(min(gap, rest.length))
            with_gap.append(piece)
            gap -= piece.length
            if not gap:
                yield with_gap
                with_gap = []
        if rest.length >= capacity:
            # cut by position: a long document is not copied for each sequence
            first, end = rest.start - document.start, document.length
            last = end - (end - first) % capacity
            for at in range(first, last, capacity):
                ids = document.ids[at * WIDTH : (at + capacity) * WIDTH]
                yield [document._replace(start=document.start + at, length=capacity, ids=ids)]
            rest = document._replace(start=document.start + last, length=end - last, ids=document.ids[last * WIDTH :])
        if rest.length:
            k = capacity // rest.length
            open_ones[k].append(rest)
            if len(open_ones[k]) == k:
                sequence = open_ones.pop(k)
                gap = capacity - sum(p.length for p in sequence)
                if gap:
                    with_gap = sequence
                else:
                    yield sequence
    yield from joined([*with_gap, *(p for k in sorted(open_ones) for p in open_ones[k])], capacity)


def packed(docs: DataFrame, capacity: int = 2048, folder: str | None = None) -> DataFrame:
    """All of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens.

    One row per piece: doc_id, ``start`` and ``length`` in the document's
    tokens, doc_tokens, ``ids`` (little-endian unsigned 32-bit), sequence_id
    and ``offset`` in the sequence.  A sequence_id holds the worker's number in
    the bits from 33 on and counts the worker's sequences below.  Each document
    ends with id 1; null and empty text is that id alone.  Repeated rows are packed
    as often as they occur; other columns are not read; no documents, no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    folder = tokenizer_folder(folder)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, first = encoder(folder), TaskContext.get().partitionId() << 33
        end = END_ID.to_bytes(WIDTH, "little")

        def documents() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                    ids = bpe.encode(text) + end
                    yield Piece(doc_id, 0, len(ids) // WIDTH, len(ids) // WIDTH, ids)

        columns = [*Piece._fields, "sequence_id", "offset"]
        rows, held = [], 0
        for number, sequence in enumerate(filled(documents(), capacity), first):
            offset = 0
            for piece in sequence:
                rows.append((*piece, number, offset))
                offset += piece.length
            held += offset * WIDTH
            if held > BATCH_BYTES:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)

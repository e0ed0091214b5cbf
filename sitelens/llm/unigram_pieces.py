"""Unigram encoding and decoding of sentence pieces.

Every text has many spellings in pieces; the encoding is the one whose pieces
have the greatest sum of log scores, found by the Viterbi algorithm over a
double-array trie of the pieces.  A character without a piece is spelled in its
UTF-8 bytes.  Decoding joins the pieces, reads bytes as UTF-8, turns the marker
``▁`` back into a space and drops the one put before the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.pieces import SPACE, PieceTrie, Segments, column_blocks, column_segments, joined

#: how much worse than the worst piece a character spelled in bytes scores
UNKNOWN_PENALTY = 10.0
#: how many segments, and ids of segments, are remembered between texts
REMEMBERED, REMEMBERED_IDS = 400_000, 4_000_000
#: texts decoded at a time
ROWS_DECODED = 500


class UnigramPieces:
    """Encoder and decoder over (piece, log score, id), with the ids of the 256
    byte pieces in order."""

    def __init__(self, pieces: list[tuple[str, float, int]], byte_ids: list[int]):
        self.trie = PieceTrie([p for p, _, _ in pieces])
        self.scores = np.array([s for _, s, _ in pieces], np.float32)
        self.ids = np.array([i for _, _, i in pieces], np.int32)
        self.byte_ids = np.array(byte_ids, np.int32)
        spelling = {i: p.encode() for p, _, i in pieces} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.spelling = pa.array(map(spelling.get, range(max(spelling) + 1)), pa.binary())
        self._forget()
        self.latest: tuple[pa.StringArray, pa.ListArray] | None = None

    def _forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.spelled, self.counts, self.first = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _remember(self, distinct: list[bytes]) -> None:
        """Encodes the segments that are not known yet."""
        if len(self.place) > REMEMBERED or len(self.spelled) > REMEMBERED_IDS:
            self._forget()
        new = [s for s in distinct if s not in self.place]
        if new:
            ids, counts = self.best([s.decode().replace(" ", SPACE) for s in new])
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.spelled, self.counts = np.concatenate([self.spelled, ids]), np.concatenate([self.counts, counts])
            self.first = np.cumsum(self.counts) - self.counts

    def best(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the best spelling of all segments, one after another, and
        the number of ids of each segment."""
        seg = Segments(self.trie, distinct)
        scores = np.append(self.scores, self.scores.min(initial=0) - np.float32(UNKNOWN_PENALTY))
        best = np.full(len(seg.text), -np.inf, np.float32)
        best[seg.first] = 0
        size = np.zeros(len(seg.text), np.int64)
        last = np.zeros(len(seg.text), np.int64)
        for start, end, piece in seg.steps():
            score = best[start] + scores[piece]
            better = score > best[end]
            end = end[better]
            best[end], last[end], size[end] = score[better], piece[better], end - start[better]
        # walk back from the end of all segments at once, marking where pieces end
        used = np.zeros(len(seg.text), bool)
        at = seg.last
        while len(at):
            at = at[size[at] > 0]
            used[at] = True
            at = at - size[at]
        return self._spelled(seg, used, last, size)

    def _spelled(self, seg: Segments, used: np.ndarray, last: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.flatnonzero(used)
        in_bytes = last[ends] < 0
        width = np.where(in_bytes, size[ends], 1)
        ids = np.repeat(np.where(in_bytes, 0, self.ids[last[ends]]), width)
        # a character in bytes: the ids of the bytes up to its end
        place = np.cumsum(width)
        behind = np.repeat(place, width) - np.arange(len(ids))
        spelled = np.repeat(in_bytes, width)
        ids[spelled] = self.byte_ids[seg.text[(np.repeat(ends, width) - behind)[spelled]]]
        total = np.concatenate([[0], place])
        # ends lie in (first, last] of their segment
        return ids, np.diff(total[np.searchsorted(ends, np.append(seg.first, len(seg.text)), side="right")])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids = self.encode_column(pa.array(texts, pa.string()))
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1]) if texts else []

    def encode_column(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of each text; none for null and empty text.

        Spark asks for the ids of a batch again for each column that another
        function makes of them, so the latest ones are kept.
        """
        if self.latest is None or not texts.equals(self.latest[0]):
            self.latest = None
            self.latest = texts, joined([self._encoded(block) for block in column_blocks(texts)], pa.list_(pa.int32()))
        return self.latest[1]

    def _encoded(self, texts: pa.StringArray) -> pa.ListArray:
        parts = column_segments(texts)
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._remember(distinct)
        used = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        n = self.counts[used]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = self.spelled[np.repeat(self.first[used] - ends[:-1], n) + np.arange(ends[-1])]
        offsets = parts.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]], pa.int32()), pa.array(ids))

    def decode_column(self, ids: pa.ListArray) -> pa.StringArray:
        """The text that each row's ids spell."""
        return joined([self._decoded(ids.slice(i, ROWS_DECODED)) for i in range(0, len(ids), ROWS_DECODED)], pa.string())

    def _decoded(self, ids: pa.ListArray) -> pa.StringArray:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        spelled = pa.ListArray.from_arrays(offsets, self.spelling.take(ids.flatten()))
        text = pc.binary_join(spelled, b"")
        try:
            text = text.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no UTF-8
            text = pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(pc.replace_substring(text, SPACE, " "), 1)


@lru_cache(maxsize=2)
def ranked_pieces(model_path: str) -> UnigramPieces:
    """The pieces of a SentencePiece model file.  The scores of a BPE model are
    ranks, not log scores; a piece of rank r then scores as the frequency that
    Zipf's law gives it, -log(r + 2)."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(m.get_piece_size())
    plain = [i for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
    ranks = np.argsort(np.argsort([-m.get_score(i) for i in plain], kind="stable"))
    scores = -np.log(ranks + 2.0)
    pieces = [(m.id_to_piece(i), s, i) for i, s in zip(plain, scores.tolist())]
    return UnigramPieces(pieces, [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with piece_ids, the best spelling of ``text``; empty for null
    and empty text."""

    @F.arrow_udf("array<int>")
    def ids(text: pa.Array) -> pa.Array:
        return ranked_pieces(model_path).encode_column(text)

    return docs.withColumn("piece_ids", ids("text"))


def decoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with decoded_text, the text that ``piece_ids`` spell.  A ``▁``
    in the original text comes back as a space."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return ranked_pieces(model_path).decode_column(ids)

    return docs.withColumn("decoded_text", text("piece_ids"))

"""Exact token counts of every prefix of a text, by dynamic programming.

In byte-pair encoding a token sequence is valid if each pair of neighbours is:
two tokens are valid neighbours if the encoding of their joined text is the two
of them.  Every prefix therefore has one valid last token, found among the
pieces that end there, and a prefix has one token more than the prefix before
its last token.  The counts of all prefixes of a text cost one pass, and then
answer how many tokens a cut text has, or how much of it fits a budget, without
encoding again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.pieces import SPACE, PieceTrie, Segments, blocks, segments

CACHE_BITS = 21
KNOWN_SEGMENTS = 1_000_000


class PrefixCounter:
    """Token counts of prefixes under one BPE model with byte fallback."""

    def __init__(self, model_path: str):
        import sentencepiece

        with open(model_path, "rb") as f:
            model = f.read()
        # the same model, with the normalizer_spec field add_dummy_prefix off
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a\x02\x18\x00")
        n = self.library.get_piece_size()
        plain = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        names = [self.library.id_to_piece(i) for i in plain]
        # a piece that its own text is not encoded as is never a token
        real = [ids == [i] for i, ids in zip(plain, self.library.encode(names))]
        self.names = [name for name, r in zip(names, real) if r]
        self.ids = [i for i, r in zip(plain, real) if r]
        self.trie = PieceTrie(self.names)
        self.keys = np.full(1 << CACHE_BITS, -1, np.int64)
        self.valid = np.zeros(1 << CACHE_BITS, bool)
        self.known: dict[str, int] = {}

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces is valid; pairs seen lately are kept."""
        keys = left * len(self.names) + right
        slots = (keys * 0x9E3779B97F4A7C1 & 0x7FFFFFFFFFFFFFFF) >> (63 - CACHE_BITS)
        missing = self.keys[slots] != keys
        out = self.valid[slots]
        if missing.any():
            new, back = np.unique(keys[missing], return_inverse=True)
            pairs = [divmod(k, len(self.names)) for k in new.tolist()]
            coded = self.library.encode([self.names[a] + self.names[b] for a, b in pairs])
            valid = np.fromiter((c == [self.ids[a], self.ids[b]] for c, (a, b) in zip(coded, pairs)), bool, len(pairs))
            out[missing] = valid[back]
            self.keys[slots[missing]] = keys[missing]
            # slots that two new pairs share keep the pair written last
            kept = self.keys[slots[missing]] == keys[missing]
            self.valid[slots[missing][kept]] = valid[back][kept]
        return out

    def prefixes(self, distinct: list[str]) -> tuple[np.ndarray, Segments]:
        """Tokens of each prefix of the segments, at the byte where it ends;
        -1 inside a character."""
        seg = Segments(self.trie, distinct)
        count = np.full(len(seg.text), -1, np.int64)
        last = np.full(len(seg.text), -1, np.int64)
        count[seg.first] = 0
        for start, end, piece in seg.steps():
            before = last[start]
            free = (before < 0) | (piece < 0)  # bytes never join anything
            fits = free.copy()
            fits[~free] = self.neighbours(before[~free], piece[~free])
            start, end, piece = start[fits], end[fits], piece[fits]
            count[end] = count[start] + np.where(piece < 0, end - start, 1)
            last[end] = piece
        return count, seg

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        out: list[int] = []
        for block in blocks(texts):
            parts = [segments(t) for t in block]
            if len(self.known) > KNOWN_SEGMENTS:
                self.known.clear()
            new = list({s for p in parts for s in p}.difference(self.known))
            if new:
                count, seg = self.prefixes(new)
                self.known.update(zip(new, count[seg.last].tolist()))
            out += [sum(map(self.known.__getitem__, p)) for p in parts]
        return out


@lru_cache(maxsize=2)
def counter(model_path: str) -> PrefixCounter:
    """One counter per Python worker; its tables are built once."""
    return PrefixCounter(model_path)


def prefix_tokens(texts: list[str], model_path: str) -> Iterator[np.ndarray]:
    """For each text, the tokens of its first 1, 2, ... characters."""
    for text in texts:
        parts = segments(text)
        if not parts:
            yield np.zeros(0, np.int64)
            continue
        distinct = list(dict.fromkeys(parts))
        count, seg = counter(model_path).prefixes(distinct)
        of = {}
        for k, part in enumerate(distinct):
            inner = count[seg.first[k] + 1 : seg.last[k] + 1]
            of[part] = inner[inner >= 0]
        before = np.cumsum([0, *[of[p][-1] for p in parts]])
        # the marker in front of the text is none of its characters
        yield np.concatenate([of[p] + b for p, b in zip(parts, before)])[1:]


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The file ``name`` in a folder of tokenizers, by default TOKENIZER_DIR;
    every executor reads it at this path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with n_tokens, the tokens of ``text`` without begin or end
    tokens; 0 for null.  An existing n_tokens is replaced."""

    @F.pandas_udf("long")
    def n_tokens(text: pd.Series) -> pd.Series:
        return pd.Series(counter(model_path).totals(text.fillna("").tolist()), dtype="int64")

    return docs.withColumn("n_tokens", n_tokens("text"))


def with_prefix_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with prefix_tokens: entry n - 1 is the token count of the first
    n characters.  Empty for null and empty text."""

    @F.pandas_udf("array<int>")
    def counts(text: pd.Series) -> pd.Series:
        return pd.Series([x.astype(np.int32) for x in prefix_tokens(text.fillna("").tolist(), model_path)], dtype=object)

    return docs.withColumn("prefix_tokens", counts("text"))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens.  A longer
    prefix can have fewer tokens, so all are considered."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(fits), F.lit(0))

"""Language identification by a bidirectional gated recurrent network on bytes.

The network reads windows of 64 bytes of the lower-cased text forwards and
backwards and gives every byte a probability for each language; a document's
probabilities are the mean over all of its bytes.  It is trained here with
numpy, by backpropagation through time, on a bounded random sample: one excerpt
each of about ``PER_LANGUAGE`` documents of every language.  All documents are
then read whole.
"""

from __future__ import annotations

import random
import string
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import drawn

WINDOW = 64
UNITS = 8
PER_LANGUAGE = 1500
EXCERPT = 256
STEPS, BATCH, RATE = 300, 96, 0.02
#: what text without letters is called
UNDETERMINED = "und"
#: the class of text in none of the learned languages
OTHER = "\0other"
BLOCK = 2048
#: first and last letter of scripts that text in other languages is made of; those
#: that the learned languages use are left out
SCRIPTS = ["αω", "ая", "את", "بي", "अह", "กฮ", "ぁん", "ァヴ", "一龥", "가힣", "აჰ", "աֆ"]


def windows(text: str) -> np.ndarray:
    """The bytes of a text in rows of 64, the last one filled up with zeros."""
    data = text.lower().encode("utf-8", "replace")
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Weights for two directions (first axis): ``inputs`` per byte and
    ``hidden`` per unit feed the update gate, the reset gate and the proposal,
    ``output`` joins both directions' units into a score per language."""

    languages: list[str]
    inputs: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        r = np.random.default_rng(seed)
        normal = lambda *shape: r.normal(0, 0.3, shape).astype(np.float32)
        n = len(languages)
        return cls(languages, normal(2, 256, 3 * UNITS), normal(2, UNITS, 3 * UNITS), normal(2, UNITS, n), np.zeros(n, np.float32))

    def run(self, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Probabilities by (position, window, language)."""
        # byte b of the second direction is row 256 + b of the joined weights
        both = np.stack([rows.T.astype(np.intp), rows.T[::-1].astype(np.intp) + 256], 1)
        # each gate's weights on their own, so that all arrays are contiguous
        thirds = [slice(k * UNITS, (k + 1) * UNITS) for k in range(3)]
        inputs = [np.ascontiguousarray(self.inputs.reshape(512, -1)[:, k]) for k in thirds]
        hidden = [np.ascontiguousarray(self.hidden[..., k]) for k in thirds]

        def gate(k: int, t: int, h: np.ndarray) -> np.ndarray:
            x = inputs[k].take(both[t], 0)
            x += h @ hidden[k]
            x *= 0.5
            np.tanh(x, out=x)
            x *= 0.5
            x += 0.5
            return x

        h = np.zeros((2, len(rows), UNITS), np.float32)
        states = np.empty((WINDOW, 2, len(rows), UNITS), np.float32)
        for t in range(WINDOW):
            update, reset = gate(0, t, h), gate(1, t, h)
            recurrent = h @ hidden[2]
            proposal = inputs[2].take(both[t], 0)
            proposal += reset * recurrent
            np.tanh(proposal, out=proposal)
            if keep is not None:
                keep.append((both[t], h, update, reset, proposal, recurrent))
            h = np.add(proposal, update * (h - proposal), out=states[t])
        scores = states[:, 0] @ self.output[0] + states[::-1, 1] @ self.output[1] + self.bias
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        if keep is not None:
            keep.append(states)
        return scores / scores.sum(-1, keepdims=True)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions that hold text."""
        keep: list = []
        error = self.run(rows, keep)
        states = keep.pop()
        error[:, np.arange(len(rows)), labels] -= 1
        real = (rows.T > 0)[..., None]
        error = (error * real / real.sum()).astype(np.float32)
        d_inputs, d_hidden = np.zeros_like(self.inputs), np.zeros_like(self.hidden)
        flat = error.reshape(-1, error.shape[-1])
        d_output = np.stack([s.reshape(-1, UNITS).T @ flat for s in (states[:, 0], states[::-1, 1])])
        into = np.stack([error @ self.output[0].T, (error @ self.output[1].T)[::-1]], 1)
        carried = np.zeros_like(states[0])
        for t in range(WINDOW - 1, -1, -1):
            data, before, update, reset, proposal, recurrent = keep[t]
            d = carried + into[t]
            d_proposal = d * (1 - update) * (1 - proposal**2)
            d_update = d * (before - proposal) * update * (1 - update)
            d_reset = d_proposal * recurrent * reset * (1 - reset)
            d_in = np.concatenate([d_update, d_reset, d_proposal], -1)
            d_from_hidden = np.concatenate([d_update, d_reset, d_proposal * reset], -1)
            d_hidden += before.transpose(0, 2, 1) @ d_from_hidden
            carried = d * update + d_from_hidden @ self.hidden.transpose(0, 2, 1)
            for side in (0, 1):
                np.add.at(d_inputs[side], data[side] - 256 * side, d_in[side])
        return [d_inputs, d_hidden, d_output, error.sum((0, 1))]

    def pooled(self, texts: list[str]) -> np.ndarray:
        """A row of language probabilities per text: the mean over its bytes."""
        parts = [windows(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        rows = np.concatenate(parts)
        sums = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(rows), BLOCK):
            block = rows[i : i + BLOCK]
            found = (self.run(block) * (block.T > 0)[..., None]).sum(0)
            np.add.at(sums, owner[i : i + BLOCK], found)
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def trained(excerpts: list[tuple[str, str]], seed: int = 0) -> ByteNetwork:
    """A network fitted to (text, language) pairs with Adam; each step draws
    windows of all languages alike."""
    languages = sorted({lang for _, lang in excerpts})
    net = ByteNetwork.fresh(languages, seed)
    by_language = [np.concatenate([windows(t) for t, lang in excerpts if lang == name and t]) for name in languages]
    r = np.random.default_rng(seed)
    weights = [net.inputs, net.hidden, net.output, net.bias]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        labels = r.integers(0, len(languages), BATCH)
        rows = np.stack([by_language[k][r.integers(len(by_language[k]))] for k in labels])
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(weights, net.gradients(rows, labels), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def training_excerpts(docs: DataFrame) -> list[tuple[str, str]]:
    """One random excerpt each of about ``PER_LANGUAGE`` documents (doc_id,
    text, lang) per language; rows without letters or language are left out."""
    random = F.xxhash64("doc_id", "text")
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = dict(usable.groupBy("lang").count().collect())
    if not rows:
        return []
    chosen = reduce(or_, [(F.col("lang") == name) & drawn(random, PER_LANGUAGE, n) for name, n in rows.items()])
    start = 1 + F.pmod(F.xxhash64(random), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int")
    excerpts = usable.where(chosen).select(F.substring("text", start, F.lit(EXCERPT)).alias("text"), "lang", random.alias("random"))
    # repeated rows are drawn together, so their number is bounded here
    found = excerpts.limit(2 * PER_LANGUAGE * len(rows)).collect()
    return [(x["text"], x["lang"]) for x in sorted(found, key=lambda x: (x["lang"], x["random"]))]


def with_language(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``docs`` with lang_pred and its ``score`` from 0 to 1, from ``text``
    alone.  Null text and text without letters are ``und`` with score 0; so is
    every text if there was nothing to train on (``net`` is None).  Existing
    columns of these names are replaced."""

    @F.pandas_udf("lang_pred string, score double")
    def language(text: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(text), UNDETERMINED, object), np.zeros(len(text))
        known = [i for i, t in enumerate(text) if net and t and any(map(str.isalpha, t))]
        for i in range(0, len(known), 256):
            rows = known[i : i + 256]
            found = net.pooled([text.iloc[k] for k in rows])
            names[rows] = np.array(net.languages, object)[found.argmax(1)]
            scores[rows] = found.max(1)
        return pd.DataFrame({"lang_pred": names, "score": np.minimum(scores, 1.0)})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*[F.col(f"`{c}`") for c in kept], language("text").alias("_found")).select(
        *[F.col(f"`{c}`") for c in kept], "_found.*"
    )


def other_excerpts(excerpts: list[tuple[str, str]], seed: int = 0) -> list[tuple[str, str]]:
    """Text in none of the languages of ``excerpts``, about as much as of one of
    them: their own words with the letters exchanged for others, random letters,
    and words in other scripts."""
    r = random.Random(seed)
    used = Counter(c for text, _ in excerpts for c in text.lower() if c.isalpha())
    common = [c for c, n in used.items() if n > sum(used.values()) / 10_000]
    scripts = [range(ord(a), ord(b) + 1) for a, b in SCRIPTS if not any(a <= c <= b for c in common)]

    def exchanged(text: str) -> str:
        letters = string.ascii_lowercase
        return text.lower().translate(dict(zip(map(ord, letters), r.sample(letters, len(letters)))))

    def random_words(alphabet) -> str:
        return " ".join("".join(map(chr, r.choices(alphabet, k=r.randint(2, 9)))) for _ in range(EXCERPT // 6))

    made = []
    for text, _ in r.sample(excerpts, min(len(excerpts), PER_LANGUAGE)):
        kinds = [lambda: exchanged(text), lambda: random_words(range(97, 123))]
        # half of the text is in Latin letters
        made.append(r.choice(kinds)() if not scripts or r.random() < 0.5 else random_words(r.choice(scripts)))
    return [(text, OTHER) for text in made]


def fitted(docs: DataFrame, with_other: bool = False) -> ByteNetwork | None:
    """A network trained on a sample of ``docs``, ``with_other`` with a class for
    text in none of their languages; None without usable rows."""
    excerpts = training_excerpts(docs)
    if not excerpts:
        return None
    return trained(excerpts + other_excerpts(excerpts) if with_other else excerpts)


def in_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text has no letters or is in none of the
    languages that the corpus names.  Without any named language nothing can be
    said, and all text with letters stays."""
    net = fitted(docs, with_other=True)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = docs.select(F.struct("*").alias("_row"), "text")
    named = with_language(keyed, net).where(~F.col("lang_pred").isin(UNDETERMINED, OTHER))
    return named.select("_row.*")

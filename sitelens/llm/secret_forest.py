"""Finding credentials in texts, with a random forest against false positives.

A candidate is the value behind a credential's name or an authorization scheme,
the password in an address, or any long run of characters that a key could consist
of.  Most are words, paths, digests or placeholders; a random forest tells them
from secrets by their length, how often letters and digits alternate, how much of
them looks like words, whether they are part of a path or address, and what
stands next to them.  It is trained on findings with a label (``secret``).  Without
reviewed ones, ``example_findings`` puts made-up credentials and look-alikes into
text, where it is known which is which, and adds long runs of the corpus itself.

Null and empty texts have no candidates, and empty tables no findings.  Repeated
rows have theirs each.  Columns other than those named pass through unread.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import drawn, stored

#: parts of names for credentials, and the words before one in a header
STEMS = ("token", "secret", "passw", "passphrase", "pwd", "apikey", "api_key", "api-key", "api key", "auth", "credential", "private_key", "access_key", "accesskey")
SCHEMES = ("bearer", "basic")
NAMED = re.compile(rf"""(?i)(?:{"|".join(STEMS)})[\w.-]{{0,40}}["']?[ \t]*(?:=>|:=|[:=])[ \t]*["'`]?(?!(?:{"|".join(SCHEMES)})\s)([^\s"'`,;<>]{{8,}})""")
IN_HEADER = re.compile(rf"(?i)\b(?:{'|'.join(SCHEMES)})[ \t]+([A-Za-z0-9+/_.~-]{{16,}}=*)")
IN_ADDRESS = re.compile(r"://[^\s/:@]{0,64}:([^\s/@]{6,})@")
LONG = re.compile(r"[A-Za-z0-9+/_.~-]{20,}={0,2}")
#: published beginnings of providers' keys, and of signed tokens
ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}\b|gh[opsu]_\w{36}|xox[abprs]-\w|AIza[\w-]{35}|sk[-_]\w{16}|eyJ[\w-]{8,}\.")
ASSIGNED = re.compile(r"""[=:]\s*["'`]?$""")
CONTEXT = 40
REPLACEMENT = "[SECRET]"
SAMPLE_FINDINGS = 4000
WORD = re.compile("[a-z]{3,19}")
COMMON_SHARE = 1e-5
FEATURES = ("length", "transitions", "digits", "words", "path", "named", "assigned", "quoted", "address", "issued", "hexadecimal", "marks")


def candidates(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of everything in ``text`` that may be a credential, and
    whether what stands before it says so."""
    lower, taken = text.lower(), []
    for pattern, signs in ((NAMED, STEMS), (IN_HEADER, SCHEMES), (IN_ADDRESS, ("://",))):
        if any(sign in lower for sign in signs):
            taken += [(m.start(), *m.span(1)) for m in pattern.finditer(text)]
    found, end = [], 0
    for whole, start, stop in sorted(taken):
        if start >= end:
            found.append((whole, start, stop))
            end = stop
    named = iter([*found, (len(text) + 1,) * 3])
    out, ahead = [(start, stop, True) for _, start, stop in found], next(named)
    for m in LONG.finditer(text):
        while ahead[2] <= m.start():
            ahead = next(named)
        if m.end() <= ahead[0]:
            out.append((*m.span(), False))
    return sorted(out)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def features(text: str, start: int, end: int, named: bool, dictionary: frozenset[str]) -> list[float]:
    """The forest's view of text[start:end]; ``dictionary`` holds the triples
    of letters that are common in words."""
    value, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 1]
    kinds = [_kind(c) for c in value]
    triples = [value[i : i + 3].lower() for i in range(len(value) - 2)]
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        kinds.count(0) / len(value),
        sum(t in dictionary for t in triples) / max(1, len(triples)),
        (value.count("/") + value.count(".")) / len(value),
        float(named),
        float(bool(ASSIGNED.search(before))),
        float(before[-1:] in ("'", '"', "`") and after == before[-1:]),
        float("://" in before[-12:] or before[-1:] in ("@", "/", "?", "&")),
        float(bool(ISSUED.match(value))),
        float(all(c in string.hexdigits + "-" for c in value)),
        sum(value.count(c) for c in "(){}$[]%") / len(value),
    ]


def _described(text: str | None, dictionary: frozenset[str]) -> list[tuple[int, int, list[float]]]:
    """Start, length and features of the candidates in ``text``."""
    return [(start, end - start, features(text, start, end, named, dictionary)) for start, end, named in candidates(text or "")]


def findings(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """The candidates in ``docs`` (doc_id, text): ``start`` and ``length`` in
    characters, and their features.  Null texts have none."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]) for found in _described(text, dictionary)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "features"])

    schema = "doc_id long, start int, length int, features array<double>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, schema)


def word_triples(docs: DataFrame) -> frozenset[str]:
    """Triples of the letters a-z that make up at least one in 100,000 of those
    in the words of all ``docs``.  There are 26**3 triples at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            words = Counter(w for text in batch["text"] if text for w in WORD.findall(text.lower()))
            for word, n in words.items():
                for i in range(len(word) - 2):
                    counts[word[i : i + 3]] += n
        yield pd.DataFrame({"triple": list(counts), "n": list(counts.values())}).astype({"triple": object, "n": "int64"})

    found = docs.select("text").mapInPandas(count, "triple string, n long").groupBy("triple").agg(F.sum("n")).collect()
    total = sum(n for _, n in found)
    return frozenset(triple for triple, n in found if n >= COMMON_SHARE * total)


def _example(r: random.Random, word, secret: bool) -> str:
    """A line with a made-up credential, or with something that looks like one."""
    some = lambda alphabet, least, most: "".join(r.choices(alphabet, k=r.randint(least, most)))
    letters, digits = string.ascii_letters + string.digits, string.digits
    key = lambda: some(letters, 20, 44)
    password = lambda: some(letters + "!@#%^&*_-+", 8, 20)
    digest = lambda: some("0123456789abcdef", *r.choice([(32, 32), (40, 40), (64, 64)]))
    either_case = lambda s: r.choice([str, str.upper, str.title])(s)
    name = either_case(r.choice(["", "my_", "db.", "client_"]) + r.choice(["token", "secret", "password", "api_key", "access_key", "auth_token", "passwd"]))
    mark = r.choice(["", '"', "'"])
    assigned = lambda value: f"{name}{r.choice(['=', ' = ', ': ', ':', ' => '])}{mark}{value}{mark}"
    if secret:
        issued = lambda: r.choice(["AKIA" + some(string.ascii_uppercase + digits, 16, 16), "ghp_" + some(letters, 36, 36), "sk-" + some(letters, 24, 48), "AIza" + some(letters, 35, 35)])
        value = r.choice([
            lambda: assigned(r.choice([digest, digest, key, password])()),
            lambda: f"{either_case('authorization')}: {either_case(r.choice(SCHEMES))} {r.choice([digest, key])()}",
            lambda: f"https://{word()}:{password().replace('@', '')}@{word()}.example/",
            issued,
        ])
    else:
        value = r.choice([
            lambda: assigned(r.choice([word() + word(), f"{word()}.{word()}()", "${" + word().upper() + "}", f"<{word()}>", "*" * 12, f"/{word()}/{word()}/{word()}"])),
            lambda: f"{r.choice(['commit', 'sha256', 'id', word()])}{r.choice([' ', ': ', '='])}{digest()}",
            lambda: f"{word()} {uuid.UUID(int=r.getrandbits(128))}",
            lambda: f"/{word()}/{word()}/{word()}/{word()}-{some(digits, 1, 8)}.{word()[:3]}",
            lambda: f"https://{word()}.example/{word()}/{some(letters, 8, 30)}",
            lambda: "".join(word() for _ in range(5)),
            lambda: f"{some(digits, 4, 4)}-{some(digits, 2, 2)}-{some(digits, 2, 2)}-{word()}-{word()}_{word()}",
        ])
    return f"{word()} {word()} {value()} {word()}"


def example_findings(dictionary: frozenset[str], seed: int = 0) -> list[tuple[list[float], bool]]:
    """Features and label of the candidates in ``SAMPLE_FINDINGS`` made-up lines,
    half of them with a credential.  Their words are chains of common triples."""
    r, after = random.Random(seed), defaultdict(list)
    for triple in sorted(dictionary):
        after[triple[:2]].append(triple[2])
    starts = sorted(after) or ["wo"]

    def word() -> str:
        made = r.choice(starts)
        for _ in range(r.randint(2, 8)):
            made += r.choice(after.get(made[-2:], "r"))
        return made

    lines = [(_example(r, word, secret), secret) for secret in (True, False) for _ in range(SAMPLE_FINDINGS // 2)]
    return [(found[2], secret) for line, secret in lines for found in _described(line, dictionary)]


def training_findings(found: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Examples, and about as many long runs of the corpus's own ``findings``
    that nothing calls a credential."""
    f = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    plain = found.where((f["named"] == 0) & (f["issued"] == 0))
    own = plain.where(drawn(F.xxhash64("doc_id", "start", "length"), SAMPLE_FINDINGS, plain.count()))
    examples = found.sparkSession.createDataFrame(example_findings(dictionary), "features array<double>, secret boolean")
    return examples.union(own.select("features", F.lit(False)))


def trained(labelled: DataFrame, seed: int = 0) -> RandomForestClassificationModel | bool:
    """The forest for findings with a boolean ``secret``.  If all labels are
    alike there is nothing to tell apart, and the answer is that label; without
    any findings it is False."""
    kinds = [r["secret"] for r in labelled.select("secret").distinct().collect()]
    if len(kinds) < 2:
        return bool(kinds and kinds[0])
    rows = labelled.select(F.col("secret").cast("double").alias("label"), array_to_vector("features").alias("features"))
    return RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featureSubsetStrategy="sqrt").fit(rows)


def judged(found: DataFrame, forest: RandomForestClassificationModel | bool) -> DataFrame:
    """``findings`` with ``score``, the share of the forest's votes for a
    secret, and ``secret`` where it is over a half."""
    if isinstance(forest, bool):
        scored = found.withColumn("score", F.lit(float(forest)))
    else:
        voted = forest.transform(found.withColumn("features", array_to_vector("features")))
        scored = voted.withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "length", "score", (F.col("score") > 0.5).alias("secret"))


def scanned(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates in ``docs`` (doc_id, text) with the forest's verdict, a
    row each; ``labelled`` are reviewed findings to train on."""
    dictionary = word_triples(docs)
    found = stored(findings(docs, dictionary), "findings")
    return judged(found, trained(training_findings(found, dictionary) if labelled is None else labelled))


def without_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]`` and
    n_chars, if there is one, counted anew.  Rows are told apart by doc_id and
    text, so repeated and null ids are safe."""
    key = F.xxhash64("doc_id", "text")
    keyed = docs.withColumn("_key", key)
    found = scanned(keyed.select(F.col("_key").alias("doc_id"), "text"), labelled).where("secret")
    spans = found.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_spans"))

    @F.pandas_udf("string")
    def cleaned(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(t: str, places: list) -> str:
            for place in reversed(places):
                t = t[: place["start"]] + REPLACEMENT + t[place["start"] + place["length"] :]
            return t

        return pd.Series([one(t, list(s)) for t, s in zip(text, spans)], dtype=object)

    both = keyed.join(spans.withColumnRenamed("doc_id", "_key"), "_key", "left")
    hit = both.where("_spans IS NOT NULL").withColumn("text", cleaned("text", "_spans"))
    if "n_chars" in docs.columns:
        hit = hit.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    clean, kept = both.where("_spans IS NULL"), [f"`{c}`" for c in docs.columns]
    return clean.select(kept).union(hit.select(kept))

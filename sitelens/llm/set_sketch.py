"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Its sketch has one register per
hash function: the least of the shingles' exponentially distributed hashes, on a
logarithmic scale cut at both ends.  Sketches of two sets merge by the greater
register, and like sets have mostly equal registers.

1. Documents with equal sets form classes; one document stands for each.
2. Registers are compared in bands of five.  At a similarity of 0.8 two
   documents share one of the 36 bands in all but one case in a million.
3. Within a band's bucket, documents are first compared with the bucket's
   smallest document.  Pairs whose registers make the similarity unlikely (by
   the joint likelihood of greater, smaller and equal registers) are dropped,
   the others are confirmed on their full sets.
4. All other pairs of a bucket that are not yet in one component are compared on
   their full sets, in blocks of bounded size.  Buckets of true copies are one
   component by then and need no more work; only families of documents that are
   alike, but not enough, are compared each with each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import stored
from sitelens.llm.word_hashes import mixed, shingles

BANDS, ROWS = 36, 5
REGISTERS = BANDS * ROWS
#: base and rate of the registers' scale, and its last step
BASE, RATE, TOP = 1.001, 20.0, 65534
#: a pair goes on unless the threshold is this much less likely, as a logarithm,
#: than the likeliest similarity: one case in some 10 million
MARGIN = 14.0
#: bounds for half a block: documents, and shingles of all of them
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1 << 20
COLUMNS = 4096

_random = np.random.default_rng(36)
_LOW, _HIGH = (_random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1) for _ in range(2))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes; all 0 for an empty set."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    low, high = hashes.astype(np.uint32)[:, None], (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    for i in range(0, len(hashes), 1024):
        least = np.minimum(least, (low[i : i + 1024] * _LOW ^ high[i : i + 1024] * _HIGH).min(0))
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _log_likelihood(counts: list[np.ndarray], u: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Of register counts (greater, smaller, equal) for sets whose sizes stand
    as u to 1 - u; a row per pair, a column per similarity."""
    v = 1 - u
    share = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
    greater = share(np.clip(u - v * similarity, 1e-9, 1))
    smaller = share(np.clip(v - u * similarity, 1e-9, 1))
    chances = (greater, smaller, np.clip(1 - greater - smaller, 1e-9, 1))
    return sum(n[:, None] * np.log(p) for n, p in zip(counts, chances))


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sketches ``a`` and ``b`` (a row per pair) may belong to sets of
    the given sizes with a similarity of ``threshold`` or more."""
    counts = [(a > b).sum(1), (a < b).sum(1), (a == b).sum(1)]
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    found = _log_likelihood(counts, u, grid)
    return found[:, grid[0] >= threshold - 1e-9].max(1) >= found.max(1) - MARGIN


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, the number of shingles, a 128-bit digest of the set, and its
    registers."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                s = shingles(text, words)
                # the set is sorted, so sums over it are the same for equal sets
                digest = [int(mixed(s ^ np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
                rows.append((doc_id, len(s), *digest, registers(s).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "d1", "d2", "registers"])

    schema = "doc_id long, n_shingles long, d1 long, d2 long, registers binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sketch, schema)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the shingles' hashes."""

    @F.pandas_udf("array<long>")
    def hashes(text: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).astype(np.int64) for t in text], dtype=object)

    return docs.select(F.col("doc_id").cast("long"), hashes("text").alias("shingles"))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number, of_shared = np.cumsum(shared) - 1, shared[element]
    owner, element = owner[of_shared], number[element[of_shared]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(element, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        held[owner[low:high], element[low:high] - start] = 1
        common += held @ held.T
    return common


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links of the symmetric matrix ``near`` that connect all that it connects,
    fewer than it has rows."""
    found, fresh = [], near.any(1)
    for root in np.flatnonzero(fresh):
        ahead = [root] if fresh[root] else []
        fresh[root] = False
        while ahead:
            a = ahead.pop()
            reached = np.flatnonzero(near[a] & fresh)
            fresh[reached] = False
            ahead.extend(reached)
            found.extend((a, b) for b in reached)
    return found


def links_between(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of a bucket with a similarity of
    ``percent`` % that are in different components.

    ``members`` has band, doc_id, n_shingles, component, and ``main``: whether
    that is the component of the bucket's leader.  Documents outside it are
    split into parts that meet each other and every part of those inside.
    """
    parts = lambda side: F.ceil(F.greatest(F.count_if(side) / BLOCK_DOCUMENTS, F.sum(F.when(side, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")
    counted = members.groupBy("band").agg(F.count("*").alias("n"), parts(~F.col("main")).alias("outer"), parts(F.col("main")).alias("inner"))
    mixed_buckets = stored(counted.where("n > 1 AND outer > 0").drop("n"), "mixed-buckets")

    part = F.pmod(F.xxhash64("doc_id"), F.when(F.col("main"), F.col("inner")).otherwise(F.col("outer"))).cast("int")
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    block = lambda x, y: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))
    # a part needs no block of its own if it meets another one
    others = F.filter(upto(F.col("outer")), lambda i: (i != F.col("part")) | (F.col("outer") + F.col("inner") == 1))
    with_outer = F.transform(others, lambda i: block(F.least(i, "part"), F.greatest(i, "part")))
    with_inner = F.transform(upto(F.col("inner")), lambda i: block(F.col("part"), F.col("outer") + i))
    of_main = F.transform(upto(F.col("outer")), lambda i: block(i, F.col("outer") + F.col("part")))
    blocks = F.when(F.col("main"), of_main).otherwise(F.concat(with_outer, with_inner))
    placed = members.join(mixed_buckets, "band").withColumn("part", part)
    placed = placed.select("band", "doc_id", "component", F.explode(blocks).alias("block")).select("band", "doc_id", "component", "block.*")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
        common, sizes = common_counts(list(rows["shingles"])), rows["shingles"].map(len).to_numpy()
        near = 100 * common.astype(np.float64) >= percent * (sizes[:, None] + sizes - common)
        found = spanning_links(near & (component[:, None] != component))
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    whole = placed.join(sets.select("doc_id", "shingles"), "doc_id")
    return whole.groupBy("band", "x", "y").applyInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b): the smallest node
    that can be reached.

    Every node's neighbours are linked to the smallest of them, until each
    component is a star around its smallest node.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = moved.union(least.select("a", F.col("least").alias("b"))).where("a != b")
        stars = stored(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        # done when every node hangs on one other, and none of those on a third
        hung = stars.groupBy("a").agg(F.count("*").alias("n"))
        loose = hung.where("n > 1").select("a").union(stars.select(F.col("b").alias("a")).join(hung, "a", "left_semi"))
        if loose.isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        links = stars


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents (doc_id, text) whose sets of ``words``-word
    shingles have at least ``percent`` % of their union in common.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (whether the document is that one).  Null and blank texts
    have no shingles and link with nothing.  A null doc_id forms a component of
    its own if its text is blank, else it follows its equals.  Repeated rows
    are returned as often as they occur.
    """
    found = stored(sketches(docs, words), "sketches")
    filled = found.where("n_shingles > 0")
    one = F.min(F.struct("doc_id", "n_shingles", "registers")).alias("one")
    classes = stored(filled.where("doc_id IS NOT NULL").groupBy("n_shingles", "d1", "d2").agg(one).select("d1", "d2", "one.*"), "classes")

    keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring("registers", b * (2 * ROWS) + 1, F.lit(2 * ROWS))),
    )
    banded = classes.select("doc_id", "n_shingles", F.explode(keys).alias("band"))
    leaders = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    members = stored(banded.join(leaders.where("n > 1").drop("n"), "band"), "buckets")

    wanted = members.select("doc_id").distinct()
    sets = full_sets(docs.where("doc_id IS NOT NULL"), words).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(classes.select("doc_id", "n_shingles", "registers").join(sets, "doc_id"), "sets")

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        rows = lambda x: np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS)
        return pd.Series(plausible(rows(a), rows(b), size_a.to_numpy(), size_b.to_numpy(), percent / 100))

    def confirmed(pairs: DataFrame) -> DataFrame:
        of = lambda side: sets.select(*[F.col(c).alias(f"{side}_{c}") for c in sets.columns])
        both = pairs.distinct().join(of("a"), F.col("a") == F.col("a_doc_id")).join(of("b"), F.col("b") == F.col("b_doc_id"))
        both = both.where(may_link("a_registers", "b_registers", "a_n_shingles", "b_n_shingles"))
        common = F.size(F.array_intersect("a_shingles", "b_shingles"))
        union = F.col("a_n_shingles") + F.col("b_n_shingles") - common
        return both.where(100 * common >= percent * union).select("a", "b")

    first = stored(confirmed(members.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))), "links")
    linked = components(first)
    of = lambda name: linked.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    rest = members.where("doc_id != first").join(of("doc_id"), "doc_id", "left").join(of("first"), "first", "left")
    component = F.coalesce("doc_id_component", "doc_id")
    main = component == F.coalesce("first_component", "first")
    rest = stored(rest.select("band", "doc_id", "n_shingles", component.alias("component"), main.alias("main")), "buckets")
    second = stored(links_between(rest, sets, percent), "links")
    linked = components(first.union(second))

    of_class = classes.join(linked, F.col("doc_id") == F.col("node"), "left").select(
        "n_shingles", "d1", "d2", F.coalesce("component", "doc_id").alias("component_id")
    )
    return found.join(of_class, ["n_shingles", "d1", "d2"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component.  Rows are told apart by doc_id
    and text, so repeated and null ids are safe; of equal rows one stays."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), words, percent)
    copies = found.where("NOT kept").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key"]).select([f"`{c}`" for c in docs.columns])

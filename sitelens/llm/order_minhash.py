"""Document fingerprints that reflect edit distance: order MinHash.

A text is read as overlapping pairs of words; the n-th occurrence of a pair
counts as a pair of its own.  Each part of the fingerprint picks the two pairs
with the smallest hashes under its own seed, puts them in the order in which
they stand in the text, and hashes the two together.  Two texts agree in a part
if they share the picked pairs in the same order, so moved passages count as
changes, unlike with sets of pairs.

The greatest hashes are as random a choice as the smallest, so each seed serves
two parts (min-max hashing), which halves the hashing.

Words stand between white space.  In scripts that set none (ideographs, Thai and
others) and in runs of over 32 characters every character is a word, so a
character put into such a text changes only the pairs around it.

Repeated rows get equal fingerprints, and a column of the same name is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.native import let

WORDS = r"(?<!\S)[!-\u0DFF\u1200-\u167F\u1E00-\u206F]{1,32}+(?!\S)|\S"
PARTS = 16
#: the lower bits of a packed number hold a position, the upper ones a hash
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
HASH = (1 << 63) - 1 - PLACE


def _upper(x: Column) -> Column:
    return x.bitwiseAND(F.lit(HASH))


def _packed_pairs(word_list: Column) -> Column:
    """Hash and position of each word with the next one; the last word stands
    alone, so a single word has a pair too."""
    pair = lambda w: lambda x, i: _upper(F.xxhash64(x, F.coalesce(F.get(w, i + 1), F.lit("")))).bitwiseOR(i.cast("long").bitwiseAND(F.lit(PLACE)))
    return let(word_list, lambda w: F.transform(w, pair(w)))


def _numbered(pairs: Column) -> Column:
    """Sorted packed pairs, where each later occurrence of a pair has a hash of
    its own, which is as likely to be small as any other."""

    def runs(p: Column) -> Column:
        new = lambda x, i: F.when((i == 0) | (_upper(F.get(p, i - 1)) != _upper(x)), i)
        return F.array_compact(F.transform(p, new))

    def counted(p: Column, starts: Column) -> Column:
        end = lambda i: F.coalesce(F.get(starts, i + 1), F.size(p))
        later = lambda x, n: _upper(F.xxhash64(_upper(x), n + 1)).bitwiseOR(x.bitwiseAND(F.lit(PLACE)))
        # most pairs occur once and are only copied
        repeats = F.transform(starts, lambda s, i: F.when(end(i) - s > 1, F.transform(F.slice(p, s + 2, end(i) - s - 1), later)))
        return F.concat(F.transform(starts, lambda s: F.get(p, s)), F.flatten(F.array_compact(repeats)))

    return let(pairs, lambda p: let(runs(p), lambda starts: counted(p, starts)))


def _two_parts(pairs: Column, hashes: Column, seed: Column) -> Column:
    """Two parts: of all ``pairs`` the two that are smallest under ``seed``, and
    the two that are greatest, both in text order.  ``hashes`` are the pairs
    without their positions."""

    def tuple_hash(h: Column, end: Callable[[Column], Column]) -> Column:
        at = lambda x: F.get(pairs, (F.array_position(h, x) - 1).cast("int"))
        place = lambda x: x.bitwiseAND(F.lit(PLACE))
        ordered = lambda a, b: F.when(place(a) <= place(b), F.xxhash64(_upper(a), _upper(b))).otherwise(F.xxhash64(_upper(b), _upper(a)))
        second = lambda first: F.coalesce(end(F.array_remove(h, first)), first)
        return let(end(h), lambda first: let(at(first), lambda a: let(at(second(first)), lambda b: ordered(a, b))))

    both = lambda h: F.array(tuple_hash(h, F.array_min), tuple_hash(h, F.array_max))
    return let(F.transform(hashes, lambda x: F.xxhash64(x, seed)), both)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``, the fingerprint of the column ``text``: 16
    numbers.  Texts without words, and null, share one fingerprint; an empty
    table stays empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    steps = docs.withColumn("_omh", _packed_pairs(F.regexp_extract_all(content, F.lit(WORDS), F.lit(0))))
    steps = steps.withColumn("_omh", _numbered(F.sort_array("_omh")))
    steps = steps.withColumn("_omh_hashes", F.transform("_omh", _upper))
    seeds = F.sequence(F.lit(1), F.lit(PARTS // 2))
    parts = F.flatten(F.transform(seeds, lambda seed: _two_parts(F.col("_omh"), F.col("_omh_hashes"), seed)))
    empty = F.array_repeat(F.lit(0).cast("long"), PARTS)
    return steps.withColumn(name, F.when(F.size("_omh") > 0, parts).otherwise(empty)).drop("_omh", "_omh_hashes")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of word pairs that two texts have in common in the
    same order, from 0 to 1: a part has two pairs, so the root of the share of
    equal parts."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return F.sqrt(equal / PARTS)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")

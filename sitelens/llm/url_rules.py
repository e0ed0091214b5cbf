"""Judging URLs by block and allow rules for hosts and paths.

A rule names a host and the beginning of a path.  It fits URLs on that host and
all its subdomains whose path starts so, and the longest rule that fits decides.

1. Every distinct URL is expanded into expressions: each of its host's suffixes
   with each part of its path up to a slash, as deep as any rule goes.
2. Expressions and rules meet in an equi-join on the first 32 bits of their
   SHA-256 digests; the full digests and the rest of the rule's path confirm.
3. Of the rules that fit, the longest wins; at equal length the longer host,
   then the one that blocks.

Null URLs and those without ``://`` have an empty host and path, which no rule
fits.  URLs that no rule fits get the verdict ``default``.  Repeated rows are
judged alike, and empty tables give an empty result or no rules.  Rules without a
host, or with a path that does not start with a slash, fit nothing.  Only the URL
and the columns asked for are read, whatever the others are called.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: with the first '://' found, the host ends at '/', '?' or '#', the path at '?' or '#'
PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
#: hexadecimal digits of a digest that the join compares
SHORT = 8
#: more rules than this are not sent to every task
MAX_BROADCAST_RULES = 200_000


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host of ``url`` with A-Z as a-z, and its path; empty for null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, PARTS, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def keyed_rules(rules: DataFrame) -> DataFrame:
    """``rules`` (host, path, verdict) with the digest of the host and the path
    up to its last slash, and how many labels and slashes these have."""
    valid = rules.where((F.col("host") != "") & ((F.col("path") == "") | F.col("path").startswith("/")))
    folder = F.regexp_extract("path", r"(?s)\A(.*/)?", 1)
    return valid.select(
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
        _digest(F.col("host"), folder).alias("rule_digest"),
        (_count(F.col("host"), ".") + 1).alias("labels"),
        _count(F.col("path"), "/").alias("slashes"),
    )


def expressions(urls: DataFrame, labels: int, slashes: int) -> DataFrame:
    """``urls`` (host, path) with the ``digest`` of each suffix of the host of
    up to ``labels`` labels with each beginning of the path of up to ``slashes``
    slashes, a row each."""
    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(_count(host, ".") + 1, F.lit(labels))), lambda k: F.call_function("substring_index", host, F.lit("."), -k)
    )
    folders = F.transform(
        F.sequence(F.lit(0), F.least(_count(path, "/"), F.lit(slashes))),
        lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/"))),
    )
    with_suffix = urls.select("host", "path", F.explode(suffixes).alias("suffix"), folders.alias("folders"))
    return with_suffix.select("host", "path", "suffix", F.explode("folders").alias("folder")).select(
        "host", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest")
    )


def deciding_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides, and its verdict, for the distinct ``urls`` (host,
    path) that any of ``rules`` fits."""
    keyed = keyed_rules(rules)
    count, labels, slashes = keyed.agg(F.count("*"), F.max("labels"), F.max("slashes")).first()
    short = lambda digest: F.conv(F.substring(digest, 1, SHORT), 16, 10).cast("long")
    keyed = keyed.withColumn("short", short("rule_digest")).drop("labels", "slashes")
    keyed = F.broadcast(keyed) if count <= MAX_BROADCAST_RULES else keyed.hint("merge")
    expanded = expressions(urls.distinct(), labels or 0, slashes or 0).withColumn("short", short("digest")) if count else None
    if expanded is None:
        return urls.limit(0).select("host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict"))
    fits = expanded.join(keyed, "short").where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
    precedence = F.struct(F.length("rule"), "host_length", F.col("verdict") == BLOCK)
    best = F.max_by(F.struct("rule", "verdict"), precedence)
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*")


def judged(pages: DataFrame, rules: DataFrame, *keys: str, url: str = "url", default: str = ALLOW) -> DataFrame:
    """The columns ``keys`` of ``pages`` with the host and path of their URL,
    the ``rule`` that decides (host and path as one text; null if none fits) and
    the ``verdict``."""
    host, path = host_and_path(url)
    parts = pages.select(*keys, host.alias("host"), path.alias("path"))
    decided = deciding_rules(parts.where("host != ''").select("host", "path"), rules)
    return parts.join(decided, ["host", "path"], "left").select(
        *keys, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )

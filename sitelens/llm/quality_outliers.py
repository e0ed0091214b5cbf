"""Quality rules: base limits, then robust multivariate outliers per group.

A document's text gives five counts.  Documents that pass the base limits are
compared with the others of their language and source: the minimum covariance
determinant (MCD) estimate of the group's centre and scatter comes from the
three quarters of the group that lie closest together, so that bad documents
do not widen it, and a document whose Mahalanobis distance from the centre is
too large is rejected.

The estimate is found by concentration steps.  Each step is one aggregate over
the narrow table of statistics: documents are summed by group and distance bin,
and the nearest bins that hold three quarters of the group give the next centre
and scatter.  Nothing is gathered by group, so a group with most of the
documents costs no more than any other.

Null or blank text has no words and fails the base limits.  Null languages and
sources form groups of their own.  Documents in groups of fewer than
``MIN_GROUP`` are compared with all documents of their language, or with the
whole corpus where those are too few as well.  Repeated rows are judged alike;
columns other than those named are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.native import BLANKS, let, words
from sitelens.llm.storage import stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: The transformed statistics, each with a standard deviation that is added to
#: the group's own: most documents have no symbols or repeats at all, and a
#: scatter of zero would reject the first one that has any.
AXES = {"word_length": 0.05, "symbols": 0.1, "repeated_lines": 0.05, "repeated_words": 0.1}
PAIRS = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
#: share of a group that the estimate rests on, and the factor that makes the
#: scatter of the nearest 75% of four-dimensional normal data that of the whole
SHARE, CONSISTENCY = 0.75, 1.4866
#: 0.99999 quantile of the chi-square distribution with four degrees of freedom
CUTOFF = 28.47
STEPS = 4
BINS_PER_E = 8
MIN_GROUP = 20
#: estimates of up to so many groups are sent to every task; beyond it, each
#: group's documents are dealt to so many tasks
MAX_BROADCAST_GROUPS, SALTS = 100_000, 32
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _window_hashes(word_list: Column) -> Column:
    """A hash of every eight consecutive words."""
    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size(word_list) - WINDOW)
    found = let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(word_list) > WINDOW, found).otherwise(F.array().cast("array<bigint>"))


def _words_in_repeats(windows: Column) -> Column:
    """How many words the windows cover whose hash occurs twice or more."""

    def twice(s: Column) -> Column:
        near = lambda i, x: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        marked = F.transform(s, lambda x, i: F.when(near(i - 1, x) | near(i + 1, x), x["at"]))
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    def covered(starts: Column) -> Column:
        # each window adds its words up to the start of the next one
        added = lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, added), F.lit(0), lambda a, x: a + x)

    located = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    return let(let(located, twice), covered)


def text_counts(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` of ``docs`` with five counts of ``text``: words,
    characters in words, symbols, lines with a word that equal an earlier line,
    and words in eight-word windows that occur twice or more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *keys,
        words(text).alias("_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    hashed = split.withColumns({"n_words": F.size("_words").cast("long"), "_windows": _window_hashes(F.col("_words"))})
    repeats = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _words_in_repeats(F.col("_windows")))
    return hashed.withColumn("n_repeat_words", F.coalesce(repeats, F.lit(0)).cast("long")).select(*keys, *COUNTS)


def with_base_limits(counts: DataFrame) -> DataFrame:
    """``counts`` with base_failed: fewer than 20 words, or over 30% of the
    words in repeated windows."""
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)


def _vector() -> Column:
    """The statistics on scales where clean documents of any length scatter
    alike: short texts are drawn towards an ordinary word length."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return F.array(
        F.log((F.col("word_chars") + 500) / (F.col("n_words") + 100)),
        F.sqrt(per_word("n_symbols")),
        F.sqrt(per_word("n_dup_lines")),
        per_word("n_repeat_words"),
    )


def _model(sums: DataFrame, factor: float) -> DataFrame:
    """Centre, lower triangle of the scatter's Cholesky factor, and the log of
    the scatter's determinant, from sums and cross products."""
    d = range(len(AXES))
    out = sums.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in d})
    for (i, j), floor in zip(PAIRS, [list(AXES.values())[i] for i, _ in PAIRS]):
        scatter = factor * (F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}"))
        rest = scatter + (floor**2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        # rounding can leave a hair less than the added floor
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(floor**2 / 2))) if i == j else rest / F.col(f"l{j}{j}"))
    log_det = sum((F.log(f"l{i}{i}") for i in d), F.lit(0.0))
    return out.select("grp", "start", *[f"m{i}" for i in d], *[f"l{i}{j}" for i, j in PAIRS], log_det.alias("log_det"))


def _with_group(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    """``rows`` with the columns of their ``grp`` in ``groups``.  A group's rows
    are never brought together, so that one with most of them costs no more."""
    if few:
        return rows.join(F.broadcast(groups), "grp", "left")
    dealt = rows.withColumn("salt", F.floor(F.rand(0) * SALTS).cast("int"))
    copies = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(copies.hint("merge"), ["grp", "salt"], "left").drop("salt")


def _distances(vectors: DataFrame, model: DataFrame, few: bool) -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance ``d2`` from the
    centre of each start of their group; null without a model."""
    out = _with_group(vectors, model, few)
    for i in range(len(AXES)):
        rest = F.col("x")[i] - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"y{j}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("d2", sum((F.col(f"y{i}") ** 2 for i in range(len(AXES))), F.lit(0.0)))


def _sums(*by: str) -> tuple[list[str], list[Column]]:
    x = F.col("x")
    return list(by), [
        F.count("*").alias("n"),
        *[F.sum(x[i]).alias(f"s{i}") for i in range(len(AXES))],
        *[F.sum(x[i] * x[j]).alias(f"q{i}{j}") for i, j in PAIRS],
    ]


def robust_model(vectors: DataFrame, few: bool = True) -> DataFrame:
    """The MCD estimate of each ``grp`` of ``vectors`` (grp, x).

    Two starts, the whole group and its coordinate-wise medians, are
    concentrated; the one with the smaller determinant is the estimate.  ``few``
    tells that there are at most ``MAX_BROADCAST_GROUPS`` groups.
    """
    names = [f"s{i}" for i in range(len(AXES))] + [f"q{i}{j}" for i, j in PAIRS]
    by, sums = _sums("grp")
    medians = [F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"c{i}") for i in range(len(AXES))]
    first = vectors.groupBy(*by).agg(*sums, *medians)
    n, c = F.col("n"), [F.col(f"c{i}") for i in range(len(AXES))]
    middle = [n * c[i] for i in range(len(AXES))] + [n * c[i] * c[j] for i, j in PAIRS]
    starts = F.array(
        F.struct(F.lit("mean").alias("start"), n.alias("n"), *[F.col(k).alias(k) for k in names]),
        F.struct(F.lit("median").alias("start"), n.alias("n"), *[v.alias(k) for v, k in zip(middle, names)]),
    )
    model = stored(_model(first.select("grp", F.inline(starts)), 1.0), "group-models")
    nearest_first = Window.partitionBy("grp", "start").orderBy("bin")
    for _ in range(STEPS):
        by, sums = _sums("grp", "start", "bin")
        near = _distances(vectors, model, few).where("start IS NOT NULL")
        binned = near.withColumn("bin", F.floor(F.log(F.col("d2") + 1e-6) * BINS_PER_E)).groupBy(*by).agg(*sums)
        before = F.sum("n").over(nearest_first) - F.col("n")
        whole = F.sum("n").over(Window.partitionBy("grp", "start"))
        chosen = binned.withColumns({"before": before, "whole": whole}).where(F.col("before") < SHARE * F.col("whole"))
        sums_of = chosen.groupBy("grp", "start").agg(*[F.sum(k).alias(k) for k in ["n", *names]])
        model = stored(_model(sums_of, CONSISTENCY), "group-models")
    best = F.min_by(F.struct(*[k for k in model.columns if k != "grp"]), F.struct("log_det", "start"))
    return stored(model.groupBy("grp").agg(best.alias("best")).select("grp", "best.*"), "group-models")


def _wider(group: Column) -> list[Column]:
    """The group of a language and source, of the language, and of all."""
    of = lambda level, lang, source: F.struct(F.lit(level).alias("level"), lang.cast("string").alias("lang"), source.cast("string").alias("source"))
    return [of(0, group["lang"], group["source"]), of(1, group["lang"], F.lit(None)), of(2, F.lit(None), F.lit(None))]


def compared_with(judged: DataFrame) -> DataFrame:
    """For each ``grp`` of ``judged`` (grp, x) the group ``wide`` whose estimate
    its documents are held against: the narrowest with ``MIN_GROUP`` documents
    that pass the base limits."""
    groups = judged.groupBy("grp").agg(F.count("x").alias("n"))
    in_language = F.sum("n").over(Window.partitionBy("grp.lang"))
    own, language, everything = _wider(F.col("grp"))
    enough = F.when(F.col("n") >= MIN_GROUP, own).when(F.col("in_language") >= MIN_GROUP, language)
    return groups.withColumn("in_language", in_language).select("grp", enough.otherwise(everything).alias("wide"))


def quality_verdicts(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` of ``docs`` (text, lang, source) with the five
    counts, base_failed, ``distance`` (Mahalanobis; null where the base limits
    fail) and ``kept``."""
    counts = with_base_limits(text_counts(docs.withColumn("grp", F.struct("lang", "source")), *keys, "grp"))
    judged = stored(counts.withColumn("x", F.when(~F.col("base_failed"), _vector())), "quality-statistics")
    wide = stored(compared_with(judged), "groups")
    few = wide.count() <= MAX_BROADCAST_GROUPS
    members = judged.where("x IS NOT NULL").select(F.explode(F.array(*_wider(F.col("grp")))).alias("grp"), "x")
    used = wide.select(F.col("wide").alias("grp")).distinct()
    held = _with_group(members, used.withColumn("used", F.lit(True)), few).where("used").drop("used")
    model = robust_model(stored(held, "group-members"), few)
    judged = _with_group(judged, wide, few).drop("grp").withColumnRenamed("wide", "grp")
    distance = F.when(F.col("x").isNotNull(), F.sqrt("d2"))
    return (
        _distances(judged, model, few)
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF**0.5))
        .select(*keys, *COUNTS, "base_failed", "kept", "distance")
    )


def without_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that fail the base limits or are outliers.
    Rows are told apart by what they are judged by, not by doc_id."""
    keyed = docs.withColumn("_key", F.xxhash64("text", F.struct("lang", "source")))
    rejected = quality_verdicts(keyed, "_key").where("NOT kept").select("_key").distinct()
    return keyed.join(rejected, "_key", "left_anti").select([f"`{c}`" for c in docs.columns])

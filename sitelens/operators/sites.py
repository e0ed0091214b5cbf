"""Transforms over the sites extract: filters, projections and aggregates.

Every function takes and returns a DataFrame and uses built-in expressions
only, so Catalyst can push the null checks into the scan, prune columns and
plan each aggregate as a partial (map-side) plus a final aggregate with a single
shuffle.  Column names default to the extract's names.

Text is compared exactly as stored: case, outer spaces and Unicode form all
matter, and a null key forms a group of its own.  The one exception is the
carrier filter, which ignores letter case only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.coordinates import coordinate_pair, coordinate_text, coordinate_tuple_text
from sitelens.functions.dates import update_month
from sitelens.functions.flags import flag_indicator, flag_is_set

FLAG_COLUMNS = ("site_2g", "site_3g", "site_4g")
GENERATIONS = ("2g", "3g", "4g")


def _all_flags_present(flags: Sequence[str]) -> Column:
    cond = F.col(flags[0]).isNotNull()
    for f in flags[1:]:
        cond = cond & F.col(f).isNotNull()
    return cond


def filter_complete_flags(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Rows whose three technology flags are all non-null (any text counts).

    Written as ``isNotNull`` conjuncts so the scan receives them as pushed
    filters; ``dropna`` would not be pushed.
    """
    return df.where(_all_flags_present(flags))


def incomplete_site_rows(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Rows that :func:`filter_complete_flags` drops: some flag is null.

    The two functions split any table: each row lands in exactly one.
    """
    cond = F.col(flags[0]).isNull()
    for f in flags[1:]:
        cond = cond | F.col(f).isNull()
    return df.where(cond)


def filter_carrier(df: DataFrame, carrier: str, carrier_col: str = "nom_op") -> DataFrame:
    """Rows of one carrier, ignoring letter case only.

    No trimming or accent folding; a null carrier never matches.
    """
    if carrier is None:
        raise ValueError("carrier name must not be null")
    return df.where(F.lower(F.col(carrier_col)) == F.lower(F.lit(carrier)))


def project_rename(df: DataFrame, carrier_col: str = "nom_op", region_col: str = "nom_reg") -> DataFrame:
    """The five columns the site counts need, carrier as ``operateur`` and
    region as ``region``."""
    return df.select(
        F.col(carrier_col).alias("operateur"),
        F.col(region_col).alias("region"),
        *[F.col(f) for f in FLAG_COLUMNS],
    )


def flag_states(df: DataFrame, id_col: str = "id_site") -> DataFrame:
    """Per row: whether each generation's flag is set (null when the flag is)."""
    return df.select(
        F.col(id_col),
        *[flag_is_set(f).alias(f"is_{g}") for f, g in zip(FLAG_COLUMNS, GENERATIONS)],
    )


def flag_indicators(df: DataFrame, id_col: str = "id_site") -> DataFrame:
    """Per row: 1 for each set flag, null otherwise."""
    return df.select(
        F.col(id_col),
        *[flag_indicator(f).alias(f"ind_{g}") for f, g in zip(FLAG_COLUMNS, GENERATIONS)],
    )


def coordinate_texts(df: DataFrame, id_col: str = "id_site") -> DataFrame:
    """Per row: the site's ``"x, y"`` text."""
    return df.select(F.col(id_col), coordinate_text().alias("coordinates"))


def generation_counts() -> list[Column]:
    """Aggregates that count the sites of each generation in a group."""
    # sum over a 1-or-null indicator: null (not 0) when no row of the group is set
    return [F.sum(flag_indicator(f)).alias(f"nb_sites_{g}") for f, g in zip(FLAG_COLUMNS, GENERATIONS)]


def site_counts(df: DataFrame) -> DataFrame:
    """2G, 3G and 4G site counts per carrier and region.

    Rows with any null flag are dropped from all three counts first.  Groups
    are exact (case-sensitive, null its own group).  A count with no set flag
    is null, never 0.  All three counts come from one pass: a partial
    aggregate before the shuffle, so a carrier holding a large share of the
    rows costs one partial row per task, not a hot reducer.
    """
    return (
        project_rename(filter_complete_flags(df))
        .groupBy("operateur", "region")
        .agg(*generation_counts())
    )


def site_counts_by(df: DataFrame, carrier_col: str = "nom_op", area_col: str = "insee_dep", area_alias: str = "insee_dep") -> DataFrame:
    """2G, 3G and 4G site counts per carrier and another area column (by
    default the department code), by the same rules as :func:`site_counts`."""
    return (
        filter_complete_flags(df)
        .groupBy(F.col(carrier_col).alias("operateur"), F.col(area_col).alias(area_alias))
        .agg(*generation_counts())
    )


def flag_quality(df: DataFrame, carrier_col: str = "nom_op") -> DataFrame:
    """Per carrier: rows, rows the site counts ignore (a flag missing), and
    flags whose text is present but not a plain ``0`` or ``1``, per
    generation.  One pass, a partial aggregate before the shuffle."""
    plain = ["0", "1"]

    def nonstandard(f: str) -> Column:
        c = F.col(f)
        return F.count(F.when(c.isNotNull() & ~c.isin(plain), F.lit(1)))

    return df.groupBy(F.col(carrier_col).alias("operateur")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~_all_flags_present(FLAG_COLUMNS), F.lit(1))).alias("incomplete_rows"),
        *[nonstandard(f).alias(f"nonstandard_{g}") for f, g in zip(FLAG_COLUMNS, GENERATIONS)],
    )


def updates_per_month(df: DataFrame, carrier_col: str = "nom_op", date_col: str = "date_maj") -> DataFrame:
    """Site rows per carrier and month of their last update (``YYYY-MM``);
    rows whose update date is missing or unreadable form the null month.
    One pass, a partial aggregate before the shuffle."""
    return df.groupBy(F.col(carrier_col).alias("operateur"), update_month(date_col).alias("month")).agg(
        F.count(F.lit(1)).alias("sites")
    )


def carrier_site_counts(df: DataFrame, carrier: str) -> DataFrame:
    """One carrier's 2G, 3G and 4G counts per region (carrier matched
    without regard to case)."""
    return (
        filter_complete_flags(filter_carrier(df, carrier))
        .groupBy("nom_reg")
        .agg(*generation_counts())
    )


def carrier_name_check(sites: DataFrame, carriers: DataFrame) -> DataFrame:
    """The carrier names that ``sites`` use for each carrier code, against the
    name in ``carriers`` (code_op as text, nom_op): spellings that differ split a
    carrier's site counts.

    One row per distinct code and name, null a value of its own, with the number
    of site rows.  Sites are counted before the join, so a carrier with a third
    of all sites brings one row per spelling to it.  ``agrees`` is null when
    either name is.
    """
    spellings = sites.groupBy("code_op", "nom_op").agg(F.count(F.lit(1)).alias("site_rows"))
    names = carriers.select("code_op", F.col("nom_op").alias("current_name"))
    return spellings.join(names, "code_op", "left").select(
        "code_op", "nom_op", "site_rows", "current_name", (F.col("nom_op") == F.col("current_name")).alias("agrees")
    )


# Characters of a point's text that pick its chunk (see _point_lists).
CHUNK_PREFIX = 3


def _prefix(text: Column, length: int = CHUNK_PREFIX) -> Column:
    return F.substring(text, 1, length)


def _point_lists(df: DataFrame, keys: Sequence[str], point: Column, chunk: Column) -> DataFrame:
    """Per group: the sorted list of its points, duplicates kept.

    A group (one carrier's region) can hold a large share of all rows, so it
    is not sorted in one task.  Points are first split into chunks by a
    prefix of their sort text: comparing prefixes agrees with comparing the
    whole texts by code point, so chunk order is list order.  Each
    (group, chunk) list is collected and sorted on its own task (with a
    partial collect before the shuffle); the final step per group only
    orders its chunks and concatenates their sorted lists.  The finished list
    is the group's output row, so its size is that of the result itself.
    """
    per_chunk = _point_chunks(df, keys, point, chunk)
    chunks = F.sort_array(F.collect_list(F.struct(F.col("chunk"), F.col("coordinates"))))
    return per_chunk.groupBy(*keys).agg(F.flatten(F.transform(chunks, lambda c: c["coordinates"])).alias("coordinates"))


def _point_chunks(df: DataFrame, keys: Sequence[str], point: Column, chunk: Column) -> DataFrame:
    return df.groupBy(*keys, chunk.alias("chunk")).agg(F.sort_array(F.collect_list(point)).alias("coordinates"))


def site_coordinate_chunks(df: DataFrame, carrier: str, prefix: int = CHUNK_PREFIX) -> DataFrame:
    """One carrier's ``"x, y"`` texts per region, as sorted chunks: one row
    per (region, chunk), where the chunk is the texts' first ``prefix``
    characters.

    Concatenating a region's chunks in ascending chunk order gives the
    region's whole sorted list (as :func:`site_coordinates` returns it), but
    no row has to hold a whole region: use it when a region's list would not fit
    in one row.  Chunks grow with the number of sites; a greater ``prefix`` makes
    more and smaller ones.  Only equal texts always share a chunk.
    """
    text = coordinate_text()
    return _point_chunks(filter_carrier(df, carrier), ["nom_reg"], text, _prefix(text, prefix))


def site_coordinates(df: DataFrame, carrier: str) -> DataFrame:
    """One carrier's ``"x, y"`` coordinate texts per region, sorted, duplicates
    and empty texts kept.  No flag filter."""
    text = coordinate_text()
    return _point_lists(filter_carrier(df, carrier), ["nom_reg"], text, _prefix(text))


def site_coordinates_all_carriers(df: DataFrame) -> DataFrame:
    """Every carrier's coordinate texts per (carrier, region), in one pass."""
    text = coordinate_text()
    return _point_lists(df, ["nom_op", "nom_reg"], text, _prefix(text))


def site_coordinate_tuples(df: DataFrame, carrier: str) -> DataFrame:
    """One carrier's points per region as ``"(x, y)"`` texts, sorted."""
    text = coordinate_tuple_text()
    # every text starts with "(", so the chunk prefix is one character longer
    return _point_lists(filter_carrier(df, carrier), ["nom_reg"], text, _prefix(text, CHUNK_PREFIX + 1))


def site_coordinate_pairs(df: DataFrame, carrier: str) -> DataFrame:
    """One carrier's points per region as ``struct<x, y>`` pairs, sorted by x
    then y with null first."""
    # a null x gives a null chunk, which sorts first, as null x pairs must
    return _point_lists(filter_carrier(df, carrier), ["nom_reg"], coordinate_pair(), _prefix(F.col("x_lambert_93")))


def coordinates_as_json(df: DataFrame, column: str = "coordinates") -> DataFrame:
    """Replace a list column by its compact JSON text, so CSV can hold it."""
    return df.withColumn(column, F.to_json(F.col(column)))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_count(df: DataFrame, column: str, alias: str = "distinct_count") -> DataFrame:
    """One row: the exact number of distinct values of ``column``, with null
    counting as one value (``count_distinct`` alone would skip it).

    Planned as a distinct aggregate (partial on each task, then one shuffle on
    the value), so repeated values collapse before they travel.
    """
    c = F.col(column)
    return df.agg(
        (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("bigint").alias(alias)
    ).select(F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias(alias))


def approx_distinct_count(df: DataFrame, column: str, alias: str, lg_config_k: int = 14) -> DataFrame:
    """One row: an estimate of the distinct values of ``column`` from a
    HyperLogLog sketch, plus one when a null is present.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%, well
    inside a 5% bound.  The sketch is a fixed-size buffer per task, merged
    once, so the cost does not grow with the number of distinct values.
    """
    c = F.col(column)
    est = F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)) + F.coalesce(
        F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0)
    )
    return df.agg(est.cast("double").alias(alias))


def drop_duplicates(df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[Column] | None = None) -> DataFrame:
    """Remove exactly repeated rows (nulls equal), or keep one row per key.

    Without ``keys`` every column is compared.  With ``keys`` and ``order`` the
    kept row per key is the one that is greatest by ``order``; ties between
    rows equal in ``order`` keep either.
    """
    if keys is None:
        return df.distinct()
    if order is None:
        return df.dropDuplicates(list(keys))
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(best).select("_row.*")


def site_counts_deduplicated(df: DataFrame) -> DataFrame:
    """Site counts after dropping exactly repeated extract rows."""
    return site_counts(drop_duplicates(df))


def preview_rows(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order: ascending by ``order``
    (default: every column in table order), null first.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best ``n``
    rows, so only ``n`` rows per task reach the final step.
    """
    cols = list(order) if order is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)

"""Successive extracts of the site list: what each adds, removes or changes, and
the site counts that were valid at a given time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.operators.messages import ORDER, POSITION, accepted_records, drop_redeliveries
from sitelens.operators.records import as_int32
from sitelens.operators.sites import filter_complete_flags, generation_counts

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def extract_dates(extracts: DataFrame, date_col: str = "extract_date") -> list[datetime.date]:
    """The dates of the extracts in ``extracts``, ascending; one per extract, so
    the list stays short however many rows an extract has."""
    return [r[0] for r in extracts.select(date_col).distinct().orderBy(date_col).collect()]


def extract_changes(extracts: DataFrame, key: str = "site_id", date_col: str = "extract_date") -> DataFrame:
    """One row per ``key`` that an extract adds, removes or changes against the
    extract before it, under the later extract's date.

    ``changed_columns`` names the columns that differ, in table order; null
    equals null only, and texts are compared exactly.  Rows equal in key and date
    are copies.  The first extract has nothing to be compared with.

    All versions of a row meet in one shuffle by ``key``: a row sees the version
    before and after it, and whether these are of the neighbouring extracts.
    """
    values = [c for c in extracts.columns if c not in (key, date_col)]
    dates = extract_dates(extracts, date_col)
    neighbours = extracts.sparkSession.createDataFrame(
        list(zip(dates, [None, *dates], [*dates[1:], None])), f"`{date_col}` date, _before date, _after date"
    )
    row = F.struct(*[F.col(f"`{c}`") for c in values])
    versions = extracts.repartition(key).groupBy(key, date_col).agg(F.first(row).alias("_row"))
    by_date = Window.partitionBy(key).orderBy(date_col)
    seen = versions.join(F.broadcast(neighbours), date_col).withColumns(
        {
            "_last_date": F.lag(date_col).over(by_date),
            "_last_row": F.lag("_row").over(by_date),
            "_next_date": F.lead(date_col).over(by_date),
        }
    )
    differs = lambda c: F.when(~F.col("_row")[c].eqNullSafe(F.col("_last_row")[c]), F.lit(c))
    none = F.array().cast("array<string>")
    differing = F.array_compact(F.array(*map(differs, values))) if values else none

    def change(when: Column, date: str, kind: str, columns: Column) -> Column:
        return F.when(when, F.struct(F.col(date).alias("date"), F.lit(kind).alias("change"), columns.alias("changed_columns")))

    in_last = F.col("_last_date").eqNullSafe(F.col("_before"))
    events = F.array(
        change(F.col("_before").isNotNull() & ~in_last, date_col, ADDED, none),
        change(F.col("_before").isNotNull() & in_last & (F.size("_differing") > 0), date_col, CHANGED, F.col("_differing")),
        change(F.col("_after").isNotNull() & ~F.col("_next_date").eqNullSafe(F.col("_after")), "_after", REMOVED, none),
    )
    return (
        seen.withColumn("_differing", differing)
        .select(key, F.explode(F.array_compact(events)).alias("_event"))
        .select(F.col("_event.date").alias(date_col), key, "_event.change", "_event.changed_columns")
    )


def site_counts_by_extract(extracts: DataFrame) -> DataFrame:
    """2G, 3G and 4G site counts per extract, carrier and region, by the rules of
    :func:`sitelens.operators.sites.site_counts`, as 32-bit integers."""
    counts = (
        filter_complete_flags(extracts)
        .groupBy("extract_date", F.col("nom_op").alias("operateur"), F.col("nom_reg").alias("region"))
        .agg(*generation_counts())
    )
    return counts.select("extract_date", "operateur", "region", *[as_int32(c) for c in counts.columns[3:]])


def messages_with_site_counts(log: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each accepted carrier message with its carrier's site counts in its
    region, from the latest extract that is not after the message's UTC date.

    An extract is valid for all messages until the next one, so a message finds
    its extract in the short list of dates, without a range join, and then its
    counts by equality.  Messages before the first extract, and those whose
    carrier or region that extract lacks, have null counts.  Redelivered copies
    count once.
    """
    dates = F.array(*map(F.lit, extract_dates(extracts))).cast("array<date>")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    valid = F.array_max(F.filter(dates, lambda d: d <= day))
    records = accepted_records(log, keep=ORDER).select(*POSITION, "code_op", "nom_op", "nom_reg", valid.alias("extract_date"))
    counts = site_counts_by_extract(extracts).withColumnsRenamed({"operateur": "nom_op", "region": "nom_reg"})
    return (
        drop_redeliveries(records)
        .join(counts, ["extract_date", "nom_op", "nom_reg"], "left")
        .select(*POSITION, "code_op", "nom_op", "nom_reg", "extract_date", "nb_sites_2g", "nb_sites_3g", "nb_sites_4g")
    )

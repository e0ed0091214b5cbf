"""Delimited-text sinks."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass
class WriteReport:
    """What a sink wrote: the row count and a short preview."""

    path: str
    rows: int
    preview: list[Row]


PREVIEW_CHARS = 200


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", preview_rows: int = 5, exact: bool = False
) -> WriteReport:
    """Replace the folder at ``path`` with ``sep``-delimited CSV and a header.

    By default, as Spark's CSV writer does, outer spaces of text values are not
    kept; ``exact`` keeps every value byte for byte.

    The row count is observed while the files are written, so the input is
    computed once, with no cache and no second action.  The preview is read
    back from the written files, which costs a few rows rather than another
    pass over the input.  A quote inside a value is doubled, as CSV readers
    expect.
    """
    obs = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", not exact)
        .option("ignoreTrailingWhiteSpace", not exact)
        .csv(path)
    )
    rows = int(obs.get["rows"])
    spark = df.sparkSession
    preview = []
    if rows and preview_rows:
        written = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True).csv(path)
        # a value can be as long as a whole region's list: only its start is shown
        short = [F.substring(F.col(f"`{c}`"), 1, PREVIEW_CHARS).alias(c) for c in written.columns]
        preview = written.limit(preview_rows).select(*short).collect()
    log.info("wrote %d rows to %s", rows, path)
    for row in preview:
        log.info("  %s", row)
    return WriteReport(path, rows, preview)


def write_extract(df: DataFrame, path: str, sep: str = ";", rows_per_file: int = 0) -> None:
    """Replace ``path`` with a ``sep``-delimited extract that keeps values
    byte for byte: outer spaces are not trimmed and null is an empty field.
    ``rows_per_file`` bounds its files; 0 does not."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )

"""Delimited-text sources.

Both readers keep every column as text (no schema inference, which would scan
the data twice and guess types) and take the column names from the header.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str | list[str], sep: str = ";") -> DataFrame:
    """A ``sep``-delimited file or folder of files with a header line.

    Every value is text exactly as stored: no trimming, no case or Unicode
    change; an empty field is null.  A missing path is an error.  Plain
    (non-multi-line) parsing keeps large files splittable across tasks.  Files
    whose header differs from the first one's, in order too, are an error.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )


def _condition(err: AnalysisException) -> str | None:
    for getter in ("getCondition", "getErrorClass"):
        fn = getattr(err, getter, None)
        if fn is not None:
            cond = fn()
            if cond:
                return cond
    return None


def read_csv_or_empty(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """A comma-delimited CSV with a header from any Hadoop file system.

    Values holding a comma, a quote or a line break are quoted, and a quote
    inside is doubled.  A glob pattern reads the matching files.  When nothing
    exists at ``path`` the result is an empty table with ``schema`` (or with
    no columns), as it is for a folder without files when ``schema`` is
    given; any other read error is raised.

    ``multiline`` lets quoted values span lines; such files are read whole by
    one task each, so large inputs should come as many files.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    try:
        df = reader.csv(path)
        df.schema  # resolves the files now, so a missing path fails here
        return df
    except AnalysisException as err:
        cond = _condition(err)
        # a folder without files has no header to read: with a schema given,
        # it is an empty table like a missing path
        if cond != "PATH_NOT_FOUND" and not (cond == "UNABLE_TO_INFER_SCHEMA" and schema is not None):
            raise
    if schema is None:
        schema = T.StructType([])
    return spark.createDataFrame([], schema)

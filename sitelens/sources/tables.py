"""Named-table sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitelens.operators.records import SITECOUNT_RECORD, conform_to_record


def table_scan(spark: SparkSession, table: str, record: T.StructType = SITECOUNT_RECORD) -> DataFrame:
    """All rows of a named table as ``record`` (matched by column name).

    Only the record's columns are read from storage.
    """
    return conform_to_record(spark.table(table), record)
